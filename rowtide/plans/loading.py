"""Incremental batch loads that resume from stored progress, and watermark lag reporting."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import instant, now_ms
from rowtide.jobs.by_name import (
    dedupe_by_name,
    load_by_name,
    get_or_create_progress_table,
    get_or_create_target,
    resync_by_name,
)
from rowtide.jobs.incremental import ExactlyOnceLoad, WatermarkLoad, bootstrap
from rowtide.jobs.progress import ProgressTable
from rowtide.lake.versioned import WriterPosition
from rowtide.lake.views import PublishedView
from rowtide.operators.offsets import mark_lag
from rowtide.plans.dataset import (
    ACCOUNTS,
    CUSTOMERS,
    DELIVERY_BOUNDARIES_MS,
    read_watermark,
    read_log,
    read_table,
    table_path,
    create_working_progress,
    create_working_target,
)
from rowtide.sources.deliveries import DeliveryLog
from rowtide.sources.replay import deliver
from rowtide.sources.snapshots import get_latest_export
from rowtide.workspace import new_workspace, save


def incremental_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the watermark load once on the stored target and return the target's view with the new watermark."""
    work_dir = new_workspace(spark, "incremental")
    target = create_working_target(spark, data_dir, work_dir)
    progress = create_working_progress(spark, data_dir, work_dir)
    job = WatermarkLoad(
        spark,
        CUSTOMERS,
        table_path(data_dir, "change_log"),
        target.root,
        progress,
        "loaded_customers",
    )
    watermark = job.run(retries=0).mark
    return job.view.read().select(
        "id", "name", F.lit(watermark).cast("long").alias("new_mark")
    )


def incremental_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """From a cold start, run a new watermark load after each delivery and return the target and final watermark."""
    work_dir = new_workspace(spark, "scheduled")
    for _ in deliver(
        read_log(spark, data_dir, CUSTOMERS),
        f"{work_dir}/landed",
        DELIVERY_BOUNDARIES_MS,
    ):
        job = WatermarkLoad(
            spark,
            CUSTOMERS,
            f"{work_dir}/landed",
            f"{work_dir}/target",
            ProgressTable(spark, f"{work_dir}/progress"),
        )
        job.run()
    watermark = job.progress.mark(CUSTOMERS.name)
    return job.target.read().select(
        "id", "name", F.lit(watermark).cast("long").alias("last_ts")
    )


def catalog_load_and_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, deduplicate and resync a catalog table and return its view as read by another session after each stage."""
    work_dir = new_workspace(spark, "by-name")
    database = f"crm_{uuid4().hex}"
    target_name = f"{database}.customers"
    progress_name = f"{database}.cdc_watermark"
    get_or_create_progress_table(spark, progress_name).rows.replace(
        read_table(spark, data_dir, "cdc_watermark")
    )
    view = PublishedView(
        get_or_create_target(spark, CUSTOMERS, target_name),
        f"{database}.customers_view",
    )
    view.table.replace(read_table(spark, data_dir, "target_customers"))
    view.publish()
    reader_session = spark.newSession()
    load_start = instant(now_ms())

    def snapshot_view(stage: str) -> DataFrame:
        view_df = reader_session.table(view.name).select(
            F.lit(stage).alias("stage"), "id", "name"
        )
        return spark.read.schema(
            save(view_df, f"{work_dir}/seen/{stage}").schema
        ).parquet(f"{work_dir}/seen/{stage}")

    load_by_name(
        spark, CUSTOMERS, table_path(data_dir, "change_log"), target_name, progress_name
    ).run(retries=0)
    is_newly_loaded = F.col("last_updated").between(load_start, instant(now_ms()))
    loaded_df = snapshot_view("load")
    dedupe_by_name(
        spark,
        CUSTOMERS,
        target_name,
        f"{work_dir}/survivors",
        preferred=is_newly_loaded,
    )
    deduped_df = snapshot_view("dedupe")
    resync_by_name(
        CUSTOMERS,
        target_name,
        read_table(spark, data_dir, "source_customers"),
        f"{work_dir}/repairs",
    )
    return loaded_df.union(deduped_df).union(snapshot_view("resync"))


class _FaultInjectingProgress(ProgressTable):
    """Progress table that fails the next write after ``is_down`` is set, for testing recovery."""

    is_down = False

    def store(
        self, table_name: str, watermark: int, position: WriterPosition | None = None
    ) -> None:
        if self.is_down:
            self.is_down = False
            raise OSError("recovery drill: the progress table cannot be reached")
        super().store(table_name, watermark, position)


def incremental_exactly_once(
    spark: SparkSession, data_dir: str, failing_run: int | None = 2
) -> DataFrame:
    """Run the exactly-once load after each delivery, then with no new data, and return the non-deleted customers.

    To test recovery, run ``failing_run`` fails between the data commit and the progress commit, and is retried.
    """
    work_dir = new_workspace(spark, "exactly-once")
    log_df = read_log(spark, data_dir, CUSTOMERS)
    delivery_log = DeliveryLog(spark, f"{work_dir}/log", CUSTOMERS.envelope_schema)
    progress = _FaultInjectingProgress(spark, f"{work_dir}/progress", "log_version")
    job = ExactlyOnceLoad(
        spark, CUSTOMERS, delivery_log, f"{work_dir}/target", progress
    )
    for run_number, delivery in enumerate(
        deliver(log_df, f"{work_dir}/landed", DELIVERY_BOUNDARIES_MS), start=1
    ):
        delivery_log.add(delivery)
        progress.is_down = run_number == failing_run
        job.run(retry_delay_seconds=0)
    job.run()
    return (
        job.target.read()
        .filter("NOT is_deleted")
        .select("id", "name", "last_ts", "changes_seen")
    )


def bootstrap_then_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a target from the latest export and subsequent changes; ``origin`` identifies each row's source."""
    work_dir = new_workspace(spark, "bootstrap")
    export_df, export_ms = get_latest_export(
        read_table(spark, data_dir, "source_exports")
    )
    log_df = read_table(spark, data_dir, "change_log")
    progress = ProgressTable(spark, f"{work_dir}/progress")
    live_df = (
        bootstrap(
            export_df, export_ms, log_df, CUSTOMERS, f"{work_dir}/target", progress
        )
        .read()
        .filter("NOT is_deleted")
    )
    return live_df.selectExpr(
        "id", "name", "if(last_ts IS NULL, 'export', 'log') AS origin", "last_ts"
    )


def watermark_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored watermark, log row count, latest change timestamp and backlog for both captured tables."""
    customer_lag_df, account_lag_df = (
        mark_lag(
            read_table(spark, data_dir, log_name),
            table,
            read_watermark(spark, data_dir, table),
        )
        for table, log_name in ((CUSTOMERS, "change_log"), (ACCOUNTS, "account_log"))
    )
    return customer_lag_df.union(account_lag_df)
