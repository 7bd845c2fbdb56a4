"""Emit lineage run events from the load jobs and analyze them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.jobs.guards import RUN_TIME_LIMIT_MS
from rowtide.jobs.incremental import WatermarkLoad
from rowtide.operators.lineage import (
    downstream_datasets,
    schedule_violations,
    summarize_runs,
)
from rowtide.plans.dataset import (
    CUSTOMERS,
    read_table,
    table_path,
    create_working_progress,
    create_working_target,
)
from rowtide.sinks.lineage import LineageLog
from rowtide.sources.landed import stream_landed
from rowtide.streaming.merging import MergeJob
from rowtide.workspace import new_workspace


def emit_run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the watermark load and the streaming merge with lineage enabled and return the emitted events."""
    work_dir = new_workspace(spark, "lineage")
    source_path = table_path(data_dir, "change_log")
    lineage = LineageLog(spark, f"{work_dir}/events")
    target = create_working_target(spark, data_dir, work_dir)
    progress = create_working_progress(spark, data_dir, work_dir)
    WatermarkLoad(
        spark, CUSTOMERS, source_path, target.root, progress, lineage=lineage
    ).run(retries=0)

    job = MergeJob(spark, CUSTOMERS, f"{work_dir}/merged")
    job.record_batches(
        lineage,
        "merge_customers",
        inputs=[source_path, job.target.root],
        outputs=[job.target.root],
    )
    envelopes_df = stream_landed(
        spark, source_path, CUSTOMERS.envelope_schema, files_per_batch=None
    )
    job.catch_up(envelopes_df, checkpoint=f"{work_dir}/checkpoint")
    return lineage.events()


def lineage_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run with its outcome, duration, and input and output datasets."""
    return summarize_runs(read_table(spark, data_dir, "lineage_events"))


def schedule_audit(
    spark: SparkSession, data_dir: str, time_limit_ms: int = RUN_TIME_LIMIT_MS
) -> DataFrame:
    """Return runs that overlapped an earlier run of the same job or exceeded the time limit."""
    return schedule_violations(
        read_table(spark, data_dir, "lineage_events"), time_limit_ms
    )


def lineage_downstream(
    spark: SparkSession, data_dir: str, dataset: str = "landing.customers"
) -> DataFrame:
    """Return every dataset downstream of ``dataset`` with its shortest dependency path, for impact analysis."""
    return downstream_datasets(read_table(spark, data_dir, "lineage_events"), dataset)
