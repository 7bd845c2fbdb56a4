"""Merge change logs into versioned targets and audit the results."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.envelope import CapturedTable
from rowtide.files import FileSystemClient
from rowtide.functions.times import instant
from rowtide.lake.keyed import KeyedTable
from rowtide.operators.changes import flatten
from rowtide.operators.latest import latest_writes
from rowtide.operators.merge import merge_changes
from rowtide.plans.dataset import (
    ACCOUNTS,
    CUSTOMERS,
    DELIVERY_BOUNDARIES_MS,
    LOG_END_MS,
    TARGET_LOADED_MS,
    split_into_deliveries,
    read_log,
    read_table,
    replay,
    table_path,
    create_working_target,
)
from rowtide.sources.landed import FILES_PER_BATCH, stream_landed
from rowtide.sources.replay import deliver_in_log_order
from rowtide.streaming.merging import MergeJob, OrderSafeMergeJob
from rowtide.streaming.observers import ChangeFeed, RunLog
from rowtide.workspace import new_workspace

_BACKLOG_FILE_BYTES = 512 * 1024 * 1024


def stream_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming merge into a bucketed target, one micro-batch per delivery, and return the target's view."""
    work_dir = new_workspace(spark, "merge")
    job = MergeJob(spark, CUSTOMERS, f"{work_dir}/target", view="merged_customers")
    replay(job, work_dir, read_log(spark, data_dir, CUSTOMERS))
    return job.view.read()


def stream_merge_file_paced(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream-merge two file backlogs in log order, ``files_per_batch`` files at a time, restarting between backlogs.

    Returns the target. Batch boundaries affect the three-clause merge, so results may vary with the batch size.
    """
    work_dir = new_workspace(spark, "paced")
    log_df = read_log(spark, data_dir, CUSTOMERS)
    job = MergeJob(spark, CUSTOMERS, f"{work_dir}/target")
    log_bytes = FileSystemClient(spark, data_dir).size(
        table_path(data_dir, "change_log")
    )
    in_first_backlog = F.col("record_ts") < instant(DELIVERY_BOUNDARIES_MS[-1])
    for name, predicate, min_batches in (
        ("first", in_first_backlog, 2),
        ("second", ~in_first_backlog, 1),
    ):
        file_count = max(
            min_batches * files_per_batch, math.ceil(log_bytes / _BACKLOG_FILE_BYTES)
        )
        deliver_in_log_order(
            log_df.filter(predicate), f"{work_dir}/landed/{name}-backlog", file_count
        )
        backlog_df = stream_landed(
            spark, f"{work_dir}/landed", CUSTOMERS.envelope_schema, files_per_batch
        )
        job.catch_up(backlog_df, checkpoint=f"{work_dir}/checkpoint")
    return job.target.read()


def merge_with_snapshot_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three-clause merge with snapshot reads treated as upserts, so rows that never changed are loaded too."""
    job = MergeJob(
        spark,
        CUSTOMERS,
        f"{new_workspace(spark, 'with-snapshot')}/target",
        snapshot_reads=True,
    )
    job.backfill(split_into_deliveries(read_log(spark, data_dir, CUSTOMERS)))
    return job.target.read().drop("last_updated")


def batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming merge and return its run log, with input and merge metrics for each batch."""
    work_dir = new_workspace(spark, "audit")
    run_log = RunLog(
        spark, f"{work_dir}/run_log", source=table_path(data_dir, "change_log")
    )
    job = MergeJob(spark, CUSTOMERS, f"{work_dir}/target", observers=[run_log])
    replay(job, work_dir, read_log(spark, data_dir, CUSTOMERS))
    return run_log.entries.read().drop("source", "target_version")


def commit_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of each target version's inserts, updates and deletes for downstream consumers."""
    work_dir = new_workspace(spark, "feed")
    feed = ChangeFeed(spark, f"{work_dir}/feed", CUSTOMERS)
    job = MergeJob(spark, CUSTOMERS, f"{work_dir}/target", observers=[feed])
    job.backfill(split_into_deliveries(read_log(spark, data_dir, CUSTOMERS)))
    return feed.entries.read()


def target_at_commit(
    spark: SparkSession, data_dir: str, versions: Sequence[int] = (1, 2)
) -> DataFrame:
    """Merge all deliveries, then use time travel to read the target at the given versions."""
    work_dir = new_workspace(spark, "versions")
    job = MergeJob(spark, CUSTOMERS, f"{work_dir}/target")
    job.backfill(split_into_deliveries(read_log(spark, data_dir, CUSTOMERS)))
    version_dfs = [
        job.target.read(version).select(F.lit(version).alias("version"), "id", "name")
        for version in versions
    ]
    return reduce(DataFrame.union, version_dfs)


def merge_on_branch(
    spark: SparkSession, data_dir: str, branch: str = "trial", run_ms: int = LOG_END_MS
) -> DataFrame:
    """Merge pending changes into a branch of the stored target and return that branch and the unchanged main."""
    target = create_working_target(spark, data_dir, new_workspace(spark, "branch"))
    pending_df = read_table(spark, data_dir, "change_log").filter(
        f"ts_ms > {TARGET_LOADED_MS}"
    )
    changes_df = latest_writes(flatten(pending_df, CUSTOMERS), CUSTOMERS.keys)
    target.fork(branch).merge(
        changes_df, partial(merge_changes, table=CUSTOMERS, written_at=instant(run_ms))
    )
    main_df, branch_df = (
        KeyedTable(spark, target.root, name)
        .read()
        .select(F.lit(name).alias("branch"), "*")
        for name in (target.branch, branch)
    )
    return main_df.union(branch_df)


def stream_merge_order_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the merge that handles late, duplicate and re-created rows and return the target, including soft deletes."""
    work_dir = new_workspace(spark, "order-safe")
    job = OrderSafeMergeJob(
        spark, CUSTOMERS, f"{work_dir}/target", view="live_customers"
    )
    replay(job, work_dir, read_log(spark, data_dir, CUSTOMERS))
    return job.target.read()


def merge_composite_key(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ACCOUNTS.key_fields,
    values: Sequence[str] | None = None,
) -> DataFrame:
    """Run the order-safe merge on accounts, inferring the schema from the log, and return the non-deleted rows."""
    work_dir = new_workspace(spark, "accounts")
    log_df = read_table(spark, data_dir, "account_log")
    table = CapturedTable.from_log("accounts", log_df.schema, keys, values)
    job = OrderSafeMergeJob(spark, table, f"{work_dir}/target", view="live_accounts")
    job.backfill(split_into_deliveries(log_df))
    return job.view.read()
