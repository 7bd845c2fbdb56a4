"""Maintenance of the stored target and the landed log: repairs, file layout, retention and erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.files import FileSystemClient
from rowtide.functions.buckets import DEFAULT_BUCKETS
from rowtide.functions.paths import parent_folders
from rowtide.functions.times import HOURLY_LAYOUT, epoch_ms, instant
from rowtide.jobs.compaction import compact
from rowtide.jobs.repair import dedupe, resync, roll_back
from rowtide.lake.keyed import KeyedTable
from rowtide.lake.versioned import VersionedTable
from rowtide.operators.changes import either_image, image_columns
from rowtide.operators.merge import target_schema
from rowtide.operators.retention import (
    erase_personal_fields,
    get_keys_deleted_before,
    truncate_log,
)
from rowtide.operators.skew import lookup_join
from rowtide.plans.dataset import (
    CUSTOMERS,
    SOURCE_READ_MS,
    split_into_deliveries,
    read_log,
    read_table,
    create_working_target,
)
from rowtide.sinks.landing import land_hourly
from rowtide.streaming.merging import MergeJob
from rowtide.workspace import new_workspace, save

_EXPIRY_REPORT_SCHEMA = """
    version INT, expired BOOLEAN, rows_before BIGINT, rows_after BIGINT, name_bytes BIGINT,
    files_freed BIGINT, bytes_freed BIGINT
"""


def bucket_target(
    spark: SparkSession, data_dir: str, num_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Rewrite the target hash-bucketed by id and return each row with the bucket it was read from."""
    target_path = f"{new_workspace(spark, 'bucketed')}/target"
    target = KeyedTable.declare(
        spark, target_path, target_schema(CUSTOMERS), CUSTOMERS.keys, num_buckets
    )
    target.replace(read_table(spark, data_dir, "target_customers"))
    bucket = F.substring_index(parent_folders(1, "_file"), "=", -1).cast("int")
    return target.read_with_files().select(
        "id", "name", "last_updated", bucket.alias("bucket")
    )


def resync_target(
    spark: SparkSession, data_dir: str, run_ms: int = SOURCE_READ_MS
) -> DataFrame:
    """Resync the target with the source in one commit and return each row with the action applied to it."""
    work_dir = new_workspace(spark, "resync")
    target = create_working_target(spark, data_dir, work_dir)
    source_df = read_table(spark, data_dir, "source_customers")
    repairs_df = resync(
        target, CUSTOMERS, source_df, instant(run_ms), f"{work_dir}/repairs"
    )
    return (
        target.read()
        .join(repairs_df.select("id", "action"), "id", "left")
        .fillna({"action": "kept"})
    )


def dedupe_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the target by id in one commit and return each row with the number of duplicates removed."""
    work_dir = new_workspace(spark, "dedupe")
    target = create_working_target(spark, data_dir, work_dir)
    deduped_df = dedupe(target, CUSTOMERS, f"{work_dir}/survivors")
    return (
        target.read()
        .join(deduped_df.select("id", "removed"), "id", "left")
        .fillna({"removed": 0})
    )


def rollback_by_before_images(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-01-03",
    through: str = "2025-01-05",
) -> DataFrame:
    """Roll back changes in ``[start, through]`` from their before images in one commit and flag the restored rows."""
    work_dir = new_workspace(spark, "rollback")
    log_df = read_table(spark, data_dir, "change_log")
    target = create_working_target(spark, data_dir, work_dir)
    rolled_back_df = roll_back(
        target,
        CUSTOMERS,
        log_df,
        epoch_ms(start),
        epoch_ms(through),
        f"{work_dir}/undone",
    )
    flagged_df = lookup_join(
        target.read(), rolled_back_df.select("id", "existed"), CUSTOMERS.keys
    )
    return flagged_df.selectExpr("id", "name", "existed IS TRUE AS restored")


def expire_target_versions(
    spark: SparkSession, data_dir: str, retain_last: int = 2
) -> DataFrame:
    """Merge all deliveries, then expire all but the latest target versions and delete the unreferenced files.

    Returns one row per merged version: whether it ``expired``, its row count before expiry, the row count and total
    name bytes readable afterwards, and the data files and bytes freed. Each freed file is attributed to the last
    version that referenced it.
    """
    work_dir = new_workspace(spark, "expiry")
    job = MergeJob(spark, CUSTOMERS, f"{work_dir}/target")
    job.backfill(split_into_deliveries(read_log(spark, data_dir, CUSTOMERS)))
    target = job.target
    fs = FileSystemClient(spark, work_dir)
    versions = target.versions()[1:]
    last_version_by_folder = {
        folder: version
        for version in versions
        for folder in target.commit_at(version).folders()
    }
    row_counts_before = {version: target.read(version).count() for version in versions}
    folder_stats = {folder: fs.data_files(folder) for folder in last_version_by_folder}

    expiry = target.expire(retain_last)
    report_rows = []
    for version in versions:
        freed_stats = [
            folder_stats[folder]
            for folder in expiry.freed
            if last_version_by_folder[folder] == version and not fs.exists(folder)
        ]
        stats_after = None, None
        if version not in expiry.versions:
            stats_after = (
                target.read(version)
                .selectExpr("count(*)", "zeroifnull(sum(octet_length(name)))")
                .first()
            )
        freed_totals = map(sum, zip((0, 0), *freed_stats, strict=True))
        report_rows.append(
            (
                version,
                version in expiry.versions,
                row_counts_before[version],
                *stats_after,
                *freed_totals,
            )
        )
    return spark.createDataFrame(report_rows, _EXPIRY_REPORT_SCHEMA)


def compact_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log as small hourly files, compact them, and return the row and file counts per partition."""
    work_dir = new_workspace(spark, "compaction")
    log_df = read_table(spark, data_dir, "change_log")
    land_hourly(log_df, f"{work_dir}/landed")
    archive = VersionedTable(spark, f"{work_dir}/archive").create(
        log_df.schema, HOURLY_LAYOUT, sort_by=["seq"]
    )
    archive.adopt(f"{work_dir}/landed")
    files_before_df = compact(archive).selectExpr(
        "partition AS folder", "files AS files_before"
    )
    compacted_by_folder = archive.read_with_files().groupBy(
        parent_folders(len(HOURLY_LAYOUT), "_file").alias("folder")
    )
    report_df = compacted_by_folder.agg(
        F.count("*").alias("records"),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
        F.count_distinct("_file").alias("files_after"),
    ).join(files_before_df, "folder")
    return report_df.select(
        "folder", "records", "min_seq", "max_seq", "files_before", "files_after"
    )


def truncate_log_with_checkpoint(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-01-05"
) -> DataFrame:
    """Write a truncated log that replaces changes before the cutoff with one snapshot read per non-deleted customer."""
    truncated_df = truncate_log(
        read_table(spark, data_dir, "change_log"), CUSTOMERS, epoch_ms(cutoff)
    )
    saved_df = save(truncated_df, f"{new_workspace(spark, 'truncated')}/log")
    return saved_df.select(
        "seq", either_image("ID"), "op", "ts_ms", *image_columns("NAME")
    )


def erase_deleted_customers(
    spark: SparkSession, data_dir: str, deleted_before: str = "2025-01-05"
) -> DataFrame:
    """Write the log with names erased for customers deleted before ``deleted_before``, and save their ids."""
    work_dir = new_workspace(spark, "erasure")
    log_df = read_table(spark, data_dir, "change_log")
    erasure_keys_df = save(
        get_keys_deleted_before(log_df, CUSTOMERS, epoch_ms(deleted_before)),
        f"{work_dir}/erased_ids",
    )
    redacted_df = save(
        erase_personal_fields(
            log_df, erasure_keys_df, ["key_id", "before.ID", "after.ID"], ["NAME"]
        ),
        f"{work_dir}/log",
    )
    return redacted_df.select("seq", *image_columns("ID", "NAME"), "op", "erased")
