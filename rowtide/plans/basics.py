"""Individual steps of the load jobs, each run standalone over the full change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.jobs.incremental import WatermarkLoad
from rowtide.operators import latest
from rowtide.operators.changes import flatten, image_columns, without_tombstones
from rowtide.operators.merge import filter_matching_keys, drop_matching_keys
from rowtide.plans.dataset import (
    ACCOUNTS,
    CUSTOMERS,
    read_table,
    table_path,
    create_working_progress,
)
from rowtide.workspace import new_workspace


def flatten_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each envelope that has an id and an op into a single row."""
    return flatten(read_table(spark, data_dir, "change_log"), CUSTOMERS).filter(
        "op IS NOT NULL"
    )


def drop_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log with message keys and before/after images, excluding tombstones (records with neither image)."""
    change_log = without_tombstones(read_table(spark, data_dir, "change_log"))
    return change_log.select(
        "seq", "key_id", *image_columns("ID", "NAME"), "op", "ts_ms"
    )


def latest_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest create, update or delete."""
    return latest.latest_writes(
        flatten(read_table(spark, data_dir, "change_log"), CUSTOMERS), CUSTOMERS.keys
    )


def latest_change_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest envelope of any op by running SQL directly on the landed files."""
    return latest.latest_by_path(spark, table_path(data_dir, "change_log"), CUSTOMERS)


def current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's latest name, op and timestamp by log position, in a single batch."""
    return latest.current_state(read_table(spark, data_dir, "change_log"), CUSTOMERS)


def live_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of customers whose latest op is a create or update."""
    return current_state(spark, data_dir).filter(latest.IS_LIVE_SQL)


def deleted_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of customers whose latest op is a delete."""
    return current_state(spark, data_dir).filter(latest.IS_DELETED_SQL)


def incremental_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes the next load would apply: each customer's latest change after the starting watermark."""
    watermark = WatermarkLoad.starting_mark(
        read_table(spark, data_dir, "cdc_watermark")
    )
    return latest.latest_since(
        read_table(spark, data_dir, "change_log"), CUSTOMERS, watermark
    )


def delete_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target rows that have no pending update or delete."""
    updates_and_deletes = incremental_changes(spark, data_dir).filter(
        "op IN ('d', 'u')"
    )
    return drop_matching_keys(
        read_table(spark, data_dir, "target_customers"),
        updates_and_deletes,
        CUSTOMERS.keys,
    )


def deleted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target rows that have a pending update or delete, for inspection or archiving before a load."""
    updates_and_deletes = incremental_changes(spark, data_dir).filter(
        "op IN ('d', 'u')"
    )
    return filter_matching_keys(
        read_table(spark, data_dir, "target_customers"),
        updates_and_deletes,
        CUSTOMERS.keys,
    )


def watermark_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each captured table's latest log timestamp as its watermark and return the progress table."""
    progress = create_working_progress(spark, data_dir, new_workspace(spark, "marks"))
    for table, log_name in ((CUSTOMERS, "change_log"), (ACCOUNTS, "account_log")):
        progress.store(
            table.name,
            read_table(spark, data_dir, log_name)
            .selectExpr("zeroifnull(max(ts_ms))")
            .first()[0],
        )
    return progress.rows.read()
