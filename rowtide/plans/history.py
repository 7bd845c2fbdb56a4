"""Point-in-time state and version history of the captured tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import HOUR_MS, epoch_ms
from rowtide.jobs.backfill import backfill_days
from rowtide.operators.changes import row_changes
from rowtide.operators.history import (
    export_intervals,
    hourly_live_row_counts,
    net_changes,
    validity_intervals,
    with_change_as_of,
)
from rowtide.operators.latest import labelled_state
from rowtide.plans.dataset import (
    ACCOUNTS,
    CUSTOMERS,
    LOG_END_MS,
    LOG_START_MS,
    read_table,
    table_path,
)
from rowtide.sources.landed import read_landed
from rowtide.workspace import new_workspace, save


def _read_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_changes(read_table(spark, data_dir, "change_log"), CUSTOMERS)


def state_as_of(
    spark: SparkSession,
    data_dir: str,
    now: str = "2025-01-03 02:00",
    lag_ms: int = 2 * HOUR_MS,
) -> DataFrame:
    """Rebuild the customers table from the log as of ``lag_ms`` before ``now`` (second precision), ordered by id."""
    change_log = read_landed(
        spark, table_path(data_dir, "change_log"), CUSTOMERS.envelope_schema
    )
    return labelled_state(change_log, CUSTOMERS, epoch_ms(now) - lag_ms)


def history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 table containing every customer version and its validity interval."""
    versions = validity_intervals(_read_customer_changes(spark, data_dir), CUSTOMERS)
    return save(
        versions.withColumn("is_current", F.isnull("valid_to")),
        f"{new_workspace(spark, 'history')}/customers",
    )


def history_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a version history using only full exports, as needed for tables without a change log."""
    versions = export_intervals(
        read_table(spark, data_dir, "source_exports"), CUSTOMERS
    )
    return save(versions, f"{new_workspace(spark, 'history')}/customers")


def daily_state_snapshots(
    spark: SparkSession,
    data_dir: str,
    start_ms: int = LOG_START_MS,
    end_ms: int = LOG_END_MS,
) -> DataFrame:
    """Backfill an end-of-day snapshot of the customers table for each day in the range."""
    change_log = read_table(spark, data_dir, "change_log")
    return backfill_days(
        change_log,
        CUSTOMERS,
        f"{new_workspace(spark, 'daily')}/customers",
        start_ms,
        end_ms,
    ).read()


def net_changes_between(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-01-01",
    end: str = "2025-01-05",
) -> DataFrame:
    """Collapse the changes between ``start`` and ``end`` into at most one net change per customer."""
    return net_changes(
        _read_customer_changes(spark, data_dir),
        CUSTOMERS,
        epoch_ms(start),
        epoch_ms(end),
    )


def live_rows_by_hour(
    spark: SparkSession,
    data_dir: str,
    start_ms: int = LOG_START_MS,
    end_ms: int = LOG_END_MS,
) -> DataFrame:
    """Return hourly counts of added, removed and live customers."""
    return hourly_live_row_counts(
        _read_customer_changes(spark, data_dir), CUSTOMERS.keys, start_ms, end_ms
    )


def accounts_with_name_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each account change with the customer's state and name at that time, using an as-of join."""
    accounts = row_changes(read_table(spark, data_dir, "account_log"), ACCOUNTS).select(
        "seq", *ACCOUNTS.keys, "ts_ms"
    )
    customers = _read_customer_changes(spark, data_dir).withColumnRenamed(
        "id", "customer_id"
    )
    return with_change_as_of(
        accounts, customers, ["customer_id"], "customer"
    ).selectExpr(
        *accounts.columns,
        "decode(customer.op, NULL, 'unknown', 'd', 'deleted', 'live') AS customer_state",
        "customer.name AS customer_name",
        "customer.ts_ms AS customer_ts",
    )
