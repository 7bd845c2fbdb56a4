"""Reports on change activity, capture latency and transaction dependencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators.activity import top_keys_by_writes, latency_percentiles
from rowtide.operators.changes import column_changes
from rowtide.operators.transactions import (
    resolve_key_change_chains,
    find_key_changes,
    assign_replay_groups,
    summarize_transactions,
)
from rowtide.plans.dataset import ACCOUNTS, CUSTOMERS, read_table


def hot_keys(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Return the most frequently changed customers per day, with their share of that day's writes."""
    return top_keys_by_writes(
        read_table(spark, data_dir, "change_log"), CUSTOMERS, top_n
    )


def capture_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hourly percentiles of commit-to-capture latency."""
    return latency_percentiles(read_table(spark, data_dir, "change_log"))


def column_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an account audit trail with one row for each column changed by an update."""
    return column_changes(read_table(spark, data_dir, "account_log"), ACCOUNTS)


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each source transaction's writes and the number of hourly partitions it spans."""
    return summarize_transactions(read_table(spark, data_dir, "change_log"), CUSTOMERS)


def key_change_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each primary key change through all later changes to the row's final id."""
    return resolve_key_change_chains(
        find_key_changes(read_table(spark, data_dir, "change_log"), CUSTOMERS)
    )


def transaction_replay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign transactions to groups that share no customers and can therefore be replayed in parallel."""
    return assign_replay_groups(read_table(spark, data_dir, "change_log"), CUSTOMERS)
