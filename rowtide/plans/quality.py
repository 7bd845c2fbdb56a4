"""Data quality checks on the change log, and reconciliation of the log, target and source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.changes import either_image, row_changes
from rowtide.operators.latest import last_changes
from rowtide.operators.quality import (
    find_chain_breaks,
    deduplicate_and_validate_envelopes,
    find_writes_behind_watermark,
    find_order_dependent_keys,
)
from rowtide.operators.reconcile import (
    find_mismatches,
    find_orphan_rows,
    get_pending_keys,
    compute_range_checksums,
)
from rowtide.plans.dataset import (
    ACCOUNTS,
    CUSTOMER_LIMITS,
    CUSTOMERS,
    read_watermark,
    read_table,
)
from rowtide.sinks.landing import land_with_quarantine
from rowtide.sources.snapshots import get_latest_export
from rowtide.workspace import new_workspace


def validate_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid, deduplicated envelopes to a clean log, quarantine the rest, and return all validation results."""
    validated_df = deduplicate_and_validate_envelopes(
        read_table(spark, data_dir, "change_log"), CUSTOMERS, CUSTOMER_LIMITS
    )
    landed_df = land_with_quarantine(
        validated_df,
        f"{new_workspace(spark, 'validated')}/log",
        F.col("verdict") == "ok",
    )
    return landed_df.select("seq", either_image("ID"), "verdict", "copies")


def image_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes inconsistent with the same customer's previous change, which suggests a missing event."""
    return find_chain_breaks(read_table(spark, data_dir, "change_log"), CUSTOMERS)


def changes_behind_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving changes that a watermark load running every minute would miss."""
    return find_writes_behind_watermark(
        read_table(spark, data_dir, "change_log"), CUSTOMERS
    )


def order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose final state depends on whether changes are ordered by timestamp or log position."""
    return find_order_dependent_keys(
        read_table(spark, data_dir, "change_log"), CUSTOMERS
    )


def reconcile_target_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source/target mismatches by id, flagged ``pending`` if a change not yet loaded could explain them."""
    source_df = read_table(spark, data_dir, "source_customers")
    target_df = read_table(spark, data_dir, "target_customers")
    log_df = read_table(spark, data_dir, "change_log")
    pending_keys_df = get_pending_keys(
        log_df, CUSTOMERS, read_watermark(spark, data_dir, CUSTOMERS)
    ).withColumn("pending", F.lit(True))
    mismatches_df = find_mismatches(source_df, target_df, CUSTOMERS).join(
        pending_keys_df, "id", "left"
    )
    name_exprs = ["source.name AS source_name", "target.name AS target_name"]
    return mismatches_df.selectExpr(
        "id", "finding", *name_exprs, "target_rows", "pending IS TRUE AS pending"
    )


def reconcile_range_checksums(
    spark: SparkSession, data_dir: str, range_width: int = 100
) -> DataFrame:
    """Checksum the latest export and the log's state as of that export by id range, to locate missing changes."""
    export_df, export_ms = get_latest_export(
        read_table(spark, data_dir, "source_exports")
    )
    before_export_df = read_table(spark, data_dir, "change_log").filter(
        F.col("ts_ms") < F.lit(export_ms)
    )
    log_state_df = last_changes(before_export_df, CUSTOMERS).filter("op <> 'd'")
    return compute_range_checksums(
        CUSTOMERS, range_width, export=export_df, log=log_state_df
    )


def orphan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted accounts whose customer is deleted or missing from the log."""
    account_changes_df = row_changes(
        read_table(spark, data_dir, "account_log"), ACCOUNTS.narrowed_to("BALANCE")
    )
    customer_changes_df = row_changes(
        read_table(spark, data_dir, "change_log"), CUSTOMERS
    ).withColumnRenamed("id", "customer_id")
    orphans_df = find_orphan_rows(
        account_changes_df, ACCOUNTS.keys, customer_changes_df, ["customer_id"]
    )
    return orphans_df.select(*ACCOUNTS.keys, "reason", "balance", "deleted_ts")
