"""Capture the source table directly: as an initial snapshot, a diff against an export, or a full export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators.changes import either_image, image_columns
from rowtide.plans.dataset import CUSTOMERS, SOURCE_READ_MS, read_table
from rowtide.sinks.export import export_in_order
from rowtide.sinks.landing import land_once
from rowtide.sources.landed import read_landed
from rowtide.sources.snapshots import (
    diff_envelopes,
    get_latest_export,
    snapshot_envelopes,
)
from rowtide.workspace import new_workspace


def initial_snapshot(
    spark: SparkSession, data_dir: str, snapshot_ms: int = SOURCE_READ_MS
) -> DataFrame:
    """Bootstrap a change log with one snapshot read event per source row and return the landed envelopes."""
    log_dir = f"{new_workspace(spark, 'snapshot')}/log"
    source = read_table(spark, data_dir, "source_customers")
    land_once(
        snapshot_envelopes(source, CUSTOMERS, snapshot_ms),
        f"{log_dir}/initial-snapshot",
    )
    return read_landed(spark, log_dir, CUSTOMERS.envelope_schema).select(
        *image_columns("ID", "NAME"), "op", "ts_ms"
    )


def capture_by_snapshot_diff(
    spark: SparkSession, data_dir: str, snapshot_ms: int = SOURCE_READ_MS
) -> DataFrame:
    """Diff the current source table against the latest export and land the resulting change envelopes."""
    log_dir = f"{new_workspace(spark, 'diff')}/log"
    latest_export, _ = get_latest_export(read_table(spark, data_dir, "source_exports"))
    source = read_table(spark, data_dir, "source_customers")
    land_once(
        diff_envelopes(latest_export, source, CUSTOMERS, snapshot_ms),
        f"{log_dir}/diff-{snapshot_ms}",
    )
    landed = read_landed(spark, log_dir, CUSTOMERS.envelope_schema)
    return landed.select(
        either_image("ID"), "op", *image_columns("ID", "NAME"), "ts_ms"
    )


def ordered_source_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the source table in id order and return its rows with row numbers and the total row count."""
    path = f"{new_workspace(spark, 'export')}/customers"
    return export_in_order(
        read_table(spark, data_dir, "source_customers"), path, CUSTOMERS.keys
    )
