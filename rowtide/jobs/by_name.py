"""Batch load and repair jobs for tables referenced by catalog name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.envelope import CapturedTable
from rowtide.jobs import repair
from rowtide.jobs.incremental import WatermarkLoad
from rowtide.jobs.progress import ProgressTable
from rowtide.lake.catalog import resolve_table_root
from rowtide.lake.keyed import KeyedTable
from rowtide.operators.merge import target_schema
from rowtide.sinks.lineage import LineageLog


def get_or_create_target(
    spark: SparkSession, table: CapturedTable, name: str
) -> KeyedTable:
    """Return the target named ``database.table``, creating the database and table if needed.

    It is registered as an external Parquet table whose location changes with every commit. As with any such table,
    a session that has read it needs ``REFRESH TABLE`` to see later commits; a published view does not.
    """
    target = KeyedTable.declare(
        spark,
        resolve_table_root(spark, name),
        target_schema(table),
        table.keys,
        buckets=None,
    )
    target.followers.add(name, view=None)
    return target


def get_or_create_progress_table(spark: SparkSession, name: str) -> ProgressTable:
    """Return the named progress table, creating and registering it as ``get_or_create_target`` does."""
    progress = ProgressTable(spark, resolve_table_root(spark, name))
    progress.rows.followers.add(name, view=None)
    return progress


def load_by_name(
    spark: SparkSession,
    table: CapturedTable,
    source_path: str,
    target_name: str,
    progress_name: str,
    lineage: LineageLog | None = None,
) -> WatermarkLoad:
    """Build a ``WatermarkLoad`` from the landing directory ``source_path`` into the named catalog tables."""
    root = get_or_create_target(spark, table, target_name).root
    return WatermarkLoad(
        spark,
        table,
        source_path,
        root,
        get_or_create_progress_table(spark, progress_name),
        lineage=lineage,
    )


def dedupe_by_name(
    spark: SparkSession,
    table: CapturedTable,
    target_name: str,
    report: str,
    preferred: Column | None = None,
) -> DataFrame:
    """Run ``repair.dedupe`` on the named target."""
    return repair.dedupe(
        get_or_create_target(spark, table, target_name), table, report, preferred
    )


def resync_by_name(
    table: CapturedTable, target_name: str, source_df: DataFrame, report: str
) -> DataFrame:
    """Run ``repair.resync`` on the named target."""
    target = get_or_create_target(source_df.sparkSession, table, target_name)
    return repair.resync(target, table, source_df, F.current_timestamp(), report)
