"""Repair a corrupted target table in a single commit.

Each repair first writes the rows it is about to change to a new directory, ``report_path``, as an audit
trail, and returns them. It fails rather than overwrite a concurrent commit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.envelope import CapturedTable
from rowtide.lake.keyed import KeyedTable
from rowtide.operators.repair import (
    get_resync_rows,
    resolve_duplicate_keys,
    get_rollback_rows,
)
from rowtide.workspace import save


def resync(
    target: KeyedTable,
    table: CapturedTable,
    source: DataFrame,
    written_at: Column,
    report_path: str,
) -> DataFrame:
    """Resync the target to match the source. Rows that already match keep their ``last_updated``."""
    head = target.head()
    repairs = save(
        get_resync_rows(source, target.read(head.version), table, written_at),
        report_path,
    )
    target.upsert(repairs, removed=F.col("action") == "removed", based_on=head)
    return repairs


def dedupe(
    target: KeyedTable,
    table: CapturedTable,
    report_path: str,
    preferred: Column | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the most recently written row unless another is ``preferred``."""
    head = target.head()
    deduplicated = save(
        resolve_duplicate_keys(target.read(head.version), table, preferred), report_path
    )
    target.upsert(deduplicated, based_on=head)
    return deduplicated


def roll_back(
    target: KeyedTable,
    table: CapturedTable,
    envelopes: DataFrame,
    from_ms: int,
    through_ms: int,
    report_path: str,
) -> DataFrame:
    """Roll back a time range of changes from their before images, for when no earlier version is retained."""
    head = target.head()
    rollback_rows = save(
        get_rollback_rows(envelopes, table, from_ms, through_ms), report_path
    )
    target.upsert(
        rollback_rows.withColumn("last_updated", F.current_timestamp()),
        removed=~F.col("existed"),
        based_on=head,
    )
    return rollback_rows
