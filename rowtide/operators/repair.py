"""Compute the rows needed to repair a target table. Each result contains only the affected keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.envelope import WRITE_OPS, CapturedTable
from rowtide.operators.changes import row_changes
from rowtide.operators.latest import earliest_per_key
from rowtide.operators.reconcile import find_mismatches


def get_resync_rows(
    source: DataFrame, target: DataFrame, table: CapturedTable, written_at: Column
) -> DataFrame:
    """Return the source row for each mismatched key, with an ``action`` of inserted, rewritten or removed."""
    action_expr = "CASE finding WHEN 'missing' THEN 'inserted' WHEN 'extra' THEN 'removed' ELSE 'rewritten' END"
    return find_mismatches(source, target, table).select(
        *table.keys,
        "source.*",
        written_at.alias("last_updated"),
        F.expr(action_expr).alias("action"),
    )


def resolve_duplicate_keys(
    target: DataFrame, table: CapturedTable, preferred: Column | None = None
) -> DataFrame:
    """Return the last written row for each duplicated key, with the number of duplicates ``removed``.

    Rows matching ``preferred`` take precedence regardless of timestamp. Ties are broken by the value columns.
    """
    survivor = F.max(
        F.struct(F.lit(preferred).eqNullSafe(True), "last_updated", *table.values)
    ).alias("survivor")
    return (
        target.groupBy(*table.keys)
        .agg(survivor, F.expr("count(*) - 1 AS removed"))
        .filter("removed > 0")
        .select(
            *table.keys,
            *(f"survivor.`{name}`" for name in ("last_updated", *table.values)),
            "removed",
        )
    )


def get_rollback_rows(
    envelopes: DataFrame, table: CapturedTable, start_ms: int, end_ms: int
) -> DataFrame:
    """Return each key's state before its earliest change in the inclusive time range.

    ``existed`` is false if that change is a create. Updates and deletes without a before image cannot be
    rolled back and are skipped.
    """
    reversible_df = envelopes.filter(
        f"ts_ms BETWEEN {start_ms} AND {end_ms} AND (op = 'c' OR before IS NOT NULL)"
    )
    before_cols = [
        F.col(f"before.`{field}`").alias(field.lower()) for field in table.value_fields
    ]
    changes = row_changes(
        reversible_df, table.narrowed_to(), *before_cols, ops=WRITE_OPS
    )
    return earliest_per_key(changes, table.keys).select(
        *table.keys, *table.values, F.expr("op <> 'c' AS existed")
    )
