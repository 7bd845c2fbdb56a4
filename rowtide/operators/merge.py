"""Merge changes, already deduplicated to one per key, into a target table.

``KeyedTable.merge`` passes these functions only the target rows for the changed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.envelope import CapturedTable
from rowtide.operators.changes import row_changes
from rowtide.operators.latest import latest_per_key
from rowtide.operators.skew import lookup_join

STATE_ORDER = ("last_ts", "last_seq")


def target_schema(table: CapturedTable) -> StructType:
    """Return the target table schema: key columns, value columns and the ``last_updated`` write timestamp."""
    return table.row_schema.add("last_updated", "timestamp")


def merge_changes(
    target: DataFrame, changes: DataFrame, table: CapturedTable, written_at: Column
) -> DataFrame:
    """Apply a MERGE: when matched, delete on ``d`` and update on ``u``; otherwise insert on ``c`` or ``u``.

    A create for an existing key is ignored, and the target stores no event time, so a late-arriving
    change overwrites a newer one. ``keep_newest`` has neither limitation.
    """
    update_cols = [*table.values, "last_updated"]
    change_struct = F.struct("op", *table.values, written_at.alias("last_updated"))
    source_df = changes.select(*table.keys, change_struct.alias("_new"))
    should_upsert = "_new.op = 'u' OR _stored IS NULL"
    return (
        lookup_join(
            target.withColumn("_stored", F.lit(True)), source_df, table.keys, "full"
        )
        .filter("if(_stored, _new.op IS DISTINCT FROM 'd', _new.op IN ('c', 'u'))")
        .withColumns(
            {
                name: F.expr(f"if({should_upsert}, _new.`{name}`, `{name}`)")
                for name in update_cols
            }
        )
        .drop("_stored", "_new")
    )


def compute_merge_metrics(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row with ``inserted``, ``updated`` and ``deleted`` key counts and the net rows ``gained``."""
    target_counts = target.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return changes.join(target_counts, list(keys), "left").selectExpr(
        "count_if(_rows IS NULL AND op IN ('c', 'u')) AS inserted",
        "count_if(_rows > 0 AND op = 'u') AS updated",
        "count_if(_rows > 0 AND op = 'd') AS deleted",
        "inserted - zeroifnull(sum(if(op = 'd', _rows, 0))) AS gained",
    )


def drop_matching_keys(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key does not appear in ``changes``."""
    return lookup_join(target, changes.select(*keys), keys, "left_anti")


def filter_matching_keys(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key appears in ``changes``, the complement of ``drop_matching_keys``."""
    return lookup_join(target, changes.select(*keys), keys, "left_semi")


def delete_then_insert(
    target: DataFrame, changes: DataFrame, table: CapturedTable, written_at: Column
) -> DataFrame:
    """Delete all rows for keys with a ``d`` or ``u`` change, then insert one row per ``c`` or ``u`` change.

    A create for an existing key produces a duplicate, which ``repair.resolve_duplicate_keys`` can fix.
    """
    retained_df = drop_matching_keys(
        target, changes.filter("op IN ('d', 'u')"), table.keys
    )
    inserts_df = changes.filter("op IN ('c', 'u')").select(
        *table.keys, *table.values, written_at.alias("last_updated")
    )
    return retained_df.unionByName(inserts_df, allowMissingColumns=True)


def state_schema(table: CapturedTable) -> StructType:
    """Return the output schema of ``key_states``, used by targets that tolerate out-of-order changes."""
    return (
        table.row_schema.add("is_deleted", "boolean")
        .add("last_ts", "long")
        .add("last_seq", table.position)
    )


def key_states(envelopes: DataFrame, table: CapturedTable) -> DataFrame:
    """Convert each change to the resulting state of its key, with its event time and log position."""
    metadata_exprs = ["op = 'd' AS is_deleted", "ts_ms AS last_ts", "seq AS last_seq"]
    return row_changes(envelopes, table).select(
        *table.keys, *table.values, *map(F.expr, metadata_exprs)
    )


def keep_newest(stored: DataFrame, states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge stored and incoming states, keeping the latest per key regardless of arrival order.

    Deleted keys are retained as soft deletes so that a late-arriving update cannot restore them.
    """
    return latest_per_key(stored.unionByName(states), keys, STATE_ORDER)


def diff_states(
    old_df: DataFrame, new_df: DataFrame, table: CapturedTable
) -> DataFrame:
    """Return the changes between two table states as keys, ``op``, and ``before`` and ``after`` images.

    Keys must be unique within each state. Values are compared with exact, null-safe equality.
    """
    image = F.struct(
        *(F.col(field.lower()).alias(field) for field in table.image.names)
    )
    before = old_df.select(*table.keys, image.alias("before"))
    after = new_df.select(*table.keys, image.alias("after"))
    op = F.expr(
        "CASE WHEN before IS NULL THEN 'c' WHEN after IS NULL THEN 'd' ELSE 'u' END"
    )
    return (
        before.join(after, table.keys, "full")
        .filter("before IS DISTINCT FROM after")
        .withColumn("op", op)
    )
