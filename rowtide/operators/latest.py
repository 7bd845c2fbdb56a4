"""Deduplicate a change log to one row per key.

Uses aggregations instead of window functions: partial aggregation runs before the shuffle, so even a
heavily skewed key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.envelope import TIME_ORDER, WRITE_OPS, CapturedTable
from rowtide.functions.times import to_datetime
from rowtide.operators.changes import flatten, row_changes

# Filter predicates for the output of ``current_state``.
IS_LIVE_SQL = "last_op IN ('c', 'u')"
IS_DELETED_SQL = "last_op = 'd'"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Return the last row per key when sorted by ``order``, with nulls sorted first."""
    return _extreme_per_key(F.max, df, keys, order)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = TIME_ORDER
) -> DataFrame:
    return _extreme_per_key(F.min, df, keys, order)


def _extreme_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    columns = df.columns
    other_cols = [column for column in columns if column not in (*keys, *order)]
    agg_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*order, *other_cols)).alias("_picked")
    )
    return agg_df.select(
        *(column if column in keys else f"_picked.`{column}`" for column in columns)
    )


def latest_writes(
    flat: DataFrame, keys: Sequence[str], order: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Return the latest create, update or delete per key from flattened changes."""
    return latest_per_key(flat.filter(F.col("op").isin(*WRITE_OPS)), keys, order)


def latest_since(
    envelopes: DataFrame, table: CapturedTable, watermark_ms: int
) -> DataFrame:
    """Return the latest flattened change per key strictly after the watermark, regardless of op."""
    return latest_per_key(
        flatten(envelopes.filter(f"ts_ms > {watermark_ms}"), table), table.keys
    )


def latest_by_path(spark: SparkSession, path: str, table: CapturedTable) -> DataFrame:
    """Query a Parquet landing directory with SQL for the latest flattened change per key, regardless of op."""
    columns = {
        field.lower(): f"coalesce(after.`{field}`, before.`{field}`)"
        for field in table.image.names
    }
    return spark.sql(f"""
        WITH flat AS (
            SELECT seq, {", ".join(f"{sql} AS `{name}`" for name, sql in columns.items())}, op, ts_ms
            FROM parquet.`{path.replace("`", "``")}`
        )
        SELECT latest.* FROM (
            SELECT max_by(struct(*), struct(ts_ms, seq)) AS latest
            FROM flat
            WHERE {" AND ".join(f"`{key}` IS NOT NULL" for key in table.keys)}
            GROUP BY {", ".join(f"`{key}`" for key in table.keys)}
        )
        """)


def current_state(envelopes: DataFrame, table: CapturedTable) -> DataFrame:
    """Return each column's last non-null value per key by log position, plus ``last_op`` and ``last_ts``.

    Also supports streaming input. Ordering uses log position rather than arrival order, so the result
    does not depend on batch boundaries.
    """
    return last_known_values(flatten(envelopes, table), table)


def last_known_values(flat: DataFrame, table: CapturedTable) -> DataFrame:
    """Compute ``current_state`` from already flattened changes. ``seq`` can be any orderable type.

    A snapshot read can share its log position with the next change, in which case the read sorts first.
    """
    aliases = {
        **{value: value for value in table.values},
        "op": "last_op",
        "ts_ms": "last_ts",
    }
    agg_exprs = [
        F.expr(
            f"max_by(`{column}`, if(`{column}` IS NULL, NULL, struct(seq, op IS DISTINCT FROM 'r'))) AS `{alias}`"
        )
        for column, alias in aliases.items()
    ]
    return flat.groupBy(*table.keys).agg(*agg_exprs)


def state_before(
    envelopes: DataFrame, table: CapturedTable, cutoff_ms: int
) -> DataFrame:
    """Return the table state just before the cutoff, leniently treating any non-delete op as an upsert."""
    latest_df = latest_per_key(
        flatten(envelopes.filter(f"ts_ms < {cutoff_ms}"), table), table.keys
    )
    return latest_df.filter("op <> 'd'").select(*table.keys, *table.values)


def labelled_state(
    envelopes: DataFrame, table: CapturedTable, as_of_ms: int
) -> DataFrame:
    """Return ``state_before`` at ``as_of_ms`` floored to the second, sorted by key, with an as-of ``description``."""
    cutoff_ms = as_of_ms // 1000 * 1000
    label = f"state as of {to_datetime(cutoff_ms):%Y-%m-%d %H:%M:%S} UTC"
    return (
        state_before(envelopes, table, cutoff_ms)
        .withColumn("description", F.lit(label))
        .orderBy(*table.keys)
    )


def last_changes(envelopes: DataFrame, table: CapturedTable) -> DataFrame:
    """Return the latest well-formed change per key by event time, including deletes."""
    return latest_per_key(row_changes(envelopes, table), table.keys)
