"""Sessionize changes per key and detect keys that are recreated shortly after a delete."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from rowtide.envelope import CapturedTable
from rowtide.functions.times import floor_to_multiple
from rowtide.operators.skew import lookup_join, salted_join
from rowtide.workspace import create_empty_df


def aggregate_into_spans(
    changes: DataFrame, keys: Sequence[str], gap_ms: int
) -> DataFrame:
    """Pre-aggregate deduplicated changes by key and ``gap_ms`` time bucket for ``merge_spans_into_sessions``.

    Changes in the same bucket always belong to the same session. Even a hot key yields only one row per
    bucket, so downstream window sizes are bounded by the time range rather than the data volume.
    """
    span_exprs = [
        "ts_ms AS start_ms",
        "ts_ms AS end_ms",
        "1L AS changes",
        "seq AS last_seq",
        "op AS last_op",
    ]
    spans = changes.select(
        *keys,
        floor_to_multiple("ts_ms", gap_ms).alias("_group"),
        *map(F.expr, span_exprs),
    )
    return _aggregate_spans(spans.groupBy(*keys, "_group"), keys)


def merge_spans_into_sessions(
    spans: DataFrame, keys: Sequence[str], gap_ms: int
) -> DataFrame:
    """Merge each key's spans that are less than ``gap_ms`` apart into sessions with the same span schema."""
    window = Window.partitionBy(*keys).orderBy("start_ms", "last_seq")
    prev_max_end = F.max("end_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized_df = spans.withColumn(
        "_opens", F.col("start_ms") - prev_max_end >= gap_ms
    ).withColumn("_group", F.count_if("_opens").over(window))
    return _aggregate_spans(sessionized_df.groupBy(*keys, "_group"), keys)


def add_to_sessions(
    sessions: DataFrame, spans: DataFrame, keys: Sequence[str], gap_ms: int
) -> DataFrame:
    """Merge new spans into existing sessions. Sessions out of range of their key's new spans are unchanged."""
    span_bounds = spans.groupBy(*keys).agg(
        F.min("start_ms").alias("_first"), F.max("end_ms").alias("_last")
    )
    # Skip hot key detection with an empty sample: a key has at most one session per gap interval.
    joined_df = lookup_join(
        sessions,
        span_bounds,
        keys,
        sample=create_empty_df(sessions.sparkSession, sessions.schema),
    )
    in_range = F.expr(
        f"(_first - end_ms < {gap_ms} AND start_ms - _last < {gap_ms}) IS TRUE"
    )
    affected, unaffected = (
        joined_df.filter(condition).select(*sessions.columns)
        for condition in (in_range, ~in_range)
    )
    return unaffected.unionByName(
        merge_spans_into_sessions(affected.unionByName(spans), keys, gap_ms)
    )


def _aggregate_spans(spans: GroupedData, keys: Sequence[str]) -> DataFrame:
    return spans.agg(
        F.expr("min(start_ms) AS start_ms"),
        F.expr("sum(changes) AS changes"),
        F.expr("max(struct(end_ms, last_seq, last_op)) AS last"),
    ).select(
        *keys, "start_ms", "last.end_ms", "changes", "last.last_op", "last.last_seq"
    )


def find_recreated_keys(
    earlier_df: DataFrame, later_df: DataFrame, table: CapturedTable, within_ms: int
) -> DataFrame:
    """Pair each delete in ``earlier_df`` with every same-key create in ``later_df`` up to ``within_ms`` after it.

    Both inputs must hold deduplicated changes with values from their own row image. The join key includes a
    time bucket, so a delete is only compared with creates in the same or next bucket, not all creates for its key.
    """

    def build_join_side(
        changes: DataFrame, op: str, op_name: str, prefix: str
    ) -> DataFrame:
        value_exprs = [f"`{column}` AS `{prefix}_{column}`" for column in table.values]
        aliased_cols = map(
            F.expr, [f"seq AS {op_name}_seq", f"ts_ms AS {op_name}_ms", *value_exprs]
        )
        time_bucket = floor_to_multiple("ts_ms", within_ms).alias("_interval")
        return changes.filter(F.col("op") == op).select(
            *table.keys, time_bucket, *aliased_cols
        )

    deletes = build_join_side(earlier_df, "d", "delete", "old")
    deletes = deletes.withColumn(
        "_interval", F.expr(f"explode(array(_interval, _interval + {within_ms}))")
    )
    value_cols = [
        f"{prefix}_{column}" for prefix in ("old", "new") for column in table.values
    ]
    return (
        salted_join(
            deletes,
            build_join_side(later_df, "c", "create", "new"),
            [*table.keys, "_interval"],
        )
        .withColumn("gap_ms", F.expr("create_ms - delete_ms"))
        .filter(
            f"gap_ms BETWEEN 0 AND {within_ms} AND (gap_ms > 0 OR create_seq > delete_seq)"
        )
        .select(*table.keys, "delete_seq", "create_seq", "gap_ms", *value_cols)
    )
