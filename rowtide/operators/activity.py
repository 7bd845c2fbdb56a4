"""Change activity metrics: volume, hot keys and latency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.envelope import ALL_OPS, WRITE_OPS, CapturedTable
from rowtide.functions.times import DAY_MS, HOUR_MS, floor_to_multiple
from rowtide.operators.changes import record_dedup_key, row_changes
from rowtide.operators.ordered import KeyedWindow, sum_before, sum_over_key


def hourly_op_counts(envelopes: DataFrame) -> DataFrame:
    """Count records by hour of ``ts_ms`` and operation, plus late arrivals after the hour. Supports streaming."""
    op_columns = {"c": "creates", "u": "updates", "d": "deletes", "r": "snapshot_reads"}
    count_exprs = [
        *(f"count_if(op = '{op}') AS {name}" for op, name in op_columns.items()),
        f"count_if((op IN {ALL_OPS}) IS NOT TRUE) AS other_ops",
        f"count_if(unix_millis(record_ts) - {HOUR_MS} >= hour_ms) AS arrived_later",
    ]
    with_hour = envelopes.filter("ts_ms IS NOT NULL").withColumn(
        "hour_ms", floor_to_multiple("ts_ms", HOUR_MS)
    )
    return with_hour.groupBy("hour_ms").agg(*map(F.expr, count_exprs))


def hourly_volume(
    envelopes: DataFrame, table: CapturedTable, start_ms: int, end_ms: int
) -> DataFrame:
    """Count distinct writes as ``volume`` for every hour in a range, including hours with no writes."""
    writes = envelopes.filter(
        f"op IN {WRITE_OPS} AND ts_ms >= {start_ms} AND ts_ms < {end_ms}"
    )
    hour_spine = envelopes.sparkSession.range(start_ms, end_ms, HOUR_MS, 1).selectExpr(
        "id AS hour_ms", "NULL"
    )
    return (
        writes.select(
            floor_to_multiple("ts_ms", HOUR_MS).alias("hour_ms"),
            record_dedup_key(table),
        )
        .union(hour_spine)
        .groupBy("hour_ms")
        .agg(F.count_distinct("record").alias("volume"))
    )


def top_keys_by_writes(
    envelopes: DataFrame, table: CapturedTable, top_n: int
) -> DataFrame:
    """Return the ``top_n`` keys per day by write count, with their share of the day's writes."""
    counts = (
        row_changes(envelopes, table, ops=WRITE_OPS)
        .groupBy(floor_to_multiple("ts_ms", DAY_MS).alias("day_ms"), *table.keys)
        .agg(F.count_distinct("seq").alias("changes"))
    )
    # With the rank as the only window function, Spark applies the limit per partition before shuffling by day.
    rank = F.row_number().over(
        Window.partitionBy("day_ms").orderBy(F.desc("changes"), *table.keys)
    )
    top_keys = counts.withColumn("rank_no", rank).filter(f"rank_no <= {top_n}")
    daily_totals = counts.groupBy("day_ms").agg(F.sum("changes").alias("day_changes"))
    return top_keys.join(daily_totals, "day_ms").select(
        "day_ms",
        "rank_no",
        *table.keys,
        "changes",
        F.expr("changes / day_changes AS share"),
    )


def latency_percentiles(
    envelopes: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of commit-to-capture latency per commit hour.

    Uses a cumulative histogram, so no task has to hold all of an hour's values.
    """
    latencies = envelopes.filter(
        f"op IN {WRITE_OPS} AND ts_ms IS NOT NULL AND source.ts_ms IS NOT NULL"
    ).select(
        floor_to_multiple("source.ts_ms", HOUR_MS).alias("hour_ms"),
        F.expr("ts_ms - source.ts_ms AS latency"),
        "seq",
    )
    window = KeyedWindow.sampled(latencies, ["hour_ms"], ["latency"])
    histogram = latencies.groupBy("hour_ms", "latency").agg(
        F.count_distinct("seq").alias("here")
    )
    percentile_exprs = [
        f"min(if((below + here) * 100 >= total * {p}, latency, NULL)) AS p{p}_ms"
        for p in percentiles
    ]
    return (
        window.annotate(
            histogram,
            below=sum_before(F.col("here")),
            total=sum_over_key(F.col("here")),
        )
        .groupBy("hour_ms")
        .agg(
            *map(
                F.expr,
                ["sum(here) AS changes", *percentile_exprs, "max(latency) AS max_ms"],
            )
        )
    )
