"""Compact, persistable sketches and the estimates computed from them."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.envelope import WRITE_OPS, CapturedTable
from rowtide.functions.times import DAY_MS, floor_to_multiple, utc_date
from rowtide.operators.changes import row_changes

# 2^14 registers or hashes per sketch keep the standard error below 1%.
_SKETCH_SIZE_LOG2 = 14
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# 16 keys per 256-bit Bloom filter block give a false positive rate of about 1 in 800.
_KEYS_PER_BLOCK = 16
_WORDS = ("word_0", "word_1", "word_2", "word_3")


def build_daily_key_sketches(envelopes: DataFrame, table: CapturedTable) -> DataFrame:
    """Return the exact write count and a HyperLogLog ``sketch`` of the changed keys for each day."""
    sketch = F.hll_sketch_agg(F.xxhash64(*table.keys), _SKETCH_SIZE_LOG2)
    return (
        row_changes(envelopes, table, ops=WRITE_OPS)
        .select("seq", floor_to_multiple("ts_ms", DAY_MS).alias("day_ms"), *table.keys)
        .distinct()
        .groupBy("day_ms")
        .agg(F.count("*").alias("changes"), sketch.alias("sketch"))
    )


def estimate_distinct_keys(sketches: DataFrame) -> DataFrame:
    """Estimate distinct keys from daily sketches, per day and for the seven calendar days ending on that day."""
    week_window = Window.orderBy("day_ms").rangeBetween(-6 * DAY_MS, 0)
    return sketches.select(
        "day_ms",
        "changes",
        F.hll_sketch_estimate("sketch").alias("day_keys"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(week_window)).alias(
            "week_keys"
        ),
    )


def estimate_delay_quantiles(
    envelopes: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate capture-to-arrival delay quantiles per arrival day. ``quantiles`` is keyed by output column name."""
    arrival_ms = F.unix_millis("record_ts")
    estimates = F.percentile_approx(
        "delay", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    quantile_cols = [
        F.col("estimates")[i].alias(name) for i, name in enumerate(quantiles)
    ]
    return (
        envelopes.filter("ts_ms IS NOT NULL")
        .select(
            utc_date(arrival_ms).alias("arrival_day"),
            (arrival_ms - F.col("ts_ms")).alias("delay"),
        )
        .groupBy("arrival_day")
        .agg(
            F.count("*").alias("records"),
            estimates.alias("estimates"),
            F.max("delay").alias("max_ms"),
        )
        .select("arrival_day", "records", *quantile_cols, "max_ms")
    )


def build_bloom_filter(keys: DataFrame) -> DataFrame:
    """Build a split-block Bloom filter from distinct keys, as a DataFrame with one row per block.

    The filter is built and probed with shuffles, so it never has to fit in a single machine's memory.
    """
    num_blocks = max(1, math.ceil(keys.count() / _KEYS_PER_BLOCK))
    key_bits = keys.withColumns(_compute_bloom_bits(keys.columns, num_blocks))
    blocks = key_bits.groupBy("block").agg(
        *(F.bit_or(word).alias(word) for word in _WORDS)
    )
    return blocks.withColumn(
        "blocks", F.lit(num_blocks).cast("long")
    ).sortWithinPartitions("block")


def probe_bloom_filter(
    keys: DataFrame, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add a Bloom filter membership flag to distinct keys. False positives are rare; false negatives cannot occur."""
    size_row = bloom_filter.select("blocks").first()
    key_bits = keys.withColumns(
        _compute_bloom_bits(keys.columns, size_row["blocks"] if size_row else 1)
    )
    blocks = bloom_filter.select("block", F.struct(*_WORDS).alias("stored"))
    all_set = " AND ".join(f"stored.{word} & {word} = {word}" for word in _WORDS)
    return key_bits.join(blocks, "block", "left").select(
        *keys.columns, F.expr(f"({all_set}) IS TRUE").alias(output_col)
    )


def _compute_bloom_bits(keys: Sequence[str], num_blocks: int) -> dict[str, Column]:
    """Return a key's block index and a bit mask for each word, with one bit set in each 32-bit half."""
    key_sql = ", ".join(f"`{name}`" for name in keys)
    bit_offsets = [
        f"int(shiftright(xxhash64({key_sql}, 1), {5 * i}) & 31)"
        for i in range(2 * len(_WORDS))
    ]
    masks = {
        word: f"shiftleft(1L, {low}) | shiftleft(1L, 32 + {high})"
        for word, low, high in zip(
            _WORDS, bit_offsets[::2], bit_offsets[1::2], strict=True
        )
    }
    return {
        name: F.expr(sql)
        for name, sql in {
            "block": f"pmod(xxhash64({key_sql}), {num_blocks})",
            **masks,
        }.items()
    }


def build_row_set_sketch(df: DataFrame, table: CapturedTable) -> DataFrame:
    """Return a single row with the exact ``row_count`` and a theta ``sketch`` over the key and value columns."""
    fingerprint = F.xxhash64(F.to_json(F.struct(*table.keys, *table.values)))
    # Merge the per-task sketches in two stages so that no single task receives all of them.
    bucket = F.spark_partition_id() % 256
    partial_sketches = (
        df.select(bucket.alias("lane"), fingerprint.alias("fingerprint"))
        .groupBy("lane")
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg("fingerprint", _SKETCH_SIZE_LOG2).alias("sketch"),
        )
    )
    return partial_sketches.agg(
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        F.theta_union_agg("sketch", _SKETCH_SIZE_LOG2).alias("sketch"),
    )


def drift(left: Column, right: Column) -> Column:
    """Estimate the Jaccard distance between two row sets from their sketches; exactly 0 for equal sets."""
    diff_count = F.theta_sketch_estimate(
        F.theta_difference(left, right)
    ) + F.theta_sketch_estimate(F.theta_difference(right, left))
    intersection_count = F.theta_sketch_estimate(F.theta_intersection(left, right))
    return F.zeroifnull(F.try_divide(diff_count, diff_count + intersection_count))
