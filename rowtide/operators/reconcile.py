"""Reconcile lake tables with their source and check referential integrity between captured tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.envelope import WRITE_OPS, CapturedTable
from rowtide.functions.times import floor_to_multiple
from rowtide.operators.changes import row_changes
from rowtide.operators.latest import latest_per_key
from rowtide.operators.skew import lookup_join


def get_pending_keys(
    envelopes: DataFrame, table: CapturedTable, watermark_ms: int
) -> DataFrame:
    """Return the distinct keys created, updated or deleted after the watermark."""
    return (
        row_changes(envelopes.filter(f"ts_ms > {watermark_ms}"), table, ops=WRITE_OPS)
        .select(*table.keys)
        .distinct()
    )


def find_mismatches(
    source: DataFrame, target: DataFrame, table: CapturedTable
) -> DataFrame:
    """Return keys where source and target differ, with a ``finding`` of missing, extra, repeated or different.

    The ``source`` and ``target`` columns are structs of the values; ``target`` is null unless ``target_rows`` is 1.
    """
    values = F.struct(*table.values)
    target_by_key = target.groupBy(*table.keys).agg(
        F.count("*").alias("target_rows"), F.max(values).alias("target")
    )
    finding = """CASE
        WHEN target_rows IS NULL THEN 'missing'
        WHEN source IS NULL THEN 'extra'
        WHEN target_rows > 1 THEN 'repeated'
        WHEN source <> target THEN 'different'
    END AS finding"""
    output_exprs = [
        finding,
        "source",
        "if(target_rows = 1, target, NULL) AS target",
        "zeroifnull(target_rows) AS target_rows",
    ]
    return (
        source.select(*table.keys, values.alias("source"))
        .join(target_by_key, table.keys, "full")
        .select(*table.keys, *map(F.expr, output_exprs))
        .filter("finding IS NOT NULL")
    )


def compute_range_checksums(
    table: CapturedTable, range_width: int, **sides: DataFrame
) -> DataFrame:
    """Compute ``<side>_rows``, ``<side>_checksum`` and whether all sides match for each range of the leading key.

    The checksum is the XOR of 128-bit row hashes, so it is order-independent and can be partially aggregated
    before the shuffle. Keys must be unique within each side, otherwise duplicate rows would cancel out.
    """
    row_json = F.to_json(F.struct(*table.keys, *table.values))
    hash_cols = [
        F.xxhash64(F.lit(seed), row_json).alias(f"half_{seed}") for seed in (0, 1)
    ]
    range_start = floor_to_multiple(table.keys[0], range_width).alias("range_start")
    hashed_dfs = [
        df.select(range_start, F.lit(side).alias("side"), *hash_cols)
        for side, df in sides.items()
    ]
    union_df = hashed_dfs[0]
    for df in hashed_dfs[1:]:
        union_df = union_df.union(df)

    counts = [f"count_if(side = '{side}') AS {side}_rows" for side in sides]
    checksums = [
        f"format_string('%016x%016x', bit_xor(if(side = '{side}', half_0, 0)),"
        f" bit_xor(if(side = '{side}', half_1, 0))) AS {side}_checksum"
        for side in sides
    ]
    all_match = (
        F.size(F.array_distinct(F.array(*(f"{side}_checksum" for side in sides)))) == 1
    )
    return (
        union_df.groupBy("range_start")
        .agg(*map(F.expr, counts + checksums))
        .withColumn("agrees", all_match)
    )


def find_orphan_rows(
    child_changes: DataFrame,
    child_keys: Sequence[str],
    parent_changes: DataFrame,
    foreign_key: Sequence[str],
) -> DataFrame:
    """Return live child rows with no live parent. ``reason`` is ``unknown``, or ``deleted`` with ``deleted_ts``.

    Both DataFrames must hold row changes and use the ``foreign_key`` column names for the parent key.
    """
    children = (
        latest_per_key(child_changes, child_keys)
        .filter("op <> 'd'")
        .drop("op", "ts_ms", "seq")
    )
    parents = latest_per_key(
        parent_changes.select(*foreign_key, "op", "ts_ms", "seq"), foreign_key
    )
    return (
        lookup_join(children, parents, foreign_key, sample=child_changes)
        .filter("op IS NULL OR op = 'd'")
        .select(
            *children.columns,
            F.expr("if(op IS NULL, 'unknown', 'deleted') AS reason"),
            F.expr("ts_ms AS deleted_ts"),
        )
    )
