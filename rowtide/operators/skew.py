"""Skew-aware joins that keep tasks balanced when a few hot keys account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from rowtide.session import HOT_KEY_ROWS, disable_union_output_partitioning

SAMPLE_SEED = 1
# Expected number of sampled rows for a key exactly at the hot key threshold.
_SAMPLE_ROWS_AT_THRESHOLD = 50
# Inputs smaller than this many bytes times the hot key threshold are not worth sampling.
_BYTES_PER_ROW = 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sample_for_hot_keys(df: DataFrame) -> DataFrame | None:
    """Return a sample just large enough to detect hot keys, or None if the input is too small to have any."""
    threshold = HOT_KEY_ROWS.of(df.sparkSession)
    if _estimate_input_bytes(df) < threshold * _BYTES_PER_ROW:
        return None
    return df.sample(min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / threshold), SAMPLE_SEED)


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the skewed keys that would overload a task, with their total ``sampled`` row count.

    A hot key has at least half the rows of an average shuffle partition, so there are at most twice as many
    hot keys as partitions. The choice of hot keys only affects how work is distributed, never the result.
    """

    fields: tuple[StructField, ...] = ()
    hashes: tuple[int, ...] = ()
    sampled: int = 0

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys with a single scan of the key columns. Small inputs are not scanned."""
        sample = sample_for_hot_keys(df.select(*keys))
        return cls() if sample is None else cls.in_sample(sample, keys)

    @classmethod
    def in_sample(cls, sample: DataFrame, keys: Sequence[str]) -> HotKeys:
        spark = sample.sparkSession
        schema = sample.schema.toNullable()
        fields = tuple(schema[key] for key in keys)
        max_hot_keys = 2 * get_shuffle_partitions(spark)
        counts = (
            sample.select(cls(fields).key_hash().alias("hash")).rollup("hash").count()
        )
        top_counts = dict(
            counts.orderBy(F.desc("count"), "hash").take(max_hot_keys + 1)
        )
        total = top_counts.pop(None, 0)
        min_count = max(
            min(_SAMPLE_ROWS_AT_THRESHOLD, HOT_KEY_ROWS.of(spark)), total / max_hot_keys
        )
        hot_counts = {
            key_hash: count
            for key_hash, count in top_counts.items()
            if count >= min_count
        }
        return cls(fields, tuple(hot_counts), sum(hot_counts.values()))

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def key_hash(self) -> Column:
        # Cast so that equal keys hash identically across DataFrames with different key types.
        return F.xxhash64(
            F.lit(0),
            *(F.col(field.name).try_cast(field.dataType) for field in self.fields),
        )

    def matches(self) -> Column:
        return self.key_hash().isin(*self.hashes)

    def deal(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Salt hot key rows with their row hash modulo the shuffle partition count; other rows get salt 0."""
        return df.withColumn(
            salt_col, F.pmod(F.hash(*df.columns), self._lanes(df)) if self else F.lit(0)
        )

    def repeat(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate hot key rows once per salt value, to join with a DataFrame salted by ``deal``."""
        return df.withColumn(
            salt_col,
            F.explode(F.sequence(F.lit(0), self._lanes(df) - 1)) if self else F.lit(0),
        )

    def _lanes(self, df: DataFrame) -> Column:
        return F.when(
            self.matches(), get_shuffle_partitions(df.sparkSession)
        ).otherwise(1)


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    """Join on ``keys``, keeping one copy of the key columns. Inner and left joins support null-safe equality."""
    if not null_safe:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sample: DataFrame | None = None,
    null_safe: bool = False,
    hashed: bool = False,
) -> DataFrame:
    """Join facts with a lookup that has at most one row per key: inner, left, left_semi, left_anti or full.

    Spark decides whether to broadcast the whole lookup. If it does not, facts with hot keys still avoid the
    shuffle through a broadcast join with just their lookup rows, at most one per hot key.
    Pass ``sample`` when an upstream DataFrame with the same hot keys is cheaper to evaluate than ``facts``.
    ``hashed`` uses a shuffle hash join to avoid sorting the facts; each task holds its lookup partition in memory.
    """
    if how not in ("inner", "left", "left_semi", "left_anti") and (
        how != "full" or null_safe
    ):
        raise ValueError(f"this lookup cannot be a {how} join")

    def join(left: DataFrame, right: DataFrame, join_type: str) -> DataFrame:
        return join_on_keys(left, right, keys, join_type, null_safe)

    if how != "full" and _will_auto_broadcast(lookup, facts.sparkSession):
        return join(facts, lookup, how)
    hot_keys = HotKeys.find(facts if sample is None else sample, keys)
    shuffle_lookup = lookup.hint("shuffle_hash") if hashed else lookup
    if not hot_keys:
        return join(facts, shuffle_lookup, how)
    disable_union_output_partitioning(facts.sparkSession)
    is_hot = hot_keys.matches()
    join_type = "left" if how == "full" else how
    joined = join(facts.filter(~is_hot), shuffle_lookup, join_type).union(
        join(facts.filter(is_hot), F.broadcast(lookup.filter(is_hot)), join_type)
    )
    if how != "full":
        return joined
    return joined.unionByName(
        join(lookup, facts.select(*keys).distinct(), "left_anti"),
        allowMissingColumns=True,
    )


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames of distinct rows whose keys may be skewed on either or both sides.

    A hot key's rows are salted on the skewed side and replicated for every salt value on the other side,
    so each matching pair is still produced exactly once.
    """
    hot_left = HotKeys.find(left, keys)
    hot_right = HotKeys.find(right, keys)
    hot_right_only = HotKeys(
        hot_right.fields, tuple(set(hot_right.hashes) - set(hot_left.hashes))
    )
    left = hot_left.deal(left, "_left_lane")
    right = hot_left.repeat(right, "_left_lane")
    left = hot_right_only.repeat(left, "_right_lane")
    right = hot_right_only.deal(right, "_right_lane")
    return left.join(right, [*keys, "_left_lane", "_right_lane"]).drop(
        "_left_lane", "_right_lane"
    )


def _will_auto_broadcast(df: DataFrame, spark: SparkSession) -> bool:
    """Return whether the planner will broadcast ``df`` automatically, in which case skew cannot overload a task."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate total input size from plan statistics without running the query; very large if the size is unknown."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )
