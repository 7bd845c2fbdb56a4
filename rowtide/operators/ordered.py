"""Skew-aware window functions that spread hot keys across tasks.

A plain ``Window.partitionBy(key)`` sorts all rows of a key in one task. This module range-partitions hot
keys into slices at sampled boundaries. Windows are evaluated within each slice, then one summary row per
slice propagates the results across boundaries. All other keys use a single slice each.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rowtide.operators.latest import latest_per_key
from rowtide.operators.skew import (
    SAMPLE_SEED,
    HotKeys,
    join_on_keys,
    sample_for_hot_keys,
    get_shuffle_partitions,
)
from rowtide.workspace import cached

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregate over a key's rows that can be computed slice by slice.

    ``over`` applies the window function to a named column, first within each slice and then across slices.
    ``summary`` aggregates a slice given the value and sort key. ``combine`` merges the within-slice and
    cross-slice results.
    """

    value: Column
    over: Callable[[str, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def last_before(value: Column) -> WindowAggregate:
    """Build an aggregate for the last non-null value before the current row."""
    return WindowAggregate(
        value,
        lambda name, window: F.last(name, ignorenulls=True).over(_earlier(window)),
        lambda column, sort_key: F.max_by(column, F.when(column.isNotNull(), sort_key)),
        F.coalesce,
    )


def first_after(value: Column) -> WindowAggregate:
    """Build an aggregate for the first non-null value after the current row."""
    return WindowAggregate(
        value,
        lambda name, window: F.expr(f"lead(`{name}`) IGNORE NULLS").over(window),
        lambda column, sort_key: F.min_by(column, F.when(column.isNotNull(), sort_key)),
        F.coalesce,
    )


def max_before(value: Column) -> WindowAggregate:
    """Build an aggregate for the maximum over all preceding rows."""
    return WindowAggregate(
        value,
        lambda name, window: F.max(name).over(_earlier(window)),
        lambda column, _: F.max(column),
        F.greatest,
    )


def sum_before(value: Column) -> WindowAggregate:
    """Build an aggregate for the sum over all preceding rows, or 0 if there are none."""
    return WindowAggregate(
        value,
        lambda name, window: F.zeroifnull(F.sum(name).over(_earlier(window))),
        lambda column, _: F.sum(column),
        lambda within_slice, cross_slice: within_slice + F.zeroifnull(cross_slice),
    )


def sum_over_key(value: Column) -> WindowAggregate:
    """Build an aggregate for the sum over all rows with the same key."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowAggregate(
        value,
        lambda name, window: F.sum(name).over(window.rowsBetween(*unbounded_frame)),
        lambda column, _: F.sum(column),
        lambda within_slice, cross_slice: F.coalesce(cross_slice, within_slice),
    )


@dataclass(frozen=True)
class KeyedWindow:
    """A skew-aware window partitioned by ``keys`` and sorted by ``order``.

    Rows with equal sort keys cannot be split across slices. ``heavy_ties`` indicates that there are enough
    ties to overload a task, so they must be deduplicated before the shuffle.
    """

    keys: Sequence[str]
    order: Sequence[str]
    hot: HotKeys = field(default_factory=HotKeys)
    slice_no: Column | None = None
    heavy_ties: bool = False
    slice_column: str = field(default_factory=lambda: f"_slice_{uuid4().hex[:8]}")

    @classmethod
    def sampled(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> KeyedWindow:
        """Create a window by sampling boundaries from any DataFrame distributed roughly like the one to annotate.

        The boundaries are embedded in the plan as literals, so slicing is deterministic across task retries.
        """
        sample = sample_for_hot_keys(rows.select(*keys, *order))
        if sample is None:
            return cls(keys, order)
        with cached(sample):
            hot = HotKeys.in_sample(sample, keys)
            if not hot:
                return cls(keys, order)
            range_key = F.struct(hot.key_hash().alias("_hash"), *order)
            bounds = _compute_range_boundaries(
                sample.filter(hot.matches()).select(range_key.alias("place")),
                hot.sampled,
            )
        return cls(
            keys,
            order,
            hot,
            F.when(hot.matches(), bounds.reached_by(range_key)).otherwise(0),
            bounds.repeat,
        )

    def without_heavy_copies(self, rows: DataFrame) -> DataFrame:
        """Drop duplicate rows if ``heavy_ties`` justifies a shuffle. Only for aggregates unaffected by duplicates."""
        return rows.distinct() if self.heavy_ties else rows

    def last_of_ties(self, rows: DataFrame, tiebreak: str) -> DataFrame:
        """Deduplicate rows with the same key and sort key, keeping the last by ``tiebreak``.

        Unless ``heavy_ties`` is set, ``annotate`` reuses the same shuffle.
        """
        if self.heavy_ties:
            return latest_per_key(rows, [*self.keys, *self.order], [tiebreak])
        sort_key = F.struct(*self.order)
        next_key = F.lead(sort_key).over(
            Window.partitionBy(*self._slice_key).orderBy(*self.order, tiebreak)
        )
        return (
            self._sliced(rows)
            .withColumn("_tied", next_key.eqNullSafe(sort_key))
            .filter("NOT _tied")
            .drop("_tied")
        )

    def annotate(self, rows: DataFrame, **columns: WindowAggregate) -> DataFrame:
        """Add a column for each window aggregate.

        If keys are sliced, the result keeps the slice column so that annotating it again avoids a shuffle.
        """
        rows = self._sliced(rows).withColumns(
            {name: agg.value for name, agg in columns.items()}
        )
        within_slice = _add_running_aggregates(
            rows, columns, self._slice_key, self.order
        )
        if not self.hot:
            return within_slice

        sort_key = F.struct(*self.order)
        summary_exprs = [
            agg.summary(F.col(name), sort_key).alias(name)
            for name, agg in columns.items()
        ]
        summaries = (
            rows.filter(self.hot.matches())
            .groupBy(*self._slice_key)
            .agg(*summary_exprs)
        )
        aliases = {name: f"_carried_{name}" for name in columns}
        cross_slice = _add_running_aggregates(
            summaries, columns, self.keys, [self.slice_column]
        ).withColumnsRenamed(aliases)

        # Safe to broadcast: at most one summary per boundary plus one per hot key, both bounded by the task count.
        joined_df = join_on_keys(
            within_slice,
            F.broadcast(cross_slice),
            self._slice_key,
            "left",
            null_safe=True,
        )
        combined_cols = {
            name: agg.combine(F.col(name), F.col(aliases[name]))
            for name, agg in columns.items()
        }
        return joined_df.withColumns(combined_cols).drop(*aliases.values())

    @property
    def _slice_key(self) -> list[str]:
        return [*self.keys, self.slice_column] if self.hot else list(self.keys)

    def _sliced(self, rows: DataFrame) -> DataFrame:
        if not self.hot or self.slice_column in rows.columns:
            return rows
        return rows.withColumn(self.slice_column, self.slice_no)


@dataclass(frozen=True)
class _RangeBoundaries:
    """A literal array (``places``) of ``count`` sorted boundaries. ``repeat`` is true if it has duplicates."""

    places: Column
    count: int
    repeat: bool

    def reached_by(self, range_key: Column) -> Column:
        """Count the boundaries less than or equal to ``range_key`` using binary search."""
        steps = F.lit(
            [1 << bit for bit in reversed(range(max(self.count, 1).bit_length()))]
        )

        def binary_search(value: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                return F.when(
                    F.get(self.places, index + step - 1) <= value, index + step
                ).otherwise(index)

            return F.aggregate(steps, F.lit(0), advance)

        # Bind the range key as a lambda argument so it is evaluated once instead of at every step.
        return F.transform(F.array(range_key), binary_search)[0]


def _compute_range_boundaries(sample: DataFrame, sample_size: int) -> _RangeBoundaries:
    """Compute boundaries on the ``place`` column that split the sample into a few equal-sized slices per task."""
    num_slices = _SLICES_PER_TASK * get_shuffle_partitions(sample.sparkSession)
    # Downsample to a fixed number of rows per slice so the single-task collect_list does not grow with the data.
    downsampled_df = sample.sample(
        min(1.0, num_slices * _SAMPLES_PER_SLICE / sample_size), SAMPLE_SEED + 1
    )
    bounds_json, count, has_duplicates = (
        downsampled_df.agg(F.sort_array(F.collect_list("place")).alias("places"))
        .selectExpr(
            f"filter(places, (place, i) -> i % ceil(size(places) / {num_slices}) = 0) AS cuts"
        )
        .selectExpr(
            "to_json(cuts)",
            "size(cuts)",
            "size(filter(cuts, (cut, i) -> cut = get(cuts, i + 1))) > 0",
        )
        .first()
    )
    return _RangeBoundaries(
        F.from_json(F.lit(bounds_json), ArrayType(sample.schema["place"].dataType)),
        count,
        has_duplicates,
    )


def _add_running_aggregates(
    rows: DataFrame,
    columns: dict[str, WindowAggregate],
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {name: agg.over(name, window) for name, agg in columns.items()}
    )


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
