"""Aggregates and joins over CDC tables, maintained incrementally from their change events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from rowtide.envelope import CapturedTable
from rowtide.functions.buckets import DEFAULT_BUCKETS
from rowtide.lake.keyed import KeyedTable
from rowtide.lake.versioned import WriterPosition
from rowtide.operators.changes import all_not_null
from rowtide.operators.latest import latest_per_key
from rowtide.operators.merge import STATE_ORDER, keep_newest, state_schema
from rowtide.operators.skew import lookup_join
from rowtide.streaming.merging import OrderSafeMergeJob
from rowtide.streaming.runner import MicroBatchJob
from rowtide.workspace import cached


class TotalsJob(MicroBatchJob):
    """Maintain the ``row_count`` and exact ``total`` of a decimal or integer column per group of non-deleted rows.

    Each change retracts the row's stored state rather than the envelope's before image, so late, missing and
    duplicate events do not cause drift.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: CapturedTable,
        root: str,
        group_by: Sequence[str],
        amount: str,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        self.table = table
        self.group_by = list(group_by)
        self.amount = amount
        self.rows = OrderSafeMergeJob(spark, table, f"{root}/rows", buckets=buckets)
        row_schema = table.row_schema
        self._exact = DecimalType(38, getattr(row_schema[amount].dataType, "scale", 0))
        schema = (
            StructType([row_schema[name] for name in group_by])
            .add("row_count", "long")
            .add("total", self._exact)
        )
        self.totals = KeyedTable.declare(
            spark, f"{root}/totals", schema, group_by, buckets, null_keys=True
        )

    @property
    def tables(self) -> list[KeyedTable]:
        return [self.rows.target, self.totals]

    def prepare(self, envelopes: DataFrame) -> DataFrame:
        return self.rows.prepare(envelopes)

    def apply(self, batch: DataFrame, position: WriterPosition) -> None:
        latest_df = latest_per_key(batch, self.table.keys, STATE_ORDER)
        with cached(latest_df), cached(self._replacing(latest_df)) as updates:
            # Commit totals first: a replayed batch needs the previous row states to compute its deltas.
            self.totals.merge(
                self._deltas(updates),
                lambda totals, deltas: self._add(totals.union(deltas)),
                position,
            )
            self.rows.target.upsert(updates, position=position)

    def _replacing(self, states: DataFrame) -> DataFrame:
        """Return states newer than the stored ones, with ``old`` and ``new`` structs for computing deltas."""
        keys = self.table.keys
        state = F.struct(*STATE_ORDER, "is_deleted", *self.group_by, self.amount)
        stored_df = self.rows.target.lookup(states.select(*keys)).select(
            *keys, state.alias("old")
        )
        return (
            states.withColumn("new", state)
            .join(stored_df, keys, "left")
            .filter("old IS NULL OR new > old")
        )

    def _deltas(self, updates: DataFrame) -> DataFrame:
        """Compute per-group deltas by subtracting the old rows and adding the new ones."""
        signed_amount = F.expr(
            f"zeroifnull(if(row_count > 0, state.`{self.amount}`, -state.`{self.amount}`))"
        )
        return (
            updates.selectExpr("stack(2, -1L, old, 1L, new) AS (row_count, state)")
            .filter("NOT state.is_deleted")
            .groupBy(*(F.col(f"state.`{name}`").alias(name) for name in self.group_by))
            .agg(
                F.sum("row_count").alias("row_count"),
                F.sum(signed_amount.cast(self._exact)).alias("total"),
            )
        )

    def _add(self, partial_totals: DataFrame) -> DataFrame:
        sums = [F.sum(measure).alias(measure) for measure in ("row_count", "total")]
        return partial_totals.groupBy(*self.group_by).agg(*sums).filter("row_count > 0")


class JoinedViewJob(MicroBatchJob):
    """Incrementally maintain the inner join of a child table and its parent as either side changes.

    Both tables are stored in full, so a child that arrives before its parent is retained until it can be joined.
    All three tables are bucketed by the parent key, so a batch reads only the buckets of affected parents and
    rejoins only their children. ``foreign_key`` lists the child key columns that reference the parent key. Pass
    the child stream first and the parent stream second when starting the job.
    """

    def __init__(
        self,
        spark: SparkSession,
        child: CapturedTable,
        parent: CapturedTable,
        foreign_key: Sequence[str],
        root: str,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        if not set(foreign_key) <= set(child.keys):
            raise ValueError(
                f"the foreign key {foreign_key} must be part of the child's key {child.keys}"
            )
        self.child = child
        self.parent = parent
        self.foreign_key = list(foreign_key)
        self.children = OrderSafeMergeJob(
            spark, child, f"{root}/{child.name}", buckets=buckets, bucket_by=foreign_key
        )
        self.parents = OrderSafeMergeJob(
            spark, parent, f"{root}/{parent.name}", buckets=buckets
        )
        schema = StructType(
            [*child.row_schema, *(parent.row_schema[name] for name in parent.values)]
        )
        self.joined = KeyedTable.declare(
            spark, f"{root}/joined", schema, child.keys, buckets, bucket_by=foreign_key
        )

    @property
    def tables(self) -> list[KeyedTable]:
        return [self.children.target, self.parents.target, self.joined]

    def prepare(
        self, child_envelopes: DataFrame, parent_envelopes: DataFrame
    ) -> DataFrame:
        child_df = self.children.prepare(child_envelopes).select(
            F.struct("*").alias("child")
        )
        parent_df = self.parents.prepare(parent_envelopes).select(
            F.struct("*").alias("parent")
        )
        return child_df.unionByName(parent_df, allowMissingColumns=True)

    def apply(self, batch: DataFrame, position: WriterPosition) -> None:
        column_map = self._parent_places()
        is_child = all_not_null(*self.child.keys)
        latest_df = self._newest(batch, column_map)
        child_df = latest_df.filter(is_child).select(*state_schema(self.child).names)
        parent_df = (
            latest_df.filter(~is_child).select(*column_map.values()).toDF(*column_map)
        )
        key_pairs = zip(self.foreign_key, self.parent.keys, strict=True)
        affected_keys = latest_df.select(
            *(F.coalesce(fk, column_map[pk]).alias(fk) for fk, pk in key_pairs)
        ).distinct()
        with (
            cached(latest_df),
            cached(affected_keys),
            _after(self.children, affected_keys, child_df) as merged_children,
            _after(
                self.parents, affected_keys.toDF(*self.parent.keys), parent_df
            ) as merged_parents,
        ):
            self.children.target.upsert(merged_children, position=position)
            self.parents.target.upsert(merged_parents, position=position)
            self.joined.merge(
                affected_keys,
                lambda *_: self._join(merged_children, merged_parents),
                position,
            )

    def _parent_places(self) -> dict[str, str]:
        """Map each parent field to its column in the combined child and parent DataFrame.

        Key and state metadata fields reuse the child's columns to keep rows narrow. This requires matching types
        and an additional key column that only child rows populate.
        """
        child = state_schema(self.child)
        parent = state_schema(self.parent)
        column_map = {name: name for name in parent.names} | dict(
            zip(self.parent.keys, self.foreign_key, strict=True)
        )
        types_match = all(
            child[dst].dataType == parent[src].dataType
            for src, dst in column_map.items()
            if dst in child.names
        )
        if types_match and set(self.foreign_key) < set(self.child.keys):
            return column_map
        return {name: f"_parent_{name}" for name in parent.names}

    def _newest(self, batch: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
        """Return the latest state of each child and parent in one pass, since every pass scans both change logs."""
        columns = {
            name: F.col("child")[name] for name in state_schema(self.child).names
        }
        for src, dst in column_map.items():
            # Move shared columns to the end so that value columns break ties before ``is_deleted`` on both sides.
            columns[dst] = F.coalesce(
                F.col("parent")[src], columns.pop(dst, F.lit(None))
            )
        states = batch.select(*(column.alias(name) for name, column in columns.items()))
        keys = dict.fromkeys(
            [*self.child.keys, *(column_map[key] for key in self.parent.keys)]
        )
        order_by = dict.fromkeys(
            [*STATE_ORDER, *(column_map[name] for name in STATE_ORDER)]
        )
        return latest_per_key(states, list(keys), list(order_by))

    def _join(self, child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
        active_parents = parent_df.filter("NOT is_deleted").select(
            *self.parent.keys, *self.parent.values
        )
        lookup_df = active_parents.toDF(*self.foreign_key, *self.parent.values)
        return lookup_join(
            child_df.filter("NOT is_deleted"), lookup_df, self.foreign_key, "inner"
        )


def _after(
    job: OrderSafeMergeJob, lookup_keys: DataFrame, states: DataFrame
) -> AbstractContextManager[DataFrame]:
    """Cache the target rows for ``lookup_keys`` merged with the already cached states, using one lookup per batch."""
    if not job.target.head().partitions:
        return nullcontext(states)
    return cached(keep_newest(job.target.lookup(lookup_keys), states, job.table.keys))
