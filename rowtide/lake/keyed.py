"""A versioned table with copy-on-write merges and upserts by key.

Rows are partitioned by a hash bucket of the key and, optionally, by key range within each bucket. A change of
any size rewrites only the partitions that contain its keys and leaves all other files untouched.
Reads are therefore always plain scans.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Mapping, Sequence
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.functions.buckets import DEFAULT_BUCKETS, bucket_sql
from rowtide.lake.versioned import MAIN, Commit, WriterPosition, VersionedTable
from rowtide.lake.views import DependentRelations
from rowtide.operators.skew import lookup_join
from rowtide.workspace import cached, create_empty_df

# Takes the stored rows for the changed keys and the changes, and returns the updated rows for those keys.
ApplyChangesFn = Callable[[DataFrame, DataFrame], DataFrame]


def key_layout(
    schema: StructType,
    keys: Sequence[str],
    buckets: int | None,
    keys_per_range: int | None = None,
) -> dict[str, str]:
    """Build a layout of hash buckets, optionally subpartitioned by ranges of the first key, which must be an integer.

    Ranges suit dense keys where mostly recent keys change, since a batch then rewrites only the last few ranges.
    """
    layout = {"bucket": bucket_sql(schema, keys, buckets)} if buckets else {}
    return layout | (
        {"key_range": f"zeroifnull(`{keys[0]}` div {keys_per_range})"}
        if keys_per_range
        else {}
    )


class KeyedTable(VersionedTable):
    """A table updated by key. Keys need not be unique: a change applies to all rows with its key."""

    def __init__(self, spark: SparkSession, root: str, branch: str = MAIN) -> None:
        super().__init__(spark, root, branch)
        self.followers = DependentRelations(self)

    @classmethod
    def declare(
        cls,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        buckets: int | None = DEFAULT_BUCKETS,
        branch: str = MAIN,
        null_keys: bool = False,
        bucket_by: Sequence[str] | None = None,
    ) -> Self:
        """Open or create the table, hash-bucketed by ``keys`` or by their subset ``bucket_by``.

        A missing branch is forked from the current version of main. As in SQL, null keys never match, unless
        the table is created with ``null_keys``, which enables slower null-safe joins.
        """
        layout = key_layout(schema, bucket_by or keys, buckets)
        table = cls(spark, root).create(
            schema, layout, sort_by=keys, null_keys=null_keys
        )
        if branch != MAIN:
            branch_table = cls(spark, root, branch)
            table = branch_table if branch_table.exists() else table.fork(branch)
        if table.keys != list(keys) or not set(schema.names) <= set(table.schema.names):
            raise ValueError(
                f"{root} holds another table: {table.schema.simpleString()}, key {table.keys}"
            )
        return table

    @property
    def keys(self) -> list[str]:
        return (self._head or self.head()).sort_by

    @property
    def null_keys(self) -> bool:
        return (self._head or self.head()).properties.get("null_keys", False)

    def find(self, *key: Any, version: int | None = None) -> DataFrame:
        """Return the rows for a single key, scanning only its partition."""
        commit = self.commit_at(version)
        schema = self.schema
        values = {
            name: F.lit(part).cast(schema[name].dataType)
            for name, part in zip(self.keys, key, strict=True)
        }
        key_df = self.spark.range(1, numPartitions=1).withColumns(values)
        rows = self.read_partitions(commit.partitions_of(key_df), commit.version)
        for name, value in values.items():
            rows = rows.filter(F.col(name).eqNullSafe(value))
        return rows

    def lookup(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows for the keys in ``keys_df``, scanning only their partitions.

        ``keys_df`` must contain distinct keys, and only needs the key columns the table is bucketed by.
        """
        commit = self.commit_at(version)
        stored = self.read_partitions(
            commit.partitions_of(keys_df) if commit.partitions else [], commit.version
        )
        return self._joined(stored, keys_df, keys_df.columns, "left_semi").select(
            *stored.columns
        )

    def merge(
        self,
        changes: DataFrame,
        apply_fn: ApplyChangesFn,
        position: WriterPosition | None = None,
        properties: Mapping[str, Any] | None = None,
        based_on: Commit | None = None,
        whole_partitions: bool = False,
    ) -> Commit:
        """Commit ``apply_fn(stored, changes)`` as the next version, unless ``position`` is already committed.

        The changes only need the key columns the table is bucketed by. If they were derived from the table,
        pass that commit as ``based_on`` to avoid overwriting a concurrent commit. If ``apply_fn`` passes through
        the rows of unchanged keys itself, set ``whole_partitions`` to skip a join.
        """
        head = based_on or self.head()
        if head.holds(position):
            return head
        head = dataclasses.replace(
            head, properties={**head.properties, **(properties or {})}
        )
        if not head.partitions:
            return self._replace(
                head, apply_fn(self.read(head.version), changes), position
            )
        with cached(changes):
            affected_partitions = head.partitions_of(changes)
            stored = self.read_partitions(affected_partitions, head.version)
            if whole_partitions:
                return self.replace_partitions(
                    apply_fn(stored, changes),
                    affected_partitions,
                    head,
                    position=position,
                )
            # Spark now knows the size of the changes, so it can broadcast a small batch instead of shuffling the table.
            keys = changes.select(
                *(key for key in self.keys if key in changes.columns)
            ).distinct()
            flagged = self._joined(
                stored, keys.withColumn("_changes", F.lit(True)), keys.columns, "left"
            )
            unchanged, affected = (
                flagged.filter(f"_changes IS {check}").drop("_changes")
                for check in ("NULL", "NOT NULL")
            )
            rows = unchanged.unionByName(
                apply_fn(affected.select(*stored.columns), changes).to(stored.schema)
            )
            return self.replace_partitions(
                rows, affected_partitions, head, position=position
            )

    def upsert(
        self,
        rows: DataFrame,
        removed: Column | None = None,
        position: WriterPosition | None = None,
        based_on: Commit | None = None,
    ) -> Commit:
        """Upsert ``rows``, replacing all stored rows for their keys. Rows matching ``removed`` act as deletes."""
        is_upsert = ~F.lit(removed).eqNullSafe(True)
        return self.merge(
            rows,
            lambda _, changes: changes.filter(is_upsert),
            position,
            based_on=based_on,
        )

    def mirror(self, source: KeyedTable, condition: str) -> Commit:
        """Replicate the ``source`` rows matching ``condition``, rewriting only changed partitions where possible."""
        head, source_head = self.head(), source.head()
        position = WriterPosition(source.root, source_head.version)
        synced_version = head.positions.get(source.root, -1)
        if head.holds(position):
            return head
        if synced_version in source.versions() and head.layout == source_head.layout:
            changed_partitions = source_head.changed_since(
                source.commit_at(synced_version)
            )
            rows = source.read_partitions(
                changed_partitions, source_head.version
            ).filter(condition)
            return self.replace_partitions(
                rows, changed_partitions, head, position=position
            )
        rows = source.read(source_head.version).filter(condition)
        return self._replace(
            dataclasses.replace(head, layout=source_head.layout), rows, position
        )

    def rebucket(
        self,
        buckets: int | None,
        keys_per_range: int | None = None,
        bucket_by: Sequence[str] | None = None,
    ) -> Commit:
        """Rewrite the table with a new ``key_layout`` to keep its partitions small as it grows."""
        head = self.head()
        layout = key_layout(
            head.struct(), bucket_by or self.keys, buckets, keys_per_range
        )
        return self._replace(
            dataclasses.replace(head, layout=layout), self.read(head.version), None
        )

    def _joined(
        self, rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        return lookup_join(rows, lookup, keys, how, null_safe=self.null_keys)

    def _publish(self, commit: Commit) -> Commit:
        commit = super()._publish(commit)
        self.followers.refresh()
        return commit


class UniqueKeyTable(KeyedTable):
    """A table whose writers guarantee one row per key, so joins on the full key can skip skew detection."""

    def _joined(
        self, rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        if set(keys) != set(self.keys):
            return super()._joined(rows, lookup, keys, how)
        return lookup_join(
            rows,
            lookup,
            keys,
            how,
            sample=create_empty_df(self.spark, rows.schema),
            null_safe=self.null_keys,
        )
