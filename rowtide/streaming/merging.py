"""Keep a target table in sync with a stream of change envelopes."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.envelope import CapturedTable
from rowtide.functions.buckets import DEFAULT_BUCKETS
from rowtide.lake.keyed import KeyedTable, UniqueKeyTable
from rowtide.lake.versioned import MAIN, WriterPosition, VersionedTable
from rowtide.lake.views import PublishedView
from rowtide.operators.changes import either_image, all_not_null, flatten
from rowtide.operators.latest import latest_per_key, latest_writes
from rowtide.operators.merge import (
    STATE_ORDER,
    keep_newest,
    key_states,
    merge_changes,
    state_schema,
    target_schema,
)
from rowtide.streaming.runner import MicroBatchJob
from rowtide.workspace import cached

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergedBatch:
    """A committed batch: all its flattened ``rows``, the merged ``changes`` and the resulting target version."""

    position: WriterPosition
    rows: DataFrame
    changes: DataFrame
    target: KeyedTable
    version: int


class TargetJob(MicroBatchJob):
    """Base class for jobs that merge each batch into ``target`` and maintain a view of its latest commit."""

    def __init__(
        self, table: CapturedTable, target: KeyedTable, view: PublishedView | None
    ) -> None:
        self.table = table
        self.target = target
        self.view = view
        if view:
            view.publish()

    @property
    def tables(self) -> list[VersionedTable]:
        return [self.target]

    def backfill(self, batches: Iterable[DataFrame], name: str = "backfill") -> None:
        """Merge batches of stored envelopes directly, without a streaming query.

        Rerunning with the same ``name`` resumes from the first uncommitted batch.
        """
        for batch_id, envelopes in enumerate(batches):
            self._run_batch(self.prepare(envelopes), WriterPosition(name, batch_id))


class MergeJob(TargetJob):
    """Merge each batch's latest write per key as an insert, update or delete. Every batch commits one version.

    Snapshot reads are skipped, so rows that never change never reach the target; set ``snapshot_reads`` to
    treat them as updates. ``observers`` are called after each commit, and again if the batch is replayed.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: CapturedTable,
        root: str,
        view: str | None = None,
        buckets: int | None = DEFAULT_BUCKETS,
        observers: Sequence[Callable[[MergedBatch], None]] = (),
        snapshot_reads: bool = False,
        branch: str = MAIN,
    ) -> None:
        target = KeyedTable.declare(
            spark, root, target_schema(table), table.keys, buckets, branch
        )
        super().__init__(table, target, PublishedView(target, view) if view else None)
        self.observers = observers
        self.snapshot_reads = snapshot_reads

    def prepare(self, envelopes: DataFrame) -> DataFrame:
        return envelopes.select(
            "seq", *map(either_image, self.table.image.names), "op", "ts_ms"
        )

    def apply(self, batch_df: DataFrame, position: WriterPosition) -> None:
        keys = self.table.keys
        source_df = (
            batch_df.replace("r", "u", "op") if self.snapshot_reads else batch_df
        )
        changes = latest_writes(source_df.filter(all_not_null(*keys)), keys)
        with cached(changes) if self.observers else nullcontext():
            if batch_df.isEmpty():
                logger.info("batch %d: empty", position.number)
                commit = self.target.advance(position)
            else:
                logger.info("batch %d: started", position.number)
                merge_fn = partial(
                    merge_changes, table=self.table, written_at=F.current_timestamp()
                )
                commit = self.target.merge(changes, merge_fn, position)
                logger.info(
                    "batch %d: completed as version %d", position.number, commit.version
                )
            for observer in self.observers:
                observer(
                    MergedBatch(
                        position, batch_df, changes, self.target, commit.version
                    )
                )


class CatalogMergeJob(MicroBatchJob):
    """Equivalent of ``MergeJob`` for a catalog table whose format supports ``MERGE INTO`` and handles commits.

    Replaying a batch is idempotent except for ``last_updated``, so no writer position needs to be stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: CapturedTable,
        name: str,
        provider: str,
        buckets: int | None = DEFAULT_BUCKETS,
    ) -> None:
        self.table, self.name = table, name
        partitioning = (
            f"PARTITIONED BY (bucket({buckets}, `{table.keys[0]}`))" if buckets else ""
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name.rpartition('.')[0] or spark.catalog.currentDatabase()}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({target_schema(table).toDDL()}) USING {provider} {partitioning}"
        )

    @property
    def tables(self) -> list[VersionedTable]:
        return []

    def prepare(self, envelopes: DataFrame) -> DataFrame:
        return flatten(envelopes, self.table)

    def apply(self, batch_df: DataFrame, position: WriterPosition) -> None:
        keys = self.table.keys
        changes = latest_writes(batch_df, keys).withColumn(
            "last_updated", F.current_timestamp()
        )
        assignments = {
            column: F.col(f"change.`{column}`")
            for column in target_schema(self.table).names
        }
        merge_condition = " AND ".join(
            f"{self.name}.`{key}` = change.`{key}`" for key in keys
        )
        (
            changes.alias("change")
            .mergeInto(self.name, F.expr(merge_condition))
            .whenMatched(F.expr("change.op = 'd'"))
            .delete()
            .whenMatched(F.expr("change.op = 'u'"))
            .update(
                {
                    column: value
                    for column, value in assignments.items()
                    if column not in keys
                }
            )
            .whenNotMatched(F.expr("change.op <> 'd'"))
            .insert(assignments)
            .merge()
        )


class OrderSafeMergeJob(TargetJob):
    """Maintain the latest state per key, regardless of arrival order. Snapshot reads count as changes.

    Deleted keys are soft-deleted in the target and filtered out of the view.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: CapturedTable,
        root: str,
        view: str | None = None,
        buckets: int | None = DEFAULT_BUCKETS,
        branch: str = MAIN,
        bucket_by: Sequence[str] | None = None,
    ) -> None:
        schema = state_schema(table)
        target = UniqueKeyTable.declare(
            spark, root, schema, table.keys, buckets, branch, bucket_by=bucket_by
        )
        columns = [*table.keys, *table.values, "last_ts"]
        super().__init__(
            table,
            target,
            (
                PublishedView(target, view, columns, where="NOT is_deleted")
                if view
                else None
            ),
        )

    def prepare(self, envelopes: DataFrame) -> DataFrame:
        return key_states(envelopes, self.table)

    def apply(self, batch_df: DataFrame, position: WriterPosition) -> None:
        keys = self.table.keys
        self.target.merge(
            latest_per_key(batch_df, keys, STATE_ORDER),
            partial(keep_newest, keys=keys),
            position,
        )
