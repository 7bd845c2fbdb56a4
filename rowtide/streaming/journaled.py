"""Streaming jobs that depend on arbitrarily old changes and persist them in a ``Journal``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.envelope import WRITE_OPS, CapturedTable
from rowtide.functions.times import DAY_MS, MINUTE_MS
from rowtide.jobs.compaction import compact_crowded
from rowtide.lake.journal import JOURNAL_BUCKETS, Journal
from rowtide.lake.keyed import KeyedTable
from rowtide.lake.versioned import WriterPosition, VersionedTable
from rowtide.operators.changes import (
    flatten,
    image_columns,
    row_changes,
    transaction_id,
)
from rowtide.operators.history import validity_intervals
from rowtide.operators.patterns import (
    add_to_sessions,
    aggregate_into_spans,
    find_recreated_keys,
)
from rowtide.operators.skew import lookup_join
from rowtide.streaming.runner import MicroBatchJob
from rowtide.workspace import cached, create_empty_df


class JournaledJob(MicroBatchJob):
    """Record each batch in a deduplicating journal under ``root`` and process the previously unseen rows.

    The journal and its derived tables are bucketed by key, and a batch reads only the buckets for its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: CapturedTable,
        root: str,
        buckets: int = JOURNAL_BUCKETS,
    ) -> None:
        self.table = table
        schema = self.prepare(create_empty_df(spark, table.envelope_schema)).schema
        self.journal = Journal.declare(
            spark, f"{root}/journal", schema, table.keys, buckets
        )

    @property
    def tables(self) -> list[VersionedTable]:
        return [self.journal]

    def apply(self, batch_df: DataFrame, position: WriterPosition) -> None:
        self.react(self.journal.admit(batch_df, position), position)

    def react(self, new_df: DataFrame, position: WriterPosition) -> None:
        """Update the derived tables. The journal already contains ``new_df`` when this is called."""


class RedeliveryFilter(JournaledJob):
    """Deduplicate an at-least-once change stream. The journal is the output.

    A redelivered change gets a new position and arrival time, so both are excluded from the deduplication key.
    """

    def prepare(self, envelopes: DataFrame) -> DataFrame:
        dedup_columns = [transaction_id(), *image_columns(*self.table.value_fields)]
        return flatten(
            envelopes.filter("ts_ms IS NOT NULL"),
            self.table.narrowed_to(),
            *dedup_columns,
        ).drop("seq")


class EditSessionsJob(JournaledJob):
    """Sessionize the writes to each key. A late-arriving change may merge two existing sessions."""

    def __init__(
        self,
        spark: SparkSession,
        table: CapturedTable,
        root: str,
        buckets: int = JOURNAL_BUCKETS,
        gap_ms: int = 30 * MINUTE_MS,
    ) -> None:
        super().__init__(spark, table, root, buckets)
        self.gap_ms = gap_ms
        schema = aggregate_into_spans(self.journal.read(), table.keys, gap_ms).schema
        self.sessions = KeyedTable.declare(
            spark, f"{root}/sessions", schema, table.keys, buckets
        )

    @property
    def tables(self) -> list[VersionedTable]:
        return [self.journal, self.sessions]

    def prepare(self, envelopes: DataFrame) -> DataFrame:
        return row_changes(envelopes, self.table.narrowed_to(), ops=WRITE_OPS)

    def react(self, new_df: DataFrame, position: WriterPosition) -> None:
        keys = self.table.keys
        spans = aggregate_into_spans(new_df, keys, self.gap_ms)
        merge_fn = partial(add_to_sessions, keys=keys, gap_ms=self.gap_ms)
        self.sessions.merge(spans, merge_fn, position, whole_partitions=True)


class HistoryJob(JournaledJob):
    """Maintain SCD Type 2 validity intervals for the table's value columns, correcting for late-arriving changes.

    For each key, only intervals that are open or end at or after its earliest new change are rebuilt.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: CapturedTable,
        root: str,
        buckets: int = JOURNAL_BUCKETS,
    ) -> None:
        super().__init__(spark, table, root, buckets)
        schema = table.row_schema.add("valid_from", "long").add("valid_to", "long")
        keys = [*table.keys, "valid_from"]
        self.history = KeyedTable.declare(
            spark, f"{root}/history", schema, keys, buckets, bucket_by=table.keys
        )

    @property
    def tables(self) -> list[VersionedTable]:
        return [self.journal, self.history]

    def prepare(self, envelopes: DataFrame) -> DataFrame:
        return row_changes(envelopes, self.table)

    def react(self, new_df: DataFrame, position: WriterPosition) -> None:
        if new_df.isEmpty():
            return
        with cached(self._affected(new_df)) as affected_df:
            # The interval in effect at the start of the rebuilt range summarizes all earlier changes.
            upserts = validity_intervals(
                affected_df.filter("outdated IS NULL OR ts_ms < since"), self.table
            )
            deletes = affected_df.filter("outdated").select(
                *self.history.keys, "outdated"
            )
            self.history.upsert(
                upserts.unionByName(deletes, allowMissingColumns=True),
                F.col("outdated"),
                position,
            )

    def _affected(self, new_df: DataFrame) -> DataFrame:
        """Return the changes and ``outdated`` intervals from each key's earliest new change (``since``) onward."""
        as_change = [
            "valid_from AS ts_ms",
            "'r' AS op",
            "true AS outdated",
            "valid_to AS reaches",
        ]
        intervals = self.history.read_partitions(
            self.history.head().partitions_of(new_df)
        ).selectExpr("*", *as_change)
        changes = self.journal.read_around_admitted(before_ms=0, after_ms=None).union(
            new_df
        )
        combined_df = intervals.unionByName(
            changes.withColumn("reaches", F.col("ts_ms")), allowMissingColumns=True
        )
        min_ts_df = new_df.groupBy(*self.table.keys).agg(F.min("ts_ms").alias("since"))
        joined_df = lookup_join(
            combined_df, min_ts_df, self.table.keys, "inner", sample=changes
        )
        return joined_df.filter("reaches IS NULL OR reaches >= since")


class RecreatedKeysJob(JournaledJob):
    """Append an alert when a key is deleted and recreated within ``within_ms``, regardless of arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        table: CapturedTable,
        root: str,
        buckets: int = JOURNAL_BUCKETS,
        within_ms: int = DAY_MS,
    ) -> None:
        super().__init__(spark, table, root, buckets)
        self.within_ms = within_ms
        empty_df = create_empty_df(spark, self.journal.schema)
        schema = find_recreated_keys(empty_df, empty_df, table, within_ms).schema
        self.alerts = VersionedTable(spark, f"{root}/alerts").create(schema)

    @property
    def tables(self) -> list[VersionedTable]:
        return [self.journal, self.alerts]

    def prepare(self, envelopes: DataFrame) -> DataFrame:
        value_columns = [
            F.expr(
                f"if(op = 'd', before.`{field}`, after.`{field}`) AS `{field.lower()}`"
            )
            for field in self.table.value_fields
        ]
        return row_changes(
            envelopes, self.table.narrowed_to(), *value_columns, ops=("c", "d")
        )

    def react(self, new_df: DataFrame, position: WriterPosition) -> None:
        if new_df.isEmpty():
            return
        existing_df = self.journal.read_around_admitted(self.within_ms, self.within_ms)
        # The batch that completes a pair detects it: through the delete if that is new, otherwise the create.
        new_delete_pairs = find_recreated_keys(
            new_df, existing_df.union(new_df), self.table, self.within_ms
        )
        new_create_pairs = find_recreated_keys(
            existing_df, new_df, self.table, self.within_ms
        )
        compact_crowded(self.alerts)
        self.alerts.append(new_delete_pairs.union(new_create_pairs), position)
