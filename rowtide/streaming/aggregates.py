"""Materialize streaming aggregations as tables. Spark's state store holds the running aggregates."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowtide.envelope import CapturedTable
from rowtide.files import FileSystemClient, SequentialJsonLog
from rowtide.functions.buckets import DEFAULT_BUCKETS
from rowtide.lake.keyed import KeyedTable
from rowtide.lake.versioned import WriterPosition, VersionedTable
from rowtide.lake.views import PublishedView
from rowtide.operators.activity import hourly_op_counts
from rowtide.operators.latest import IS_DELETED_SQL, IS_LIVE_SQL, last_known_values
from rowtide.streaming.clean import (
    get_clean_schema,
    start_clean_stream,
    stream_clean_changes,
)
from rowtide.streaming.runner import (
    TRIGGER_INTERVAL,
    MicroBatchJob,
    StreamingQueryGroup,
)
from rowtide.workspace import create_empty_df

STATE_SUBSET_FILTERS = {"live": IS_LIVE_SQL, "deleted": IS_DELETED_SQL}


class AggregateTableJob(MicroBatchJob):
    """Upsert the groups updated by each batch into ``target``. Grouping keys must not be null.

    ``parts`` maps each filter condition to a table holding the matching subset of the target. Filtering the stream
    would miss rows that stop matching, so subsets are refreshed from the target's rewritten partitions.
    """

    output_mode = "update"

    def __init__(
        self,
        aggregate_fn: Callable[[DataFrame], DataFrame],
        target: KeyedTable,
        parts: Mapping[str, KeyedTable] | None = None,
    ) -> None:
        self._aggregate = aggregate_fn
        self.target = target
        self._parts = parts or {}

    @property
    def tables(self) -> list[VersionedTable]:
        return [self.target, *self._parts.values()]

    def prepare(self, df: DataFrame) -> DataFrame:
        return self._aggregate(df)

    def apply(self, batch_df: DataFrame, position: WriterPosition) -> None:
        if self.target.head().holds(position):
            # The batch is already committed, but the state store only advances once it is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            # Spark cannot directly cache a stateful aggregate's sorted output, so shuffle to drop the ordering.
            self.target.upsert(
                batch_df.repartition(*self.target.keys), position=position
            )
        for condition, subset_table in self._parts.items():
            subset_table.mirror(self.target, condition)


class StateTables:
    """Pipeline from envelopes through the clean stream to the ``current`` table and its filtered subsets.

    All ``tables`` share one state store. If ``database`` is set, each is published as a view with a name like
    ``live_customers``. Pass "" for temporary views.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: CapturedTable,
        root: str,
        parts: Sequence[str] = tuple(STATE_SUBSET_FILTERS),
        database: str | None = None,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        self.spark = spark
        self.table = table
        self.root = root
        self._buckets = buckets
        aggregate_fn = partial(last_known_values, table=table)
        schema = aggregate_fn(
            create_empty_df(spark, get_clean_schema(spark, table))
        ).schema
        self.tables = {
            name: KeyedTable.declare(
                spark, f"{root}/{name}", schema, table.keys, buckets
            )
            for name in ("current", *parts)
        }
        subset_tables = {
            STATE_SUBSET_FILTERS[name]: self.tables[name] for name in parts
        }
        self.job = AggregateTableJob(
            aggregate_fn, self.tables["current"], subset_tables
        )
        self.views = {
            name: PublishedView(
                state_table, f"{database}.{name}_{table.name}".lstrip(".")
            )
            for name, state_table in self.tables.items()
            if database is not None
        }
        self._resets = SequentialJsonLog(
            FileSystemClient(spark, root), f"{root}/_resets"
        )

    def reset(self) -> None:
        """Drop the views, truncate the tables and abandon the clean stream so the next start does a full replay."""
        for view in self.views.values():
            view.drop()
        # Invalidate the checkpoints first: resuming from them with a truncated table would lose rows permanently.
        self._resets.write(
            self._resets.last() + 1, {"last_version": self.job.target.head().version}
        )
        for state_table in self.tables.values():
            state_table.truncate()

    def start(
        self, envelopes: DataFrame, interval: str | None = TRIGGER_INTERVAL
    ) -> StreamingQueryGroup:
        """Start the cleaning and aggregation queries, each from its own checkpoint.

        Without an interval, they run sequentially over the available data.
        """
        run_dir = f"{self.root}/runs/{self._resets.last() + 1}"
        for view in self.views.values():
            view.publish()
        clean_dir = f"{run_dir}/clean"
        checkpoint_dir = f"{run_dir}/checkpoints"
        query = start_clean_stream(
            envelopes,
            self.table,
            clean_dir,
            f"{checkpoint_dir}/clean",
            self._buckets,
            interval,
        )
        streams = StreamingQueryGroup(query)
        with streams.extending(wait=interval is None):
            changes = stream_clean_changes(self.spark, clean_dir, self.table)
            streams.queries.append(
                self.job.start(
                    changes, checkpoint=f"{checkpoint_dir}/current", interval=interval
                )
            )
        return streams

    def catch_up(self, envelopes: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(envelopes, interval=None).wait()


def create_hourly_volume_job(
    spark: SparkSession, table: CapturedTable, root: str
) -> AggregateTableJob:
    """Create a job that counts operations by event hour.

    The state is only one row per hour, so no watermark is needed and late records are never dropped.
    """
    schema = hourly_op_counts(create_empty_df(spark, table.envelope_schema)).schema
    return AggregateTableJob(
        hourly_op_counts,
        KeyedTable.declare(spark, root, schema, ["hour_ms"], buckets=None),
    )
