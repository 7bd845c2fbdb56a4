"""Incremental batch loads that resume from a stored watermark."""

from __future__ import annotations

from abc import ABC, abstractmethod
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.envelope import CapturedTable
from rowtide.jobs.guards import (
    RETRY_DELAY_SECONDS,
    RUN_TIME_LIMIT_MS,
    cancelled_after,
    exclusive_run,
    with_retries,
)
from rowtide.jobs.progress import ProgressTable
from rowtide.lake.keyed import KeyedTable
from rowtide.lake.versioned import WriterPosition
from rowtide.lake.views import PublishedView
from rowtide.operators.latest import latest_since
from rowtide.operators.merge import (
    STATE_ORDER,
    delete_then_insert,
    keep_newest,
    key_states,
    state_schema,
    target_schema,
)
from rowtide.operators.offsets import get_stored_watermark
from rowtide.sinks.lineage import LineageLog
from rowtide.sources.deliveries import DeliveryLog
from rowtide.sources.landed import read_hours, read_landed
from rowtide.workspace import cached


@dataclass(frozen=True)
class RunResult:
    """The watermark a run reached and the number of rows it wrote."""

    mark: int
    rows_written: int


class ScheduledLoad(ABC):
    """A load from ``source`` into ``target`` that commits its data before its progress."""

    def __init__(
        self,
        table: CapturedTable,
        source: str,
        target: KeyedTable,
        progress: ProgressTable,
        lineage: LineageLog | None,
    ) -> None:
        self.table = table
        self.source = source
        self.target = target
        self.progress = progress
        self.lineage = lineage

    @abstractmethod
    def load(self) -> RunResult:
        """Run a single load attempt. Must be safe to retry after a failure at any point."""

    def run(
        self,
        retries: int = 1,
        retry_delay_seconds: float = RETRY_DELAY_SECONDS,
        time_limit_ms: int | None = None,
    ) -> RunResult:
        """Run the load under an exclusive lease on the target. Raises ``AlreadyRunningError`` if it is already held."""
        spark = self.target.spark
        with (
            exclusive_run(spark, self.target.root, time_limit_ms or RUN_TIME_LIMIT_MS),
            cancelled_after(spark, time_limit_ms) if time_limit_ms else nullcontext(),
        ):
            return with_retries(
                self._recorded_load if self.lineage else self.load,
                retries,
                retry_delay_seconds,
            )

    def _recorded_load(self) -> RunResult:
        output_paths = [self.target.root, self.progress.rows.root]
        with self.lineage.record(
            f"load_{self.table.name}", [self.source, *output_paths], output_paths
        ) as run:
            result = self.load()
            run.rows_written = result.rows_written
        return result


class WatermarkLoad(ScheduledLoad):
    """Apply changes captured after the stored watermark using delete-then-insert, then advance the watermark.

    This simple approach has known limitations. The watermark is the maximum across all progress rows. Late-arriving
    changes behind the watermark are never read. A table's first run only registers it with watermark 0, so the
    second rereads the log and can produce duplicate keys. ``ExactlyOnceLoad`` has none of these limitations.

    Row groups before the watermark are skipped, but every file is still listed. For an hourly partitioned log, set
    ``clock_skew_ms``, the maximum by which an arrival time can precede its ``ts_ms``, to prune older partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: CapturedTable,
        source: str,
        root: str,
        progress: ProgressTable,
        view: str | None = None,
        lineage: LineageLog | None = None,
        clock_skew_ms: int | None = None,
    ) -> None:
        target = KeyedTable.declare(spark, root, target_schema(table), table.keys)
        super().__init__(table, source, target, progress, lineage)
        self.view = PublishedView(target, view) if view else None
        self.clock_skew_ms = clock_skew_ms
        if self.view:
            self.view.publish()

    @staticmethod
    def starting_mark(progress_df: DataFrame) -> int:
        """Return a run's starting watermark (exclusive), given the rows of the progress table."""
        return get_stored_watermark(progress_df, table_name=None)

    def load(self) -> RunResult:
        name = self.table.name
        # Both commits record the run number, so a retry after the data commit only stores the watermark.
        writer_id = f"{name}@{self.progress.rows.root}"
        position = WriterPosition(
            writer_id, self.progress.rows.head().positions.get(writer_id, 0) + 1
        )
        if not self.target.head().holds(position):
            self._apply(self.starting_mark(self.progress.rows.read()), position)
        result = RunResult(*self.target.head().properties["last_run"])
        self.progress.store(
            name, 0 if self.progress.mark(name) is None else result.mark, position
        )
        return result

    def _envelopes(self, watermark: int) -> DataFrame:
        spark = self.target.spark
        schema = self.table.envelope_schema
        if self.clock_skew_ms is None:
            return read_landed(spark, self.source, schema)
        return read_hours(
            spark, self.source, schema, start_ms=watermark - self.clock_skew_ms
        )

    def _apply(self, watermark: int, position: WriterPosition) -> None:
        with cached(
            latest_since(self._envelopes(watermark), self.table, watermark)
        ) as changes:
            new_watermark, rows_written = changes.selectExpr(
                "max(ts_ms)", "count_if(op IN ('c', 'u'))"
            ).first()
            if new_watermark is None:
                self.target.advance(position, {"last_run": [watermark, 0]})
            else:
                merge_fn = partial(
                    delete_then_insert,
                    table=self.table,
                    written_at=F.current_timestamp(),
                )
                self.target.merge(
                    changes,
                    merge_fn,
                    position,
                    {"last_run": [new_watermark, rows_written]},
                )


class ExactlyOnceLoad(ScheduledLoad):
    """Merge each delivery from an append-only log into an order-safe target exactly once.

    Progress is tracked by log version rather than time, so late-arriving changes land in a later version. The target
    commits that version atomically with its data, which makes retries idempotent. ``changes_seen`` counts the
    changes per key, assuming duplicates of a record arrive in the same delivery.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: CapturedTable,
        log: DeliveryLog,
        root: str,
        progress: ProgressTable,
        lineage: LineageLog | None = None,
    ) -> None:
        target = KeyedTable.declare(
            spark, root, state_schema(table).add("changes_seen", "long"), table.keys
        )
        super().__init__(table, log.root, target, progress, lineage)
        self.log = log

    def load(self) -> RunResult:
        stored_version = self.progress.mark(self.table.name) or 0
        latest_version = self.log.version()
        rows_written = 0
        applied_version = max(
            stored_version, self.target.head().positions.get(self.source, 0)
        )
        if latest_version > applied_version:
            states = key_states(
                self.log.read(applied_version, latest_version), self.table
            ).distinct()
            with cached(
                self._fold(states.withColumn("changes_seen", F.lit(1)))
            ) as changes:
                rows_written = changes.count()
                position = WriterPosition(self.source, latest_version)
                self.target.merge(
                    changes,
                    lambda existing, updates: self._fold(existing.unionByName(updates)),
                    position,
                )
        if latest_version > stored_version:
            self.progress.store(self.table.name, latest_version)
        return RunResult(latest_version, rows_written)

    def _fold(self, states: DataFrame) -> DataFrame:
        latest_state = F.max(
            F.struct(*STATE_ORDER, "is_deleted", *self.table.values)
        ).alias("newest")
        aggregated_df = states.groupBy(*self.table.keys).agg(
            latest_state, F.sum("changes_seen").alias("changes_seen")
        )
        return aggregated_df.select(*self.table.keys, "newest.*", "changes_seen")


def bootstrap(
    snapshot_df: DataFrame,
    snapshot_ms: int | None,
    envelopes: DataFrame,
    table: CapturedTable,
    root: str,
    progress: ProgressTable,
) -> KeyedTable:
    """Initialize an order-safe target from a snapshot taken at ``snapshot_ms``, then apply the changes since.

    The snapshot becomes version 1, with a null ``last_ts`` so any change supersedes it; the catch-up is version 2.
    An ``OrderSafeMergeJob`` on the same root resumes from there. An interrupted bootstrap is safe to rerun.
    """
    target = KeyedTable.declare(
        snapshot_df.sparkSession, root, state_schema(table), table.keys
    )
    merge_fn = partial(keep_newest, keys=table.keys)
    if target.head().version == 0:
        target.replace(snapshot_df.withColumn("is_deleted", F.lit(False)))
    states = key_states(
        (
            envelopes
            if snapshot_ms is None
            else envelopes.filter(f"ts_ms >= {snapshot_ms}")
        ),
        table,
    )
    target.merge(states, merge_fn)
    watermark = target.read().agg(F.max("last_ts")).first()[0]
    progress.store(
        table.name, watermark if watermark is not None else (snapshot_ms or 1) - 1
    )
    return target
