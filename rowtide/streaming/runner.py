"""Start, monitor and stop streaming queries."""

from __future__ import annotations

import logging
import signal
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowtide.files import FileSystemClient
from rowtide.lake.versioned import WriterPosition, VersionedTable
from rowtide.session import (
    ROCKSDB_STATE_CONF,
    CHECKPOINT_FILE_MANAGER_CONF,
    get_parallel_listing_conf,
    unless_set,
)
from rowtide.sinks.lineage import LineageLog, LineageRun

TRIGGER_INTERVAL = "10 seconds"
_SHUTDOWN_SIGNALS = (signal.SIGINT, signal.SIGTERM)
_POLL_SECONDS = 0.2

logger = logging.getLogger(__name__)


def start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``. With no interval, process the available data and stop."""
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    checkpoint_conf = (
        CHECKPOINT_FILE_MANAGER_CONF
        if FileSystemClient(spark, checkpoint).is_mounted
        else {}
    )
    with unless_set(
        spark, ROCKSDB_STATE_CONF | get_parallel_listing_conf(spark) | checkpoint_conf
    ):
        return triggered_writer.option("checkpointLocation", checkpoint).start()


class StreamingQueryGroup:
    """Chained streaming queries that stop together. As a context manager, it stops them on exit.

    ``chores`` are maintenance callbacks run on each poll or drain, with a flag that is true if the caller is
    waiting for their result.
    """

    def __init__(self, *queries: StreamingQuery) -> None:
        self.queries = list(queries)
        self.chores: list[Callable[[bool], None]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def wait(self) -> None:
        """Block until all queries terminate on their own, raising the first error."""
        with self:
            for query in self.queries:
                query.awaitTermination()

    def drain(self) -> None:
        """Block until every query has processed all available data. The queries keep running."""
        for callback in self.chores:
            callback(True)
        for query in self.queries:
            query.processAllAvailable()

    def tend(self, until: Callable[[], bool]) -> None:
        """Poll the queries and run callbacks until the condition holds or all terminate. Query errors propagate."""
        while (
            not all([query.awaitTermination(_POLL_SECONDS) for query in self.queries])
            and not until()
        ):
            for callback in self.chores:
                callback(False)

    def restart_first(self, query_factory: Callable[[], StreamingQuery]) -> None:
        """Stop the first query after its current batch and start a replacement."""
        _await_current_batch(self.queries[0], is_urgent=lambda: False)
        self.queries[0].stop()
        self.queries[0] = query_factory()

    @contextmanager
    def extending(self, wait: bool) -> Iterator[None]:
        """Wrap a block that adds a query, stopping all on failure. With ``wait``, await the existing queries first."""
        try:
            if wait:
                self.wait()
            yield
        except BaseException:
            self.stop()
            raise


def run_until_stopped(queries: StreamingQueryGroup | StreamingQuery) -> None:
    """Block the main thread while the queries run. If one fails, stop the others and raise its error.

    SIGINT or SIGTERM stops each query gracefully after its current batch. A second signal stops them immediately.
    """
    received_signals = []
    # Only record the signal. PySpark's own handler would call the JVM from inside the blocking call and break it.
    previous_handlers = {
        sig: signal.signal(sig, lambda signum, _: received_signals.append(signum))
        for sig in _SHUTDOWN_SIGNALS
    }
    try:
        with (
            queries
            if isinstance(queries, StreamingQueryGroup)
            else StreamingQueryGroup(queries)
        ) as group:
            group.tend(until=lambda: bool(received_signals))
            for query in group.queries:
                _await_current_batch(query, is_urgent=lambda: len(received_signals) > 1)
                query.stop()
                logger.info("query %s has stopped", query.id)
    finally:
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)


def _await_current_batch(query: StreamingQuery, is_urgent: Callable[[], bool]) -> None:
    last_batch_id = _get_last_batch_id(query)
    StreamingQueryGroup(query).tend(
        until=lambda: is_urgent()
        or _is_idle(query)
        or _get_last_batch_id(query) != last_batch_id
    )


def _is_idle(query: StreamingQuery) -> bool:
    status = query.status
    return not (status["isTriggerActive"] and status["isDataAvailable"])


def _get_last_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return progress.batchId if progress else None


class MicroBatchJob(ABC):
    """Base class for streaming jobs that apply micro-batches to stored tables.

    Spark replays the last batch after a failure. ``apply`` passes the batch's position to every commit,
    making the commit idempotent, so each batch takes effect exactly once.
    """

    output_mode = "append"
    _record: Callable[[], AbstractContextManager[LineageRun]] | None = None
    _kept_versions: int | None = None

    @property
    @abstractmethod
    def tables(self) -> Sequence[VersionedTable]:
        """The tables maintained by this job."""

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams. Columns dropped here are pruned from the file scan."""

    @abstractmethod
    def apply(self, batch: DataFrame, position: WriterPosition) -> None:
        """Apply one micro-batch of prepared rows to the stored tables."""

    def record_batches(
        self,
        lineage: LineageLog,
        job_name: str,
        inputs: Sequence[str],
        outputs: Sequence[str],
    ) -> None:
        """Record each subsequent micro-batch in the lineage log as a run of ``job_name``."""
        self._record = partial(lineage.record, job_name, inputs, outputs, self.tables)

    def keep_versions(self, count: int) -> None:
        """Retain only the latest ``count`` table versions after each batch, so the job can run indefinitely."""
        if count < 2:
            raise ValueError(
                "keep at least two versions: a repeated batch is compared with the one before it"
            )
        self._kept_versions = count

    def start(
        self,
        *streams: DataFrame,
        checkpoint: str,
        interval: str | None = TRIGGER_INTERVAL,
    ) -> StreamingQuery:
        spark = streams[0].sparkSession

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so a new checkpoint is a new writer with batch IDs from 0.
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            self._run_batch(batch, WriterPosition(query_id or checkpoint, batch_id))

        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        return start_query(spark, writer, checkpoint, interval)

    def catch_up(self, *streams: DataFrame, checkpoint: str) -> None:
        """Process all data available since the checkpoint, then stop."""
        self.start(*streams, checkpoint=checkpoint, interval=None).awaitTermination()

    def _run_batch(self, batch: DataFrame, position: WriterPosition) -> None:
        with self._record() if self._record else nullcontext():
            self.apply(batch, position)
        if self._kept_versions:
            for table in self.tables:
                table.expire(self._kept_versions)
