"""End-to-end pipeline from a change topic to a published table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowtide.envelope import CapturedTable
from rowtide.functions.buckets import DEFAULT_BUCKETS
from rowtide.sources.topic import SchemaRegistry
from rowtide.streaming.landing import FLUSH_INTERVAL, TopicLanding
from rowtide.streaming.merging import MergeJob
from rowtide.streaming.runner import TRIGGER_INTERVAL, StreamingQueryGroup


class TopicToTargetPipeline:
    """Land a topic in ``root/landed`` and merge the landed files into ``root/target``.

    Each stage has its own checkpoint, so a run without new messages is a no-op and the stages resume independently
    after a failure. The view is published before either stage starts.
    """

    def __init__(
        self,
        spark: SparkSession,
        registry: Callable[[], SchemaRegistry],
        table: CapturedTable,
        root: str,
        view: str | None,
        records_per_file: int = 0,
        buckets: int | None = DEFAULT_BUCKETS,
    ) -> None:
        self._checkpoints = f"{root}/checkpoints"
        self.landing = TopicLanding(
            spark,
            registry,
            f"{root}/landed",
            f"{self._checkpoints}/landing",
            records_per_file,
        )
        self.merge = MergeJob(
            spark, table.with_wide_positions(), f"{root}/target", view, buckets
        )

    def start(
        self,
        messages: DataFrame,
        flush_interval: str | None = FLUSH_INTERVAL,
        merge_interval: str | None = TRIGGER_INTERVAL,
    ) -> StreamingQueryGroup:
        """Run both stages concurrently until stopped. Each merge reads all files landed since the previous one."""
        streams = self.landing.start(messages, flush_interval)
        with streams.extending(wait=flush_interval is None):
            landed_df = self.landing.stream(self.merge.table, files_per_batch=None)
            merge_query = self.merge.start(
                landed_df,
                checkpoint=f"{self._checkpoints}/merge",
                interval=merge_interval,
            )
            streams.queries.append(merge_query)
        return streams

    def catch_up(self, messages: DataFrame) -> None:
        """Land the new messages, merge them as one batch, and stop."""
        self.start(messages, flush_interval=None, merge_interval=None).wait()
