"""Land a change topic as Parquet files. The file sink's commit log prevents duplicates after a restart."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowtide.envelope import CapturedTable
from rowtide.files import FileSystemClient, SequentialJsonLog
from rowtide.functions.avro import schema_id_of
from rowtide.functions.positions import position_in_topic
from rowtide.functions.times import HOURLY_LAYOUT, hourly_partition_columns
from rowtide.operators.skew import get_shuffle_partitions
from rowtide.sinks.landing import RECORDS_PER_FILE, land_once
from rowtide.sources.landed import FILES_PER_BATCH, stream_landed
from rowtide.sources.topic import MESSAGE_COLUMNS, SchemaRegistry, decode_messages
from rowtide.streaming.runner import StreamingQueryGroup, start_query

FLUSH_INTERVAL = "60 seconds"
REGISTRY_POLL_SECONDS = 30.0
# Limits per write task for one hour of data: topic partitions, and offsets and files per topic partition.
_SHARE_PARTITIONS, _SHARE_OFFSETS, _SHARE_FILES = 16, 65536, 32

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TopicLanding:
    """Decode a topic and write its envelopes under ``status=ok/year=/month=/day=/hour=``, by record time.

    Tombstones are dropped. Undecodable messages are quarantined intact, with a ``reason``, under
    ``status=undecodable``. One sink writes both partitions, so every message is committed to exactly one of them.

    ``registry`` is polled while the job runs. When it has new schemas, the query restarts from its checkpoint with
    the new schemas and columns, and retries the messages that were quarantined because those schemas were missing.
    """

    spark: SparkSession
    registry: Callable[[], SchemaRegistry]
    path: str
    checkpoint: str
    records_per_file: int = RECORDS_PER_FILE
    registry_poll_seconds: float = REGISTRY_POLL_SECONDS

    def start(
        self, messages: DataFrame, flush_interval: str | None = FLUSH_INTERVAL
    ) -> StreamingQueryGroup:
        """Start the landing query. Without a flush interval, process the available messages and then stop."""
        registry, last_polled_at = self.registry(), time.monotonic()
        streams = StreamingQueryGroup(
            self._start_query(messages, registry, flush_interval)
        )

        def poll_registry(force: bool) -> None:
            nonlocal registry, last_polled_at
            if force or time.monotonic() - last_polled_at >= self.registry_poll_seconds:
                previous_registry, registry, last_polled_at = (
                    registry,
                    self.registry(),
                    time.monotonic(),
                )
                if registry != previous_registry:
                    logger.info(
                        "the registry has changed; going on with schemas %s",
                        sorted(registry.envelopes),
                    )
                    streams.restart_first(
                        lambda: self._start_query(messages, registry, flush_interval)
                    )

        if flush_interval:
            streams.chores.append(poll_registry)
        return streams

    def catch_up(self, messages: DataFrame) -> None:
        self.start(messages, flush_interval=None).wait()

    def envelopes(self) -> DataFrame:
        """Read committed envelopes using the merged schema of all versions. ``relanded`` flags retried messages."""
        return self._read(self.registry(), "ok")

    def set_aside(self) -> DataFrame:
        """Return the messages still in quarantine, with ``reason`` re-evaluated against the current registry."""
        registry = self.registry()
        is_retried = (F.col("reason") == "unknown_schema") & schema_id_of(
            "msg_value"
        ).isin(self._schemas_in_use())
        quarantined_df = (
            self._read(registry, "undecodable")
            .filter(~is_retried)
            .withColumn("reason", registry.fault())
        )
        return quarantined_df.select(
            *StructType.fromDDL(MESSAGE_COLUMNS).names, "reason"
        )

    def stream(
        self, table: CapturedTable, files_per_batch: int | None = FILES_PER_BATCH
    ) -> DataFrame:
        """Stream the landed envelopes. The landing query must have been started at least once."""
        schema = table.envelope_schema.add("reason", "string")
        return (
            stream_landed(self.spark, self.path, schema, files_per_batch)
            .filter("reason IS NULL")
            .drop("reason")
        )

    def _start_query(
        self, messages: DataFrame, registry: SchemaRegistry, interval: str | None
    ) -> StreamingQuery:
        schema = StructType.fromDDL(MESSAGE_COLUMNS)
        self._queue_retries(registry, schema)
        retry_df = stream_landed(
            self.spark, self._retries, schema, files_per_batch=None
        )
        input_df = messages.selectExpr(*schema.names, "false AS relanded").union(
            retry_df.selectExpr("*", "true")
        )
        errors = [
            f"if(status = 'ok', NULL, {column}) AS {column}"
            for column in ("msg_key", "msg_value", "reason")
        ]
        output_df = (
            decode_messages(input_df.filter("msg_value IS NOT NULL"), registry)
            .withColumns({"seq": position_in_topic(), "reason": registry.fault()})
            .selectExpr(
                "seq",
                "msg_partition",
                "msg_offset",
                "record_ts",
                "envelope.*",
                *errors,
                "relanded",
                "status",
            )
            .withColumns(hourly_partition_columns())
            .repartition(
                get_shuffle_partitions(self.spark),
                *HOURLY_LAYOUT,
                *_get_repartition_columns(self.records_per_file),
            )
        )
        writer = output_df.writeStream.format("parquet").partitionBy(
            "status", *HOURLY_LAYOUT
        )
        writer = writer.options(path=self.path, maxRecordsPerFile=self.records_per_file)
        return start_query(self.spark, writer, self.checkpoint, interval)

    @property
    def _retries(self) -> str:
        return f"{self.checkpoint}/retries"

    def _notes(self) -> SequentialJsonLog:
        """Return the schema log: one entry per start that found new schemas, listing the ``new`` and ``all`` IDs."""
        return SequentialJsonLog(
            FileSystemClient(self.spark, self.checkpoint), f"{self._retries}/_schemas"
        )

    def _schemas_in_use(self) -> list[int]:
        schema_log = self._notes()
        return (
            schema_log.read(schema_log.last())["all"] if schema_log.last() >= 0 else []
        )

    def _queue_retries(self, registry: SchemaRegistry, schema: StructType) -> None:
        """Copy quarantined messages whose schema is now registered to the retry source, exactly once.

        The schema log entry is written first, so after a crash between the two steps the next start makes the copy.
        """
        schema_log = self._notes()
        known_ids = self._schemas_in_use()

        def queue_retries_for_last_entry() -> None:
            if (entry_id := schema_log.last()) > 0:
                quarantined_df = self._read(registry, "undecodable").filter(
                    "reason = 'unknown_schema'"
                )
                retry_df = quarantined_df.filter(
                    schema_id_of("msg_value").isin(schema_log.read(entry_id)["new"])
                )
                land_once(retry_df.select(*schema.names), f"{self._retries}/{entry_id}")

        queue_retries_for_last_entry()
        if new_ids := sorted(registry.envelopes.keys() - set(known_ids)):
            schema_log.write(
                schema_log.last() + 1, {"new": new_ids, "all": known_ids + new_ids}
            )
            queue_retries_for_last_entry()

    def _read(self, registry: SchemaRegistry, status: str) -> DataFrame:
        """Read the committed rows with the given ``status``.

        Spark only excludes uncommitted files when reading the sink's root, not a partition directory.
        """
        base_schema = StructType.fromDDL(
            f"{MESSAGE_COLUMNS}, reason STRING, relanded BOOLEAN, status STRING"
        )
        landed_df = self.spark.read.schema(
            StructType([*registry.envelope_type, *base_schema])
        ).parquet(self.path)
        return landed_df.filter(F.col("status") == status)


def _get_repartition_columns(records_per_file: int) -> list[Column]:
    """Return columns that keep a low-volume hour together but spread a high-volume hour across tasks.

    Fixed partition and offset ranges are used because a stream cannot be sampled to detect skew.
    """
    offsets_per_task = min(
        _SHARE_FILES * records_per_file or _SHARE_OFFSETS, _SHARE_OFFSETS
    )
    return [
        F.expr(f"msg_partition div {_SHARE_PARTITIONS}"),
        F.expr(f"msg_offset div {offsets_per_task}"),
    ]
