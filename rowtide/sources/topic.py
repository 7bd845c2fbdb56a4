"""Read change topic messages and decode them with their registered Avro schemas."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.functions.avro import common_type, from_framed_avro, schema_id_of
from rowtide.functions.positions import wide_position_in_topic
from rowtide.session import CONCURRENT_WRITERS_CONF, unless_set
from rowtide.workspace import materialize

MESSAGE_COLUMNS = "msg_partition INT, msg_offset BIGINT, record_ts TIMESTAMP, msg_key BINARY, msg_value BINARY"
REGISTRY_COLUMNS = (
    "schema_id BIGINT, subject STRING, schema_version INT, schema_json STRING"
)
# A hot key skews one topic partition, so split its read across tasks of this many records.
_RECORDS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class SchemaRegistry:
    """One topic's parsed Avro schemas by ID, oldest version first, plus the IDs of all non-envelope schemas."""

    keys: dict[int, Any]
    envelopes: dict[int, Any]
    other_ids: frozenset[int] = frozenset()

    @classmethod
    def load(cls, schemas_df: DataFrame, subject: str) -> SchemaRegistry:
        """Load the registry from a table of ``schema_id``, ``subject``, ``schema_version`` and ``schema_json``.

        Envelope schemas come from a subject such as ``customers-value`` and key schemas from ``customers-key``.
        Only IDs are read for other subjects, so their schemas need not be valid Avro.
        """
        key_subject = f"{subject.removesuffix('-value')}-key"
        info = F.when(
            F.col("subject").isin(subject, key_subject),
            F.struct("schema_version", "subject", "schema_json"),
        )
        rows = schemas_df.select("schema_id", info).collect()
        versions = sorted(
            (entry[0], schema_id, *entry[1:]) for schema_id, entry in rows if entry
        )
        key_schemas, envelope_schemas = (
            {
                schema_id: json.loads(text)
                for _, schema_id, name, text in versions
                if name == target_subject
            }
            for target_subject in (key_subject, subject)
        )
        if not envelope_schemas:
            raise LookupError(f"no schema is registered for the subject {subject!r}")
        return cls(
            key_schemas,
            envelope_schemas,
            frozenset(id_ for id_, _ in rows) - envelope_schemas.keys(),
        )

    @property
    def envelope_type(self) -> StructType:
        """The merged schema of all envelope versions, with fields matched by name and numeric types widened."""
        return common_type(self.envelopes)

    def fault(self) -> Column:
        """Return the reason a ``msg_value`` failed to decode: unframed, unknown_schema, foreign or broken."""
        schema_id = schema_id_of("msg_value")
        return (
            F.when(schema_id.isNull(), "unframed")
            .when(schema_id.isin(sorted(self.envelopes)), "broken")
            .when(schema_id.isin(sorted(self.other_ids)), "foreign")
            .otherwise("unknown_schema")
        )


def decode_messages(
    messages: DataFrame, registry: SchemaRegistry, with_key: bool = False
) -> DataFrame:
    """Add the decoded ``envelope``, a ``status`` (ok, tombstone or undecodable) and optionally the decoded ``key``."""
    decoded_columns = {"envelope": from_framed_avro("msg_value", registry.envelopes)}
    if with_key:
        decoded_columns["key"] = from_framed_avro("msg_key", registry.keys)
    status_sql = "CASE WHEN msg_value IS NULL THEN 'tombstone' WHEN envelope IS NULL THEN 'undecodable' ELSE 'ok' END"
    return messages.withColumns(decoded_columns).withColumn(
        "status", F.expr(status_sql)
    )


def decode_topic_envelopes(messages: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Return the successfully decoded envelopes, with their wide topic position as ``seq``."""
    decoded_df = decode_messages(messages, registry).filter("status = 'ok'")
    return decoded_df.select(
        wide_position_in_topic().alias("seq"), "envelope.*", "record_ts"
    )


def split_by_schema(
    messages: DataFrame, registry: SchemaRegistry
) -> dict[int, DataFrame]:
    """Split messages by envelope schema ID. The topic is read once and materialized, partitioned by that ID."""
    tagged_df = messages.drop("msg_key").withColumn(
        "schema_id", schema_id_of("msg_value")
    )
    with unless_set(messages.sparkSession, CONCURRENT_WRITERS_CONF):
        materialized_df = materialize(
            tagged_df.filter(F.col("schema_id").isin(list(registry.envelopes))),
            "schema_id",
        )
    return {
        schema_id: materialized_df.filter(F.col("schema_id") == schema_id)
        for schema_id in registry.envelopes
    }


def stream_kafka_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str, **options: str
) -> DataFrame:
    """Stream a Kafka topic from its earliest offsets. Requires the ``spark-sql-kafka`` package."""
    reader = spark.readStream.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    )
    reader = reader.options(
        subscribe=topic,
        startingOffsets="earliest",
        maxRecordsPerPartition=_RECORDS_PER_TASK,
    )
    return kafka_records_to_messages(reader.options(**options).load())


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Select and rename Kafka source columns to match the topic archive schema."""
    return records.selectExpr(
        "partition AS msg_partition",
        "offset AS msg_offset",
        "timestamp AS record_ts",
        "key AS msg_key",
        "value AS msg_value",
    )
