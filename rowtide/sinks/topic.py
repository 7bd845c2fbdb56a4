"""Serialize envelopes as the messages a CDC connector would produce, to populate or backfill a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.envelope import CapturedTable
from rowtide.functions.avro_encoding import to_framed_avro
from rowtide.functions.buckets import bucket_sql
from rowtide.operators.changes import either_image, all_not_null
from rowtide.operators.ordered import KeyedWindow, sum_before
from rowtide.sources.topic import MESSAGE_COLUMNS, SchemaRegistry
from rowtide.workspace import materialize, save


def write_topic_archive(
    envelopes: DataFrame,
    table: CapturedTable,
    registry: SchemaRegistry,
    path: str,
    partitions: int,
) -> DataFrame:
    """Encode distinct envelopes with the latest schemas, write them to ``<path>/messages`` and read them back.

    Messages are partitioned by key, offsets start at 0 in log order, and a tombstone follows each delete.
    Envelopes that cannot be encoded, such as those without an op, are written unchanged to ``<path>/rejected``.
    """
    encoded_df = materialize(
        _encode_messages(envelopes.distinct(), table, registry, partitions)
    )
    encoded_df.filter("rejected IS NOT NULL").select("rejected.*").write.parquet(
        f"{path}/rejected"
    )

    explode_sql = "posexplode(if(op = 'd', array(msg_value, NULL), array(msg_value))) AS (step, msg_value)"
    messages = encoded_df.filter("rejected IS NULL").selectExpr(
        "msg_partition", "seq", "record_ts", "msg_key", explode_sql
    )
    window = KeyedWindow.sampled(messages, ["msg_partition"], ["seq", "step"])
    messages_with_offsets = window.annotate(messages, msg_offset=sum_before(F.lit(1)))
    return save(
        messages_with_offsets.to(StructType.fromDDL(MESSAGE_COLUMNS)),
        f"{path}/messages",
    )


def _encode_messages(
    envelopes: DataFrame,
    table: CapturedTable,
    registry: SchemaRegistry,
    partitions: int,
) -> DataFrame:
    key_schema_id = max(registry.keys)
    value_schema_id = max(registry.envelopes)
    key = F.struct(*(F.col(field.lower()).alias(field) for field in table.key_fields))
    keyed_df = envelopes.select(
        F.struct("*").alias("envelope"), *map(either_image, table.key_fields)
    )
    return keyed_df.withColumns(
        {
            "msg_key": to_framed_avro(
                key,
                table.narrowed_to().image,
                key_schema_id,
                registry.keys[key_schema_id],
            ),
            "msg_value": to_framed_avro(
                F.col("envelope"),
                envelopes.schema,
                value_schema_id,
                registry.envelopes[value_schema_id],
            ),
        }
    ).select(
        F.expr(bucket_sql(table.row_schema, table.keys, partitions)).alias(
            "msg_partition"
        ),
        "msg_key",
        "msg_value",
        *(f"envelope.{name}" for name in ("seq", "op", "record_ts")),
        F.when(~all_not_null("msg_key", "msg_value"), F.col("envelope")).alias(
            "rejected"
        ),
    )
