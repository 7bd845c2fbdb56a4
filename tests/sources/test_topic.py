from __future__ import annotations

import json

import pytest

from rowtide.functions.times import to_datetime
from rowtide.sources.topic import (
    REGISTRY_COLUMNS,
    SchemaRegistry,
    kafka_records_to_messages,
    decode_messages,
    split_by_schema,
)
from tests.support import avro
from tests.support.rows import collect_multiset, make_df
from tests.support.topic import REGISTRY


def test_decodes_kafka_records_with_schema_namespaces_annotations_and_source_block(
    spark,
):
    def make_envelope_schema(string_type, image_type_name):
        return avro.record(
            "Envelope",
            before=[
                "null",
                {**avro.record("Value", ID="int"), "namespace": "shop.people"},
            ],
            after=["null", image_type_name],
            source=avro.record(
                "Source", snapshot=[string_type, "null"], txId=["null", "string"]
            ),
            op="string",
        )

    schema_json = json.dumps(
        make_envelope_schema(
            {"type": "string", "doc": "true, last or false"}, "shop.people.Value"
        )
    )
    schemas_df = make_df(
        spark, REGISTRY_COLUMNS, [(300, "people-value", 1, schema_json)]
    )
    create_event = {
        "after": {"ID": 5},
        "source": {"snapshot": "false", "txId": "tx-1"},
        "op": "c",
    }
    record = (
        None,
        avro.encode_confluent_message(
            300, make_envelope_schema("string", "Value"), create_event
        ),
        3,
        9,
        to_datetime(0),
    )
    records_df = make_df(
        spark,
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP",
        [record],
    )

    decoded_df = decode_messages(
        kafka_records_to_messages(records_df),
        SchemaRegistry.load(schemas_df, "people-value"),
    )
    actual = collect_multiset(
        decoded_df,
        "msg_partition",
        "msg_offset",
        "envelope.after.ID",
        "envelope.source.txId",
    )
    assert actual == collect_multiset([(3, 9, 5, "tx-1")])


def test_registry_load_ignores_unrelated_subjects_and_rejects_unknown_subject(spark):
    # The unrelated subjects deliberately have invalid JSON schemas.
    unrelated_schemas = [
        (schema_id, f"other-{schema_id}-value", 1, "{")
        for schema_id in range(10, 12_000)
    ]
    schemas_df = make_df(
        spark,
        REGISTRY_COLUMNS,
        [
            *unrelated_schemas,
            (2, "people-value", 1, json.dumps(avro.ENVELOPE_SCHEMAS[2])),
        ],
    )
    assert SchemaRegistry.load(schemas_df, "people-value").envelopes == {
        2: avro.ENVELOPE_SCHEMAS[2]
    }
    with pytest.raises(LookupError, match="mistyped"):
        SchemaRegistry.load(schemas_df, "mistyped-value")


def test_split_by_schema_reads_topic_once(spark, tmp_path):
    spark.range(6).selectExpr("unhex(lpad(id, 10, '0')) AS msg_value").write.parquet(
        f"{tmp_path}/topic"
    )
    dfs_by_schema = split_by_schema(spark.read.parquet(f"{tmp_path}/topic"), REGISTRY)
    assert {
        schema_id: df.first().msg_value[-1] for schema_id, df in dfs_by_schema.items()
    } == {2: 2, 3: 3, 4: 4}
    assert not any(
        "/topic/" in file for df in dfs_by_schema.values() for file in df.inputFiles()
    )
