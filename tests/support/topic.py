"""Synthetic Kafka topic messages for ``PEOPLE``."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from rowtide.sources.topic import SchemaRegistry
from tests.support import avro
from tests.support.rows import Envelope

REGISTRY = SchemaRegistry(avro.KEY_SCHEMAS, avro.ENVELOPE_SCHEMAS)


def make_registry_rows(
    schemas_by_subject: Mapping[str, Mapping[int, Any]],
) -> list[dict[str, Any]]:
    """Build schema registry table rows from schemas keyed by subject and schema ID."""
    return [
        {
            "schema_id": schema_id,
            "subject": subject,
            "schema_version": version,
            "schema_json": json.dumps(schema),
        }
        for subject, schemas in schemas_by_subject.items()
        for version, (schema_id, schema) in enumerate(schemas.items(), start=1)
    ]


def make_topic_messages(
    envelopes: Iterable[Envelope], schema_id: int = 2
) -> list[dict[str, Any]]:
    """Build keyless messages in a single partition, using each envelope's ``seq`` as its offset."""
    return [
        {
            "msg_partition": 0,
            "msg_offset": envelope["seq"],
            "record_ts": envelope["record_ts"],
            "msg_value": avro.encode_confluent_message(
                schema_id, avro.ENVELOPE_SCHEMAS[schema_id], envelope
            ),
        }
        for envelope in envelopes
    ]
