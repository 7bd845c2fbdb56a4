"""Compare plans that cannot be expressed in SQL with pure Python reference implementations on the same rows."""

from __future__ import annotations

import json
import re
from itertools import batched
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from rowtide.plans import merging
from rowtide.plans.basics_sql import INCREMENTAL_CHANGES, LATEST_CHANGE
from rowtide.plans.landing_sql import LANDED_OBJECT_INVENTORY
from rowtide.plans.loading_sql import INCREMENTAL_BATCH_JOB
from rowtide.plans.merging_sql import BATCH_AUDIT
from tests.support import avro
from tests.support.models import three_clause_merge
from tests.support.rows import names


@pytest.fixture
def messages(tables):
    """Return the topic messages with decoded ``key`` and ``change`` fields, each None if it cannot be decoded."""
    schemas = {
        row["schema_id"]: json.loads(row["schema_json"])
        for row in tables.rows("FROM registry_schemas")
    }
    key_schemas = {1: schemas.pop(1)}
    return [
        {
            **row,
            "key": avro.unframed(row["msg_key"], key_schemas),
            "change": avro.unframed(row["msg_value"], schemas),
        }
        for row in tables.rows("FROM topic_messages")
    ]


def position(message):
    return message["msg_partition"], message["msg_offset"]


def flatten_change(change):
    change = change or {}
    image_values = (
        (change.get(side) or {}).get(field)
        for side in ("before", "after")
        for field in ("ID", "NAME")
    )
    return *image_values, change.get("op"), change.get("ts_ms")


def coalesce_image_field(change, field, parse=lambda value: value):
    images = (change.get(side) for side in ("after", "before"))
    values = (parse(image.get(field)) for image in images if isinstance(image, dict))
    return next((value for value in values if value is not None), None)


def parse_json_line(line):
    def parse_long(value):
        number = (
            int(value)
            if isinstance(value, str) and re.fullmatch("[0-9]+", value)
            else value
        )
        return number if type(number) is int and -(2**63) <= number < 2**63 else None

    def parse_string(value):
        return value if isinstance(value, str) else None

    try:
        change = json.loads(line, parse_constant=int)
    except ValueError:
        change = []
    if not isinstance(change, dict):
        return "tombstone" if change is None else "malformed", None, None, None, None
    key = coalesce_image_field(change, "ID", parse_long)
    op = parse_string(change.get("op"))
    status = "no_id" if key is None else "no_op" if op is None else "ok"
    return (
        status,
        key,
        coalesce_image_field(change, "NAME", parse_string),
        op,
        parse_long(change.get("ts_ms")),
    )


def test_rate_limited_merge_matches_reference_model_on_staged_files(spark, folders):
    def read_changes(files):
        envelopes = (
            envelope for file in files for envelope in pq.read_table(file).to_pylist()
        )
        return [
            envelope
            | {
                "id": coalesce_image_field(envelope, "ID"),
                "name": coalesce_image_field(envelope, "NAME"),
            }
            for envelope in envelopes
        ]

    target_df = merging.stream_merge_file_paced(spark, str(folders["awkward"]))
    work_dir = Path(urlparse(target_df.inputFiles()[0]).path.rpartition("/target/")[0])
    backlogs = (
        sorted(work_dir.glob(f"landed/{name}-backlog/part-*"))
        for name in ("first", "second")
    )
    expected = three_clause_merge(
        read_changes(files) for backlog in backlogs for files in batched(backlog, 10)
    )
    assert names(target_df) == {key: name for key, (name, _) in expected.items()}
