from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from rowtide.functions.times import to_datetime
from rowtide.sinks.landing import land_by_schema, land_hourly, land_in_chunks, land_once
from rowtide.sources.landed import read_landed
from rowtide.sources.topic import MESSAGE_COLUMNS
from tests.support import avro
from tests.support.rows import collect_multiset, make_df
from tests.support.topic import REGISTRY


def test_land_once_is_atomic_and_idempotent(spark, tmp_path):
    df, path = spark.range(4), f"{tmp_path}/snapshot"
    with pytest.raises(PySparkException):
        land_once(
            df.selectExpr("if(id = 3, raise_error('staged by the test'), id) AS id"),
            path,
        )
    assert [land_once(df, path), land_once(df, path)] == [True, False]
    assert collect_multiset(
        read_landed(spark, str(tmp_path), df.schema)
    ) == collect_multiset(df)


def test_skewed_hour_partition_of_duplicates_uses_multiple_write_tasks(spark, tmp_path):
    def get_task_ids(hour):
        return {
            file.name.split("-")[1]
            for file in tmp_path.glob(f"landed/*/*/*/hour={hour}/*.parquet")
        }

    log_df = spark.range(0, 300_010, 1, 8).selectExpr(
        "greatest(id, 299999) AS seq",
        "timestamp_seconds(id div 300000 * 3600) AS record_ts",
    )
    land_hourly(log_df, f"{tmp_path}/landed", records_per_file=0)
    assert len(get_task_ids("00")) > 1 == len(get_task_ids("01"))
    assert read_landed(spark, f"{tmp_path}/landed", log_df.schema).count() == 300_010


def test_writes_one_file_per_chunk_sorted_by_offset(large, tmp_path):
    offsets = [3 * i for i in range(70)]
    messages = [
        (4, offset, to_datetime(0), None, bytes([offset]))
        for offset in reversed(offsets)
    ]
    land_in_chunks(
        make_df(large, MESSAGE_COLUMNS, messages),
        f"{tmp_path}/archive",
        records_per_chunk=30,
    )
    for start in (0, 30, 60):
        (file,) = tmp_path.glob(
            f"archive/msg_partition=4/start_offset={offsets[start]}/*.parquet"
        )
        assert b"".join(pq.ParquetFile(file).read()["msg_value"].to_pylist()) == bytes(
            offsets[start : start + 30]
        )


def test_land_by_schema_preserves_fields_and_types_per_schema_version(spark, tmp_path):
    create_event = {"after": {"ID": 1, "NAME": "Ann"}, "op": "c"}
    payloads = {
        schema_id: avro.encode_confluent_message(schema_id, schema, create_event)
        for schema_id, schema in REGISTRY.envelopes.items()
    }
    messages = [
        (0, offset, to_datetime(0), None, payload)
        for offset, payload in payloads.items()
    ]
    land_by_schema(make_df(spark, MESSAGE_COLUMNS, messages), REGISTRY, str(tmp_path))
    assert [
        dict(spark.read.parquet(f"{tmp_path}/schema_id={schema_id}").dtypes)["after"]
        for schema_id in (2, 4)
    ] == [
        "struct<ID:int,NAME:string>",
        "struct<ID:bigint,EMAIL:string,NAME:string>",
    ]
