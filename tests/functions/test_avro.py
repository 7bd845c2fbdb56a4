"""Test the Avro decoder and encoder against a reference codec. All messages and corruptions are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from rowtide.functions.avro_encoding import to_framed_avro
from tests.support import avro
from tests.support.rows import make_df

SCHEMA = avro.record(
    "Row",
    small="int",
    big=["long", "null"],
    text=["null", "string"],
    inner=["null", avro.record("Inner", flag="boolean", blob="bytes")],
    again=["null", "Inner"],
)
_BOUNDARY_VALUES = [
    sign * 2**bits + offset
    for bits in range(64)
    for sign in (1, -1)
    for offset in (-1, 0)
]


def random_records(count):
    rng = random.Random(5)

    def make_inner_record():
        return rng.choice(
            [
                None,
                {
                    "flag": rng.random() < 0.5,
                    "blob": rng.randbytes(rng.choice([0, 3, 200])),
                },
            ]
        )

    return [
        {
            "small": rng.choice(
                [value for value in _BOUNDARY_VALUES if -(2**31) <= value < 2**31]
            ),
            "big": rng.choice(
                [
                    None,
                    *(value for value in _BOUNDARY_VALUES if -(2**63) <= value < 2**63),
                ]
            ),
            "text": rng.choice([None, "", "a\0b", "Zoë 🌿", "x" * 9000]),
            "inner": make_inner_record(),
            "again": make_inner_record(),
        }
        for _ in range(count)
    ]


def encode_records(spark, spark_schema, records, avro_schema):
    df = make_df(spark, spark_schema, records)
    return (
        df.select(to_framed_avro(F.struct("*"), df.schema, 7, avro_schema))
        .toArrow()[0]
        .to_pylist()
    )


def test_records_violating_schema_encode_as_null(spark):
    schema = avro.record("A", n="int", absent=["null", "string"])
    assert encode_records(spark, "n BIGINT", [(1,), (None,), (2**31,)], schema) == [
        b"\0\0\0\0\7\2\0",
        None,
        None,
    ]
    with pytest.raises(ValueError, match="requires a field n"):
        encode_records(spark, "other BIGINT", [], schema)
