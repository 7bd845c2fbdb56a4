"""Helpers to build small change logs and collect results as Python values. All names in the test data are fictional."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path
from typing import Any
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide import CapturedTable
from rowtide.functions.times import to_datetime
from rowtide.sources.landed import stream_landed
from rowtide.streaming.runner import MicroBatchJob

PEOPLE = CapturedTable(
    "people", StructType().add("ID", "long").add("NAME", "string"), ("ID",)
)

Envelope = dict[str, Any]


def change(
    seq: int,
    op: str | None,
    key: int | None,
    name: str | None,
    ts_ms: int | None,
    was: str | None = None,
) -> Envelope:
    """Build a CDC envelope for ``PEOPLE``. The before image holds ``name`` for a delete and ``was`` for an update."""
    before = {"d": {"ID": key, "NAME": name}, "u": {"ID": key, "NAME": was}}.get(op)
    after = None if op == "d" else {"ID": key, "NAME": name}
    return {
        "seq": seq,
        "before": before,
        "after": after,
        "op": op,
        "ts_ms": ts_ms,
        "record_ts": to_datetime(seq),
    }


def to_money_decimal(amount: str) -> Decimal:
    return Decimal(amount).quantize(Decimal("0.01"))


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Any]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(struct_type, rows), struct_type)


def make_change_log_df(
    spark: SparkSession, envelopes: Iterable[Envelope], table: CapturedTable = PEOPLE
) -> DataFrame:
    return make_df(spark, table.envelope_schema, envelopes)


def append_parquet_file(
    folder: Path, rows: Iterable[Any], schema: StructType = PEOPLE.envelope_schema
) -> Path:
    """Atomically add a new Parquet file to ``folder``."""
    folder.mkdir(parents=True, exist_ok=True)
    temp_path = folder / f".{uuid4().hex}.parquet"
    pq.write_table(_to_arrow_table(schema, rows), temp_path)
    return temp_path.rename(folder / temp_path.name[1:])


def feed(
    job: MicroBatchJob,
    spark: SparkSession,
    folder: Path,
    envelopes: Iterable[Envelope],
    table: CapturedTable = PEOPLE,
) -> None:
    """Write the envelopes to one landing file, then resume the job from its checkpoint to process all pending input."""
    append_parquet_file(folder / "landed", envelopes, table.envelope_schema)
    resume(job, spark, folder, table)


def resume(
    job: MicroBatchJob, spark: SparkSession, folder: Path, table: CapturedTable = PEOPLE
) -> None:
    stream_df = stream_landed(spark, str(folder / "landed"), table.envelope_schema)
    job.catch_up(stream_df, checkpoint=str(folder / "checkpoint"))


def collect_multiset(rows: DataFrame | Iterable[Any], *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, optionally selecting ``columns`` from a DataFrame."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


def names(df: DataFrame) -> dict[int, str | None]:
    """Return a mapping of ``id`` to ``name``, asserting that IDs are unique."""
    pairs = df.select("id", "name").collect()
    assert len(dict(pairs)) == len(pairs), f"repeated ids in {pairs}"
    return dict(pairs)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_arrow_table(schema: StructType, rows: Iterable[Any]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
