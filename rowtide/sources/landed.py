"""Read a landed change log in full, by hourly partition range, or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from rowtide.files import FileSystemClient
from rowtide.functions.positions import (
    WIDE_POSITION_SCHEMA,
    position_in_files,
    wide_position_in_files,
)
from rowtide.functions.times import MAX_TIMESTAMP_MS, HOURLY_LAYOUT, to_datetime
from rowtide.workspace import create_empty_df

FILES_PER_BATCH = 10


def read_landed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all Parquet files under ``path``.

    Fields are matched by name. Missing fields are null, and narrower numeric types are widened.
    """
    return _with_position(
        spark.read.schema(_to_storage_schema(schema)).parquet(
            path, recursiveFileLookup=True
        ),
        schema,
    )


def stream_landed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new files under ``path``, oldest first.

    If ``files_per_batch`` is None, each micro-batch reads all new files.
    """
    reader = spark.readStream.schema(_to_storage_schema(schema)).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_position(reader.parquet(path), schema)


def read_hours(
    spark: SparkSession,
    path: str,
    schema: StructType,
    start_ms: int,
    end_ms: int = MAX_TIMESTAMP_MS,
) -> DataFrame:
    """Read the hourly partitions overlapping ``[start_ms, end_ms)``, with year, month, day and hour columns.

    ``path`` must be either the output of a topic landing job (only committed files are read) or a directory of
    ``year=`` partitions (only the days in range are listed). Any other layout raises ``ValueError``.
    """
    fs = FileSystemClient(spark, path)
    first_ts = to_datetime(start_ms)
    last_ts = to_datetime(end_ms - 1)
    if not fs.exists(path):
        raise FileNotFoundError(path)
    schema = StructType(
        [
            *schema,
            *(
                StructField(partition_col, IntegerType())
                for partition_col in HOURLY_LAYOUT
            ),
        ]
    )
    if fs.exists(f"{path}/_spark_metadata"):
        fs.expect_only(path, "status=")
        df = (
            spark.read.schema(_to_storage_schema(schema).add("status", "string"))
            .parquet(path)
            .filter("status = 'ok'")
        )
    else:
        fs.expect_only(path, "year=")
        bounds = [f"{ts:year=%Y/month=%m/day=%d}" for ts in (first_ts, last_ts)]
        day_paths = [
            f"{path}/{day}"
            for day in fs.find(path, "year=*/month=*/day=*")
            if bounds[0] <= day <= bounds[1]
        ]
        if not day_paths:
            return create_empty_df(spark, schema)
        df = (
            spark.read.schema(_to_storage_schema(schema))
            .option("basePath", path)
            .parquet(*day_paths)
        )
    in_range = f"((year * 100L + month) * 100 + day) * 100 + hour BETWEEN {first_ts:%Y%m%d%H} AND {last_ts:%Y%m%d%H}"
    return _with_position(df.filter(in_range), schema)


def get_next_position(spark: SparkSession, path: str) -> int:
    """Return the log's maximum ``seq`` plus one, or 0 if the log is empty or does not exist."""
    if not FileSystemClient(spark, path).exists(path):
        return 0
    positions = read_landed(spark, path, StructType().add("seq", "long"))
    return positions.selectExpr("zeroifnull(max(seq) + 1)").first()[0]


def _has_wide_position(schema: StructType) -> bool:
    return "seq" in schema.names and schema["seq"].dataType == WIDE_POSITION_SCHEMA


def _to_storage_schema(schema: StructType) -> StructType:
    """Return the on-disk schema. Files never store a wide position, only the columns it is derived from."""
    if not _has_wide_position(schema):
        return StructType([*schema])
    base_schema = StructType(
        [
            field
            for field in schema
            if field.name not in ("seq", "msg_offset", "msg_partition")
        ]
    )
    return (
        base_schema.add("seq", "long")
        .add("msg_offset", "long")
        .add("msg_partition", "integer")
    )


def _with_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Populate ``seq``, deriving it from the record's location for connector-landed envelopes, which lack one."""
    position = (
        wide_position_in_files() if _has_wide_position(schema) else position_in_files()
    ).alias("seq")
    return df.select(*(position if name == "seq" else name for name in schema.names))
