"""Read and write the clean stream: flattened changes with non-null keys, stored for downstream jobs.

Spark's file sink provides exactly-once writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowtide.envelope import CapturedTable
from rowtide.functions.buckets import DEFAULT_BUCKETS, bucket_sql
from rowtide.functions.times import event_time
from rowtide.operators.changes import flatten
from rowtide.streaming.runner import TRIGGER_INTERVAL, start_query
from rowtide.workspace import create_empty_df


def start_clean_stream(
    envelopes: DataFrame,
    table: CapturedTable,
    path: str,
    checkpoint: str,
    buckets: int = DEFAULT_BUCKETS,
    interval: str | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Write flattened changes with their ``event_time``, partitioned by the key's hash bucket.

    All changes for a key go to the same partition directory without being shuffled to a single task.
    """
    bucket = F.expr(bucket_sql(table.row_schema, table.keys, buckets))
    clean_df = flatten(envelopes, table, event_time().alias("event_time")).withColumn(
        "bucket", bucket
    )
    writer = (
        clean_df.writeStream.format("parquet")
        .partitionBy("bucket")
        .option("path", path)
    )
    return start_query(envelopes.sparkSession, writer, checkpoint, interval)


def get_clean_schema(spark: SparkSession, table: CapturedTable) -> StructType:
    flat_schema = flatten(create_empty_df(spark, table.envelope_schema), table).schema
    return (
        StructType([*flat_schema])
        .add("event_time", "timestamp")
        .add("bucket", "integer")
    )


def read_clean_stream(
    spark: SparkSession, path: str, table: CapturedTable
) -> DataFrame:
    """Read the committed rows of the clean stream as a batch, including the ``bucket`` column."""
    return spark.read.schema(get_clean_schema(spark, table)).parquet(path)


def stream_clean_changes(
    spark: SparkSession, path: str, table: CapturedTable
) -> DataFrame:
    """Stream the committed rows of the clean stream, without the ``bucket`` column."""
    return spark.readStream.schema(get_clean_schema(spark, table)[:-1]).parquet(
        path, recursiveFileLookup=True
    )
