"""Export tables sorted by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.skew import get_shuffle_partitions

# Spark pads file numbers to five digits; with more files, file name order would not match key order.
_MAX_FILES = 99_999


def export_in_order(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Write sorted Parquet files whose name order matches key order, and read them back with row numbers.

    ``row_no`` is a row's position in its file plus the row count of preceding files, so no single task sorts
    the whole table. ``total_records`` is the total row count.
    """
    spark = df.sparkSession
    sorted_df = df.repartitionByRange(
        min(get_shuffle_partitions(spark), _MAX_FILES), *keys
    ).sortWithinPartitions(*keys)
    sorted_df.write.option("maxRecordsPerFile", 0).parquet(path)

    exported_df = spark.read.schema(df.schema).parquet(path)
    indexed_df = exported_df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _place"
    )
    file_offsets = (
        indexed_df.groupBy("_file")
        .count()
        .selectExpr(
            "_file",
            "sum(count) OVER (ORDER BY _file) - count AS _earlier",
            "sum(count) OVER () AS total_records",
        )
    )
    numbered_df = indexed_df.join(F.broadcast(file_offsets), "_file")
    return numbered_df.select(
        F.expr("_earlier + _place + 1 AS row_no"), *df.columns, "total_records"
    )
