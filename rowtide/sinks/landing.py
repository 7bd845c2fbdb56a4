"""Write change logs and topics to files. Each function creates a new directory and never overwrites an existing one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.files import FileSystemClient
from rowtide.functions.avro import from_framed_avro
from rowtide.functions.paths import parent_folders
from rowtide.functions.times import HOURLY_LAYOUT, hourly_partition_columns
from rowtide.operators.offsets import with_chunk_start
from rowtide.operators.skew import HotKeys
from rowtide.session import (
    CONCURRENT_WRITERS_CONF,
    PARALLEL_SMALL_WRITES_CONF,
    unless_set,
)
from rowtide.sources.topic import SchemaRegistry, split_by_schema

# Suitable for low-volume change streams. Pass 0 (no limit) when landing a large log.
RECORDS_PER_FILE = 500
# The fully qualified class name resolves without the package that registers the "avro" short name.
_AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def land_hourly(
    envelopes: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write Parquet partitioned by UTC arrival time as ``year=/month=/day=/hour=``.

    A low-volume hour is written by one task, while a skewed hour is salted across all tasks. Adaptive execution
    alone would split it by byte size, which can still leave one task with thousands of small files to write.
    """
    df = envelopes.withColumns(hourly_partition_columns())
    # Include the input partition ID in each row so that even duplicate records can get different salts.
    salted_df = HotKeys.find(df, list(HOURLY_LAYOUT)).deal(
        df.withColumn("_lane", F.spark_partition_id()), "_lane"
    )
    balanced_df = salted_df.hint("rebalance", *HOURLY_LAYOUT, "_lane").drop("_lane")
    writer = balanced_df.sortWithinPartitions(*HOURLY_LAYOUT, "seq").write.option(
        "maxRecordsPerFile", records_per_file
    )
    with unless_set(envelopes.sparkSession, PARALLEL_SMALL_WRITES_CONF):
        writer.partitionBy(*HOURLY_LAYOUT).parquet(path)


def land_json_by_field(
    df: DataFrame, path: str, field: str, values: Sequence[str]
) -> DataFrame:
    """Write JSON Lines partitioned by ``field``, routing anything not in ``values`` to ``<field>=other``.

    Each record retains the field's original value. Returns the written rows with a ``folder`` column.
    """
    timestamp_options = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    }
    json_line = F.to_json(F.struct(*df.columns), timestamp_options).alias("_line")
    with unless_set(df.sparkSession, CONCURRENT_WRITERS_CONF):
        df.select(
            json_line, _partition_value_or_other(field, values).alias(field)
        ).write.partitionBy(field).text(path)
    reader = df.sparkSession.read.schema(df.schema).options(
        mode="FAILFAST", **timestamp_options
    )
    return reader.json(path, recursiveFileLookup=True).withColumn(
        "folder", parent_folders(1)
    )


def land_avro_by_field(
    df: DataFrame, path: str, field: str, values: Sequence[str]
) -> DataFrame:
    """Like ``land_json_by_field``, but write Avro container files partitioned as ``<field>_group=<value>``."""
    group_col = f"{field}_group"
    with unless_set(df.sparkSession, CONCURRENT_WRITERS_CONF):
        df.withColumn(group_col, _partition_value_or_other(field, values)).write.format(
            _AVRO_FORMAT
        ).partitionBy(group_col).save(path)
    landed_df = (
        df.sparkSession.read.format(_AVRO_FORMAT)
        .schema(df.schema)
        .load(path, recursiveFileLookup=True)
    )
    return landed_df.withColumn("folder", parent_folders(1))


def _partition_value_or_other(field: str, values: Sequence[str]) -> Column:
    return F.when(F.col(field).isin(*values), F.col(field)).otherwise("other")


def land_in_chunks(
    messages: DataFrame, path: str, records_per_chunk: int = RECORDS_PER_FILE
) -> DataFrame:
    """Archive raw messages, excluding tombstones, under ``msg_partition=/start_offset=``.

    Returns the messages with their chunk start offsets, recomputed to avoid listing many partition directories.
    """
    chunked_df = with_chunk_start(
        messages.filter("msg_value IS NOT NULL"), records_per_chunk
    )
    partition_cols = ["msg_partition", "start_offset"]
    chunked_df.sortWithinPartitions(*partition_cols, "msg_offset").write.partitionBy(
        *partition_cols
    ).parquet(path)
    return chunked_df


def land_by_schema(
    messages: DataFrame, registry: SchemaRegistry, path: str
) -> DataFrame:
    """Write each decodable message under ``schema_id=`` using its writer schema's fields and types.

    Returns all schema versions as one DataFrame, read with the merged envelope schema.
    """
    metadata_cols = ["msg_partition", "msg_offset", "record_ts"]
    for schema_id, df in split_by_schema(messages, registry).items():
        decoded_df = df.withColumn(
            "envelope",
            from_framed_avro("msg_value", {schema_id: registry.envelopes[schema_id]}),
        )
        envelopes = decoded_df.filter("envelope IS NOT NULL").select(
            *metadata_cols, "envelope.*"
        )
        envelopes.write.parquet(f"{path}/schema_id={schema_id}")
    merged_schema = StructType(
        [*messages.select(*metadata_cols).schema, *registry.envelope_type]
    ).add("schema_id", "long")
    return messages.sparkSession.read.schema(merged_schema).parquet(path)


def land_with_quarantine(df: DataFrame, path: str, is_valid: Column) -> DataFrame:
    """Write rows to ``outcome=accepted`` or ``outcome=quarantined`` in one pass, and read both partitions back."""
    outcome = F.when(is_valid, "accepted").otherwise("quarantined")
    with unless_set(df.sparkSession, CONCURRENT_WRITERS_CONF):
        df.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(
        path, recursiveFileLookup=True
    )


def land_once(df: DataFrame, path: str) -> bool:
    """Atomically write ``df`` to ``path`` unless it already exists. Returns whether this call wrote the data."""
    fs = FileSystemClient(df.sparkSession, path)
    if fs.exists(path):
        return False
    # Readers of the parent directory ignore names that start with an underscore.
    staging_dir = fs.new_folder(path.rpartition("/")[0], "_draft-").path
    df.write.parquet(staging_dir)
    fs.move(staging_dir, path)
    return True
