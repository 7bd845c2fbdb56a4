"""Build change envelopes from table snapshots when no change log is available."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rowtide.envelope import CapturedTable
from rowtide.functions.times import instant
from rowtide.operators.merge import diff_states

FETCH_ROWS = 100_000


def snapshot_envelopes(
    df: DataFrame, table: CapturedTable, taken_ms: int, seq: int = 0
) -> DataFrame:
    """Return one snapshot read envelope per row, all at log position ``seq``.

    To place the snapshot after an existing log, pass the result of ``get_next_position`` as ``seq``.
    A snapshot occupies a single position regardless of its row count, so every later change sorts after it.
    """
    image = F.struct(
        *(F.col(field.lower()).alias(field) for field in table.image.names)
    )
    return _to_envelopes(
        df.select(image.alias("after"), F.lit("r").alias("op")), table, taken_ms, seq
    )


def diff_envelopes(
    old: DataFrame, new: DataFrame, table: CapturedTable, taken_ms: int, seq: int = 0
) -> DataFrame:
    """Diff two snapshots into create, update and delete envelopes with before and after images."""
    return _to_envelopes(
        diff_states(old, new, table).select("before", "after", "op"),
        table,
        taken_ms,
        seq,
    )


def _to_envelopes(
    changes: DataFrame, table: CapturedTable, taken_ms: int, seq: int
) -> DataFrame:
    # Keys are unique, so envelopes with the same position need no tiebreaker.
    metadata_columns = {
        "seq": F.lit(seq),
        "ts_ms": F.lit(taken_ms),
        "record_ts": instant(taken_ms),
    }
    return changes.withColumns(metadata_columns).to(
        replace(table, position=LongType()).envelope_schema
    )


def get_latest_export(exports: DataFrame) -> tuple[DataFrame, int | None]:
    """Return the latest export's rows and its timestamp in epoch milliseconds, rounded up.

    If there are no exports, return an empty DataFrame and ``None``.
    """
    latest_micros = exports.agg(F.unix_micros(F.max("export_ts"))).first()[0]
    if latest_micros is None:
        return exports.limit(0).drop("export_ts"), None
    latest_df = exports.filter(
        F.col("export_ts") == F.timestamp_micros(F.lit(latest_micros))
    )
    return latest_df.drop("export_ts"), -(-latest_micros // 1000)


def read_database_table(
    spark: SparkSession,
    url: str,
    table_name: str,
    key: str,
    num_partitions: int = 8,
    **options: str,
) -> DataFrame:
    """Read a source table over JDBC in parallel, range-partitioned on the integer column ``key``."""
    reader = (
        spark.read.format("jdbc")
        .options(url=url, fetchsize=FETCH_ROWS)
        .options(**options)
    )
    bounds_query = (
        f"(SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {table_name}) bounds"
    )
    min_key, max_key = reader.option("dbtable", bounds_query).load().first()
    if min_key is not None:
        reader = reader.options(
            partitionColumn=key,
            lowerBound=int(min_key),
            upperBound=int(max_key),
            numPartitions=num_partitions,
        )
    return reader.option("dbtable", table_name).load()
