"""Write change logs to the landing zone and read the landed files back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.envelope import ALL_OPS
from rowtide.functions.json_values import ALLOW_DUPLICATE_KEYS_CONF
from rowtide.functions.times import HOURLY_LAYOUT, epoch_ms
from rowtide.operators.changes import either_image, image_columns, without_tombstones
from rowtide.operators.latest import last_known_values
from rowtide.plans.dataset import CUSTOMERS, read_table
from rowtide.session import unless_set
from rowtide.sinks.landing import (
    land_avro_by_field,
    land_hourly,
    land_json_by_field,
    land_with_quarantine,
)
from rowtide.sources.json_lines import (
    line_position,
    build_object_inventory,
    parse_envelopes,
)
from rowtide.sources.landed import read_hours
from rowtide.workspace import new_workspace, save


def scan_hour_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-12-31 20:00",
    end: str = "2025-01-01 04:00",
) -> DataFrame:
    """Write the log partitioned by hour and read back only the partitions in ``[start, end)``."""
    log_df = read_table(spark, data_dir, "change_log")
    path = f"{new_workspace(spark, 'hours')}/landed"
    land_hourly(log_df, path, records_per_file=0)
    range_df = read_hours(spark, path, log_df.schema, epoch_ms(start), epoch_ms(end))
    return range_df.select("seq", either_image("ID"), "op", "ts_ms", *HOURLY_LAYOUT)


def land_json_by_op(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the envelopes as JSON Lines partitioned by op and read them back with their partition folder."""
    log_df = without_tombstones(read_table(spark, data_dir, "change_log"))
    landed_df = land_json_by_field(
        log_df, f"{new_workspace(spark, 'json')}/landed", "op", ALL_OPS
    )
    return landed_df.select(
        "seq", *image_columns("ID", "NAME"), "op", "ts_ms", "folder"
    )


def land_avro_by_op(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the envelopes as Avro partitioned by op and read them back with their partition folder."""
    log_df = without_tombstones(read_table(spark, data_dir, "change_log"))
    landed_df = land_avro_by_field(
        log_df, f"{new_workspace(spark, 'avro')}/landed", "op", ALL_OPS
    )
    return landed_df.select(
        "seq", *image_columns("ID", "NAME"), "op", "ts_ms", "folder"
    )


def ingest_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid JSON lines as typed changes and quarantine invalid lines with their raw text."""
    is_valid = F.col("status") == "ok"
    with unless_set(spark, ALLOW_DUPLICATE_KEYS_CONF):
        parsed_df = parse_envelopes(
            read_table(spark, data_dir, "json_lines"), CUSTOMERS
        )
        output_df = parsed_df.withColumn("body", F.when(~is_valid, F.col("body")))
        return land_with_quarantine(
            output_df, f"{new_workspace(spark, 'ingest')}/changes", is_valid
        ).drop("body")


def state_from_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current state from JSON records that have no log position, deriving their order from file names."""
    with unless_set(spark, ALLOW_DUPLICATE_KEYS_CONF):
        changes_df = parse_envelopes(
            read_table(spark, data_dir, "json_lines"), CUSTOMERS
        )
        state_df = last_known_values(
            changes_df.filter("id IS NOT NULL").withColumn("seq", line_position()),
            CUSTOMERS,
        )
        return save(state_df, f"{new_workspace(spark, 'json-state')}/customers")


def landed_object_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed JSON files with the offset gaps and overlaps between consecutive files in a partition."""
    return build_object_inventory(read_table(spark, data_dir, "json_lines"))
