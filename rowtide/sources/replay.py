"""Replay an archived log in arrival order to a job or a watched directory, for backfills and test runs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.files import FileSystemClient
from rowtide.functions.times import instant, now_ms
from rowtide.session import CONCURRENT_WRITERS_CONF, unless_set
from rowtide.workspace import TEMP_WRITE_OPTIONS


def split_by_arrival(
    log_df: DataFrame, boundaries_ms: Sequence[int]
) -> Iterator[DataFrame]:
    """Split the log at the given arrival times and yield each batch, including the remainder. No data is copied."""
    for boundary in map(instant, boundaries_ms):
        yield log_df.filter(F.col("record_ts") < boundary)
        log_df = log_df.filter(F.col("record_ts") >= boundary)
    yield log_df


def deliver(
    log_df: DataFrame, target_dir: str, boundaries_ms: Sequence[int]
) -> Iterator[str]:
    """Split the log at the given arrival times, and yield each delivery's path after moving it into ``target_dir``.

    The log is written once to a sibling staging directory, and each delivery is then moved in as a unit. A
    delivery with no rows is written as an empty Parquet file so that it still triggers a micro-batch.
    """
    fs = FileSystemClient(log_df.sparkSession, target_dir)
    staging_dir = fs.new_folder(target_dir.rpartition("/")[0], "staging-").path
    boundary_flags = (
        f"int(record_ts >= timestamp_millis({boundary}))" for boundary in boundaries_ms
    )
    deliveries_df = log_df.withColumn(
        "delivery", F.expr(" + ".join(["1", *boundary_flags]))
    )
    with unless_set(log_df.sparkSession, CONCURRENT_WRITERS_CONF):
        deliveries_df.write.options(**TEMP_WRITE_OPTIONS).partitionBy(
            "delivery"
        ).parquet(staging_dir)
    for delivery_id in range(1, len(boundaries_ms) + 2):
        staged_path = f"{staging_dir}/delivery={delivery_id}"
        target_path = f"{target_dir}/delivery-{delivery_id}"
        if not fs.exists(staged_path):
            log_df.limit(0).write.parquet(staged_path)
        fs.move(staged_path, target_path)
        yield target_path


def deliver_in_log_order(log_df: DataFrame, path: str, file_count: int) -> None:
    """Write the log as range-partitioned files that a rate-limited stream will read in log order.

    The file source orders by modification time, which is nondeterministic with parallel writers, so it is set
    explicitly after the write.
    """
    # Duplicate records tie on timestamp and position; adding the input partition ID lets a large group be split.
    partitioned_df = log_df.repartitionByRange(
        file_count, "record_ts", "seq", F.spark_partition_id()
    )
    partitioned_df.write.options(**TEMP_WRITE_OPTIONS).parquet(path)
    fs = FileSystemClient(log_df.sparkSession, path)
    file_names = fs.find(path, "part-*")
    base_mtime_ms = now_ms() - len(file_names)
    for index, file_name in enumerate(
        sorted(file_names, key=lambda name: int(name.split("-")[1]))
    ):
        fs.set_modified(f"{path}/{file_name}", base_mtime_ms + index)
