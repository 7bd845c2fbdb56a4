"""Offset and watermark operators for topics and logs: gap detection, fixed-size chunking and consumer lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.envelope import CapturedTable
from rowtide.functions.times import floor_to_multiple
from rowtide.operators.changes import record_dedup_key
from rowtide.operators.latest import latest_per_key
from rowtide.operators.ordered import KeyedWindow, first_after, sum_before
from rowtide.workspace import materialize


def missing_offsets(messages: DataFrame) -> DataFrame:
    """Return the offset gaps between consecutive messages in each partition."""
    offsets = messages.select("msg_partition", "msg_offset")
    window = KeyedWindow.sampled(offsets, ["msg_partition"], ["msg_offset"])
    return (
        window.annotate(offsets, following=first_after(F.col("msg_offset")))
        .filter("following - 1 > msg_offset")
        .selectExpr(
            "msg_partition",
            "msg_offset + 1 AS gap_start",
            "following - 1 AS gap_end",
            "following - msg_offset - 1 AS missing",
        )
    )


def with_chunk_start(messages: DataFrame, chunk_size: int) -> DataFrame:
    """Split each partition into offset-ordered chunks of ``chunk_size`` and add each chunk's ``start_offset``.

    All rows of a chunk end up in the same task.
    """
    window = KeyedWindow.sampled(messages, ["msg_partition"], ["msg_offset"])
    numbered_df = window.annotate(messages, earlier=sum_before(F.lit(1)))
    chunk_window = Window.partitionBy(
        "msg_partition", F.expr(f"earlier div {chunk_size}")
    )
    return numbered_df.select(
        *messages.columns, F.min("msg_offset").over(chunk_window).alias("start_offset")
    )


def reader_lag(
    messages: DataFrame, commits: DataFrame, block_size: int = 1 << 20
) -> DataFrame:
    """Return the committed offset, end offset, lag and backlog for each consumer group and partition.

    Messages are pre-aggregated into offset blocks. The backlog is the full blocks after the committed offset
    plus the remainder of the block containing it, so only that block needs a row-level join.
    """
    messages = messages.select(
        "msg_partition",
        "msg_offset",
        "record_ts",
        floor_to_multiple("msg_offset", block_size).alias("block"),
    )
    backlog_aggs = [
        F.count("*").alias("pending"),
        F.min("record_ts").alias("oldest_pending_ts"),
    ]
    blocks = messages.groupBy("msg_partition", "block").agg(
        *backlog_aggs, F.expr("max(msg_offset) + 1 AS end_offset")
    )

    consumer_keys = ["group_name", "msg_partition"]
    partitions = messages.agg(F.collect_set("msg_partition")).scalar()
    group_partitions = (
        commits.select("group_name").distinct().withColumn("partitions", partitions)
    )
    group_partitions = group_partitions.select(
        "group_name", F.explode("partitions").alias("msg_partition")
    )
    latest_commits = latest_per_key(
        commits.unionByName(group_partitions, allowMissingColumns=True),
        consumer_keys,
        ["commit_ts", "committed_offset"],
    )
    offset_cols = [*consumer_keys, "committed_offset"]
    consumer_offsets = materialize(latest_commits.select(*offset_cols))

    is_unread_block = F.expr("committed_offset IS NULL OR block > committed_offset")
    full_block_backlog = consumer_offsets.join(blocks, "msg_partition").withColumns(
        {
            name: F.when(is_unread_block, F.col(name))
            for name in ("pending", "oldest_pending_ts")
        }
    )
    partial_block_backlog = (
        consumer_offsets.withColumn(
            "block", floor_to_multiple("committed_offset", block_size)
        )
        .join(messages, ["msg_partition", "block"])
        .filter("msg_offset >= committed_offset")
        .groupBy(*offset_cols)
        .agg(*backlog_aggs)
    )
    return (
        full_block_backlog.unionByName(partial_block_backlog, allowMissingColumns=True)
        .groupBy(*offset_cols)
        .agg(
            F.expr("max(end_offset) AS end_offset"),
            F.expr("max(end_offset) - committed_offset AS offset_lag"),
            F.expr("zeroifnull(sum(pending)) AS pending"),
            F.expr("min(oldest_pending_ts) AS oldest_pending_ts"),
        )
        .select(
            *consumer_keys,
            "end_offset",
            "committed_offset",
            "offset_lag",
            "pending",
            "oldest_pending_ts",
        )
    )


def get_stored_watermark(
    watermarks: DataFrame,
    table_name: str | None,
    column: str = "last_ts",
    default: int | None = 0,
) -> int | None:
    """Return the highest watermark for ``table_name`` (all tables if None), or ``default`` if none is stored."""
    filtered_df = (
        watermarks
        if table_name is None
        else watermarks.filter(F.col("table_name") == table_name)
    )
    max_row = filtered_df.select(column).dropna().orderBy(F.desc(column)).first()
    return default if max_row is None else max_row[0]


def mark_lag(
    envelopes: DataFrame, table: CapturedTable, watermark_ms: int
) -> DataFrame:
    """Return one row with the log's row count and latest event time, and the watermark's lag and backlog."""
    return envelopes.select("ts_ms", record_dedup_key(table)).select(
        F.lit(table.name).alias("table_name"),
        F.lit(watermark_ms).cast("long").alias("last_ts"),
        F.expr("count(*) AS log_rows"),
        F.expr("zeroifnull(max(ts_ms)) AS max_ts"),
        F.expr(f"greatest(zeroifnull(max(ts_ms)) - ({watermark_ms}), 0) AS lag_ms"),
        F.expr(f"count(DISTINCT if(ts_ms > {watermark_ms}, record, NULL)) AS pending"),
    )
