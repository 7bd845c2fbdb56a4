"""Compact the small files in a table's partitions into fewer, larger files."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.paths import parent_folders
from rowtide.lake.versioned import Commit, VersionedTable
from rowtide.operators.ordered import KeyedWindow, sum_before
from rowtide.operators.skew import lookup_join, get_shuffle_partitions
from rowtide.workspace import discarding_tables, materialize

ROWS_PER_FILE = 1_000_000
_MAX_FOLDERS_PER_PARTITION = 32


def data_files(
    table: VersionedTable,
    version: int | None = None,
    partitions: Iterable[str] | None = None,
) -> DataFrame:
    """Return ``file``, ``records`` and ``partition`` for a version's non-empty files, optionally filtered by partition."""
    commit = table.commit_at(version)
    counts_df = (
        table.read_with_files(partitions, commit.version)
        .groupBy(F.col("_file").alias("file"))
        .count()
    )
    # The path is URL-encoded, but "+" is literal and must not be decoded as a space.
    partition = F.url_decode(
        F.replace(parent_folders(len(commit.layout), "file"), F.lit("+"), F.lit("%2B"))
    )
    return counts_df.select(
        "file", F.col("count").alias("records"), partition.alias("partition")
    )


def compact(table: VersionedTable, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Compact each partition into the fewest files of at most ``rows_per_file`` rows, in a single commit.

    Already compacted partitions are skipped. Old files are retained for earlier versions, so an interrupted
    run does not affect readers. Returns each ``partition`` with its count of ``files`` before compaction.
    """
    head = table.head()
    files_df = materialize(data_files(table, head.version))
    stats_df = files_df.groupBy("partition").agg(
        F.count("*").alias("files"),
        F.sum("records").alias("total"),
        F.max("records").alias("largest"),
    )
    # Safe to collect: at most one row per partition, and the commit already lists every partition.
    to_compact = stats_df.filter(
        f"files > ceil(total / {rows_per_file}) OR largest > {rows_per_file}"
    ).collect()
    if to_compact:
        _rewrite_partitions(
            table,
            head,
            files_df,
            {row["partition"]: row["total"] for row in to_compact},
            rows_per_file,
        )
    return stats_df.select("partition", "files")


def compact_crowded(
    table: VersionedTable, most_folders: int = _MAX_FOLDERS_PER_PARTITION
) -> Commit:
    """Compact partitions with at least ``most_folders`` directories, e.g. from per-batch appends. Others are not read."""
    head = table.head()
    fragmented = [
        name
        for name, directories in head.partitions.items()
        if len(directories) >= most_folders
    ]
    if not fragmented:
        return head
    with discarding_tables():
        files_df = materialize(data_files(table, head.version, fragmented))
        row_counts = dict(files_df.groupBy("partition").sum("records").collect())
        return _rewrite_partitions(
            table,
            head,
            files_df,
            {name: row_counts.get(name, 0) for name in fragmented},
            ROWS_PER_FILE,
        )


def _rewrite_partitions(
    table: VersionedTable,
    head: Commit,
    files_df: DataFrame,
    row_counts: Mapping[str, int],
    rows_per_file: int,
) -> Commit:
    """Rewrite the partitions in ``row_counts``, which maps each partition name to its row count."""
    partitions = list(row_counts)
    num_files = sum(math.ceil(count / rows_per_file) for count in row_counts.values())
    # A row's index in its partition is its index in its file plus the row count of the preceding files. This
    # determines its output file without sorting the partition, so many tasks can write a large partition.
    window = KeyedWindow.sampled(files_df, ["partition"], ["file"])
    offsets_df = window.annotate(
        files_df, _start=sum_before(F.col("records"))
    ).selectExpr("file AS _file", "partition AS _partition", "_start")
    repartitioned_df = lookup_join(
        table.read_with_files(partitions, head.version), offsets_df, ["_file"]
    ).repartition(
        min(num_files or 1, get_shuffle_partitions(table.spark)),
        "_partition",
        F.expr(f"(_start + _place) div {rows_per_file}"),
    )
    return table.replace_partitions(
        repartitioned_df.select(*head.struct().names), partitions, head, rows_per_file
    )
