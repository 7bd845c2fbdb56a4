"""Scratch storage in the cluster's shared checkpoint directory, where data survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.files import FileSystemClient, OwnedDirectory
from rowtide.session import COALESCE_CACHED_CONF, unless_set

# Dictionary encoding is not worth its cost for Parquet files that are read only once or twice.
TEMP_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}

_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, OwnedDirectory] = (
    WeakKeyDictionary()
)
_SCOPED_FOLDERS: ContextVar[list[OwnedDirectory]] = ContextVar("folders_of_block")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowtide-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return the path of a new working directory for a single job run."""
    parent_dir = f"{get_checkpoint_dir(spark)}/rowtide"
    return FileSystemClient(spark, parent_dir).new_folder(parent_dir, f"{prefix}-").path


def save(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write the rows to a new Parquet directory and return a DataFrame that reads from it."""
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Truncate lineage by writing a temporary table, kept until it is released or the application exits.

    This gives Spark accurate size statistics, so a join broadcasts the table exactly when it is under
    the broadcast threshold and can split skewed partitions otherwise.
    """
    parent_dir = f"{get_checkpoint_dir(rows.sparkSession)}/rowtide"
    directory = FileSystemClient(rows.sparkSession, parent_dir).new_folder(
        parent_dir, "step-"
    )
    _SCOPED_FOLDERS.get([]).append(directory)
    rows.write.options(**TEMP_WRITE_OPTIONS).partitionBy(*partition_by).parquet(
        directory.path
    )
    directory.remove_on_exit()
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(directory.path)
    _MATERIALIZED_FOLDERS[materialized_df] = directory
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files of ``materialize`` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if directory := _MATERIALIZED_FOLDERS.pop(df, None):
            directory.remove()


@contextmanager
def discarding_tables() -> Iterator[None]:
    """Delete all tables this thread materialized in the block on exit, even on error. Save any results first."""
    directories: list[OwnedDirectory] = []
    token = _SCOPED_FOLDERS.set(directories)
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for directory in directories:
            directory.remove()


class AppendOnlyTable:
    """A materialized table that supports repeated appends without rewriting data or growing the query plan."""

    def __init__(self, rows: DataFrame) -> None:
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._files = []
        self.append(rows)

    def append(self, rows: DataFrame) -> None:
        """Append rows, matching columns by position, and expose them as ``newest``."""
        self.newest = materialize(rows.toDF(*self._schema.names))
        self._files += self.newest.inputFiles()

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*self._files)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    with unless_set(rows.sparkSession, COALESCE_CACHED_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.sql(build_empty_table_sql(schema))


def build_empty_table_sql(schema: StructType) -> str:
    return f"SELECT nothing.* FROM (SELECT CAST(NULL AS STRUCT<{schema.toNullable().toDDL()}>) AS nothing) WHERE false"
