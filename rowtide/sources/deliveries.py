"""An append-only log of the directories in which envelopes were delivered."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.files import FileSystemClient, SequentialJsonLog
from rowtide.workspace import create_empty_df


class DeliveryLog:
    """A log with one small entry per delivery, so the cost of adding or reading one is independent of log size.

    The log's version is the number of deliveries. Delivery directories are never modified.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._files = FileSystemClient(spark, self.root)
        if self._files.exists(f"{self.root}/_commits"):
            raise ValueError(f"{self.root} holds a table, not a log of deliveries")
        self._entries = SequentialJsonLog(self._files, f"{self.root}/entries")

    def version(self) -> int:
        return self._entries.last() + 1

    def add(self, path: str) -> None:
        """Register a directory of Parquet files, unless it is already registered.

        A claim on the next index is stored under the path's hash before the entry is written, so a crash between
        the two writes neither loses nor duplicates the delivery. If two writers race for the same index, one
        gets a ``FileExistsError``.
        """
        fs = FileSystemClient(self.spark, path)
        if not fs.exists(path):
            raise FileNotFoundError(path)
        folder = fs.qualified(path)
        next_index = self.version()
        claims = SequentialJsonLog(
            self._files,
            f"{self.root}/claims/{hashlib.sha256(folder.encode()).hexdigest()}",
        )
        claimed_indexes = [
            claims.read(claim_number)["place"]
            for claim_number in range(claims.last() + 1)
        ]
        if not any(
            index < next_index and self._folder_at(index) == folder
            for index in claimed_indexes
        ):
            claims.write(len(claimed_indexes), {"place": next_index})
            self._entries.write(next_index, {"folder": folder})

    def read(self, start_version: int, end_version: int) -> DataFrame:
        """Read the envelopes delivered after ``start_version``, up to and including ``end_version``."""
        folders = list(map(self._folder_at, range(start_version, end_version)))
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _folder_at(self, index: int) -> str:
        return self._entries.read(index)["folder"]
