"""Views and catalog tables that track a table's latest commit, so readers can query it by name instead of path."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import TYPE_CHECKING, Any

from pyspark.sql import DataFrame, SparkSession

from rowtide.files import FileSystemClient, SequentialJsonLog
from rowtide.lake.catalog import TABLE_BRANCH, TABLE_ROOT, find_table_root
from rowtide.lake.versioned import VersionedTable
from rowtide.workspace import build_empty_table_sql

if TYPE_CHECKING:
    from rowtide.lake.keyed import KeyedTable


@dataclass(frozen=True)
class PublishedView:
    """A view of a table's latest commit, regardless of which writer made it.

    A qualified name like ``database.view`` is registered in the catalog and visible to other applications. An
    unqualified name creates a session-scoped temporary view, refreshed only by commits made through ``table``.
    """

    table: KeyedTable
    name: str
    columns: Sequence[str] = ("*",)
    where: str = "true"

    def publish(self) -> None:
        """Create or replace the view. Later commits refresh it automatically."""
        self.table.followers.add(
            self.name, {"columns": list(self.columns), "where": self.where}
        )

    def read(self) -> DataFrame:
        return self.table.spark.table(self.name)

    def drop(self) -> None:
        """Drop the view if it exists, leaving the backing table unchanged."""
        if "." in self.name:
            self.table.spark.sql(f"DROP VIEW IF EXISTS {self.name}")
        else:
            self.table.spark.catalog.dropTempView(self.name)


class DependentRelations:
    """The views and catalog tables backed by one branch of a table.

    Persistent relations are recorded alongside the commit log so that any writer can refresh them.
    """

    def __init__(self, table: VersionedTable) -> None:
        self._table, self._spark = table, table.spark
        self._notes = SequentialJsonLog(
            FileSystemClient(table.spark, table.root),
            f"{table.root}/_followers/{table.branch}",
        )
        self._temporary: dict[str, dict[str, Any]] = {}

    def add(self, name: str, view: dict[str, Any] | None) -> None:
        """Register a view using the ``columns`` and ``where`` in ``view``, or an external table if it is None."""
        if "." not in name:
            self._temporary[name] = view
        elif (name, view) not in (registered := self._recorded()).items():
            self._notes.write(self._notes.last() + 1, registered | {name: view})
        self._point(name, view)

    def refresh(self) -> None:
        """Move all to the newest commit, except those that were dropped or given to another table since."""
        for name, view in self._temporary.items():
            if self._spark.catalog.tableExists(name):
                self._point(name, view)
        for name, view in self._recorded().items():
            if find_table_root(self._spark, name) == (
                self._table.root,
                self._table.branch,
            ):
                self._point(name, view)

    def _recorded(self) -> dict[str, Any]:
        last_index = self._notes.last()
        return self._notes.read(last_index) if last_index >= 0 else {}

    def _point(self, name: str, view: dict[str, Any] | None) -> None:
        spark, table = self._spark, self._table
        if "." not in name:
            table.read().filter(view["where"]).select(
                *view["columns"]
            ).createOrReplaceTempView(name)
            return
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.rpartition('.')[0]}")
        properties = f"TBLPROPERTIES ({TABLE_ROOT!r} = {table.root!r}, {TABLE_BRANCH!r} = {table.branch!r})"
        if view is None:
            self._point_table(name, properties)
            return
        query = f"SELECT {', '.join(view['columns'])} FROM ({_build_snapshot_sql(table)}) WHERE {view['where']}"
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER VIEW {name} AS {query}")
            spark.sql(f"ALTER VIEW {name} SET {properties}")
        else:
            spark.sql(f"CREATE VIEW {name} {properties} AS {query}")

    def _point_table(self, name: str, properties: str) -> None:
        """Point an external Parquet table at the latest commit by atomically updating its single location."""
        spark, head = self._spark, self._table.head()
        if len(head.folders()) > 1:
            raise ValueError(
                f"{name} cannot show a table of several folders; drop it and publish a view"
            )
        location = next(iter(head.folders()), f"{self._table.root}/data/none")
        schema_ddl = head.struct().toDDL()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet LOCATION {location!r} {properties}"
        )
        spark.sql(f"ALTER TABLE {name} SET LOCATION {location!r}")


def _build_snapshot_sql(table: VersionedTable) -> str:
    """Build a query that reads the latest commit, since the catalog can only store a view as SQL text.

    Path-based queries cannot declare a schema, so directories written with different schemas are scanned separately.
    """
    head = table.head()
    scan_groups = defaultdict(list)
    for name, folders in sorted(head.partitions.items()):
        for folder in folders:
            write_path = folder.removesuffix(f"/{name}")
            parent = write_path.rpartition("/")[0]
            scan_groups[parent, _read_stored_columns(table.spark, write_path)].append(
                folder.removeprefix(f"{parent}/")
            )
    scans = [build_empty_table_sql(head.struct())]
    for (parent, stored_columns), folders in scan_groups.items():
        columns = (
            f"`{name}`" if name.lower() in dict(stored_columns) else f"NULL AS `{name}`"
            for name in head.struct().names
        )
        scans.append(
            f"SELECT {', '.join(columns)} FROM parquet.`{parent}/{{{','.join(folders)}}}`"
        )
    return " UNION ALL ".join(scans)


@lru_cache(4096)
def _read_stored_columns(
    spark: SparkSession, write: str
) -> tuple[tuple[str, str], ...]:
    return tuple(
        (name.lower(), dtype)
        for name, dtype in spark.read.parquet(write, recursiveFileLookup=True).dtypes
    )
