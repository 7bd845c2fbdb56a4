"""Inspect the session catalog and resolve storage locations for external engines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rowtide.files import FileSystemClient

# Table properties that record the root directory and branch backing a catalog view or table.
TABLE_ROOT = "rowtide.root"
TABLE_BRANCH = "rowtide.branch"


def list_relation_names(spark: SparkSession) -> list[str]:
    """List the persistent tables and views of all databases in the current catalog, as ``database.name``."""
    return [
        f"{database.name}.{table.name}"
        for database in spark.catalog.listDatabases()
        for table in spark.catalog.listTables(database.name)
        if not table.isTemporary
    ]


def find_table_root(spark: SparkSession, name: str) -> tuple[str, str] | None:
    """Return the root and branch of a relation's backing table, or None if the relation is missing or has none."""
    if not spark.catalog.tableExists(name):
        return None
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
    return (
        (properties[TABLE_ROOT], properties.get(TABLE_BRANCH))
        if TABLE_ROOT in properties
        else None
    )


def resolve_table_root(spark: SparkSession, name: str) -> str:
    """Return the root directory of ``database.table``, allocating one under the database location if it is new."""
    database, _, table = name.rpartition(".")
    if not database:
        raise ValueError(f"{name!r} must be given as database.table")
    if root_and_branch := find_table_root(spark, name):
        return root_and_branch[0]
    if spark.catalog.tableExists(name):
        raise ValueError(
            f"{name} was not made by these jobs; adopt its files into a table of another name"
        )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    database_location = spark.catalog.getDatabase(database).locationUri
    return (
        FileSystemClient(spark, database_location)
        .new_folder(database_location, f"{table}-")
        .path
    )


def get_table_location(spark: SparkSession, name: str) -> str | None:
    """Return the location of a catalog table or a published view's backing table, or None for other views."""
    description = spark.sql(f"DESCRIBE EXTENDED {name}").selectExpr(
        "col_name AS key", "data_type AS value"
    )
    metadata = description.union(spark.sql(f"SHOW TBLPROPERTIES {name}"))
    # Take the last match: a column may also be named Location, but table metadata is listed after the columns.
    matches = metadata.filter(F.col("key").isin("Location", TABLE_ROOT)).tail(1)
    return matches[0]["value"] if matches else None


def remap_location(location: str, prefix_map: Mapping[str, str]) -> str:
    """Replace the longest matching prefix, for a reader that accesses the same storage under a different URI."""
    longest_prefix = max(
        (prefix for prefix in prefix_map if location.startswith(prefix)),
        key=len,
        default=None,
    )
    return (
        location
        if longest_prefix is None
        else prefix_map[longest_prefix] + location.removeprefix(longest_prefix)
    )
