"""Atomic commits over plain Parquet directories.

Spark writes every change to a new directory. A commit is a small manifest listing the table's directories.
It is written last, so readers never see a partial change, and older versions remain readable.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, partial
from typing import Any, NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from rowtide.files import FileSystemClient, SequentialJsonLog, OwnedDirectory
from rowtide.functions.times import now_ms
from rowtide.session import (
    PARALLEL_SMALL_WRITES_CONF,
    get_parallel_listing_conf,
    unless_set,
    disable_union_output_partitioning,
)
from rowtide.workspace import create_empty_df

MAIN = "main"
_LISTING_CACHE_SIZE = 8
# Each type can be read from Parquet files written with any earlier type in its chain.
_TYPE_WIDENING_CHAINS = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))


class UnknownCommitError(LookupError):
    """The version or branch does not exist, or has expired."""


class CommitConflictError(RuntimeError):
    """A concurrent writer committed first. No data from the failed write is visible."""


class WriterPosition(NamedTuple):
    """A writer's progress, such as a stream name and its batch ID.

    The position is committed atomically with the data, which makes writes idempotent.
    """

    writer: str
    number: int


class ExpiryResult(NamedTuple):
    """Expired versions and the directories that only they referenced."""

    versions: range
    freed: list[str]
    left_behind: list[str]


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version: its definition, directories by partition name, and writer positions."""

    version: int
    schema: dict[str, Any]
    layout: dict[str, str]
    sort_by: list[str]
    partitions: dict[str, list[str]] = field(default_factory=dict)
    positions: dict[str, int] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)
    committed_ms: int = 0

    def holds(self, position: WriterPosition | None) -> bool:
        return (
            position is not None
            and self.positions.get(position.writer, -1) >= position.number
        )

    def struct(self) -> StructType:
        return StructType.fromJson(self.schema)

    def folders(self, partitions: Iterable[str] | None = None) -> set[str]:
        names = self.partitions if partitions is None else partitions
        return {folder for name in names for folder in self.partitions.get(name, [])}

    def changed_since(self, base_commit: Commit) -> list[str]:
        """Return the partitions written or emptied since ``base_commit``."""
        names = self.partitions.keys() | base_commit.partitions.keys()
        return sorted(
            name
            for name in names
            if self.partitions.get(name) != base_commit.partitions.get(name)
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the partitions the rows map to. Only names are collected, which a commit has to list anyway."""
        if not self.layout:
            return [""]
        path_segments = [
            F.concat(F.lit(f"{col_name}="), F.expr(sql).cast("string"))
            for col_name, sql in self.layout.items()
        ]
        return sorted(
            rows.agg(F.collect_set(F.concat_ws("/", *path_segments))).first()[0]
        )


class VersionedTable:
    """One branch of a table stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, branch: str = MAIN) -> None:
        disable_union_output_partitioning(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.branch = branch
        self._files = FileSystemClient(spark, self.root)
        self._commits = SequentialJsonLog(self._files, f"{self.root}/_commits/{branch}")
        self._expiries = SequentialJsonLog(
            self._files, f"{self.root}/_expiries/{branch}"
        )
        self._head: Commit | None = None
        self._written: list[OwnedDirectory] = []
        # Data directories are immutable, so cache file listings to avoid relisting a large table on every batch.
        self._listed = lru_cache(_LISTING_CACHE_SIZE)(partial(_read_folders, spark))

    def exists(self) -> bool:
        return self._commits.last() >= 0

    def create(
        self,
        schema: StructType,
        layout: Mapping[str, str] | None = None,
        sort_by: Sequence[str] = (),
        **properties: Any,
    ) -> Self:
        """Commit an empty version 0 if the table does not exist.

        ``layout`` maps each partition column, in directory order, to the SQL expression that computes it.
        """
        if not self.exists():
            schema_json = schema.toNullable().jsonValue()
            self._publish(
                Commit(
                    0,
                    schema_json,
                    dict(layout or {}),
                    list(sort_by),
                    properties=properties,
                )
            )
        return self

    @property
    def schema(self) -> StructType:
        return self.head().struct()

    def head(self) -> Commit:
        version = self._commits.last()
        if version < 0:
            raise UnknownCommitError(f"{self.root} has no branch {self.branch!r}")
        if self._head is None or self._head.version != version:
            self._head = Commit(**self._commits.read(version))
        return self._head

    def versions(self) -> range:
        """Return the range of unexpired versions."""
        last_expiry = self._expiries.last()
        return range(
            self._expiries.read(last_expiry)["oldest"] if last_expiry >= 0 else 0,
            self._commits.last() + 1,
        )

    def commit_at(self, version: int | None) -> Commit:
        if version is None:
            return self.head()
        if version not in self.versions():
            raise UnknownCommitError(
                f"{self.root} has no version {version} on branch {self.branch!r}"
            )
        return Commit(**self._commits.read(version))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        commit = self.commit_at(version)
        return self._scan(commit.struct(), commit.folders())

    def read_partitions(
        self, partitions: Iterable[str], version: int | None = None
    ) -> DataFrame:
        """Read the given partitions, such as ``day=3``, without listing any other directories."""
        commit = self.commit_at(version)
        return self._scan(commit.struct(), commit.folders(partitions))

    def read_with_files(
        self, partitions: Iterable[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read all or selected partitions, adding each row's file path (``_file``) and row index (``_place``)."""
        commit = self.commit_at(version)
        if not (folders := commit.folders(partitions)):
            return create_empty_df(
                self.spark, commit.struct().add("_file", "string").add("_place", "long")
            )
        rows = self._scan(commit.struct(), folders)
        return rows.selectExpr(
            "*", "_metadata.file_path AS _file", "_metadata.row_index AS _place"
        )

    def read_appended(self, after_version: int, through_version: int) -> DataFrame:
        """Read the rows added between two versions, which must differ only by appends."""
        start_commit = self.commit_at(after_version)
        end_commit = self.commit_at(through_version)
        if not start_commit.folders() <= end_commit.folders():
            raise ValueError(
                f"{self.root} was rewritten between versions {after_version} and {through_version}"
            )
        return self._scan(
            end_commit.struct(), end_commit.folders() - start_commit.folders()
        )

    def rows_written_since(self, base_commit: Commit) -> int:
        """Count the rows in files added since ``base_commit``. Only Parquet footers are read."""
        head = self.head()
        return self._scan(head.struct(), head.folders() - base_commit.folders()).count()

    def append(self, rows: DataFrame, position: WriterPosition | None = None) -> Commit:
        head = self.head()
        if head.holds(position):
            return head
        return self._add(head, self._write(head, self._arrange(head, rows)), position)

    def adopt(self, path: str) -> Commit:
        """Register existing Parquet data that matches the partition layout. It is never copied or modified."""
        head = self.head()
        fs = FileSystemClient(self.spark, path)
        if not fs.exists(path):
            raise FileNotFoundError(path)
        for col_name in list(head.layout)[:1]:
            fs.expect_only(path, f"{col_name}=")
        return self._add(
            head, list_partition_folders(fs, fs.qualified(path), head.layout), None
        )

    def replace(
        self, rows: DataFrame, position: WriterPosition | None = None
    ) -> Commit:
        head = self.head()
        return head if head.holds(position) else self._replace(head, rows, position)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        based_on: Commit | None = None,
        rows_per_file: int = 0,
        position: WriterPosition | None = None,
    ) -> Commit:
        """Overwrite the given partitions with ``rows``. Any that receive no rows become empty.

        If the rows were read from the table, pass that commit as ``based_on`` to avoid overwriting a concurrent
        commit. With ``rows_per_file``, the caller controls file sizes and the rows are not rebalanced.
        """
        head = based_on or self.head()
        output_rows = rows if rows_per_file else self._arrange(head, rows)
        written_partitions = self._write(head, output_rows, rows_per_file)
        if unexpected_partitions := written_partitions.keys() - set(partitions):
            raise ValueError(
                f"rows fall outside the partitions to replace: {sorted(unexpected_partitions)}"
            )
        unchanged_partitions = {
            name: head.partitions[name]
            for name in head.partitions.keys() - set(partitions)
        }
        return self._commit(
            head, position, partitions=unchanged_partitions | written_partitions
        )

    def widen(self, schema: StructType) -> Commit:
        """Evolve the table schema to accept ``schema`` by adding missing columns and widening numeric types.

        No files are rewritten: new columns read as null for existing rows. Older versions keep their own schema.
        """
        head = self.head()
        fields = {column.name: column for column in head.struct()}
        for column in schema.toNullable():
            fields[column.name] = _widen_field(fields.get(column.name, column), column)
        merged_schema = StructType(list(fields.values()))
        return (
            head
            if merged_schema == head.struct()
            else self._commit(head, None, schema=merged_schema.jsonValue())
        )

    def advance(
        self, position: WriterPosition, properties: Mapping[str, Any] | None = None
    ) -> Commit:
        """Commit a writer's position without changing any data, to record an empty batch."""
        head = self.head()
        if head.holds(position):
            return head
        return self._commit(
            head, position, properties={**head.properties, **(properties or {})}
        )

    def truncate(self) -> Commit:
        """Commit an empty version and reset all writer positions."""
        return self._commit(self.head(), None, partitions={}, positions={})

    def fork(self, branch: str) -> Self:
        """Create a branch from the current version without copying data."""
        head = self.head()
        forked = type(self)(self.spark, self.root, branch)
        forked._publish(dataclasses.replace(head, version=0))
        return forked

    def expire(self, keep: int) -> ExpiryResult:
        """Expire all but the latest ``keep`` versions and delete the directories only they referenced.

        Only directories written by this instance are deleted. Those from other runs or added with ``adopt``
        are reported in ``left_behind`` for the storage owner to clean up.
        """
        if keep < 1:
            raise ValueError("the newest version must be kept")
        expired = self.versions()[:-keep]
        if not expired:
            return ExpiryResult(expired, [], [])
        unreferenced = set().union(
            *(self.commit_at(version).folders() for version in expired)
        )
        self._expiries.write(self._expiries.last() + 1, {"oldest": expired.stop})
        referenced = self._folders_in_use()
        unreferenced -= referenced
        deleted = set()
        for owned_dir in list(self._written):
            to_delete = {
                folder for folder in unreferenced if folder.startswith(owned_dir.path)
            }
            for folder in to_delete:
                owned_dir.remove(folder.removeprefix(owned_dir.path))
            if to_delete and not any(
                folder.startswith(owned_dir.path) for folder in referenced
            ):
                owned_dir.remove()
                self._written.remove(owned_dir)
            deleted |= to_delete
        return ExpiryResult(expired, sorted(deleted), sorted(unreferenced - deleted))

    def _folders_in_use(self) -> set[str]:
        folders = set()
        for name in self._files.find(f"{self.root}/_commits", "*"):
            branch = VersionedTable(self.spark, self.root, name)
            folders.update(
                *(branch.commit_at(version).folders() for version in branch.versions())
            )
        return folders

    def _scan(self, schema: StructType, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        return self._listed(tuple(schema), frozenset(folders))

    def _conform(self, schema: StructType, rows: DataFrame) -> DataFrame:
        # The union also moves the plan out of a streaming query's session, where AQE may be disabled.
        return create_empty_df(self.spark, schema).union(rows.to(schema))

    def _arrange(self, commit: Commit, rows: DataFrame) -> DataFrame:
        """Rebalance rows by the partition columns, letting AQE split oversized partitions."""
        rows = self._conform(commit.struct(), rows)
        if not commit.layout:
            return rows
        return _with_partition_columns(rows, commit.layout).hint(
            "rebalance", *commit.layout
        )

    def _write(
        self, commit: Commit, rows: DataFrame, rows_per_file: int = 0
    ) -> dict[str, list[str]]:
        output_dir = self._files.new_folder(self._files.qualified(f"{self.root}/data"))
        layout = commit.layout
        self._written.append(output_dir)
        rows = _with_partition_columns(rows, layout)
        if commit.sort_by:
            rows = rows.sortWithinPartitions(*layout, *commit.sort_by)
        with unless_set(self.spark, PARALLEL_SMALL_WRITES_CONF if layout else {}):
            rows.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
                *layout
            ).parquet(output_dir.path)
        return list_partition_folders(self._files, output_dir.path, layout)

    def _add(
        self, head: Commit, added: dict[str, list[str]], position: WriterPosition | None
    ) -> Commit:
        updated_partitions = {
            name: sorted({*head.partitions.get(name, []), *folders})
            for name, folders in added.items()
        }
        return self._commit(
            head, position, partitions=head.partitions | updated_partitions
        )

    def _replace(
        self, head: Commit, rows: DataFrame, position: WriterPosition | None
    ) -> Commit:
        return self._commit(
            head, position, partitions=self._write(head, self._arrange(head, rows))
        )

    def _commit(
        self, head: Commit, position: WriterPosition | None, **changes: Any
    ) -> Commit:
        if position is not None:
            changes["positions"] = head.positions | {position.writer: position.number}
        return self._publish(
            dataclasses.replace(head, version=head.version + 1, **changes)
        )

    def _publish(self, commit: Commit) -> Commit:
        commit = dataclasses.replace(commit, committed_ms=now_ms())
        try:
            self._commits.write(commit.version, dataclasses.asdict(commit))
        except FileExistsError as exc:
            raise CommitConflictError(
                f"{self.root}: {self.branch} has a version {commit.version}"
            ) from exc
        self._head = commit
        return commit


def _read_folders(
    spark: SparkSession, columns: Sequence[StructField], folders: Collection[str]
) -> DataFrame:
    with unless_set(
        spark, get_parallel_listing_conf(spark) if len(folders) > 1 else {}
    ):
        return spark.read.schema(StructType(list(columns))).parquet(
            *sorted(folders), recursiveFileLookup=True
        )


def list_partition_folders(
    fs: FileSystemClient, path: str, layout: Mapping[str, str]
) -> dict[str, list[str]]:
    """List the directories a single write created under ``path``, keyed by partition name."""
    if not layout:
        return {"": [path]}
    return {
        name: [f"{path}/{name}"]
        for name in fs.find(path, "/".join(f"{col_name}=*" for col_name in layout))
    }


def _widen_field(stored: StructField, incoming: StructField) -> StructField:
    old_type = stored.dataType.simpleString()
    new_type = incoming.dataType.simpleString()
    if old_type == new_type:
        return stored
    if isinstance(stored.dataType, DecimalType) and isinstance(
        incoming.dataType, DecimalType
    ):
        decimal_types = stored.dataType, incoming.dataType
        scale = max(decimal.scale for decimal in decimal_types)
        integer_digits = max(
            decimal.precision - decimal.scale for decimal in decimal_types
        )
        return StructField(stored.name, DecimalType(integer_digits + scale, scale))
    for chain in _TYPE_WIDENING_CHAINS:
        if old_type in chain and new_type in chain:
            return incoming if chain.index(new_type) > chain.index(old_type) else stored
    raise ValueError(
        f"column {stored.name} cannot change from {old_type} to {new_type}"
    )


def _with_partition_columns(rows: DataFrame, layout: Mapping[str, str]) -> DataFrame:
    missing_columns = {
        col_name: F.expr(sql)
        for col_name, sql in layout.items()
        if col_name not in rows.columns
    }
    return rows.withColumns(missing_columns) if missing_columns else rows
