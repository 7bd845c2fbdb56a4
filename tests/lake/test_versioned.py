from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from rowtide.files import FileSystemClient
from rowtide.jobs.compaction import compact_crowded
from rowtide.lake.versioned import (
    CommitConflictError,
    WriterPosition,
    UnknownCommitError,
    VersionedTable,
)
from tests.support.faults import fail_first_task_attempt
from tests.support.rows import collect_multiset, make_df, append_parquet_file


@pytest.fixture
def numbers(spark):
    return lambda *values: make_df(spark, "n INT", zip(values))


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, f"{tmp_path}/table").create(
        StructType.fromDDL("n INT"), {"odd": "n % 2"}
    )


def collect_sorted_values(df):
    return sorted(row["n"] for row in df.collect())


def test_new_reader_can_time_travel_to_every_version(spark, table, numbers):
    table.append(numbers(1, 2))
    table.append(numbers(2, None))
    table.replace(numbers())
    reader = VersionedTable(spark, table.root)
    assert [reader.read(version).count() for version in reader.versions()] == [
        0,
        2,
        4,
        0,
    ]
    for unknown_version in (-1, 4):
        with pytest.raises(UnknownCommitError):
            reader.read(unknown_version)


def test_failed_write_is_not_committed(spark, table):
    with pytest.raises(PySparkException):
        table.append(
            spark.range(8).selectExpr(
                "int(if(id = 7, raise_error('staged by the test'), id)) AS n"
            )
        )
    assert (table.head().version, collect_sorted_values(table.read())) == (0, [])


def test_task_retries_do_not_duplicate_rows(table, numbers):
    table.append(fail_first_task_attempt(numbers(1, 2, 3)))
    assert collect_sorted_values(table.read()) == [1, 2, 3]


def test_append_is_idempotent_per_writer_position(table, numbers):
    for position in (
        WriterPosition("a", 0),
        WriterPosition("a", 0),
        WriterPosition("b", 0),
    ):
        table.append(numbers(1), position)
    assert collect_sorted_values(table.read()) == [1, 1]


def test_rewrite_based_on_stale_commit_raises_conflict(spark, table, numbers):
    stale_commit = table.append(numbers(1))
    VersionedTable(spark, table.root).append(numbers(3))
    with pytest.raises(CommitConflictError):
        table.replace_partitions(numbers(5), ["odd=1"], based_on=stale_commit)
    assert collect_sorted_values(table.read()) == [1, 3]


def test_replace_partitions_allows_empty_input_and_rejects_rows_for_other_partitions(
    table, numbers
):
    table.append(numbers(1, 2))
    table.replace_partitions(numbers(), ["odd=1"])
    with pytest.raises(ValueError, match="odd=0"):
        table.replace_partitions(numbers(4), ["odd=1"])
    assert collect_sorted_values(table.read()) == [2]


def test_read_appended_returns_new_rows_and_rejects_rewrites(table, numbers):
    table.append(numbers(1))
    table.append(numbers(3))
    assert collect_sorted_values(table.read_appended(1, 2)) == [3]
    table.replace(table.read())
    with pytest.raises(ValueError, match="rewritten"):
        table.read_appended(2, 3)


def test_compaction_fully_rewrites_only_fragmented_partitions(table, numbers):
    table.append(numbers(*range(0, 10_000, 2)))
    table.append(numbers(-2, 1))
    assert compact_crowded(table, most_folders=3).version == 2
    fragmented = table.append(numbers(-4, 3), WriterPosition("stream", 7))
    compacted = compact_crowded(table, most_folders=3)
    assert (
        len(compacted.partitions["odd=0"])
        == len(table.read_partitions(["odd=0"]).inputFiles())
        == 1
    )
    assert (
        compacted.changed_since(fragmented) == ["odd=0"]
        and compacted.positions == fragmented.positions
    )
    assert collect_sorted_values(table.read()) == collect_sorted_values(
        table.read(compacted.version - 1)
    )


@pytest.mark.parametrize("values", [[], [1, 1, 2]])
def test_compaction_merges_empty_directories_in_unpartitioned_table(
    spark, tmp_path, numbers, values
):
    table = VersionedTable(spark, str(tmp_path)).create(StructType.fromDDL("n INT"))
    table.append(numbers(*values))
    table.append(numbers())
    assert len(compact_crowded(table, most_folders=2).folders()) == 1
    assert collect_sorted_values(table.read()) == values


def test_branch_is_isolated_from_parent(spark, table, numbers):
    table.append(numbers(1))
    table.fork("trial").append(numbers(2))
    assert (
        collect_sorted_values(table.read()),
        collect_sorted_values(VersionedTable(spark, table.root, "trial").read()),
    ) == ([1], [1, 2])
    with pytest.raises(CommitConflictError):
        table.fork("trial")
    with pytest.raises(UnknownCommitError):
        VersionedTable(spark, table.root, "unheard-of").read()


def test_schema_widening_is_metadata_only_and_preserves_old_version_schemas(
    spark, table, numbers
):
    base_commit = table.append(numbers(1))
    wide_schema = StructType.fromDDL("note STRING, n BIGINT")
    assert table.widen(wide_schema).folders() == base_commit.folders()
    table.append(make_df(spark, wide_schema, [("new", 2**40)]))
    assert collect_multiset(table.read()) == collect_multiset(
        [(1, None), (2**40, "new")]
    )
    assert table.read(base_commit.version).dtypes == [("n", "int")]
    assert table.widen(base_commit.struct()).version == 3
    with pytest.raises(ValueError, match="cannot change"):
        table.widen(StructType.fromDDL("n STRING"))


def test_expire_deletes_only_directories_unreferenced_by_any_branch(
    spark, table, numbers
):
    table.replace(numbers(1))
    branch = table.fork("trial")
    (unreferenced_dir,) = table.replace(numbers(2)).folders()
    table.replace(numbers(3))
    assert table.expire(keep=1) == (range(3), [unreferenced_dir], [])
    assert not FileSystemClient(spark, unreferenced_dir).exists(unreferenced_dir)
    assert (
        collect_sorted_values(table.read()),
        collect_sorted_values(branch.read()),
    ) == ([3], [1])
    with pytest.raises(UnknownCommitError):
        table.read(2)


def test_expire_keeps_external_directories_and_those_from_other_runs(
    spark, tmp_path, numbers
):
    schema = StructType.fromDDL("n INT")
    external_file = append_parquet_file(tmp_path / "theirs", [(1,)], schema)
    previous_run = VersionedTable(spark, f"{tmp_path}/plain").create(schema)
    previous_run.adopt(str(external_file.parent))
    unowned_dirs = previous_run.append(numbers(2)).folders()
    current_run = VersionedTable(spark, previous_run.root)
    current_run.truncate()
    assert current_run.expire(keep=1) == (range(3), [], sorted(unowned_dirs))
    assert all(FileSystemClient(spark, path).exists(path) for path in unowned_dirs)


def test_adopt_rejects_missing_directory(table, tmp_path):
    with pytest.raises(FileNotFoundError):
        table.adopt(f"{tmp_path}/mistyped")


def test_adopt_rejects_mismatched_partition_layout(table, tmp_path):
    with pytest.raises(ValueError, match="odd="):
        table.adopt(
            str(append_parquet_file(tmp_path / "flat", [(1,)], table.schema).parent)
        )
