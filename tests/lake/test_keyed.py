from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.files import FileSystemClient
from rowtide.lake.keyed import KeyedTable
from rowtide.lake.versioned import CommitConflictError
from tests.support.models import compute_bucket
from tests.support.rows import collect_multiset, make_df, get_physical_plan

COLUMNS = "id BIGINT, total BIGINT"


def declare_table(spark, path, **options):
    return KeyedTable.declare(
        spark, str(path), StructType.fromDDL(COLUMNS), ["id"], **options
    )


def add_up(stored, changes):
    return (
        stored.union(changes)
        .groupBy("id")
        .agg(F.sum("total").alias("total"))
        .filter("total <> 0")
    )


@pytest.fixture
def big_table(large, tmp_path):
    table = declare_table(large, tmp_path, buckets=4)
    table.replace(large.range(50_000).selectExpr("id", "1 AS total"))
    return table


def test_random_merges_and_upserts_match_reference_model(any_size, tmp_path):
    rng, table, expected = (
        random.Random(3),
        declare_table(any_size, tmp_path, buckets=2, null_keys=True),
        {},
    )
    for step in range(8):
        changes = {
            key: rng.choice([-1, 0, 1]) for key in rng.sample([None, *range(6)], 3)
        }
        if step in (1, 7):
            table.merge(make_df(any_size, COLUMNS, changes.items()), add_up)
            changes = {
                key: expected.get(key, 0) + total for key, total in changes.items()
            }
        else:
            table.upsert(
                make_df(any_size, COLUMNS, changes.items()), removed=F.col("total") == 0
            )
        expected = {key: total for key, total in (expected | changes).items() if total}
        assert collect_multiset(table.read()) == collect_multiset(expected.items())


def test_merge_rewrites_only_affected_partitions_and_read_remains_plain_scan(
    large, big_table
):
    before = big_table.head()
    after = big_table.merge(make_df(large, COLUMNS, [(0, -1), (-7, 5)]), add_up)
    assert after.changed_since(before) == sorted(
        {f"bucket={compute_bucket(key, 4)}" for key in (0, -7)}
    )
    assert collect_multiset(big_table.read().filter("id < 2")) == collect_multiset(
        [(-7, 5), (1, 1)]
    )
    assert not re.search("Join|Exchange|Union", get_physical_plan(big_table.read()))
    key_locations = (
        big_table.read_with_files().filter("id < 200").select("id", "_file").collect()
    )
    assert all(
        f"/bucket={compute_bucket(key, 4)}/" in file for key, file in key_locations
    )


def test_range_partitioning_within_buckets_limits_write_amplification(large, big_table):
    before = big_table.rebucket(4, keys_per_range=10_000)
    big_table.merge(large.range(49_950, 50_050).selectExpr("id", "1L AS total"), add_up)
    assert (
        len(before.partitions) == 20 and big_table.rows_written_since(before) == 10_050
    )
    assert (
        collect_multiset(big_table.find(49_999)) == collect_multiset([(49_999, 2)])
        and big_table.read(1).count() == 50_000
    )


def test_mirror_syncs_after_multiple_commits_and_rebucketing(spark, tmp_path):
    source, mirror = (
        declare_table(spark, tmp_path / name, buckets=2)
        for name in ("source", "mirror")
    )
    for batches in ([[(1, 1), (2, 0), (3, 1)]], [[(1, 0)], [(2, 1)]], []):
        for rows in batches:
            source.upsert(make_df(spark, COLUMNS, rows))
        if not batches:
            source.rebucket(3)
        mirror.mirror(source, "total > 0")
        assert collect_multiset(mirror.read()) == collect_multiset(
            source.read().filter("total > 0")
        )


def test_expire_deletes_replaced_bucket_and_keeps_referenced_buckets(large, big_table):
    before = big_table.head()
    replaced_dirs = (
        before.folders() - big_table.upsert(make_df(large, COLUMNS, [(3, 3)])).folders()
    )
    assert (
        big_table.expire(keep=1) == (range(2), sorted(replaced_dirs), [])
        and len(replaced_dirs) == 1
    )
    assert {
        path
        for path in before.folders()
        if not FileSystemClient(large, path).exists(path)
    } == replaced_dirs
    assert big_table.read().count() == 50_000 and not big_table.expire(keep=1).freed


def test_point_lookup_reads_single_bucket(large, big_table):
    for df in (
        big_table.find(34),
        big_table.lookup(make_df(large, "id BIGINT", [(34,)])),
    ):
        assert collect_multiset(df) == collect_multiset([(34, 1)])
        assert {file.split("/")[-2] for file in df.inputFiles()} == {
            f"bucket={compute_bucket(34, 4)}"
        }


def test_lookup_handles_no_keys_or_too_many_to_broadcast(large, big_table):
    assert big_table.lookup(large.range(0)).count() == 0
    assert big_table.lookup(large.range(-500, 500)).count() == 500


def test_upsert_replaces_all_rows_for_key_and_rejects_stale_base_commit(
    spark, tmp_path
):
    table = declare_table(spark, tmp_path)
    base_commit = table.replace(
        make_df(spark, COLUMNS, [(1, 1), (1, 2), (2, 1), (2, 1)])
    )
    table.upsert(make_df(spark, COLUMNS, [(1, 3)]), based_on=base_commit)
    with pytest.raises(CommitConflictError):
        table.upsert(make_df(spark, COLUMNS, [(2, 9)]), based_on=base_commit)
    assert collect_multiset(table.read()) == collect_multiset([(1, 3), (2, 1), (2, 1)])


def test_declare_rejects_path_containing_different_table(spark, tmp_path):
    declare_table(spark, tmp_path)
    with pytest.raises(ValueError, match="another table"):
        KeyedTable.declare(spark, str(tmp_path), StructType.fromDDL(COLUMNS), ["total"])
