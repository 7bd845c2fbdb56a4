"""Test that compaction, backfill and repair jobs are correct and idempotent."""

from __future__ import annotations

from datetime import date

import pytest

from rowtide.functions.times import DAY_MS, instant
from rowtide.jobs.backfill import backfill_days
from rowtide.jobs.compaction import compact, data_files
from rowtide.jobs.repair import dedupe, resync, roll_back
from rowtide.lake.keyed import KeyedTable
from rowtide.lake.versioned import VersionedTable
from rowtide.operators.merge import target_schema
from tests.support.rows import (
    PEOPLE,
    collect_multiset,
    change,
    make_df,
    append_parquet_file,
    make_change_log_df,
    names,
)
from tests.support.story import EXPECTED_FINAL_STATE, FULL_CHANGE_LOG


def create_target(spark, base_dir, rows):
    target = KeyedTable.declare(
        spark, f"{base_dir}/target", target_schema(PEOPLE), PEOPLE.keys, buckets=None
    )
    target.adopt(str(append_parquet_file(base_dir / "rows", rows, PEOPLE.row_schema)))
    return target


def test_compaction_minimizes_file_count_and_skips_compacted_partitions(
    spark, tmp_path
):
    df = spark.range(0, 251, 1, 9).selectExpr(
        "id div 2 AS n", "if(id = 0, 'tidy', 'a+b c') AS kind"
    )
    df.selectExpr("*", "kind AS part").write.partitionBy("part").parquet(
        f"{tmp_path}/small"
    )
    table = VersionedTable(spark, f"{tmp_path}/table").create(
        df.schema, {"part": "kind"}
    )
    before = table.adopt(f"{tmp_path}/small")

    assert dict(compact(table, rows_per_file=100).collect()) == {
        "part=tidy": 1,
        "part=a+b c": 9,
    }
    assert collect_multiset(data_files(table), "records") == collect_multiset(
        zip([1, 100, 100, 50])
    )
    assert table.head().partitions["part=tidy"] == before.partitions["part=tidy"]
    assert (
        collect_multiset(table.read())
        == collect_multiset(table.read(before.version))
        == collect_multiset(df)
    )
    compact(table, rows_per_file=100)
    assert table.head().version == before.version + 1


def test_backfill_rerun_overwrites_only_requested_day(spark, tmp_path):
    events = [change(1, "c", 1, "Ann", 5)]
    late_events = [change(2, "d", 1, "Ann", 6)]
    backfill_days(
        make_change_log_df(spark, events), PEOPLE, str(tmp_path), 0, 3 * DAY_MS
    )
    snapshots = backfill_days(
        make_change_log_df(spark, events + late_events),
        PEOPLE,
        str(tmp_path),
        DAY_MS,
        2 * DAY_MS,
    )
    assert collect_multiset(
        snapshots.read(), "snapshot_day", "name"
    ) == collect_multiset([(date(1970, 1, 1), "Ann"), (date(1970, 1, 3), "Ann")])
    with pytest.raises(ValueError, match="midnight"):
        backfill_days(
            make_change_log_df(spark, events), PEOPLE, str(tmp_path), 1, DAY_MS
        )


def test_resync_is_idempotent(spark, tmp_path):
    target = create_target(
        spark, tmp_path, [(1, "ann2"), (2, "Bob2"), (2, "Bob2"), (4, None), (5, "Eve")]
    )
    source_df = make_df(spark, PEOPLE.row_schema, EXPECTED_FINAL_STATE.items())
    report_df = resync(target, PEOPLE, source_df, instant(0), f"{tmp_path}/first")
    assert collect_multiset(report_df, "id", "action") == collect_multiset(
        [(1, "rewritten"), (2, "rewritten"), (5, "removed"), (6, "inserted")]
    )
    assert resync(target, PEOPLE, source_df, instant(1), f"{tmp_path}/second").isEmpty()
    assert names(target.read()) == EXPECTED_FINAL_STATE


def test_dedupe_is_idempotent(spark, tmp_path):
    target = create_target(
        spark, tmp_path, [(1, "Ann"), (2, None), (2, "Bob"), (2, "Bob")]
    )
    assert collect_multiset(
        dedupe(target, PEOPLE, f"{tmp_path}/first"), "id", "removed"
    ) == collect_multiset([(2, 2)])
    assert dedupe(target, PEOPLE, f"{tmp_path}/second").isEmpty()
    assert names(target.read()) == {1: "Ann", 2: "Bob"}


def test_rollback_is_idempotent(spark, tmp_path):
    target = create_target(spark, tmp_path, EXPECTED_FINAL_STATE.items())
    for attempt in ("first", "second"):
        roll_back(
            target,
            PEOPLE,
            make_change_log_df(spark, FULL_CHANGE_LOG),
            20,
            31,
            f"{tmp_path}/{attempt}",
        )
        assert names(target.read()) == {1: "Ann", 2: "Bob", 3: "Cid", 4: "Dee2"}
