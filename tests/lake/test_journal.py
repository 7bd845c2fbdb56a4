from __future__ import annotations

from functools import partial

from pyspark.sql.types import StructType

from rowtide.functions.times import DAY_MS
from rowtide.jobs.compaction import compact_crowded
from rowtide.lake.journal import Journal
from rowtide.lake.versioned import WriterPosition
from tests.support.costs import collect_job_metrics
from tests.support.rows import collect_multiset, make_df


def test_deduplicates_rows_before_and_after_compaction(any_size, tmp_path, monkeypatch):
    schema = StructType.fromDDL("ts_ms BIGINT, note STRING")
    journal = Journal.declare(any_size, str(tmp_path), schema, ["note"], buckets=1)
    monkeypatch.setattr(
        "rowtide.lake.journal.compact_crowded", partial(compact_crowded, most_folders=2)
    )

    def ingest(batch_id, rows):
        return collect_multiset(
            journal.admit(
                make_df(any_size, schema, rows), WriterPosition("stream", batch_id)
            )
        )

    assert ingest(0, [(-1, None), (-1, None), (DAY_MS, "a")]) == collect_multiset(
        [(-1, None), (DAY_MS, "a")]
    )
    assert ingest(1, [(-1, None), (-1, "")]) == collect_multiset([(-1, "")])
    for _ in range(2):
        assert ingest(
            2, [(-1, ""), (DAY_MS, "a"), (3 * DAY_MS, "a")]
        ) == collect_multiset([(3 * DAY_MS, "a")])
    assert len(journal.head().partitions["bucket=0/day_no=0"]) == 1


def test_read_around_admitted_prunes_partitions_by_day_and_bucket(spark, tmp_path):
    entries_df = spark.range(60).selectExpr(
        "id % 10 AS id", f"id div 10 * {DAY_MS} AS ts_ms"
    )
    journal = Journal.declare(spark, str(tmp_path), entries_df.schema, ["id"])
    journal.admit(entries_df, WriterPosition("stream", 0))
    journal.admit(
        make_df(spark, entries_df.schema, [(7, 2 * DAY_MS + 1)]),
        WriterPosition("stream", 1),
    )
    bounded_df = journal.read_around_admitted(5, 5)
    unbounded_df = journal.read_around_admitted(0, None)
    # The extra file contains the newly ingested row and is read to get its key.
    assert (
        collect_multiset(bounded_df)
        == collect_multiset((7, day * DAY_MS) for day in (1, 2, 3))
        and len(bounded_df.inputFiles()) == 3 + 1
    )
    assert (
        collect_multiset(unbounded_df)
        == collect_multiset((7, day * DAY_MS) for day in (2, 3, 4, 5))
        and len(unbounded_df.inputFiles()) == 4 + 1
    )


def test_rows_for_new_days_are_shuffled_only_for_deduplication_and_write(
    large, tmp_path
):
    entries_df = make_df(
        large,
        "id BIGINT, ts_ms BIGINT",
        [(key, 0 if key < 5 else DAY_MS) for key in range(1005)],
    )
    journal = Journal.declare(
        large, str(tmp_path), entries_df.schema, ["id"], buckets=1
    )
    journal.admit(
        make_df(large, entries_df.schema, [(0, 0), (0, 999 * DAY_MS)]),
        WriterPosition("stream", 0),
    )
    assert (
        2000
        <= collect_job_metrics(
            large, partial(journal.admit, entries_df, WriterPosition("stream", 1))
        ).rows_shuffled
        < 2100
    )
    assert journal.read().count() == 1006


def test_keeps_distinct_rows_with_hash_collisions_or_null_timestamps(
    any_size, tmp_path
):
    schema = StructType.fromDDL("id BIGINT, ts_ms BIGINT, before STRING, after STRING")
    journal = Journal.declare(any_size, str(tmp_path), schema, ["id"], buckets=1)

    def ingest(batch_id, rows):
        return collect_multiset(
            journal.admit(
                make_df(any_size, schema, rows), WriterPosition("stream", batch_id)
            )
        )

    # Spark's hash functions skip nulls, so these two rows collide.
    null_after = (None, 5, "Ann", None)
    null_before = (None, 5, None, "Ann")
    null_ts_rows = [(key, None, None, None) for key in (1, 2)]
    pre_epoch = (1, -3 * DAY_MS, "", None)
    assert ingest(0, []) == collect_multiset([])
    assert ingest(1, [null_after, null_after, null_ts_rows[0]]) == collect_multiset(
        [null_after, null_ts_rows[0]]
    )
    assert ingest(
        2, [null_after, null_before, null_ts_rows[1], pre_epoch, pre_epoch]
    ) == collect_multiset([null_before, null_ts_rows[1], pre_epoch])
    assert ingest(3, [null_before, pre_epoch]) == ingest(4, []) == collect_multiset([])
