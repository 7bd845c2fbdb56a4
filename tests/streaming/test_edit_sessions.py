from __future__ import annotations

from rowtide.lake.versioned import WriterPosition
from rowtide.streaming.journaled import EditSessionsJob
from tests.support.rows import PEOPLE, collect_multiset, change, make_change_log_df


def apply(job, spark, batch_id, envelopes):
    job.apply(
        job.prepare(make_change_log_df(spark, envelopes)),
        WriterPosition("stream", batch_id),
    )


def test_sessions_are_unaffected_by_invalid_rows_duplicates_and_empty_batches(
    any_size, tmp_path
):
    job = EditSessionsJob(any_size, PEOPLE, str(tmp_path), buckets=1, gap_ms=10)
    initial_changes = [
        change(1, "c", 1, None, 0),
        change(2, "u", 1, "", 50),
        change(3, "c", 2, "Bob", -5),
    ]
    invalid_changes = [
        change(4, "u", None, "Ann", 1),
        change(5, "u", 1, "Ann", None),
        change(6, None, 1, "Ann", 1),
    ]
    same_ts_changes = [
        change(8, "d", 1, None, 9),
        change(7, "u", 1, None, 9),
        change(9, "c", 3, "Cid", 9),
    ]
    for batch_id, batch in enumerate(
        [
            initial_changes + initial_changes,
            [],
            invalid_changes + same_ts_changes + same_ts_changes + initial_changes,
        ]
    ):
        apply(job, any_size, batch_id, batch)
    assert collect_multiset(job.sessions.read().drop("last_seq")) == collect_multiset(
        [(1, 0, 9, 3, "d"), (1, 50, 50, 1, "u"), (2, -5, -5, 1, "c"), (3, 9, 9, 1, "c")]
    )
