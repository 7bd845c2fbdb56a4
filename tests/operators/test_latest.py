from __future__ import annotations

from rowtide.operators.latest import (
    IS_DELETED_SQL,
    IS_LIVE_SQL,
    current_state,
    labelled_state,
    last_changes,
    state_before,
)
from tests.support.rows import (
    PEOPLE,
    collect_multiset,
    change,
    make_change_log_df,
    names,
)
from tests.support.story import EXPECTED_FINAL_STATE, FULL_CHANGE_LOG


def test_current_state_takes_last_non_null_per_column_by_log_position(spark):
    state_df = current_state(
        make_change_log_df(spark, [*FULL_CHANGE_LOG, change(18, None, 6, None, 40)]),
        PEOPLE,
    )
    assert collect_multiset(state_df.filter(IS_LIVE_SQL)) == collect_multiset(
        [
            (1, "Stale", "u", 9),
            (2, "Bob2", "c", 22),
            (4, "Dee2", "u", 24),
            (6, "Fay2", "u", 40),
        ]
    )
    assert names(state_df.filter(IS_DELETED_SQL)) == {3: "Cid2", 5: "Eve"}


def test_last_changes_orders_by_event_time_and_preserves_null_updates(spark):
    assert (
        names(
            last_changes(make_change_log_df(spark, FULL_CHANGE_LOG), PEOPLE).filter(
                "op <> 'd'"
            )
        )
        == EXPECTED_FINAL_STATE
    )


def test_state_before_includes_snapshot_reads_and_uses_exclusive_cutoff(spark):
    assert names(
        state_before(make_change_log_df(spark, FULL_CHANGE_LOG), PEOPLE, 20)
    ) == {1: "Ann", 2: "Bob", 3: "Cid", 4: "Dee2"}


def test_labelled_state_truncates_cutoff_to_seconds_and_sorts_by_key(spark):
    log_df = make_change_log_df(
        spark,
        [
            change(1, "c", 9, "Ida", 999),
            change(2, "c", 2, "Bob", 5),
            change(3, "c", 1, "Ann", 1000),
        ],
    )
    label = "state as of 1970-01-01 00:00:01 UTC"
    assert labelled_state(log_df, PEOPLE, 1999).collect() == [
        (2, "Bob", label),
        (9, "Ida", label),
    ]
