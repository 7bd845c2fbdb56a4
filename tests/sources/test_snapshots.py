from __future__ import annotations

from rowtide.operators.latest import IS_LIVE_SQL, current_state, last_changes
from rowtide.operators.offsets import mark_lag
from rowtide.operators.quality import find_chain_breaks
from rowtide.sources.snapshots import diff_envelopes, snapshot_envelopes
from tests.support.rows import (
    PEOPLE,
    collect_multiset,
    change,
    make_df,
    make_change_log_df,
    names,
)


def test_snapshot_plus_diff_reproduces_new_state_without_chain_breaks(spark):
    old_df = make_df(
        spark, PEOPLE.row_schema, [(1, None), (2, None), (3, "Cid"), (4, "Dee")]
    )
    new_df = make_df(
        spark, PEOPLE.row_schema, [(1, None), (2, ""), (3, "Cid "), (5, None)]
    )
    diff_df = diff_envelopes(old_df, new_df, PEOPLE, taken_ms=2, seq=1)
    log_df = snapshot_envelopes(old_df, PEOPLE, taken_ms=1).union(diff_df)
    assert collect_multiset(diff_df, "op") == collect_multiset(zip("uudc"))
    assert names(last_changes(log_df, PEOPLE).filter("op <> 'd'")) == names(new_df)
    assert find_chain_breaks(log_df, PEOPLE).isEmpty()


def test_later_changes_sort_after_snapshot_regardless_of_partitioning(spark):
    snapshot_df = snapshot_envelopes(
        spark.range(0, 2000, 1, 4).selectExpr("id", "'Old' AS name"), PEOPLE, 1, seq=100
    )
    log_df = snapshot_df.union(
        make_change_log_df(
            spark, [change(100, "u", 0, "Next", 2), change(1000, "u", 1999, "Later", 3)]
        )
    )
    assert names(current_state(log_df, PEOPLE).filter(IS_LIVE_SQL)) == {
        0: "Next",
        1999: "Later",
    }
    assert mark_lag(log_df.union(log_df), PEOPLE, 0).first().pending == 2002
