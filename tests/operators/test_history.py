"""Test history operators on a skewed log in which a third of the rows are duplicates of one change.

The skew must affect only the execution strategy, not the results.
"""

from __future__ import annotations

import pytest

from rowtide.functions.times import HOUR_MS
from rowtide.operators.changes import row_changes
from rowtide.operators.history import (
    hourly_live_row_counts,
    validity_intervals,
    with_change_as_of,
)
from tests.support.rows import (
    PEOPLE,
    collect_multiset,
    change,
    make_df,
    make_change_log_df,
)


@pytest.fixture
def changes(large):
    duplicate = change(3, "u", 1, "Abe", 20)
    log = [
        change(1, "c", 1, "Ann", 10),
        change(2, "u", 1, "Lost", 20),
        *[duplicate] * 50,
        change(4, "d", 1, "Abe", 30),
    ]
    log += [change(seq, "r", 1, "Ann", seq) for seq in range(40, 140)]
    return row_changes(make_change_log_df(large, log), PEOPLE)


def test_validity_intervals_with_skew(changes):
    expected = [(1, 1, "Ann", 10, 20), (1, 2, "Abe", 20, 30), (1, 3, "Ann", 40, None)]
    assert collect_multiset(validity_intervals(changes, PEOPLE)) == collect_multiset(
        expected
    )


def test_hourly_live_row_counts_with_skew(changes):
    assert collect_multiset(
        hourly_live_row_counts(changes, ["id"], 0, 2 * HOUR_MS)
    ) == collect_multiset([(0, 2, 1, 1), (HOUR_MS, 0, 0, 1)])


def test_as_of_join_with_skew(large, changes):
    facts_df = make_df(
        large,
        "seq BIGINT, id BIGINT, ts_ms BIGINT",
        [(1, 1, 9), *[(2, 1, 20)] * 30, (3, 1, 39), (4, 2, 99)],
    )
    joined_df = with_change_as_of(facts_df, changes, ["id"], "last")
    assert collect_multiset(joined_df, "seq", "last.seq") == collect_multiset(
        [(1, None), (2, 3), (3, 4), (4, None)]
    )
