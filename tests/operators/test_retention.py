from __future__ import annotations

from rowtide.operators.latest import last_changes
from rowtide.operators.retention import (
    erase_personal_fields,
    get_keys_deleted_before,
    truncate_log,
)
from tests.support.rows import PEOPLE, collect_multiset, make_change_log_df, names
from tests.support.story import FULL_CHANGE_LOG


def test_truncate_log_preserves_state_at_and_after_cutoff(spark):
    def get_state_before(envelopes_df, ts_ms):
        return names(
            last_changes(envelopes_df.filter(f"ts_ms < {ts_ms}"), PEOPLE).filter(
                "op <> 'd'"
            )
        )

    log_df = make_change_log_df(spark, FULL_CHANGE_LOG * 2)
    truncated_df = truncate_log(log_df, PEOPLE, cutoff_ms=22)
    assert truncated_df.count() == 9
    assert all(
        get_state_before(truncated_df, ts_ms) == get_state_before(log_df, ts_ms)
        for ts_ms in (22, 24, 99)
    )


def test_erasure_is_idempotent_and_skips_recreated_or_recently_deleted_keys(spark):
    def erase(envelopes_df):
        deleted_keys_df = get_keys_deleted_before(envelopes_df, PEOPLE, cutoff_ms=30)
        return erase_personal_fields(
            envelopes_df, deleted_keys_df, ["before.ID", "after.ID"], ["NAME"]
        )

    erased_df = erase(make_change_log_df(spark, FULL_CHANGE_LOG))
    assert collect_multiset(
        erased_df.filter("erased"), "before", "after"
    ) == collect_multiset([(None, (5, None)), ((5, None), None)])
    assert collect_multiset(erase(erased_df.drop("erased"))) == collect_multiset(
        erased_df
    )
