from __future__ import annotations

from rowtide.operators.changes import image_columns
from rowtide.operators.offsets import missing_offsets
from rowtide.sinks.topic import write_topic_archive
from rowtide.sources.topic import decode_messages
from tests.support.rows import PEOPLE, collect_multiset, make_change_log_df
from tests.support.story import FULL_CHANGE_LOG
from tests.support.topic import REGISTRY


def test_envelopes_round_trip_through_topic_or_are_rejected_unchanged(spark, tmp_path):
    log_df = make_change_log_df(spark, FULL_CHANGE_LOG)
    messages_df = write_topic_archive(
        log_df.union(log_df), PEOPLE, REGISTRY, str(tmp_path), partitions=2
    )
    decoded_df = decode_messages(messages_df, REGISTRY, with_key=True)
    payload_cols = [*image_columns("ID", "NAME"), "op", "ts_ms"]
    assert collect_multiset(
        decoded_df.filter("status = 'ok'").select("envelope.*"), *payload_cols
    ) == collect_multiset(log_df.filter("seq <> 8"), *payload_cols)
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/rejected")
    ) == collect_multiset(log_df.filter("seq = 8"))
    assert collect_multiset(
        decoded_df.filter("status = 'tombstone'"), "key.ID"
    ) == collect_multiset(zip([2, 3, 5]))
    assert missing_offsets(messages_df).isEmpty()
