"""Crash recovery tests: a job may fail after any commit, and Spark's batch replay must not lose or duplicate data."""

from __future__ import annotations

from functools import partial

from pyspark.sql.types import StructType

from rowtide import CapturedTable
from rowtide.lake.versioned import WriterPosition
from rowtide.sources.landed import stream_landed
from rowtide.streaming.aggregates import StateTables, create_hourly_volume_job
from rowtide.streaming.journaled import EditSessionsJob, HistoryJob, RecreatedKeysJob
from rowtide.streaming.merging import MergeJob
from rowtide.streaming.observers import ChangeFeed, RunLog
from rowtide.streaming.read_models import JoinedViewJob, TotalsJob
from tests.support.faults import corrupt_other_buckets, run_crashing_after_every_commit
from tests.support.models import compute_bucket
from tests.support.rows import (
    PEOPLE,
    collect_multiset,
    change,
    feed,
    append_parquet_file,
    make_change_log_df,
    names,
    resume,
)
from tests.support.story import BATCHES, THREE_CLAUSE_VERSIONS

WALLETS = CapturedTable(
    "wallets",
    StructType().add("OWNER", "long").add("KIND", "string").add("COINS", "long"),
    ("OWNER", "KIND"),
)


def make_wallet_change(ts_ms, op, owner, kind, coins):
    image = {"OWNER": owner, "KIND": kind, "COINS": coins}
    return {
        "seq": ts_ms,
        "ts_ms": ts_ms,
        "op": op,
        "before" if op == "d" else "after": image,
    }


def apply_with_crashes(job, batch_id, *change_logs):
    assert (
        run_crashing_after_every_commit(
            partial(
                job.apply, job.prepare(*change_logs), WriterPosition("stream", batch_id)
            )
        )
        >= 2
    )


def test_replayed_merge_writes_run_log_and_change_feed_once(spark, tmp_path):
    run_log = RunLog(spark, f"{tmp_path}/run_log", "people")
    change_feed = ChangeFeed(spark, f"{tmp_path}/feed", PEOPLE)
    job = MergeJob(
        spark,
        PEOPLE,
        f"{tmp_path}/target",
        buckets=None,
        observers=[run_log, change_feed],
    )
    feed(job, spark, tmp_path, BATCHES[0])
    append_parquet_file(tmp_path / "landed", BATCHES[1])
    assert run_crashing_after_every_commit(partial(resume, job, spark, tmp_path)) == 3
    assert names(job.target.read()) == THREE_CLAUSE_VERSIONS[1]
    log_entries = collect_multiset(
        run_log.entries.read(),
        "batch_no",
        "source",
        "target_version",
        "inserted",
        "updated",
        "target_rows",
    )
    assert log_entries == collect_multiset(
        [(1, "people", 1, 3, 0, 3), (2, "people", 2, 1, 2, 4)]
    )
    feed_df = change_feed.entries.read().filter("version = 2").drop("version")
    assert collect_multiset(feed_df) == collect_multiset(
        [(1, "update", "Ann", "Ann2"), (3, "insert", None, "Cid2")]
    )


def test_state_store_counts_recover_from_crash_after_table_commit(spark, tmp_path):
    job = create_hourly_volume_job(spark, PEOPLE, f"{tmp_path}/volume")
    append_parquet_file(tmp_path / "landed", BATCHES[0])
    assert run_crashing_after_every_commit(partial(resume, job, spark, tmp_path)) == 1
    feed(job, spark, tmp_path, BATCHES[1])
    assert collect_multiset(
        job.target.read(), "creates", "updates", "deletes"
    ) == collect_multiset([(6, 4, 2)])


def test_reset_clears_rows_state_and_checkpoint(spark, tmp_path):
    def ingest_batch(landing_dir, batch):
        append_parquet_file(tmp_path / landing_dir, batch)
        state_tables.catch_up(
            stream_landed(spark, str(tmp_path / landing_dir), PEOPLE.envelope_schema)
        )

    state_tables = StateTables(
        spark, PEOPLE, f"{tmp_path}/state", ["live"], database="", buckets=2
    )
    ingest_batch(
        "wrong", [change(99, "c", 1, "Wrong", 1), change(98, "c", 9, "Wrong", 1)]
    )
    state_tables.reset()
    assert (
        not spark.catalog.tableExists("live_people")
        and state_tables.tables["live"].read().isEmpty()
    )
    ingest_batch("right", BATCHES[0])
    assert names(spark.table("live_people")) == {1: "Ann", 2: "Bob", 4: "Dee2"}


def test_derived_tables_sync_with_current_table_after_crash_between_commits(
    spark, tmp_path
):
    state_tables = StateTables(spark, PEOPLE, f"{tmp_path}/state", buckets=2)
    append_parquet_file(tmp_path / "landed", BATCHES[0] + BATCHES[1])
    envelopes_df = stream_landed(spark, f"{tmp_path}/landed", PEOPLE.envelope_schema)
    state_tables.catch_up(envelopes_df)
    append_parquet_file(
        tmp_path / "landed",
        [change(20, "d", 1, "Ann2", 40), change(21, "c", 5, "Eva", 41)],
    )
    assert (
        run_crashing_after_every_commit(partial(state_tables.catch_up, envelopes_df))
        == 3
    )
    assert names(state_tables.tables["live"].read()) == {
        2: "Bob2",
        3: "Cid2",
        4: "Dee2",
        5: "Eva",
    }
    assert names(state_tables.tables["deleted"].read()) == {1: "Ann2"}


def test_late_change_merges_two_sessions(spark, tmp_path):
    job = EditSessionsJob(spark, PEOPLE, str(tmp_path), gap_ms=10)
    edits = {ts_ms: change(ts_ms, "u", 1, "Ann", ts_ms) for ts_ms in (0, 9, 18, 28)}
    apply_with_crashes(
        job, 0, make_change_log_df(spark, [edits[0], edits[18], edits[28]])
    )
    assert job.sessions.read().count() == 3
    apply_with_crashes(job, 1, make_change_log_df(spark, [edits[9], edits[18]]))
    assert collect_multiset(
        job.sessions.read(), "start_ms", "end_ms", "changes"
    ) == collect_multiset([(0, 18, 3), (28, 28, 1)])


def test_late_changes_split_and_merge_history_intervals(spark, tmp_path):
    job = HistoryJob(spark, PEOPLE, str(tmp_path))
    first_batch = [change(1, "c", 1, "Ann", 10), change(2, "u", 1, "Ann", 30)]
    first_batch += [change(3, "c", 2, "Bob", 10), change(4, "d", 2, "Bob", 20)]
    apply_with_crashes(job, 0, make_change_log_df(spark, first_batch))
    apply_with_crashes(
        job,
        1,
        make_change_log_df(
            spark, [change(5, "u", 1, None, 20), change(6, "c", 2, "Bob", 20)]
        ),
    )
    assert collect_multiset(job.history.read()) == collect_multiset(
        [
            (1, "Ann", 10, 20),
            (1, None, 20, 30),
            (1, "Ann", 30, None),
            (2, "Bob", 10, None),
        ]
    )


def test_recreated_keys_are_reported_once_regardless_of_arrival_order(spark, tmp_path):
    job = RecreatedKeysJob(spark, PEOPLE, str(tmp_path), within_ms=10)
    apply_with_crashes(
        job,
        0,
        make_change_log_df(
            spark, [change(1, "d", 1, "Ann", 9), change(2, "c", 2, "Bob", 15)]
        ),
    )
    second_batch = [
        change(3, "c", 1, "Ann", 19),
        change(4, "c", 1, "Ann", 20),
        change(5, "d", 2, "Bob", 12),
    ]
    apply_with_crashes(job, 1, make_change_log_df(spark, second_batch))
    assert collect_multiset(
        job.alerts.read(), "delete_seq", "create_seq", "gap_ms"
    ) == collect_multiset([(1, 3, 10), (5, 2, 3)])


def test_totals_retract_stored_values_and_ignore_stale_changes(spark, tmp_path):
    job = TotalsJob(spark, WALLETS, str(tmp_path), group_by=["kind"], amount="coins")
    first_batch = [
        make_wallet_change(5, "c", 1, "gold", 10),
        make_wallet_change(6, "c", 2, "gold", 20),
        make_wallet_change(7, "c", 2, "tin", 1),
    ]
    apply_with_crashes(job, 0, make_change_log_df(spark, first_batch, WALLETS))
    second_batch = [
        make_wallet_change(8, "u", 1, "gold", None),
        make_wallet_change(1, "u", 2, "gold", 99),
        make_wallet_change(9, "d", 2, "tin", 99),
    ]
    apply_with_crashes(job, 1, make_change_log_df(spark, second_batch, WALLETS))
    assert collect_multiset(job.totals.read()) == collect_multiset([("gold", 2, 20)])


def test_joined_view_includes_child_rows_only_while_parent_exists(any_size, tmp_path):
    spark = any_size
    job = JoinedViewJob(spark, WALLETS, PEOPLE, ["owner"], str(tmp_path))
    wallets_df = make_change_log_df(
        spark,
        [
            make_wallet_change(1, "c", 1, "gold", 10),
            make_wallet_change(2, "c", 2, "gold", 20),
        ],
        WALLETS,
    )
    job.apply(
        job.prepare(
            wallets_df, make_change_log_df(spark, [change(1, "c", 1, "Ann", 1)])
        ),
        WriterPosition("stream", 0),
    )
    assert collect_multiset(job.joined.read()) == collect_multiset(
        [(1, "gold", 10, "Ann")]
    )
    people_df = make_change_log_df(
        spark, [change(2, "d", 1, "Ann", 2), change(3, "c", 2, "Bob", 3)]
    )
    apply_with_crashes(job, 1, make_change_log_df(spark, [], WALLETS), people_df)
    assert collect_multiset(job.joined.read()) == collect_multiset(
        [(2, "gold", 20, "Bob")]
    )


def test_parent_change_reads_only_its_bucket_of_joined_tables(spark, tmp_path):
    job = JoinedViewJob(spark, WALLETS, PEOPLE, ["owner"], str(tmp_path), buckets=4)
    wallets_df = make_change_log_df(
        spark,
        [make_wallet_change(owner, "c", owner, "gold", 1) for owner in range(20)],
        WALLETS,
    )
    people_df = make_change_log_df(
        spark, [change(key, "c", key, "Ann", 1) for key in range(20)]
    )
    job.apply(job.prepare(wallets_df, people_df), WriterPosition("stream", 0))
    corrupt_other_buckets(job.tables, spared=compute_bucket(3, 4))
    job.apply(
        job.prepare(
            wallets_df.limit(0),
            make_change_log_df(spark, [change(30, "u", 3, "Cid", 2)]),
        ),
        WriterPosition("stream", 1),
    )
    assert collect_multiset(job.joined.find(3, "gold")) == collect_multiset(
        [(3, "gold", 1, "Cid")]
    )
