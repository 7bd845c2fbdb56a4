from __future__ import annotations

import logging
import signal
import threading
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from rowtide.functions.times import DAY_MS
from rowtide.lake.keyed import KeyedTable
from rowtide.lake.versioned import WriterPosition
from rowtide.sources.landed import stream_landed
from rowtide.sources.replay import deliver_in_log_order
from rowtide.streaming.journaled import EditSessionsJob, HistoryJob, RecreatedKeysJob
from rowtide.streaming.merging import MergeJob, OrderSafeMergeJob
from rowtide.streaming.observers import RunLog
from rowtide.streaming.runner import run_until_stopped
from tests.support.faults import corrupt_other_buckets
from tests.support.models import compute_bucket
from tests.support.rows import (
    PEOPLE,
    collect_multiset,
    change,
    feed,
    make_df,
    append_parquet_file,
    make_change_log_df,
    names,
)
from tests.support.story import (
    BATCHES,
    THREE_CLAUSE_VERSIONS,
    EXPECTED_FINAL_STATE,
    FULL_CHANGE_LOG,
)


def test_commits_one_version_per_non_empty_batch_across_restarts(
    any_size, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "rowtide")
    for batch in [*BATCHES, []]:
        job = MergeJob(
            any_size, PEOPLE, f"{tmp_path}/target", view="merged_people", buckets=2
        )
        feed(job, any_size, tmp_path, batch)
    assert [
        names(job.target.read(version)) for version in (1, 2, 3)
    ] == THREE_CLAUSE_VERSIONS
    assert names(job.view.read()) == THREE_CLAUSE_VERSIONS[-1]
    assert caplog.messages[-3:] == [
        "batch 2: started",
        "batch 2: completed as version 3",
        "batch 3: empty",
    ]
    last_updated = dict(job.target.read().select("id", "last_updated").collect())
    assert last_updated[2] < last_updated[4] < last_updated[1] == last_updated[6]


@pytest.mark.parametrize(
    "job_type",
    [MergeJob, OrderSafeMergeJob, EditSessionsJob, HistoryJob, RecreatedKeysJob],
)
def test_late_single_key_batch_reads_only_its_bucket(spark, tmp_path, job_type):
    def apply_batch(batch_id, envelopes):
        job.apply(
            job.prepare(make_change_log_df(spark, envelopes)),
            WriterPosition("stream", batch_id),
        )

    run_log = RunLog(spark, f"{tmp_path}/run_log", "people")
    options = {"observers": [run_log]} if job_type is MergeJob else {}
    job = job_type(spark, PEOPLE, f"{tmp_path}/job", buckets=4, **options)
    apply_batch(0, [change(key, "c", key, "Ann", DAY_MS) for key in range(20)])
    bucketed_table_heads = {
        table: table.head() for table in job.tables if table.head().layout
    }
    corrupt_other_buckets(bucketed_table_heads, spared=compute_bucket(3, 4))
    apply_batch(1, [change(30, "d", 3, "Ann", 5)])
    for table, previous_head in bucketed_table_heads.items():
        assert {
            name.split("/")[0] for name in table.head().changed_since(previous_head)
        } == {f"bucket={compute_bucket(3, 4)}"}
    assert job_type is not MergeJob or collect_multiset(
        run_log.entries.read(), "target_rows"
    ) == collect_multiset(zip([20, 19]))


def test_update_applies_to_all_target_rows_with_duplicate_key(any_size, tmp_path):
    job = MergeJob(any_size, PEOPLE, str(tmp_path))
    job.target.replace(
        make_df(any_size, PEOPLE.row_schema, [(1, "Ann")] * 30 + [(2, "Bob")] * 2)
    )
    job.backfill([make_change_log_df(any_size, BATCHES[1])])
    assert collect_multiset(job.target.read(), "name") == collect_multiset(
        zip(["Ann2"] * 30 + ["Bob"] * 2 + ["Cid2", "Dee2"])
    )


def test_order_safe_merge_handles_out_of_order_and_duplicate_batches(
    any_size, tmp_path
):
    job = OrderSafeMergeJob(any_size, PEOPLE, str(tmp_path), view="live_people")
    job.backfill(
        make_change_log_df(any_size, BATCHES[batch_index])
        for batch_index in (2, 0, 1, 0)
    )
    assert names(job.view.read()) == EXPECTED_FINAL_STATE
    assert names(job.target.read().filter("is_deleted")) == {3: None, 5: None}


def test_backfill_resumes_on_branch_without_modifying_main(spark, tmp_path):
    batch_dfs = [make_change_log_df(spark, batch) for batch in BATCHES]
    MergeJob(spark, PEOPLE, str(tmp_path), buckets=None).backfill(batch_dfs[:1])
    for batch_count in (2, 3):
        branch_job = MergeJob(spark, PEOPLE, str(tmp_path), branch="trial")
        branch_job.backfill(batch_dfs[:batch_count])
    assert (branch_job.target.head().version, names(branch_job.target.read())) == (
        2,
        THREE_CLAUSE_VERSIONS[2],
    )
    assert names(KeyedTable(spark, str(tmp_path)).read()) == THREE_CLAUSE_VERSIONS[0]


def test_processes_rate_limited_backlog_in_log_order_and_expires_old_versions(
    spark, tmp_path
):
    seq_bounds = []
    observers = [
        lambda batch: seq_bounds.extend(
            batch.rows.selectExpr("min(seq)", "max(seq)").first()
        )
    ]
    job = MergeJob(
        spark, PEOPLE, f"{tmp_path}/target", buckets=None, observers=observers
    )
    job.keep_versions(2)
    deliver_in_log_order(
        make_change_log_df(spark, FULL_CHANGE_LOG), f"{tmp_path}/landed", file_count=6
    )
    backlog_stream = stream_landed(
        spark, f"{tmp_path}/landed", PEOPLE.envelope_schema, files_per_batch=2
    )
    job.catch_up(backlog_stream, checkpoint=f"{tmp_path}/checkpoint")
    assert len(seq_bounds) == 6 and seq_bounds == sorted(seq_bounds)
    assert (
        job.target.versions() == range(2, 4)
        and len(list((tmp_path / "target/data").iterdir())) == 2
    )


def start_merge_job(spark, base_dir, **options):
    append_parquet_file(base_dir / "landed", BATCHES[0])
    job = MergeJob(spark, PEOPLE, f"{base_dir}/target", buckets=None, **options)
    envelope_stream = stream_landed(spark, f"{base_dir}/landed", PEOPLE.envelope_schema)
    return job, job.start(
        envelope_stream,
        checkpoint=f"{base_dir}/checkpoint",
        interval="100 milliseconds",
    )


@pytest.mark.parametrize("stop", [signal.SIGINT, signal.SIGTERM])
def test_running_job_processes_new_files_and_stops_on_signal(spark, tmp_path, stop):
    job, query = start_merge_job(spark, tmp_path)
    query.processAllAvailable()
    append_parquet_file(tmp_path / "landed", BATCHES[1])
    while job.target.head().version < 2:
        query.processAllAvailable()
    original_handler = signal.getsignal(stop)
    threading.Timer(0.5, signal.pthread_kill, [threading.get_ident(), stop]).start()
    run_until_stopped(query)
    assert signal.getsignal(stop) == original_handler
    assert not query.isActive and names(job.target.read()) == THREE_CLAUSE_VERSIONS[1]


def test_batch_error_propagates_to_caller(spark, tmp_path):
    _, query = start_merge_job(
        spark, tmp_path, observers=[Mock(side_effect=OSError("staged by the test"))]
    )
    with pytest.raises(StreamingQueryException, match="staged by the test"):
        run_until_stopped(query)
