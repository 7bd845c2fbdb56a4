from __future__ import annotations

import shutil
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from rowtide.functions.times import HOUR_MS
from rowtide.jobs.incremental import WatermarkLoad
from rowtide.jobs.progress import ProgressTable
from rowtide.sources.landed import read_hours, stream_landed
from rowtide.sources.topic import MESSAGE_COLUMNS, SchemaRegistry
from rowtide.streaming.chain import TopicToTargetPipeline
from rowtide.streaming.clean import read_clean_stream, start_clean_stream
from rowtide.streaming.landing import TopicLanding
from rowtide.streaming.runner import run_until_stopped
from tests.support.models import compute_bucket
from tests.support.rows import (
    PEOPLE,
    collect_multiset,
    change,
    append_parquet_file,
    names,
)
from tests.support.story import BATCHES
from tests.support.topic import REGISTRY, make_topic_messages

INITIAL_SCHEMA_REGISTRY = SchemaRegistry({}, {2: REGISTRY.envelopes[2]})


def append_and_stream_topic(spark, base_dir, messages):
    """Append messages to the topic archive and return a streaming DataFrame over the entire archive."""
    schema = StructType.fromDDL(MESSAGE_COLUMNS)
    return stream_landed(
        spark,
        str(append_parquet_file(base_dir / "topic", messages, schema).parent),
        schema,
    )


def make_topic_landing(spark, base_dir, load_registry=lambda: REGISTRY, **options):
    return TopicLanding(
        spark, load_registry, f"{base_dir}/landed", f"{base_dir}/checkpoint", **options
    )


def test_pipeline_quarantines_bad_messages_and_ignores_uncommitted_files_on_rerun(
    spark, tmp_path
):
    def run_pipeline():
        pipeline = TopicToTargetPipeline(
            spark,
            lambda: REGISTRY,
            PEOPLE,
            str(tmp_path),
            "chained_people",
            records_per_file=2,
        )
        pipeline.catch_up(topic_stream)
        return pipeline

    valid_messages = make_topic_messages(BATCHES[1])
    # A tombstone and a deliberately undecodable value.
    edge_case_messages = [
        {**valid_messages[0], "msg_offset": 20, "msg_value": None},
        {**valid_messages[0], "msg_offset": 21, "msg_value": b"junk"},
    ]
    topic_stream = append_and_stream_topic(
        spark, tmp_path, valid_messages + edge_case_messages
    )
    first_run = run_pipeline()
    assert names(first_run.merge.view.read()) == {
        1: "Ann2",
        2: "Bob2",
        3: "Cid2",
        4: "Dee2",
    }
    assert collect_multiset(
        first_run.landing.set_aside(), "msg_offset", "msg_value", "reason"
    ) == collect_multiset([(21, b"junk", "unframed")])
    files = sorted(
        tmp_path.glob("landed/status=ok/year=1970/month=01/day=01/hour=00/*.parquet")
    )
    assert sorted(pq.read_metadata(file).num_rows for file in files) == [1, 2, 2]

    shutil.copy(files[0], files[0].with_name("left-by-a-lost-executor.parquet"))
    assert run_pipeline().merge.target.head() == first_run.merge.target.commit_at(1)
    assert first_run.landing.envelopes().count() == len(valid_messages)
    assert read_hours(
        spark, first_run.landing.path, PEOPLE.envelope_schema, 0
    ).count() == len(valid_messages)


def test_skewed_hour_from_one_topic_partition_uses_multiple_write_tasks(
    spark, tmp_path
):
    messages = make_topic_messages(
        change(seq, "c", 1, "Ann", 1) for seq in range(0, 640, 16)
    )
    landing = make_topic_landing(spark, tmp_path, records_per_file=2)
    landing.catch_up(append_and_stream_topic(spark, tmp_path, messages))
    assert (
        len(
            {
                file.name.split("-")[1]
                for file in tmp_path.glob("landed/status=ok/*/*/*/*/*.parquet")
            }
        )
        > 1
    )
    assert collect_multiset(landing.envelopes(), "msg_offset") == collect_multiset(
        zip(range(0, 640, 16))
    )


def test_watermark_load_result_is_unchanged_by_partition_pruning(spark, tmp_path):
    landing = make_topic_landing(spark, tmp_path)
    landing.catch_up(
        append_and_stream_topic(spark, tmp_path, make_topic_messages(BATCHES[1]))
    )
    for skew_ms in (None, HOUR_MS):
        progress = ProgressTable(spark, f"{tmp_path}/progress-{skew_ms}")
        job = WatermarkLoad(
            spark,
            PEOPLE,
            landing.path,
            f"{tmp_path}/target-{skew_ms}",
            progress,
            clock_skew_ms=skew_ms,
        )
        job.run(retries=0)
        assert names(job.target.read()) == {1: "Ann2", 2: "Bob2", 3: "Cid2", 4: "Dee2"}


def test_running_landing_loads_new_schema_and_reprocesses_quarantined_messages(
    spark, tmp_path
):
    change_with_email = change(2, "c", 2, "Bob", 2) | {
        "after": {"ID": 2, "EMAIL": "bob@example.org"}
    }
    load_registry = Mock(return_value=INITIAL_SCHEMA_REGISTRY)
    landing = make_topic_landing(
        spark, tmp_path, load_registry, registry_poll_seconds=0
    )
    topic_stream = append_and_stream_topic(
        spark,
        tmp_path,
        make_topic_messages([change(1, "c", 1, "Ann", 1)])
        + make_topic_messages([change_with_email], 3),
    )
    with landing.start(topic_stream, "100 milliseconds") as query_group:
        query_group.drain()
        assert collect_multiset(
            landing.set_aside(), "msg_offset", "reason"
        ) == collect_multiset([(2, "unknown_schema")])
        first_query, load_registry.return_value = query_group.queries[0], REGISTRY
        query_group.tend(until=lambda: query_group.queries[0] is not first_query)
        append_and_stream_topic(
            spark, tmp_path, make_topic_messages([change(3, "c", 2**40, "Cid", 3)], 4)
        )
        query_group.drain()
    actual = collect_multiset(
        landing.envelopes(), "after.ID", "after.EMAIL", "relanded"
    )
    assert actual == collect_multiset(
        [(1, None, False), (2, "bob@example.org", True), (2**40, None, False)]
    )
    assert landing.set_aside().isEmpty()


def test_quarantined_messages_land_exactly_once_after_crash_during_schema_refresh(
    spark, tmp_path
):
    topic_stream = append_and_stream_topic(
        spark, tmp_path, make_topic_messages([change(1, "c", 1, "Ann", 1)], 3)
    )
    make_topic_landing(spark, tmp_path, lambda: INITIAL_SCHEMA_REGISTRY).catch_up(
        topic_stream
    )
    landing = make_topic_landing(spark, tmp_path)
    with patch(
        "rowtide.streaming.landing.land_once", side_effect=OSError("staged by the test")
    ):
        with pytest.raises(OSError, match="staged"):
            landing.catch_up(topic_stream)
    for _ in range(2):
        landing.catch_up(topic_stream)
        assert collect_multiset(
            landing.envelopes(), "after.ID", "relanded"
        ) == collect_multiset([(1, True)])


def test_merge_failure_also_stops_landing_query(spark, tmp_path):
    pipeline = TopicToTargetPipeline(
        spark, lambda: REGISTRY, PEOPLE, str(tmp_path), view=None
    )
    pipeline.merge.observers = [Mock(side_effect=OSError("staged by the test"))]
    query_group = pipeline.start(
        append_and_stream_topic(spark, tmp_path, make_topic_messages(BATCHES[1])),
        *["100 milliseconds"] * 2,
    )
    with pytest.raises(StreamingQueryException, match="staged by the test"):
        run_until_stopped(query_group)
    assert [query.isActive for query in query_group.queries] == [False, False]


def test_clean_stream_partitions_changes_by_key_bucket(spark, tmp_path):
    append_parquet_file(tmp_path / "landed", BATCHES[0])
    envelope_stream = stream_landed(spark, f"{tmp_path}/landed", PEOPLE.envelope_schema)
    clean_path = f"{tmp_path}/clean"
    start_clean_stream(
        envelope_stream,
        PEOPLE,
        clean_path,
        f"{tmp_path}/checkpoint",
        buckets=4,
        interval=None,
    ).awaitTermination()
    actual = collect_multiset(
        read_clean_stream(spark, clean_path, PEOPLE), "id", "bucket"
    )
    assert actual == collect_multiset(
        (key, compute_bucket(key, 4)) for key in (1, 2, 3, 4, 4, 5, 5)
    )
