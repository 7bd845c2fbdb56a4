from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql.types import StructType

from rowtide import CapturedTable
from rowtide.lake.versioned import WriterPosition
from rowtide.sources.landed import read_landed, stream_landed
from rowtide.streaming.read_models import JoinedViewJob
from tests.support.costs import collect_job_metrics
from tests.support.rows import (
    PEOPLE,
    collect_multiset,
    change,
    append_parquet_file,
    make_change_log_df,
)

PET_SCHEMA = StructType().add("OWNER", "long").add("KIND", "string").add("AGE", "long")
PETS = CapturedTable("pets", PET_SCHEMA, ("OWNER", "KIND"))


def make_pet_change(seq, op, owner, kind, age, ts_ms):
    image = {"OWNER": owner, "KIND": kind, "AGE": age}
    return {
        "seq": seq,
        "ts_ms": ts_ms,
        "op": op,
        "before" if op == "d" else "after": image,
    }


def apply(job, batch_id, pets_df, people_df):
    job.apply(job.prepare(pets_df, people_df), WriterPosition("stream", batch_id))


def test_micro_batch_is_read_once_for_both_join_sides(spark, tmp_path, monkeypatch):
    job = JoinedViewJob(spark, PETS, PEOPLE, ["owner"], f"{tmp_path}/view", buckets=1)
    append_parquet_file(
        tmp_path / "pets",
        [make_pet_change(1, "c", 1, "cat", 3, 1)],
        PETS.envelope_schema,
    )
    append_parquet_file(
        tmp_path / "people",
        [change(seq, "u", 1, f"Ann{seq}", seq) for seq in range(1000)],
    )
    batch_metrics, original_apply = [], job.apply
    monkeypatch.setattr(
        job,
        "apply",
        lambda *args: batch_metrics.append(
            collect_job_metrics(spark, partial(original_apply, *args))
        ),
    )
    streams = (
        stream_landed(spark, f"{tmp_path}/{table.name}", table.envelope_schema)
        for table in (PETS, PEOPLE)
    )
    job.catch_up(*streams, checkpoint=f"{tmp_path}/checkpoint")
    assert 1000 <= sum(metrics.rows_read for metrics in batch_metrics) < 1100
    assert collect_multiset(job.joined.read()) == collect_multiset(
        [(1, "cat", 3, "Ann999")]
    )


def test_join_sides_stay_isolated_with_nulls_duplicates_ties_and_empty_batches(
    any_size, tmp_path
):
    job = JoinedViewJob(any_size, PETS, PEOPLE, ["owner"], str(tmp_path), buckets=1)
    pets = [
        make_pet_change(1, "c", 1, "", None, 1),
        make_pet_change(2, "r", 2, "cat", 3, 1),
        make_pet_change(2, "d", 2, "cat", 3, 1),
    ]
    people = [
        change(1, "c", 1, None, 1),
        change(2, "r", 2, "Bob", 1),
        change(2, "d", 2, "Bob", 1),
    ]
    edge_case_pets = [
        make_pet_change(3, "d", 1, None, 1, 9),
        make_pet_change(4, "c", None, "cat", 1, 9),
        make_pet_change(5, "d", 2, "cat", 3, None),
    ]
    edge_case_people = [
        change(3, "c", None, "Cid", 9),
        change(4, None, 1, "Cid", 9),
        change(5, "d", 2, "Bob", 0),
    ]
    for batch_id, (child_changes, parent_changes) in enumerate(
        [([], []), (pets * 2, people * 2), (edge_case_pets, edge_case_people), ([], [])]
    ):
        apply(
            job,
            batch_id,
            make_change_log_df(any_size, child_changes, PETS),
            make_change_log_df(any_size, parent_changes),
        )
    assert collect_multiset(job.joined.read()) == collect_multiset(
        [(1, "", None, None), (2, "cat", 3, "Bob")]
    )


@pytest.mark.parametrize(
    ("child", "parent"),
    [
        (CapturedTable("pets", PET_SCHEMA, ("OWNER",)), PEOPLE),
        (PETS, PEOPLE.with_wide_positions()),
    ],
)
def test_join_supports_shared_primary_key_or_different_position_types(
    spark, tmp_path, child, parent
):
    job = JoinedViewJob(spark, child, parent, ["owner"], f"{tmp_path}/view", buckets=1)
    append_parquet_file(
        tmp_path / "people", [change(2, "u", 1, "Ann", 5), change(1, "c", 1, "Bob", 5)]
    )
    pets_df = make_change_log_df(
        spark,
        [
            make_pet_change(4, "u", 1, "cat", 3, 5),
            make_pet_change(3, "c", 1, "cat", 9, 5),
        ],
        child,
    )
    apply(
        job,
        0,
        pets_df,
        read_landed(spark, f"{tmp_path}/people", parent.envelope_schema),
    )
    assert collect_multiset(job.joined.read()) == collect_multiset(
        [(1, "cat", 3, "Ann")]
    )
