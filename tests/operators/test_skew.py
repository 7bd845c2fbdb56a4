from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowtide.operators.skew import HotKeys, lookup_join, salted_join
from tests.support.rows import collect_multiset, make_df, get_physical_plan


@pytest.fixture
def facts(large):
    """Return a skewed fact table in which a third of the rows have key 7 and another third have a null key."""
    return large.range(300).selectExpr(
        "decode(id % 3, 0, 7, 1, NULL, id) AS key", "id AS fact"
    )


def test_detects_only_skewed_keys_as_hot(large, facts):
    hot_keys = HotKeys.find(facts, ["key"])
    assert set(collect_multiset(facts.filter(hot_keys.matches()), "key")) == {
        (7,),
        (None,),
    }
    assert not HotKeys.find(large.range(3000).selectExpr("id % 50 AS key"), ["key"])


def test_detects_hot_key_from_sample_at_default_threshold(spark):
    skewed_df = spark.range(600_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    assert (
        skewed_df.filter(HotKeys.find(skewed_df, ["key"]).matches()).count() == 200_000
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "full"])
@pytest.mark.parametrize(
    "keys", [[7, 2, None, 999], [2]], ids=["hot key present", "hot key absent"]
)
def test_lookup_join_matches_standard_join(large, facts, how, keys):
    lookup_df = make_df(
        large, "key INT, label STRING", [(key, f"label {key}") for key in keys]
    )
    assert collect_multiset(
        lookup_join(facts, lookup_df, ["key"], how)
    ) == collect_multiset(facts.join(lookup_df, "key", how))


def test_null_safe_lookup_join_matches_null_keys(large, facts):
    assert (
        lookup_join(
            facts,
            make_df(large, "key BIGINT", [(None,)]),
            ["key"],
            "inner",
            null_safe=True,
        ).count()
        == 100
    )


def test_salted_join_matches_standard_join_with_skew_on_either_side(large):
    left_df = large.range(120).selectExpr(
        "decode(id % 4, 0, -1, 1, 3, id) AS key", "id AS a"
    )
    right_df = large.range(120).selectExpr(
        "decode(id % 4, 0, -1, 1, 2, id) AS key", "id AS b"
    )
    assert collect_multiset(
        salted_join(left_df, right_df, ["key"])
    ) == collect_multiset(left_df.join(right_df, "key"))


def test_hot_key_rows_are_distributed_across_all_salt_values(facts):
    salted_df = HotKeys.find(facts, ["key"]).deal(facts, "lane")
    salt_counts = dict(salted_df.groupBy("key").agg(F.count_distinct("lane")).collect())
    assert (salt_counts[7], salt_counts[2]) == (4, 1)


def test_wide_lookup_is_not_broadcast_despite_small_file_size(large, facts, tmp_path):
    large.range(200).selectExpr(
        "id + 1000 AS key", "repeat('x', 100000) AS text"
    ).write.parquet(f"{tmp_path}/wide")
    joined_df = lookup_join(
        facts.filter("key > 7"), large.read.parquet(f"{tmp_path}/wide"), ["key"]
    )
    assert "Broadcast" not in get_physical_plan(joined_df)


def test_facts_are_scanned_once_when_lookup_is_auto_broadcast(spark):
    skewed_df = spark.range(600_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    plan = get_physical_plan(
        lookup_join(
            skewed_df,
            make_df(spark, "key BIGINT, label STRING", [(-1, "hot")]),
            ["key"],
        )
    )
    assert "BroadcastHashJoin" in plan and "Union" not in plan
