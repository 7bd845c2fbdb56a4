from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowtide.llm.mixing import cyclic_weights, listed_weights, mix_documents, plan_mix
from tests.llm import brute
from tests.llm.corpus import documents, make_edge_case_docs
from tests.support.rows import collect_multiset, make_df, get_physical_plan

DOCS_BY_SOURCE = {
    "Zed": 3,
    "a": 40,
    "big": 9000,
    "blank": 2,
    "c": 700,
    "é": 900,
    "￿": 50,
    "🙂": 300,
    None: 200,
}
ROWS = [
    (None if source == "blank" else "word\t" * (i % 17), source)
    for source, count in DOCS_BY_SOURCE.items()
    for i in range(count)
]


def corpus(spark):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(ROWS)]
    return make_df(spark, "doc_id BIGINT, text STRING, source STRING", rows_with_ids)


def compute_targets_by_redistribution(
    sizes: Counter, weights: dict, budget: float
) -> dict:
    targets = {}
    while remaining := sizes.keys() - targets.keys():
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source: 3 * sizes[source]
            for source in remaining
            if scale * weights[source] > 3 * sizes[source]
        }
        targets |= capped or {source: scale * weights[source] for source in remaining}
    return targets


@pytest.fixture(scope="module")
def planned(large):
    return plan_mix(
        corpus(large), cyclic_weights(5, 2, 1), shares=[0.1, 1.0, 5.0]
    ).collect()


@pytest.mark.parametrize("share", [0.1, 1.0, 5.0])
def test_sampled_size_per_source_is_within_half_a_document_of_target(planned, share):
    sizes, sampled_sizes = Counter(), Counter()
    for text, source in ROWS:
        sizes[source] += len(brute.words(text))
    targets = compute_targets_by_redistribution(
        sizes, dict(zip(DOCS_BY_SOURCE, [5, 2, 1] * 3)), share * sizes.total()
    )
    rows = [row for row in planned if row.share == share]
    assert sorted(row.doc_id for row in rows) == list(range(len(ROWS)))
    for row in rows:
        assert (
            row.source_size == sizes[row.source]
            and abs(row.target - targets[row.source]) < 1e-6
        )
        assert (
            row.size == len(brute.words(ROWS[row.doc_id][0])) and 0 <= row.copies <= 3
        )
        sampled_sizes[row.source] += row.size * row.copies
    assert all(
        abs(sampled_sizes[source] - target) <= 8.5 for source, target in targets.items()
    )


def test_smaller_mixes_are_subsets_of_larger_mixes(planned):
    copies = {(row.doc_id, row.share): row.copies for row in planned}
    assert all(
        copies[doc_id, 0.1] <= copies[doc_id, 1.0] <= copies[doc_id, 5.0]
        for doc_id in range(len(ROWS))
    )


def test_mix_matches_plan_after_repartition_without_python_udfs_or_sorts(
    spark, planned
):
    mixed_df = mix_documents(corpus(spark).repartition(7), cyclic_weights(5, 2, 1))
    assert collect_multiset(mixed_df, "doc_id") == +Counter(
        {(row.doc_id,): row.copies for row in planned if row.share == 1.0}
    )
    physical_plan = get_physical_plan(mixed_df)
    assert not any(
        node in physical_plan for node in ("Python", "InArrow", "Sort", "Window")
    )


def test_mix_preserves_edge_case_rows_and_excludes_unlisted_sources(spark):
    docs_df = documents(spark, make_edge_case_docs())
    mixed_df = mix_documents(
        docs_df, listed_weights({"web": 1, None: 1}), share=10.0, max_repeats=2
    )
    assert mixed_df.columns == docs_df.columns
    assert collect_multiset(mixed_df) == collect_multiset(
        2 * docs_df.filter(~F.col("source").eqNullSafe("books")).collect()
    )


def test_empty_input_returns_empty_result(spark):
    assert plan_mix(documents(spark, []), F.sqrt("source_size")).isEmpty()
