"""Data skew tests in which duplicates of one row, including its ID, make up most of the input."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from rowtide.llm import substrings
from rowtide.llm.licenses import scan_licenses
from rowtide.llm.neighbours import (
    BLOCK_KEYS,
    VectorSet,
    partition_into_blocks,
    exact_neighbours,
)
from rowtide.llm.stable_hashing import LshTables
from tests.llm.corpus import documents, generate_text
from tests.support.rows import make_df


def test_duplicate_rows_count_as_one_candidate_per_anchor(large, monkeypatch):
    original_extend = substrings._extend

    def extend_pairs_only(min_words, anchor_words, batch):
        if batch["rivals"].value_lengths().to_numpy().max() > 2:
            raise ValueError("the repeats of a row were gathered in one task")
        return original_extend(min_words, anchor_words, batch)

    monkeypatch.setattr(substrings, "_extend", extend_pairs_only)
    base_text = generate_text(1, 60)
    overlapping_text = " ".join(
        [generate_text(2, 20), *base_text.split()[10:50], generate_text(3, 20)]
    )
    cleaned_df = substrings.remove_repeated_passages(
        documents(large, [*[(1, base_text)] * 500, (2, overlapping_text)])
    )
    assert Counter(cleaned_df.select("doc_id", "n_removed").collect()) == {
        (1, 60): 500,
        (2, 40): 1,
    }


def test_duplicate_rows_do_not_multiply_license_matches(large):
    docs_df = documents(
        large,
        [
            *[(1, "under the MIT License")] * 500,
            (2, "the Apache License"),
            (3, "neither"),
        ],
    )
    actual = Counter(
        (row.doc_id, *(match.label for match in row.matches))
        for row in scan_licenses(docs_df).collect()
    )
    assert actual == {(1, "mit"): 500, (2, "apache"): 1, (3,): 1}


def test_duplicate_vectors_do_not_create_oversized_blocks(spark):
    unique_rows = [(vec_id, [float(vec_id), 1.0]) for vec_id in range(1, 200)]
    df = make_df(
        spark,
        "vec_id BIGINT, embedding ARRAY<DOUBLE>",
        [*[(0, [0.0, 1.0])] * 1000, *unique_rows],
    )
    vectors = VectorSet.of(df, block_numbers=200)
    queries_df = df.filter("vec_id < 2")
    for partitioned_df in partition_into_blocks(
        vectors, queries_df, LshTables.single_bucket(2)
    ):
        assert (
            partitioned_df.groupBy(*BLOCK_KEYS).count().agg(F.max("count")).first()[0]
            <= 150
        )
    neighbours_df = exact_neighbours(vectors, queries_df, k=2).select(
        "query_id", "rank", "vec_id"
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 1),
        (0, 2, 2),
        (1, 1, 0),
        (1, 2, 2),
    ]
