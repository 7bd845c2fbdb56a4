"""Validate query results on the sample tables against SQL, the ``tokenizers`` library or brute force."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rowtide.llm import queries, queries_sql
from tests.llm import brute
from tests.support.duck import to_row_multiset

COLUMNS = {
    queries.simhash_near_dedup: "doc_id int64, fingerprint string, component_id int64",
    queries.substring_dedup: "doc_id int64, n_words int64, n_removed int64, kept_sha256 string",
    queries.language_model_scores: (
        "doc_id int64, held_out bool, n_tokens int64, n_known int64, train_tokens int64, "
        "base_score double, score double"
    ),
    queries.source_mix: "doc_id int64, size int64, source_size int64, target double, taken int64",
    queries.approximate_neighbours: "query_id int64, rank int32, vec_id int64, score double",
    queries.exact_dedup: "doc_id int64, keep_id int64, group_size int64, kept bool, text_sha256 string",
    queries.toxicity_scores: "doc_id int64, held_out bool, score double, predicted int32",
    queries.license_scan: (
        "doc_id int64, n_words int64, n_base int64, first_word int64, last_word int64, "
        "base_labels string, labels string, score double"
    ),
    queries.token_counts: "doc_id int64, n_bytes int64, n_tokens int64, over_limit bool",
    queries.sequence_packing: (
        "doc_id int64, piece int32, start int64, length int64, ids_crc32 int64, sequence_id int64, offset int64"
    ),
}


@pytest.fixture(scope="module")
def folder(samples):
    return samples / "sf0.001"


@pytest.fixture(scope="module")
def results(spark, folder):
    with ThreadPoolExecutor(5) as pool:
        return dict(
            zip(
                COLUMNS,
                pool.map(lambda query: query(spark, str(folder)).toArrow(), COLUMNS),
                strict=True,
            )
        )


@pytest.fixture(scope="module")
def texts(folder):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(folder / "documents.parquet").to_pylist()
    }


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_output_schemas(results):
    for query, columns in COLUMNS.items():
        assert ", ".join(
            f"{field.name} {field.type}" for field in results[query].schema
        ).startswith(columns)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_dedup, queries_sql.EXACT_DEDUP_SQL),
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP_SQL),
        (queries.license_scan, queries_sql.COMMON_LICENSE_MATCHES_SQL),
        (queries.source_mix, queries_sql.SOURCE_SIZES_SQL),
    ],
    ids=["exact dedup", "substring dedup", "license scan", "source mix"],
)
def test_result_matches_reference_sql(results, folder, query, sql):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
    expected = pa.table(connection.sql(sql))
    assert to_row_multiset(
        results[query].select(expected.column_names)
    ) == to_row_multiset(expected)


def test_fingerprints_and_components_match_brute_force(results, texts):
    fingerprints = {doc_id: brute.fingerprint(text) for doc_id, text in texts.items()}
    components = brute.find_connected_components(
        fingerprints.values(), brute.find_hamming_pairs(fingerprints.values(), 2)
    )
    assert to_row_multiset(
        results[queries.simhash_near_dedup].drop_columns("group_size")
    ) == Counter(
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints.items()
    )


def test_base_scores_are_exact_and_class_model_beats_baseline_on_held_out_texts(
    results, texts
):
    tokens = {
        doc_id: [*brute.words(brute.lower(text)), None]
        for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id in tokens
        if assign_fold(doc_id, 7) != 2
        for token in tokens[doc_id]
    )
    rows = results[queries.language_model_scores].to_pylist()
    total = counts.total()
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for doc_id, *exact_fields, base_score, _, _ in map(dict.values, rows):
        freqs = [counts[token] for token in tokens[doc_id]]
        assert exact_fields == [
            assign_fold(doc_id, 7) == 2,
            len(freqs),
            np.count_nonzero(freqs),
            total,
        ]
        assert math.isclose(
            base_score,
            sum(math.log10((count + 1) / (total + len(counts) + 1)) for count in freqs),
        )
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0


def test_mix_targets_sum_to_corpus_size_and_each_source_is_within_tolerance(results):
    aggregations = [
        ("taken", "sum"),
        ("target", "max"),
        ("size", "max"),
        ("size", "sum"),
    ]
    sources = (
        results[queries.source_mix]
        .group_by("source")
        .aggregate(aggregations)
        .to_pylist()
    )
    assert math.isclose(
        *(
            sum(source[column] for source in sources)
            for column in ("target_max", "size_sum")
        )
    )
    assert all(
        abs(source["taken_sum"] - source["target_max"]) <= source["size_max"] / 2 + 1
        for source in sources
    )


def test_approximate_neighbours_meet_recall_target(results, folder):
    rows = pq.read_table(folder / "embeddings.parquet").to_pylist()
    vectors = {row["vec_id"]: row["embedding"] for row in rows}
    ground_truth = set()
    for query_id in (vec_id for vec_id in vectors if vec_id % 100 == 0):
        nearest = sorted(
            vectors.keys() - {query_id},
            key=lambda vec_id: math.dist(vectors[query_id], vectors[vec_id]),
        )
        ground_truth |= {(query_id, vec_id) for vec_id in nearest[:10]}
    actual = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in to_row_multiset(
            results[queries.approximate_neighbours]
        )
    }
    assert len(actual) == len(ground_truth) and len(
        actual.keys() & ground_truth
    ) >= 0.9 * len(ground_truth)
    assert all(
        math.isclose(score, math.dist(*map(vectors.get, pair)), rel_tol=1e-14)
        for pair, score in actual.items()
    )


def test_toxicity_predictions_are_accurate_on_held_out_documents(
    results, folder, texts
):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(folder / "labels.parquet").to_pylist()
    }
    rows = results[queries.toxicity_scores].to_pylist()
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        doc_id: assign_fold(doc_id, 5) == 0 for doc_id in texts
    }
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    eval_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in eval_rows]) >= 0.9
    )


def test_token_counts_and_checksums_match_reference_tokenizer(
    results, texts, library_ids
):
    ids_by_doc = {doc_id: library_ids(text) for doc_id, text in texts.items()}
    assert to_row_multiset(results[queries.token_counts]) == Counter(
        (doc_id, len((texts[doc_id] or "").encode()), len(ids), len(ids) > 1024)
        for doc_id, ids in ids_by_doc.items()
    )
    pieces = results[queries.sequence_packing].to_pylist()
    total = sum(len(ids) + 1 for ids in ids_by_doc.values())
    for piece in pieces:
        ids = [*ids_by_doc[piece["doc_id"]], 2][piece["start"] :][: piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
    assert sum(piece["length"] for piece in pieces) == total
    assert len({piece["sequence_id"] for piece in pieces}) <= 1.02 * total / 1024
