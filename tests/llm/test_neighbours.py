from __future__ import annotations

import math
from itertools import product

import numpy as np
import pytest

from rowtide.llm.neighbours import (
    VectorSet,
    exact_neighbours,
    fit_lsh_tables,
    measure_recall,
    nearest_neighbours,
)
from rowtide.llm.stable_hashing import LshTables, tune_lsh_tables
from tests.support.rows import collect_multiset, make_df


def embeddings(spark, rows):
    df = make_df(spark, "vec_id BIGINT, embedding ARRAY<DOUBLE>", rows)
    return df.selectExpr(
        "*", "'extra' AS cell", "'extra' AS rank", "'extra' AS query_id"
    )


def brute_force_knn(
    points: np.ndarray, query_ids, k: int
) -> list[tuple[int, int, int]]:
    rows = []
    for query_id in query_ids:
        candidates = sorted(
            (math.dist(points[query_id], point), vec_id)
            for vec_id, point in enumerate(points)
        )
        candidates.remove((0, query_id))
        rows += [
            (query_id, rank, vec_id)
            for rank, (_, vec_id) in enumerate(candidates[:k], start=1)
        ]
    return rows


def generate_clustered_points() -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(60, 24))[rng.integers(0, 60, 3000)] + rng.normal(
        0, 0.15, (3000, 24)
    )


def test_nearest_neighbours_meet_recall_target_with_exact_distances(spark):
    points = generate_clustered_points()
    df = embeddings(spark, enumerate(points.tolist()))
    vectors = VectorSet.of(df, block_numbers=24 * 2000)
    neighbours_df = nearest_neighbours(
        vectors, df.filter("vec_id % 20 = 0"), fit_lsh_tables(vectors)
    )
    ground_truth = brute_force_knn(points, range(0, 3000, 20), 10)
    assert (
        measure_recall(
            neighbours_df,
            make_df(spark, "query_id BIGINT, rank INT, vec_id BIGINT", ground_truth),
        )
        >= 0.9
    )
    assert collect_multiset(neighbours_df, "query_id", "rank") == collect_multiset(
        row[:2] for row in ground_truth
    )
    for row in neighbours_df.collect():
        assert math.isclose(
            row.distance, math.dist(points[row.query_id], points[row.vec_id])
        )


def test_tuned_lsh_tables_scan_small_fraction_of_clustered_data():
    points = generate_clustered_points()
    ground_truth = np.array(brute_force_knn(points, range(40), 10))
    tables = tune_lsh_tables(
        points[:40],
        ground_truth[:, 0],
        points[ground_truth[:, 2]],
        tables=6,
        max_probes=64,
        recall=0.95,
    )
    index_buckets = tables.buckets(points)
    probe_buckets = tables.buckets(points[40:60], tables.probes)
    scanned_fractions = [
        np.isin(index_buckets, buckets).any(axis=(1, 2)).mean()
        for buckets in probe_buckets
    ]
    assert tables.probes > 1 and np.mean(scanned_fractions) < 0.1


def test_probes_are_ordered_by_estimated_success_probability():
    tables = LshTables(
        np.eye(3)[None], np.zeros((1, 3)), np.array([[1, 1000, 1_000_000]]), probes=10
    )
    query = np.array([0.1, 0.45, 0.72])

    def compute_squared_distance(perturbation):
        return sum(
            {-1: coord, 0: 0, 1: 1 - coord}[delta] ** 2
            for coord, delta in zip(query, perturbation)
        )

    perturbations = sorted(product((-1, 0, 1), repeat=3), key=compute_squared_distance)[
        :10
    ]
    assert (
        tables.buckets(query[None], 10).ravel().tolist()
        == tables.buckets(query + perturbations).ravel().tolist()
    )


def test_exact_neighbours_handle_duplicates_across_blocks_and_break_ties_by_lowest_id(
    large,
):
    points = np.random.default_rng(1).integers(1, 5, (240, 4)).astype(float)
    points[::3] = points[0]
    df = embeddings(large, enumerate(points.tolist()))
    neighbours_df = exact_neighbours(
        VectorSet.of(df, block_numbers=4 * 50), df.filter("vec_id % 2 = 0"), k=5
    )
    assert collect_multiset(
        neighbours_df, "query_id", "rank", "vec_id"
    ) == collect_multiset(brute_force_knn(points, range(0, 240, 2), 5))


def test_skips_invalid_vectors_and_falls_back_to_full_scan_when_candidates_are_too_few(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [4.0, 4.0]),
        (2, [4.0, 4.0]),
        (3, [1.0, 100.0]),
        (3, [1.0, 900.0]),
    ]
    df = embeddings(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)]
    )
    narrow_bucket_tables = LshTables.random(
        dimension=2, tables=2, hashes=8, width=0.01, probes=3
    )
    neighbours_df = nearest_neighbours(
        VectorSet.of(df), df.filter("vec_id NOT IN (2, 3)"), narrow_bucket_tables
    )
    assert collect_multiset(neighbours_df) == collect_multiset(
        [(1, 1, 2, 5.0), (1, 2, 3, 100.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["no vector", "one vector"])
def test_returns_no_neighbours_without_candidates(spark, rows):
    vectors = VectorSet.of(embeddings(spark, rows))
    assert nearest_neighbours(
        vectors, embeddings(spark, rows), fit_lsh_tables(vectors)
    ).isEmpty()
