"""Approximate nearest neighbour search using multiprobe p-stable locality-sensitive hashing (LSH).

Each vector is indexed in one bucket per hash table. A query probes its own bucket and the perturbed buckets most
likely to contain a neighbour. Buckets are hashed into *cells*, and each cell's vectors and queries are cogrouped
in blocks of bounded size on both sides. Within a block, candidates from all tables are merged and reranked by
exact distance, and the task emits only the top k per query.

Both vectors and queries have an integer ``vec_id`` and an ``embedding``. Rows are ignored if the id is null, or if
the vector is null, is all zeros, contains a null or non-finite value, or differs from the most common dimension
of the indexed vectors. Duplicate ids count once, at their minimum distance. A query is never its own neighbour.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.arrays import (
    to_list_array,
    parent_row_indices,
    expand_ranges,
    find_run_offsets,
)
from rowtide.llm.stable_hashing import LshTables, tune_lsh_tables
from rowtide.llm.tasks import Columns, map_batches
from rowtide.workspace import materialize

# Approximate number of vector elements per block, applied separately to the indexed side and the query side.
MAX_BLOCK_ELEMENTS = 2_000_000
BLOCK_KEYS = ("cell", "lane", "turn")
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class VectorSet:
    """The materialized valid ``rows`` of a vector table, with their ``count`` and ``dimension``.

    Each row has a unique ``row_no``, so that even identical rows can be distributed across blocks.
    """

    rows: DataFrame
    count: int
    dimension: int
    block_numbers: int = MAX_BLOCK_ELEMENTS

    @classmethod
    def of(
        cls, vectors: DataFrame, block_numbers: int = MAX_BLOCK_ELEMENTS
    ) -> VectorSet:
        rows = materialize(
            _filter_valid_vectors(vectors).withColumn(
                "row_no", F.monotonically_increasing_id()
            )
        )
        dimension_counts = rows.groupBy(F.size("embedding").alias("dimension")).count()
        dimension, count = dimension_counts.orderBy(
            F.desc("count"), "dimension"
        ).first() or (1, 0)
        return cls(
            rows.filter(F.size("embedding") == dimension),
            count,
            dimension,
            block_numbers,
        )

    def comparable(self, queries: DataFrame) -> DataFrame:
        """Return the distinct valid queries that match this set's dimension."""
        return (
            _filter_valid_vectors(queries)
            .filter(F.size("embedding") == self.dimension)
            .distinct()
        )


def fit_lsh_tables(
    vectors: VectorSet,
    k: int = 10,
    recall: float = 0.98,
    tables: int = 6,
    max_probes: int = 256,
    sample_size: int = 128,
) -> LshTables:
    """Tune LSH tables to reach ``recall`` on up to ``sample_size`` vectors, using a full scan as ground truth."""
    sampled = materialize(
        vectors.rows.orderBy(F.xxhash64("vec_id"))
        .limit(sample_size)
        .dropDuplicates(["vec_id"])
    )
    ground_truth = materialize(
        exact_neighbours(vectors, sampled, k).select("query_id", "vec_id")
    )
    # Safe to broadcast and collect: there are at most k rows per sampled vector.
    pairs = (
        vectors.rows.join(F.broadcast(ground_truth), "vec_id")
        .dropDuplicates(["query_id", "vec_id"])
        .toArrow()
    )
    if not len(pairs):
        return LshTables.single_bucket(vectors.dimension)
    queries = sampled.toArrow().sort_by("vec_id")
    query_indices = np.searchsorted(
        queries["vec_id"].to_numpy(), pairs["query_id"].to_numpy()
    )
    return tune_lsh_tables(
        _to_embedding_matrix(queries),
        query_indices,
        _to_embedding_matrix(pairs),
        tables,
        max_probes,
        recall,
    )


def nearest_neighbours(
    vectors: VectorSet, queries: DataFrame, tables: LshTables, k: int = 10
) -> DataFrame:
    """Return the approximate top ``k`` per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``distance``.

    Distances are Euclidean, and ties are broken by smallest id. A query with fewer than ``k`` candidates falls back
    to exact search, so it gets fewer neighbours only if no more exist. The result is empty if either input is empty.
    """
    neighbours = materialize(probe_neighbours(vectors, queries, tables, k))
    complete_ids = neighbours.filter(F.col("rank") == k).select("query_id")
    fallback_queries = materialize(
        vectors.comparable(queries).join(
            complete_ids.toDF("vec_id"), "vec_id", "left_anti"
        )
    )
    if fallback_queries.isEmpty():
        return neighbours
    return neighbours.join(complete_ids, "query_id", "left_semi").union(
        exact_neighbours(vectors, fallback_queries, k)
    )


def exact_neighbours(vectors: VectorSet, queries: DataFrame, k: int = 10) -> DataFrame:
    """Find the exact neighbours by blockwise brute-force search. Intended for small query sets."""
    return probe_neighbours(
        vectors, queries, LshTables.single_bucket(vectors.dimension), k
    )


def measure_recall(neighbours: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours that were found, or 1 if the ground truth is empty."""
    joined = ground_truth.join(
        neighbours.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.selectExpr("coalesce(avg(zeroifnull(hit)), 1D)").first()[0]


def probe_neighbours(
    vectors: VectorSet, queries: DataFrame, tables: LshTables, k: int = 10
) -> DataFrame:
    """Like ``nearest_neighbours``, but search only the probed buckets, with no exact fallback."""
    vector_blocks, query_blocks = (
        df.groupBy(*BLOCK_KEYS)
        for df in partition_into_blocks(vectors, queries, tables)
    )
    block_top_k = vector_blocks.cogroup(query_blocks).applyInArrow(
        lambda vector_block, query_block: _rerank(k, vector_block, query_block),
        "query_id BIGINT, vec_id BIGINT, distance DOUBLE",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    merged = block_top_k.groupBy("query_id", "vec_id").agg(
        F.min("distance").alias("distance")
    )
    return merged.select("query_id", rank.alias("rank"), "vec_id", "distance").filter(
        F.col("rank") <= k
    )


def partition_into_blocks(
    vectors: VectorSet, queries: DataFrame, tables: LshTables
) -> tuple[DataFrame, DataFrame]:
    """Replicate vectors and queries to the blocks (``BLOCK_KEYS``) they share, with their ``buckets`` in each.

    Skewed cells are salted into a grid of blocks: ``lane`` is the salt for vectors and ``turn`` the salt for queries.
    """
    block_rows = max(1, vectors.block_numbers // vectors.dimension)
    cells = max(1, math.ceil(vectors.count * tables.tables / block_rows))
    vector_df = _explode_by_cell(vectors.rows, tables, 1, cells)
    query_df = _explode_by_cell(
        vectors.comparable(queries), tables, tables.probes, cells
    )

    def count_blocks(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / block_rows).alias(count_col)
        )

    def assign_salt(count_col: str, *key_cols: str) -> Column:
        return F.pmod(F.xxhash64(*key_cols), F.col(count_col))

    def explode_salts(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    grid = materialize(
        count_blocks(vector_df, "lanes").join(count_blocks(query_df, "turns"), "cell")
    )
    vector_df = vector_df.join(grid, "cell").withColumns(
        {"lane": assign_salt("lanes", "row_no"), "turn": explode_salts("turns")}
    )
    query_df = query_df.join(grid, "cell").withColumns(
        {
            "turn": assign_salt("turns", "vec_id", "embedding"),
            "lane": explode_salts("lanes"),
        }
    )
    return vector_df.drop("lanes", "turns", "row_no"), query_df.drop("lanes", "turns")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_float = dict(vectors.select("embedding").dtypes)["embedding"] == "array<float>"
    embedding = F.col("embedding").cast("array<float>" if is_float else "array<double>")
    all_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    df = vectors.select(F.col("vec_id").cast("long"), embedding)
    return df.filter(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, x -> x <> 0)"
    )


def _explode_by_cell(
    df: DataFrame, tables: LshTables, probes: int, cells: int
) -> DataFrame:
    """Return one row per vector and cell, with the vector's ``buckets`` in that cell."""
    schema = f"{df.schema.toDDL()}, cell BIGINT, buckets ARRAY<BIGINT>"
    return map_batches(
        df, partial(_file, tables, probes, cells), schema, _ROWS_PER_BATCH
    )


def _file(tables: LshTables, probes: int, cells: int, batch: pa.RecordBatch) -> Columns:
    buckets = tables.buckets(_to_embedding_matrix(pa.table(batch)), probes).reshape(
        len(batch), -1
    )
    row_cell_keys = (np.arange(len(batch))[:, None] * cells + buckets % cells).ravel()
    order = row_cell_keys.argsort()
    offsets = find_run_offsets(row_cell_keys[order])
    row_indices, cell = np.divmod(row_cell_keys[order[offsets[:-1]]], cells)
    replicated = {name: batch[name].take(row_indices) for name in batch.schema.names}
    return {
        **replicated,
        "cell": cell,
        "buckets": to_list_array(buckets.ravel()[order], offsets),
    }


def _rerank(k: int, vector_block: pa.Table, query_block: pa.Table) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(vector_block) and len(query_block):
        ids = vector_block["vec_id"].to_numpy()
        vectors = _to_embedding_matrix(vector_block)
        bucket_lists = vector_block["buckets"].combine_chunks()
        order = bucket_lists.flatten().to_numpy().argsort()
        buckets = bucket_lists.flatten().to_numpy()[order]
        row_indices = parent_row_indices(bucket_lists)[order]
        for query_id, query, probed in zip(
            query_block["vec_id"].to_numpy(),
            _to_embedding_matrix(query_block),
            query_block["buckets"],
        ):
            starts, ends = (
                np.searchsorted(buckets, probed.values.to_numpy(), side)
                for side in ("left", "right")
            )
            is_candidate = np.zeros(len(ids), bool)
            is_candidate[row_indices[expand_ranges(starts, ends - starts)]] = True
            is_candidate &= ids != query_id
            nearest, distances = _top_k_nearest(
                k,
                ids[is_candidate],
                np.sqrt(np.square(vectors[is_candidate] - query).sum(axis=1)),
            )
            results.append((np.full(len(nearest), query_id), nearest, distances))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "distance"],
    )


def _top_k_nearest(
    k: int, ids: np.ndarray, distances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` nearest distinct ids and distances. Avoids a full sort unless duplicates leave too few ids."""
    in_top_k = distances <= (
        np.partition(distances, k - 1)[k - 1] if len(ids) > k else np.inf
    )
    if len(set(ids[in_top_k].tolist())) >= k:
        ids = ids[in_top_k]
        distances = distances[in_top_k]
    order = np.lexsort((ids, distances))
    top_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[top_indices], distances[top_indices]


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
