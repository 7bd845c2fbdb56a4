"""Pack tokenized documents into fixed-capacity sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., 2006) counts open sequences by remaining capacity (gap), and places each piece to
minimize the sum of the squared counts. This keeps gaps of every size available, so most later pieces find an
exact fit. Full-length pieces are already complete sequences and are not shuffled. The rest are hash-partitioned
into shards, and each shard is packed independently using only the piece lengths.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.tasks import Columns, map_batches
from rowtide.llm.tokenizing import (
    ID_BYTES,
    LookupSizes,
    TokenLookup,
    broadcast_lookup,
    select_utf8_texts,
)
from rowtide.workspace import materialize

PIECES_PER_SHARD = 50_000


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 1024,
    pieces_per_shard: int = PIECES_PER_SHARD,
    sizes: LookupSizes = LookupSizes(),
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id`` and ``offset`` for each piece.

    Each document is tokenized and terminated with ``end_id``. It is split only if it exceeds the capacity, in which
    case all pieces but the first are full length. ``start`` is the piece's token offset in its document, and
    ``offset`` is its token offset in its sequence. ``ids`` holds little-endian unsigned 32-bit integers.

    A null or empty text produces only the end id. Every row is packed, including duplicates and rows with a null
    ``doc_id``. Empty input produces an empty result.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    texts = select_utf8_texts(docs)
    lookup = broadcast_lookup(texts, tokenizer_file, with_ids=True, sizes=sizes)
    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    split_docs = map_batches(
        texts,
        lambda batch: _split_into_pieces(lookup.value, end_id, capacity, batch),
        schema,
    )
    # Materialize so that the generated ids stay stable if a downstream task is retried.
    pieces = materialize(
        split_docs.withColumn("piece_no", F.monotonically_increasing_id())
    )

    short_pieces = pieces.filter(F.col("length") < capacity)
    num_shards = max(1, math.ceil(short_pieces.count() / pieces_per_shard))
    assignments = (
        short_pieces.select(
            "piece_no",
            "doc_id",
            "length",
            F.pmod(F.xxhash64("piece_no"), num_shards).alias("shard"),
        )
        .repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _pack_shard(capacity, shard),
            "piece_no BIGINT, sequence_id BIGINT, offset BIGINT",
        )
    )
    full_pieces = pieces.filter(F.col("length") == capacity).selectExpr(
        "*", "piece_no AS sequence_id", "0L AS offset"
    )
    return full_pieces.unionByName(short_pieces.join(assignments, "piece_no")).drop(
        "piece_no"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, keeping the pieces' ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def pack_sum_of_squares(
    lengths: Sequence[int], capacity: int, closing: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in order and return each item's bin id (the index of the bin's first item) and offset in the bin.

    Ties are broken by tightest fit, with a new bin as the last choice. If ``closing`` is set, a new bin is opened
    only when the item fits in no existing bin.
    """
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Change in the sum of squares from removing or adding a bin with each gap. Full and empty bins are not counted.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity], add_cost[0] = 2 * len(lengths) if closing else 0, 0
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for item, length in enumerate(lengths):
        gap = length + int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        bin_ids[item], offsets[item] = (
            item if gap == capacity else bins_by_gap[gap].pop()
        ), capacity - gap
        bins_by_gap[gap - length].append(bin_ids[item])
        for changed_gap in {gap, gap - length} - {0, capacity}:
            count = len(bins_by_gap[changed_gap])
            remove_cost[changed_gap], add_cost[changed_gap] = (
                1 - 2 * count if count else np.inf
            ), 2 * count + 1
    return bin_ids, offsets


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Run ``pack_sum_of_squares``, then repack the underfilled bins, since no items remain to fill their gaps."""
    bin_ids, offsets = pack_sum_of_squares(lengths.tolist(), capacity)
    repack_indices = np.flatnonzero(np.bincount(bin_ids, lengths)[bin_ids] < capacity)
    new_bin_ids, offsets[repack_indices] = pack_sum_of_squares(
        lengths[repack_indices].tolist(), capacity, closing=True
    )
    bin_ids[repack_indices] = repack_indices[new_bin_ids]
    return bin_ids, offsets


def _pack_shard(capacity: int, shard: pa.Table) -> pa.Table:
    """Pack longest first, so that short pieces fill the gaps. A sequence's id is its first piece's ``piece_no``."""
    shard = shard.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("piece_no", "ascending")]
    )
    bin_ids, offsets = pack_lengths(shard["length"].to_numpy(), capacity)
    return pa.table(
        {
            "piece_no": shard["piece_no"],
            "sequence_id": shard["piece_no"].take(bin_ids),
            "offset": offsets,
        }
    )


def _split_into_pieces(
    lookup: TokenLookup, end_id: int, capacity: int, batch: pa.RecordBatch
) -> Columns:
    rows = []
    for doc_id, ids in zip(
        batch["doc_id"].to_pylist(), lookup.ids(batch["text"].to_pylist()), strict=True
    ):
        ids += end_id.to_bytes(ID_BYTES, "little")
        ends = range(len(ids) // ID_BYTES, 0, -capacity)
        for piece, (start, end) in enumerate(pairwise([0, *reversed(ends)])):
            rows.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    ids[ID_BYTES * start : ID_BYTES * end],
                )
            )
    return dict(
        zip(("doc_id", "piece", "start", "length", "ids"), zip(*rows), strict=True)
    )
