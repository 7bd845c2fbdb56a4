"""Blocked Bloom filters over 64-bit hashes, built with Spark and probed map-side so most rows skip a shuffle.

Each hash maps to a single 64-bit block: its low 16 bits select one bit in each quarter of the block, and the
remaining bits select the block. A filter can therefore be folded to any power-of-two number of blocks. The
broadcast never exceeds ``max_bytes``; a saturated filter only sends more false positives to the exact comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.arrays import to_list_array, find_run_offsets
from rowtide.llm.tasks import Columns, map_partitions, share
from rowtide.workspace import materialize

MAX_FILTER_BYTES = 64 << 20

_BITS_PER_HASH = 4
_BLOCKS_PER_SEGMENT = 1 << 16
_BATCHES_PER_UPDATE = 100


class BloomFilter:
    """Approximate membership test for a column of hashes, with false positives but no false negatives."""

    def __init__(self, blocks: DataFrame, max_bytes: int) -> None:
        """Fold ``(block, bits)`` rows into a bit array with about one block per row, capped at ``max_bytes``."""
        blocks = materialize(blocks)
        self.size = 1 << max(min(blocks.count(), max_bytes // 8).bit_length() - 1, 0)
        folded = (
            blocks.groupBy(F.pmod("block", self.size).alias("block"))
            .agg(F.bit_or("bits").alias("bits"))
            .toArrow()
        )
        table = np.zeros(self.size, np.int64)
        table[folded["block"].to_numpy()] = folded["bits"].to_numpy()
        self._table = share(blocks.sparkSession, table)

    @classmethod
    def of_all(
        cls, df: DataFrame, hashes: Column, max_bytes: int = MAX_FILTER_BYTES
    ) -> BloomFilter:
        """Build a filter containing the hash of every row."""
        bit_exprs = (
            f"shiftleft(1L, {16 * quarter} + int(hash >> {4 * quarter} & 15))"
            for quarter in range(_BITS_PER_HASH)
        )
        blocks = df.select(hashes.alias("hash")).selectExpr(
            "hash >> 16 AS block", f"{' | '.join(bit_exprs)} AS bits"
        )
        return cls(blocks, max_bytes)

    @classmethod
    def of_repeated(
        cls, df: DataFrame, hashes: Column, max_bytes: int = MAX_FILTER_BYTES
    ) -> BloomFilter:
        """Build a filter containing every hash that occurs more than once. Scans the input twice.

        A counting Bloom filter with one block per row finds the bits that are set at least twice. It grows with
        the input, so it is partitioned into segments across the cluster. Tasks send packed increments to each
        segment: four bytes each, and at most two per hash in an update, however often the hash occurs.
        """
        # Hashes that share a block here must share it in the folded filter too, which is never larger.
        num_segments = 1 << (df.count() // _BLOCKS_PER_SEGMENT).bit_length()

        def pack_increments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for chunk in batched(batches, _BATCHES_PER_UPDATE):
                cells = np.concatenate(
                    [batch["hash"].to_numpy() for batch in chunk]
                ) & ((num_segments << 32) - 1)
                cells, counts = np.unique(cells, return_counts=True)
                cells = np.repeat(cells, np.minimum(counts, 2))
                offsets = find_run_offsets(cells >> 32)
                yield {
                    "segment": cells[offsets[:-1]] >> 32,
                    "cells": to_list_array(cells.astype(np.int32), offsets),
                }

        updates = map_partitions(
            df.select(hashes.alias("hash")),
            pack_increments,
            "segment BIGINT, cells ARRAY<INT>",
        )
        return cls(
            updates.groupBy("segment").applyInArrow(
                _find_duplicate_blocks, "block BIGINT, bits BIGINT"
            ),
            max_bytes,
        )

    def probe(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return an executor-side function that tests a hash, or an array of hashes, for possible membership."""
        table = self._table

        def might_contain(hashes: np.ndarray) -> np.ndarray:
            blocks = table.value[(hashes >> 16) % len(table.value)]
            return (blocks[..., None] >> _bit_indices(hashes) & 1).all(axis=-1)

        return might_contain

    def might_hold(self, hashes: Column) -> Column:
        probe = self.probe()
        return F.arrow_udf(
            lambda column: pa.array(probe(column.to_numpy())), "boolean"
        )(hashes)


def _bit_indices(hashes: np.ndarray) -> np.ndarray:
    quarters = np.arange(_BITS_PER_HASH)
    return 16 * quarters + (hashes[..., None] >> 4 * quarters & 15)


def _find_duplicate_blocks(updates: pa.Table) -> pa.Table:
    """Return a segment's blocks with a counter above one in every quarter, which indicates a possible duplicate."""
    cells = (
        updates["cells"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint32)
        .astype(np.int64)
    )
    counters = np.bincount(
        (64 * (cells >> 16)[:, None] + _bit_indices(cells)).ravel(),
        None,
        64 * _BLOCKS_PER_SEGMENT,
    )
    is_repeated = counters.reshape(_BLOCKS_PER_SEGMENT, _BITS_PER_HASH, -1) > 1
    blocks = np.flatnonzero(is_repeated.any(axis=2).all(axis=1))
    bits = np.packbits(is_repeated[blocks], bitorder="little").view("<i8")
    return pa.table(
        {
            "block": updates["segment"][0].as_py() * _BLOCKS_PER_SEGMENT + blocks,
            "bits": bits,
        }
    )
