"""p-stable LSH tables for Euclidean distance (Datar et al., 2004) with multi-probe queries (Lv et al., 2007)."""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass, replace

import numpy as np

from rowtide.llm.arrays import mix64

_MAX_HASHES = 32
# Slot width, as a multiple of the 90th-percentile distance between a query and its neighbours.
_SLOT_WIDTH = 2.0
_MAX_SLOT = 2.0**52


@dataclass(frozen=True)
class LshTables:
    """LSH tables in which each hash function quantizes a Gaussian random projection into slots.

    A bucket key combines the slots of all hash functions in a table. The arrays are indexed by table and hash
    function. A query searches ``probes`` buckets per table.
    """

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    probes: int

    @classmethod
    def random(
        cls,
        dimension: int,
        tables: int,
        hashes: int,
        width: float,
        probes: int,
        seed: int = 0,
    ) -> LshTables:
        rng = np.random.default_rng(seed)
        directions = rng.standard_normal((tables, hashes, dimension)) / width
        return cls(
            directions,
            rng.random((tables, hashes)),
            rng.integers(1, 1 << 63, (tables, hashes)),
            probes,
        )

    @classmethod
    def single_bucket(cls, dimension: int) -> LshTables:
        """Create one table with no hash functions, so every vector is a candidate for every query."""
        return cls.random(dimension, tables=1, hashes=0, width=1.0, probes=1)

    @property
    def tables(self) -> int:
        return len(self.directions)

    def first_hashes(self, count: int) -> LshTables:
        return LshTables(
            self.directions[:, :count],
            self.shifts[:, :count],
            self.multipliers[:, :count],
            self.probes,
        )

    def buckets(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return bucket keys per vector and table: its own bucket, then those most likely to hold its neighbours.

        The probability that a neighbour falls in an adjacent slot decreases with the squared distance to that
        boundary. These scores are additive, so keeping the lowest sums after each hash finds the best buckets.
        """
        projections = (
            np.nan_to_num(np.tensordot(vectors, self.directions, (1, 2))) + self.shifts
        )
        slots, fractions = np.divmod(projections.clip(-_MAX_SLOT, _MAX_SLOT), 1)
        keys = (slots.astype(np.int64) * self.multipliers).sum(
            axis=2, keepdims=True
        ) + np.arange(self.tables)[:, None]
        scores = np.zeros(keys.shape)
        for hash_idx in range(self.shifts.shape[1] if probes > 1 else 0):
            lower_dist = fractions[:, :, hash_idx, None]
            step = self.multipliers[:, hash_idx, None]
            scores = np.concatenate(
                [scores, scores + lower_dist**2, scores + (1 - lower_dist) ** 2], axis=2
            )
            keys = np.concatenate([keys, keys - step, keys + step], axis=2)
            best = scores.argsort(axis=2, kind="stable")[:, :, :probes]
            scores = np.take_along_axis(scores, best, 2)
            keys = np.take_along_axis(keys, best, 2)
        return mix64(keys)


def tune_lsh_tables(
    queries: np.ndarray,
    query_indices: np.ndarray,
    neighbours: np.ndarray,
    tables: int,
    max_probes: int,
    recall: float,
) -> LshTables:
    """Choose the most hash functions, then the fewest probes, that reach ``recall`` on a sample of true neighbours.

    ``neighbours[i]`` is a neighbour of ``queries[query_indices[i]]``.
    """
    radius = np.quantile(
        np.linalg.norm(neighbours - queries[query_indices], axis=1),
        0.9,
        method="higher",
    )
    width = _SLOT_WIDTH * (radius or np.abs(queries).max())
    full_lsh = LshTables.random(
        queries.shape[1], tables, _MAX_HASHES, width, max_probes
    )

    def count_required_probes(hashes: int) -> int:
        lsh = full_lsh.first_hashes(hashes)
        collisions = (
            lsh.buckets(queries, max_probes)[query_indices] == lsh.buckets(neighbours)
        ).any(axis=1)
        first_hits = np.where(
            collisions.any(axis=1), collisions.argmax(axis=1), max_probes
        )
        return int(np.quantile(first_hits, recall, method="higher")) + 1

    hashes = bisect_left(
        range(1, _MAX_HASHES + 1),
        True,
        key=lambda count: count_required_probes(count) > max_probes,
    )
    return replace(full_lsh.first_hashes(hashes), probes=count_required_probes(hashes))
