"""Exact self-join of 64-bit codes within a Hamming distance, using the generalised pigeonhole principle.

Split the bits into m partitions and assign thresholds of at least -1 that sum to distance - m + 1. Any two codes
within the distance then differ by no more than the threshold in at least one partition (Qin et al., 2018).
Thresholds are chosen per code by dynamic programming over estimated candidate counts: a partition where the code
falls in a hot bucket gets -1 and is skipped, and another is probed with a larger radius instead. The estimates
are computed from all codes and affect only performance, never which pairs are found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.tasks import Columns, map_partitions, share, sum_arrays

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 16.0

_CODE_BITS = 64
_BIT_VALUES = np.left_shift(np.int64(1), np.arange(_CODE_BITS))
# Maximum number of bits covered by a partition's histogram. Bounds the data that is collected and broadcast.
_HISTOGRAM_BITS = 16
_PROBES_PER_BATCH = 1 << 18
_BUCKET_ROW_SCHEMA = "partition_no INT, bucket BIGINT, crowd BIGINT, code BIGINT"


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, with a histogram over at most the last ``_HISTOGRAM_BITS`` of them.

    ``crowds[cell]`` is the number of codes in a histogram cell beyond what is expected by chance, and
    ``costs[threshold + 1, cell]`` is the estimated cost of probing from that cell.
    """

    bits: list[int]
    crowds: np.ndarray
    costs: np.ndarray

    def cells(self, codes: np.ndarray) -> np.ndarray:
        return _histogram_cells(codes, self.bits) % len(self.crowds)

    def rows(
        self, partition_no: int, codes: np.ndarray, threshold: int
    ) -> Iterator[Columns]:
        """Yield batches with one row per code and bucket within ``threshold`` bits of the code's own bucket."""
        bit_combinations = (
            bits
            for count in range(threshold + 1)
            for bits in combinations(self.bits, count)
        )
        flip_masks = np.array([_bit_mask(bits) for bits in bit_combinations])
        chunk_size = max(1, _PROBES_PER_BATCH // len(flip_masks))
        for chunk in np.split(codes, range(chunk_size, len(codes), chunk_size)):
            buckets = ((chunk[:, None] & _bit_mask(self.bits)) ^ flip_masks).ravel()
            yield {
                "partition_no": np.full(len(buckets), partition_no),
                "bucket": buckets,
                "crowd": self.crowds[self.cells(buckets)],
                "code": np.repeat(chunk, len(flip_masks)),
            }


def find_hamming_pairs(
    codes: DataFrame,
    max_distance: int,
    probe_cost: float = PROBE_COST,
    codes_per_salt: int = 100_000,
) -> DataFrame:
    """Return all pairs ``a < b`` of distinct ``code`` values that differ in at most ``max_distance`` bits.

    The result may contain duplicate pairs. ``codes`` is scanned several times, so it should be materialized.
    """
    plan = share(codes.sparkSession, plan_partitions(codes, max_distance, probe_cost))

    def generate_index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for partition_no, partition in enumerate(plan.value):
                yield from partition.rows(partition_no, batch["code"].to_numpy(), 0)

    def generate_probe_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            values = batch["code"].to_numpy()
            for partition_no, thresholds in enumerate(
                choose_thresholds(plan.value, values)
            ):
                for threshold in set(thresholds) - {-1}:
                    yield from plan.value[partition_no].rows(
                        partition_no, values[thresholds == threshold], threshold
                    )

    # Salt hot buckets to reduce skew (``lane`` is the salt), and replicate each probe to every salt value.
    num_salts = f"(1 + crowd div {codes_per_salt})"
    entries = map_partitions(codes, generate_index_rows, _BUCKET_ROW_SCHEMA).selectExpr(
        "partition_no",
        "bucket",
        f"pmod(xxhash64(code), {num_salts}) AS lane",
        "code AS a",
    )
    probes = map_partitions(codes, generate_probe_rows, _BUCKET_ROW_SCHEMA).selectExpr(
        "partition_no",
        "bucket",
        f"explode(sequence(0, {num_salts} - 1)) AS lane",
        "code AS b",
    )
    candidates = entries.join(probes.hint("merge"), ["partition_no", "bucket", "lane"])
    return candidates.filter(f"a < b AND bit_count(a ^ b) <= {max_distance}").select(
        "a", "b"
    )


def plan_partitions(
    codes: DataFrame, max_distance: int, probe_cost: float = PROBE_COST
) -> list[BitPartition]:
    """Partition the bits and estimate probing costs. Larger inputs get fewer, wider partitions."""
    if not 0 <= max_distance < _CODE_BITS:
        raise ValueError(f"the distance must be from 0 to {_CODE_BITS - 1} bits")
    agreement = sum_arrays(codes, _bit_agreement, (_CODE_BITS, _CODE_BITS))
    num_codes = agreement[0, 0]

    def build_partition(bits: list[int], counts: np.ndarray) -> BitPartition:
        return _estimate_partition_costs(
            bits, counts, num_codes, max_distance, probe_cost
        )

    def worst_cost(partitions: Sequence[BitPartition]) -> float:
        return allocate_thresholds(
            [partition.costs.max(axis=1, keepdims=True) for partition in partitions]
        )[1][0]

    uniform_counts = np.array([num_codes])
    groupings = (
        group_correlated_bits(agreement, num_groups)
        for num_groups in range(1, max_distance + 2)
    )
    groups = min(
        groupings,
        key=lambda groups: worst_cost(
            [build_partition(bits, uniform_counts) for bits in groups]
        ),
    )
    partitions = list(map(build_partition, groups, _compute_histograms(codes, groups)))

    # A code with a hot bucket in every partition can enumerate all possible neighbours instead, which bounds its cost.
    fallback = build_partition(list(range(_CODE_BITS)), uniform_counts)
    fallback.costs[1:-1] = np.inf
    return (
        [*partitions, fallback]
        if worst_cost([fallback]) < worst_cost(partitions)
        else partitions
    )


def group_correlated_bits(agreement: np.ndarray, num_groups: int) -> list[list[int]]:
    """Build each group greedily by adding the unassigned bit most correlated with it.

    This concentrates skew in a few partitions, which codes in hot buckets can skip, and keeps the rest selective.
    """
    affinity = np.square(agreement)
    unassigned = list(range(_CODE_BITS))
    groups = []
    for slots in np.array_split(np.arange(_CODE_BITS), num_groups):
        group: list[int] = []
        for _ in slots:
            group.append(
                unassigned.pop(
                    affinity[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(group)
    return groups


def choose_thresholds(
    partitions: Sequence[BitPartition], codes: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost thresholds, indexed by partition and code."""
    return allocate_thresholds(
        [partition.costs[:, partition.cells(codes)] for partition in partitions]
    )[0]


def allocate_thresholds(costs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-cost thresholds and their total cost, given ``costs[partition][threshold + 1, code]``.

    A threshold t uses t + 1 units, and the units across all partitions must sum to distance + 1.
    """
    units = len(costs[0]) - 1
    code_indices = np.arange(costs[0].shape[1])
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [min_costs[used::-1] + cost[: used + 1] for used in range(units + 1)]
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    remaining = np.full(len(code_indices), units)
    allocated = []
    for choice in reversed(choices):
        allocated.append(choice[remaining, code_indices])
        remaining = remaining - allocated[-1]
    return np.stack([remaining, *reversed(allocated)]) - 1, min_costs[units]


def _estimate_partition_costs(
    bits: list[int],
    counts: np.ndarray,
    num_codes: float,
    max_distance: int,
    probe_cost: float,
) -> BitPartition:
    """Estimate costs from a uniform share of codes per probed bucket, plus excess counts within the probe radius."""
    mean = counts.mean()
    excess_counts = np.maximum(counts - mean - 4 * math.sqrt(mean), 0).astype(np.int64)
    excess_by_distance = np.zeros((max_distance + 1, len(excess_counts)))
    excess_by_distance[0] = excess_counts
    for bit in range(len(excess_counts).bit_length() - 1):
        excess_by_distance[1:] += excess_by_distance[
            :-1, np.arange(len(excess_counts)) ^ (1 << bit)
        ]
    num_buckets = np.array(
        [[math.comb(len(bits), distance)] for distance in range(max_distance + 1)],
        float,
    )
    costs = excess_by_distance + num_buckets * (probe_cost + num_codes / 2 ** len(bits))
    return BitPartition(
        bits,
        excess_counts,
        np.pad(costs.cumsum(axis=0), ((1, 0), (0, 0))).astype(np.float32),
    )


def _compute_histograms(
    codes: DataFrame, groups: Sequence[list[int]]
) -> Iterator[np.ndarray]:
    masked = F.array(
        *(
            F.col("code").bitwiseAND(_bit_mask(bits[-_HISTOGRAM_BITS:]))
            for bits in groups
        )
    )
    value_counts = (
        codes.select(F.posexplode(masked)).groupBy("pos", "col").count().toArrow()
    )
    group_ids, values, counts = (column.to_numpy() for column in value_counts.columns)
    for group_id, bits in enumerate(groups):
        in_group = group_ids == group_id
        yield np.bincount(
            _histogram_cells(values[in_group], bits),
            counts[in_group],
            1 << min(len(bits), _HISTOGRAM_BITS),
        )


def _bit_agreement(batch: pa.RecordBatch) -> np.ndarray:
    signs = np.where(batch["code"].to_numpy()[:, None] & _BIT_VALUES, 1.0, -1.0)
    return signs.T @ signs


def _histogram_cells(codes: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return reduce(
        lambda cells, bit: cells << 1 | codes >> bit & 1,
        bits[-_HISTOGRAM_BITS:],
        np.zeros_like(codes),
    )


def _bit_mask(bits: Sequence[int]) -> int:
    return int(_BIT_VALUES[list(bits)].sum())
