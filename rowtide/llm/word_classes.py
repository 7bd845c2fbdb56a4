"""Exchange clustering: assign words to classes to maximise the likelihood of a class bigram model.

The exchange algorithm (Martin, Liermann and Ney, 1998) moves one word at a time to the class that increases the
likelihood most. Here the bigram counts stay distributed in blocks of words, and in each sweep every block runs
independently from the same initial state (Uszkoreit and Brants, 2008). Only the assignment and the class pair count
matrix are collected to the driver. The result does not depend on how the counts are partitioned.

A frequent word co-occurs with nearly the whole vocabulary, so its block's contexts are split across tasks. Each task
pre-aggregates by class into a *profile* whose size is independent of the vocabulary, and only profiles are merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import batched, groupby, pairwise, starmap
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from rowtide.llm.arrays import lengths_to_offsets, find_run_offsets
from rowtide.llm.tasks import Columns, map_partitions, share, sum_arrays
from rowtide.operators.skew import get_shuffle_partitions
from rowtide.workspace import release_materialized, materialize

# Parallel arrays of first word IDs, second word IDs and optional counts (1 per bigram if omitted).
BigramArrays = list[np.ndarray]

_WORDS_PER_BLOCK = 64
# Blocks do not see each other's moves, so limit the fraction of words that may move in a sweep.
_MOVING_SHARE = 0.6
# A gain in log likelihood below this is rounding noise.
_LEAST_GAIN = 1e-6
# Upper bound on the rounding error of a gain, relative to the terms of the log likelihood.
_ROUNDING = 1e-13
# Each word of a block has two slots: one for its successors and one for its predecessors.
_SLOTS = 2 * _WORDS_PER_BLOCK
# A chunk of a block's contexts. Each of the ``size`` packed keys encodes a neighbouring word and a slot. Most occur
# once, so counts are stored only for the first ``repeated`` keys, whose count is not 1.
_CONTEXTS = "block INT, size INT, keys BINARY, repeated INT, counts BINARY"
# Shuffle schema for contexts. ``lane`` is the salt, and ``gaps`` holds the delta-encoded sorted keys.
_DEALT = "block INT, lane INT, size INT, gaps BINARY, counts BINARY"
# Each row holds either a block's profile or, once per task, the class pair counts of all the task's profiles.
_PROFILES = "block INT, profile BINARY, pairs BINARY"
# Number of contexts a task buffers before sorting and emitting them, on the map and reduce side respectively.
_CONTEXTS_PER_DEAL = 3_000_000
_COUNTS_PER_FLUSH = 500_000
_BIGRAM_ROWS_PER_BATCH = 1_000
_ROWS_PER_BATCH = 64
# Number of blocks per vectorised batch, each with its own copy of the class counts.
_BLOCKS_IN_STEP = 64


def _read_bigram_columns(batch: pa.RecordBatch) -> BigramArrays:
    return [batch[name].to_numpy() for name in ("first", "second", "count")]


def exchange_clustering(
    bigrams: DataFrame,
    words: int,
    classes: int,
    sweeps: int,
    read_bigrams: Callable[[pa.RecordBatch], BigramArrays] = _read_bigram_columns,
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster words and return the class assignment and the class pair count matrix.

    ``bigrams`` has word IDs ``first`` and ``second``, both below ``words``, and a ``count``; duplicate pairs are
    summed. Packing many pairs into each row is much cheaper; pass ``read_bigrams`` to decode such batches. Load is
    balanced best when frequent words have low IDs. A sweep that does not improve the likelihood is rolled back, and
    the fraction of words allowed to move is halved.
    """
    spark = bigrams.sparkSession
    partition = partial(_partition_contexts, words, get_shuffle_partitions(spark))
    salted = map_partitions(
        bigrams,
        lambda batches: partition(map(read_bigrams, batches)),
        _DEALT,
        _BIGRAM_ROWS_PER_BATCH,
    )
    contexts = materialize(
        map_partitions(
            _repartition_and_sort(salted, "block", "lane"),
            _sum_contexts,
            _CONTEXTS,
            _ROWS_PER_BATCH,
        )
    )

    def compute_profiles(assignment: np.ndarray) -> tuple[DataFrame, np.ndarray]:
        broadcast_assignment = share(spark, assignment)
        kernel = partial(_build_context_profiles, broadcast_assignment, classes)
        profiles = materialize(
            map_partitions(contexts, kernel, _PROFILES, _ROWS_PER_BATCH)
        )
        pairs = sum_arrays(
            profiles.select("pairs").dropna(),
            partial(_sum_class_pairs, classes),
            (classes, classes),
        )
        broadcast_assignment.unpersist()
        return profiles, pairs

    assignment = (np.arange(words) % classes).astype(np.min_scalar_type(classes))
    move_fraction = _MOVING_SHARE
    rng = np.random.default_rng(0)
    profiles, pairs = compute_profiles(assignment)
    for _ in range(sweeps):
        broadcast_state = share(
            spark, (assignment, pairs, rng.random(words) < move_fraction)
        )
        exchange = partial(_exchange_blocks, broadcast_state)
        schema = "word INT, class_no INT"
        by_block = _repartition_and_sort(
            profiles.select("block", "profile").dropna(), "block"
        )
        moves = map_partitions(by_block, exchange, schema, _ROWS_PER_BATCH).toArrow()
        broadcast_state.unpersist()
        proposal = assignment.copy()
        proposal[moves["word"].to_numpy()] = moves["class_no"].to_numpy()
        if (proposal == assignment).all():
            continue
        proposed_profiles, proposed_pairs = compute_profiles(proposal)
        if log_likelihood(proposed_pairs) > log_likelihood(pairs):
            release_materialized(profiles)
            assignment, profiles, pairs = proposal, proposed_profiles, proposed_pairs
        else:
            release_materialized(proposed_profiles)
            move_fraction /= 2
    release_materialized(contexts, profiles)
    return assignment, pairs


def log_likelihood(pairs: np.ndarray) -> float:
    """Return the corpus log likelihood for the class pair counts, up to a constant independent of the assignment."""
    return (
        _x_log_x(pairs).sum()
        - _x_log_x(pairs.sum(axis=0)).sum()
        - _x_log_x(pairs.sum(axis=1)).sum()
    )


def compute_move_gains(
    pairs: np.ndarray,
    current_class: int,
    after: np.ndarray,
    before: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Return the log likelihood gain of adding a word to each class after removing it from ``current_class``.

    ``after`` and ``before`` count its neighbours by class, and ``self_count`` is how often it follows itself.
    """
    word = _WordContexts(
        np.array([current_class]), np.array([[after, before]]), np.array([self_count])
    )
    counts = _ClassCounts(pairs, word.neighbours + self_count)
    return counts.gains(word, np.zeros(len(pairs), int), np.arange(len(pairs)))


class _WordContexts:
    """Current class, neighbour counts by side and class, and self-bigram count for one word per block."""

    def __init__(
        self,
        current_classes: np.ndarray,
        neighbours: np.ndarray,
        self_counts: np.ndarray,
    ) -> None:
        self.own = current_classes
        self.neighbours = neighbours
        self.doubled = self_counts
        self.totals = neighbours.sum(axis=2) + self_counts[:, None]


class _ClassCounts:
    """Per-block copies of the class pair counts.

    ``max_neighbours`` bounds any word's neighbour count by block, side and class. Adding n to a count x increases
    x log x by at most n times its slope at x + n / 2, so a product with the cached slopes prunes most candidate
    classes without evaluating logarithms.
    """

    def __init__(self, pairs: np.ndarray, max_neighbours: np.ndarray) -> None:
        self._pairs = np.tile(pairs.astype(float), (len(max_neighbours), 1, 1))
        self._totals = np.tile(
            np.array([pairs.sum(axis=1), pairs.sum(axis=0)], float),
            (len(max_neighbours), 1, 1),
        )
        self._after, self._before = np.maximum(max_neighbours, 1).swapaxes(0, 1) / 2
        self._slopes = _xlogx_derivative(
            self._pairs + self._after[:, None] + self._before[:, :, None]
        )
        self._rounding = _LEAST_GAIN + _ROUNDING * _x_log_x(self._totals[0]).sum()

    def best_classes(self, words: _WordContexts, movable: np.ndarray) -> np.ndarray:
        """Return the highest-gain class for each ``movable`` word. The result matches an exhaustive search."""
        blocks = np.arange(len(movable))
        upper_bounds = self._ceilings(words)
        gains = np.full(upper_bounds.shape, -np.inf)
        initial_mask = np.zeros(upper_bounds.shape, bool)
        initial_mask[blocks, words.own] = initial_mask[
            blocks, upper_bounds.argmax(axis=1)
        ] = movable
        gains[initial_mask] = self.gains(words, *initial_mask.nonzero())
        remaining_mask = (
            (upper_bounds + self._rounding >= gains.max(axis=1, keepdims=True))
            & movable[:, None]
            & ~initial_mask
        )
        if remaining_mask.any():
            gains[remaining_mask] = self.gains(words, *remaining_mask.nonzero())
        return np.where(
            gains.max(axis=1) > gains[blocks, words.own] + _LEAST_GAIN,
            gains.argmax(axis=1),
            words.own,
        )

    def gains(
        self, words: _WordContexts, blocks: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the gain of adding each block's word to its target class after removing it from its current class."""
        current_classes = words.own[blocks]
        neighbours = words.neighbours[blocks]
        self_counts = words.doubled[blocks]
        candidates = np.arange(len(blocks))
        is_current = current_classes == targets
        cells = np.stack(
            [self._pairs[blocks, targets], self._pairs[blocks, :, targets]], 1
        )
        target_counts = neighbours[candidates, :, targets]
        cells[is_current] -= neighbours[is_current]
        cells[candidates, :, current_classes] -= (
            target_counts[:, ::-1] + (self_counts * is_current)[:, None]
        )
        # Sum sequentially so that rounding does not depend on the number of candidates.
        pair_gains = (
            (_x_log_x(cells + neighbours) - _x_log_x(cells))
            .reshape(len(candidates), -1)
            .cumsum(axis=1)[:, -1]
        )

        diagonal, (after, before), word_totals = (
            cells[candidates, 0, targets],
            target_counts.T,
            words.totals[blocks].T,
        )
        class_totals = self._totals[blocks, :, targets].T - word_totals * is_current
        positive_args = [
            diagonal + after + before + self_counts,
            diagonal,
            *class_totals,
        ]
        negative_args = [
            diagonal + after,
            diagonal + before,
            *(class_totals + word_totals),
        ]
        positive_terms, negative_terms = _x_log_x(
            np.array([positive_args, negative_args])
        )
        return pair_gains + sum(positive_terms - negative_terms)

    def move(self, words: _WordContexts, targets: np.ndarray) -> None:
        blocks = np.flatnonzero(targets != words.own)
        for sign, classes in ((-1, words.own[blocks]), (1, targets[blocks])):
            after, before = sign * words.neighbours[blocks].swapaxes(0, 1)
            self._totals[blocks, :, classes] += sign * words.totals[blocks]
            self._pairs[blocks, classes, classes] += sign * words.doubled[blocks]
            self._pairs[blocks, classes] += after
            self._pairs[blocks, :, classes] = column = (
                self._pairs[blocks, :, classes] + before
            )
            row = self._pairs[blocks, classes] + self._after[blocks]
            column = column + self._before[blocks]
            self._slopes[blocks, classes] = _xlogx_derivative(
                row + self._before[blocks, classes, None]
            )
            self._slopes[blocks, :, classes] = _xlogx_derivative(
                column + self._after[blocks, classes, None]
            )

    def _ceilings(self, words: _WordContexts) -> np.ndarray:
        """Return upper bounds on the gain by block and class. They do not hold for a word's current class."""
        after = words.neighbours[:, 0, :, None]
        before = words.neighbours[:, 1:]
        pair_bounds = (self._slopes @ after)[:, :, 0] + (before @ self._slopes)[:, 0]
        diagonal_bounds = words.doubled[:, None] * self._slopes.diagonal(
            axis1=1, axis2=2
        )
        return (
            pair_bounds
            + diagonal_bounds
            - (
                words.totals[:, None]
                @ _xlogx_derivative(np.maximum(self._totals, 1 / np.e))
            )[:, 0]
        )


def _partition_contexts(
    words: int, tasks: int, pairs: Iterator[BigramArrays]
) -> Iterator[Columns]:
    """Emit each bigram as a context of both its words, pre-aggregated by block and salt (``lane``).

    The n-th most frequent block has at most 1/n of all counts, so ``tasks / n`` salt buckets balance the load.
    """
    num_buckets = -(
        -tasks // np.arange(1, words // _WORDS_PER_BLOCK + 2, dtype=np.int32)
    )
    bucket_offsets = lengths_to_offsets(num_buckets)
    keys_per_bucket = words * _SLOTS

    def encode_keys(
        word_ids: np.ndarray, neighbour_ids: np.ndarray, side: int
    ) -> np.ndarray:
        blocks = word_ids // _WORDS_PER_BLOCK
        bucket = bucket_offsets[blocks] + neighbour_ids % num_buckets[blocks]
        slots = 2 * (word_ids - blocks * _WORDS_PER_BLOCK) + side
        return (bucket * words + neighbour_ids) * _SLOTS + slots

    def encode_rows(keys: np.ndarray, counts: np.ndarray) -> Columns:
        offsets = find_run_offsets(keys // keys_per_bucket)
        starts = offsets[:-1]
        deltas = np.diff(keys, prepend=0)
        bucket, deltas[starts] = np.divmod(keys[starts], keys_per_bucket)
        block = np.searchsorted(bucket_offsets, bucket, "right") - 1
        packed = {
            "gaps": _encode_byte_planes(deltas, offsets),
            "counts": _encode_byte_planes(counts, offsets),
        }
        return {
            "block": block,
            "lane": bucket - bucket_offsets[block],
            "size": np.diff(offsets),
            **packed,
        }

    contexts = (
        [encode_keys(chunk[side], chunk[1 - side], side), *chunk[2:]]
        for chunk in pairs
        for side in (0, 1)
    )
    for columns in _concat_batches(contexts, _CONTEXTS_PER_DEAL):
        yield encode_rows(*_sum_by_key(*columns))


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for (block, _), rows in _group_sorted_rows(batches, "block", "lane"):
        for columns in _concat_batches(map(_decode_contexts, rows), _COUNTS_PER_FLUSH):
            keys, counts = _sum_by_key(*columns)
            order = (counts == 1).argsort(kind="stable")
            num_repeated = np.count_nonzero(counts != 1)
            packed = {
                "keys": [_pack_uints(keys[order])],
                "counts": [_pack_uints(counts[order[:num_repeated]])],
            }
            yield {
                "block": [block],
                "size": [len(keys)],
                "repeated": [num_repeated],
                **packed,
            }


def _build_context_profiles(
    assignment: Broadcast, classes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Count each slot's neighbours by class. Neighbours in the same block may move, so they are counted per word."""
    width = classes + _WORDS_PER_BLOCK
    pairs = np.zeros((classes, classes))
    word_to_column = assignment.value.astype(np.min_scalar_type(width))

    def build_profile(block: int, rows: Iterable[Columns]) -> tuple[int, bytes]:
        block_slice = _block_word_slice(block)
        profile = np.zeros(_SLOTS * width, np.int64)
        word_to_column[block_slice] = classes + np.arange(
            len(word_to_column[block_slice])
        )
        for row in rows:
            keys = _unpack_uints(row["keys"], row["size"])
            num_repeated = row["repeated"]
            neighbour_ids = keys // _SLOTS
            cells = (keys - neighbour_ids * _SLOTS).astype(
                np.int32
            ) * width + word_to_column.take(neighbour_ids)
            profile += np.bincount(cells[num_repeated:], minlength=len(profile))
            if num_repeated:
                np.add.at(
                    profile,
                    cells[:num_repeated],
                    _unpack_uints(row["counts"], num_repeated).astype(np.int64),
                )
        word_to_column[block_slice] = assignment.value[block_slice]
        pairs[:] += _count_class_pairs(
            assignment.value[block_slice],
            profile.reshape(_WORDS_PER_BLOCK, 2, width),
            classes,
        )
        return block, _pack_uints(profile)

    for chunk in batched(
        starmap(build_profile, _group_sorted_rows(batches, "block")), _ROWS_PER_BATCH
    ):
        blocks, profiles = zip(*chunk)
        yield {"block": blocks, "profile": profiles, "pairs": [None] * len(chunk)}
    yield {"block": [None], "profile": [None], "pairs": [pairs.tobytes()]}


def _exchange_blocks(
    start: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    assignment, pairs, movable = start.value
    merged_profiles = (
        (block, _sum_profiles(rows, len(pairs)))
        for block, rows in _group_sorted_rows(batches, "block")
    )
    for chunk in batched(merged_profiles, _BLOCKS_IN_STEP):
        blocks, profiles = map(np.array, zip(*chunk))
        words = blocks[:, None] * _WORDS_PER_BLOCK + np.arange(_WORDS_PER_BLOCK)
        # Pad the last block with words that have no neighbours and never move.
        current_classes = assignment.take(words, mode="clip")
        move_mask = movable.take(words, mode="clip") & (words < len(movable))
        new_classes = _exchange_in_lockstep(current_classes, pairs, move_mask, profiles)
        yield {
            "word": words[new_classes != current_classes],
            "class_no": new_classes[new_classes != current_classes],
        }


def _exchange_in_lockstep(
    start: np.ndarray, pairs: np.ndarray, movable: np.ndarray, profiles: np.ndarray
) -> np.ndarray:
    """Run one exchange step per ``movable`` word, vectorised across blocks, and return each block's assignment."""
    assignment = start.copy()
    blocks = np.arange(len(start))
    by_class, by_word = np.split(profiles, [len(pairs)], axis=3)
    counts = _ClassCounts(
        pairs, by_class.max(axis=1) + by_word.sum(axis=3, keepdims=True).max(axis=1)
    )
    visit_order = (~movable).argsort(axis=1, kind="stable")[
        :, : movable.sum(axis=1).max()
    ]
    for positions in visit_order.T:
        neighbours = by_class[blocks, positions].astype(float)
        in_block_counts = by_word[blocks, positions]
        # Both sides of a self-bigram move together, so exclude it from the per-class neighbour counts.
        self_counts = in_block_counts[blocks, 0, positions].astype(float)
        in_block_counts[blocks, :, positions] = 0
        block, side, neighbour = nonzero_indices = np.unravel_index(
            np.flatnonzero(in_block_counts > 0), in_block_counts.shape
        )
        np.add.at(
            neighbours,
            (block, side, assignment[block, neighbour]),
            in_block_counts[nonzero_indices].astype(float),
        )

        words = _WordContexts(assignment[blocks, positions], neighbours, self_counts)
        assignment[blocks, positions] = new_classes = counts.best_classes(
            words, movable[blocks, positions]
        )
        counts.move(words, new_classes)
    return assignment


def _count_class_pairs(
    assignment: np.ndarray, profile: np.ndarray, classes: int
) -> np.ndarray:
    """Return the class pair counts of the bigrams whose first word is in the given block."""
    after = profile[: len(assignment), 0].astype(float)
    one_hot = np.eye(classes)[assignment]
    return one_hot.T @ (
        after[:, :classes] + after[:, classes : classes + len(one_hot)] @ one_hot
    )


def _sum_class_pairs(classes: int, batch: pa.RecordBatch) -> np.ndarray:
    return sum(map(np.frombuffer, batch["pairs"].to_pylist())).reshape(classes, classes)


def _block_word_slice(block: int) -> slice:
    return slice(block * _WORDS_PER_BLOCK, (block + 1) * _WORDS_PER_BLOCK)


def _repartition_and_sort(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def _group_sorted_rows(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[tuple[Any, Iterator[Columns]]]:
    def iter_rows(batch: pa.RecordBatch) -> Iterator[Columns]:
        names = batch.schema.names
        columns = (
            column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns
        )
        return (dict(zip(names, values)) for values in zip(*columns))

    return groupby(
        (row for batch in batches for row in iter_rows(batch)), itemgetter(*keys)
    )


def _concat_batches(
    parts: Iterable[list[np.ndarray]], length: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate columnar batches into chunks of at least ``length`` rows. The last chunk may be smaller."""
    pending, size = [], 0

    def flush() -> list[np.ndarray]:
        concatenated = [np.concatenate(column) for column in zip(*pending)]
        pending.clear()
        return concatenated

    for part in parts:
        pending.append(part)
        size += len(part[0])
        if size >= length:
            yield flush()
            size = 0
    if size:
        yield flush()


def _sum_by_key(
    keys: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their summed counts. Counts default to 1 per occurrence."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = keys.argsort()
    keys = keys[order]
    prefix_sums = lengths_to_offsets(counts[order])
    offsets = find_run_offsets(keys)
    return keys[offsets[:-1]], np.diff(prefix_sums[offsets])


def _downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that holds them all."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _pack_uints(values: np.ndarray) -> bytes:
    return _downcast_unsigned(values).tobytes()


def _encode_byte_planes(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Encode each run as byte planes (all first bytes, then all second bytes, etc.) so small values compress well."""
    byte_matrix = _downcast_unsigned(values).view(np.uint8).reshape(len(values), -1)
    return [
        byte_matrix[start:end].tobytes("F") for start, end in pairwise(offsets.tolist())
    ]


def _decode_byte_planes(data: bytes, length: int) -> np.ndarray:
    return _unpack_uints(
        np.frombuffer(data, np.uint8).reshape(-1, length).tobytes("F"), length
    )


def _unpack_uints(data: bytes, length: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // length}")


def _decode_contexts(row: Columns) -> list[np.ndarray]:
    return [
        _decode_byte_planes(row["gaps"], row["size"]).cumsum(dtype=np.int64),
        _decode_byte_planes(row["counts"], row["size"]),
    ]


def _sum_profiles(rows: Iterable[Columns], classes: int) -> np.ndarray:
    parts = (
        _unpack_uints(row["profile"], _SLOTS * (classes + _WORDS_PER_BLOCK))
        for row in rows
    )
    return reduce(
        lambda acc, part: _downcast_unsigned(acc.astype(np.uint64) + part), parts
    ).reshape(_WORDS_PER_BLOCK, 2, -1)


def _xlogx_derivative(counts: np.ndarray) -> np.ndarray:
    """Return the derivative of x log x."""
    return np.log(counts) + 1


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    values = np.maximum(counts, 1.0)
    return np.multiply(np.log(values, out=values), counts, out=values)
