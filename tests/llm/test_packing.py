from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowtide.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_lengths,
    pack_sum_of_squares,
)
from rowtide.workspace import materialize
from tests.llm.corpus import documents, make_edge_case_docs
from tests.support.faults import fail_first_task_attempt
from tests.support.rows import collect_multiset

CAPACITY, END_ID = 64, 2
DOCS = [
    *make_edge_case_docs(),
    *((100 + i, " a" * i) for i in range(200)),
    *[(999, "the same row")] * 100,
]


@pytest.fixture(scope="module")
def pieces(large, byte_level_file):
    """Return the packed pieces, forcing a retry by failing each final task once after it processes its rows."""
    packed_df = pack_documents(
        documents(large, DOCS), byte_level_file, END_ID, CAPACITY, pieces_per_shard=120
    )
    return materialize(fail_first_task_attempt(packed_df))


def test_splits_token_ids_into_pieces_with_remainder_first(pieces, library_ids):
    expected = []
    for doc_id, text in DOCS:
        ids, start = [*library_ids(text), END_ID], 0
        for piece in range(math.ceil(len(ids) / CAPACITY)):
            length = (len(ids) - start) % CAPACITY or CAPACITY
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    length,
                    np.array(ids[start : start + length], "<u4").tobytes(),
                )
            )
            start += length
    assert collect_multiset(
        pieces, "doc_id", "piece", "start", "length", "ids"
    ) == collect_multiset(expected)


def test_assembled_sequences_are_contiguous_and_within_capacity(pieces):
    pieces_by_sequence = defaultdict(list)
    for piece in pieces.orderBy("offset").collect():
        pieces_by_sequence[piece.sequence_id].append(piece)
    assembled = {row.sequence_id: row for row in assemble_sequences(pieces).collect()}
    assert assembled.keys() == pieces_by_sequence.keys()
    for sequence_id, sequence_pieces in pieces_by_sequence.items():
        *offsets, total = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and total <= CAPACITY
        assert assembled[sequence_id].ids == b"".join(
            piece.ids for piece in sequence_pieces
        )
        assert assembled[sequence_id].doc_ids == [
            piece.doc_id for piece in sequence_pieces
        ]
    assert (
        len(assembled)
        <= sum(sum(row.lengths) for row in assembled.values()) / CAPACITY + 6
    )


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_bin_assignment_minimizes_sum_of_squares(lengths):
    def sum_of_squares(loads: dict[int, int]) -> int:
        return sum(
            count**2 for load, count in Counter(loads.values()).items() if load < 12
        )

    loads: dict[int, int] = {}
    for item, (length, bin_id, offset) in enumerate(
        zip(lengths, *pack_sum_of_squares(lengths, 12), strict=True)
    ):
        candidates = [
            loads | {key: load + length}
            for key, load in (loads | {item: 0}).items()
            if load + length <= 12
        ]
        assert offset == loads.get(bin_id, 0)
        loads[bin_id] = offset + length
        assert loads in candidates and sum_of_squares(loads) == min(
            map(sum_of_squares, candidates)
        )


def test_packing_overhead_is_within_quarter_percent_on_large_input():
    rng = random.Random(0)
    lengths = sorted(
        (int(rng.lognormvariate(6, 1)) % 1023 + 1 for _ in range(10_000)), reverse=True
    )
    assert (
        len(set(pack_lengths(np.array(lengths), 1024)[0]))
        <= 1.0025 * sum(lengths) / 1024
    )


def test_empty_input_returns_empty_result(spark, byte_level_file):
    assert pack_documents(documents(spark, []), byte_level_file, END_ID).isEmpty()
