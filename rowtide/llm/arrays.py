"""NumPy helpers for hashing and ragged arrays."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return (values ^ (values >> 31)).view(np.int64)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand ranges given by start and length into one flat array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_struct_fields(
    list_array: pa.ListArray, *field_names: str
) -> list[np.ndarray]:
    """Extract the given fields from a list-of-structs column, returning one flat array per field."""
    structs = list_array.flatten()
    return [structs.field(name).to_numpy(zero_copy_only=False) for name in field_names]


def parent_row_indices(list_array: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each element in a list column."""
    return np.repeat(np.arange(len(list_array)), list_array.value_lengths().to_numpy())
