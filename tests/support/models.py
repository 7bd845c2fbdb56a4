"""Pure-Python reference implementations of the library's Spark operations."""

from __future__ import annotations

from collections.abc import Hashable, Iterable
from typing import Any


def compute_bucket(key: int, num_buckets: int) -> int:
    return murmur3(key.to_bytes(8, "little", signed=True)) % 2**31 % num_buckets


def murmur3(data: bytes) -> int:
    """Compute MurmurHash3 (x86, 32-bit) with seed 0. The input length must be a multiple of four bytes."""

    def rotate_left(value: int, bits: int) -> int:
        return (value % 2**32 << bits | value % 2**32 >> 32 - bits) % 2**32

    state = 0
    for offset in range(0, len(data), 4):
        word = int.from_bytes(data[offset : offset + 4], "little")
        state = (
            rotate_left(state ^ rotate_left(word * 0xCC9E2D51, 15) * 0x1B873593, 13) * 5
            + 0xE6546B64
        ) % 2**32
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state


def find_connected_components(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> dict[Hashable, Hashable]:
    """Map each node to the smallest node in its connected component."""
    components: dict[Hashable, set] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def three_clause_merge(
    batches: Iterable[Iterable[dict[str, Any]]],
) -> dict[int, tuple[str | None, int]]:
    """Merge batches of flattened changes. Map each ID to its name and the 1-based batch number of its last write."""
    target = {}
    for batch_no, changes in enumerate(batches, start=1):
        valid_changes = [
            change
            for change in changes
            if change["id"] is not None and change["op"] in ("c", "u", "d")
        ]
        valid_changes.sort(
            key=lambda change: (
                change["ts_ms"] is not None,
                change["ts_ms"],
                change["seq"],
            )
        )
        for key, latest_change in {
            change["id"]: change for change in valid_changes
        }.items():
            if latest_change["op"] == "d":
                target.pop(key, None)
            elif latest_change["op"] == "u" or key not in target:
                target[key] = latest_change["name"], batch_no
    return target
