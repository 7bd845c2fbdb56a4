"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations

import xxhash


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    tokens = words(lower(text))
    starts = range(max(len(tokens) - shingle_words + 1, 1) if tokens else 0)
    hashes = [
        xxhash.xxh64(
            " ".join(tokens[i : i + shingle_words]).encode(), seed=42
        ).intdigest()
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_hamming_pairs(codes: Iterable[int], max_distance: int) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in combinations(sorted(set(codes)), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def remove_repeated_spans(texts: Sequence[str | None], window: int) -> list[list[str]]:
    tokenized = [words(text) for text in texts]
    doc_ngrams = [
        [" ".join(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]
        for tokens in tokenized
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    deduplicated = []
    for tokens, ngrams in zip(tokenized, doc_ngrams, strict=True):
        repeated = {
            pos
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for pos in range(i, i + window)
        }
        deduplicated.append(
            [word for pos, word in enumerate(tokens) if pos not in repeated]
        )
    return deduplicated
