"""Compute token counts or token ids map-side with a two-tier lookup.

A text's tokens are the concatenated tokens of its pre-tokens, and a few pre-tokens make up most of a corpus. The
first tier is a compact hash table of frequent pre-tokens, broadcast once. Misses are encoded by the tokenizer
library and stored in a bounded cache in each worker process. Pre-tokens are never shuffled. Both tiers compare
full keys, so they affect only performance: results always match the library's.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.arrays import lengths_to_offsets
from rowtide.llm.tasks import Columns, map_batches, map_partitions, share
from rowtide.llm.texts import doc_id, hash_words, text_bytes
from rowtide.llm.vocabularies import Vocabulary

ID_BYTES = 4

_MAX_KEY_LENGTH = 64
_SLOTS_PER_KEY = 4
_SAMPLE_TASKS = 6


@dataclass(frozen=True)
class LookupSizes:
    """Maximum pre-tokens per tier, and the approximate number of documents sampled to populate the first tier."""

    table: int = 200_000
    cache: int = 400_000
    sample_docs: int = 10_000


class FrequentTokenTable:
    """A hash table with linear probing, stored in three flat arrays."""

    def __init__(self, keys: pa.Array, values: pa.Array) -> None:
        self.keys, self.values = keys, values
        self._slots = np.full(_SLOTS_PER_KEY * len(keys) + 1, -1, np.int32)
        pending = np.arange(len(keys))
        slots = self._homes(keys.to_pylist())
        while len(pending):
            free = self._slots[slots] < 0
            self._slots[slots[free]] = pending[free]
            collided = self._slots[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def find(self, keys: pa.Array, key_bytes: Sequence[bytes]) -> np.ndarray:
        """Return the entry index of each key, or -1 if it is missing."""
        entries = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        slots = self._homes(key_bytes)
        while len(pending):
            occupied = self._slots[slots] >= 0
            pending = pending[occupied]
            slots = slots[occupied]
            matched = pc.equal(
                self.keys.take(self._slots[slots]), keys.take(pending)
            ).to_numpy(zero_copy_only=False)
            entries[pending[matched]] = self._slots[slots[matched]]
            pending = pending[~matched]
            slots = (slots[~matched] + 1) % len(self._slots)
        return entries

    def _homes(self, keys: Sequence[bytes]) -> np.ndarray:
        return hash_words(keys) % len(self._slots)


class TokenLookup:
    """Two-tier lookup from a pre-token to its token count or, if ``with_ids``, its ids as little-endian bytes."""

    def __init__(self, vocabulary: Vocabulary, with_ids: bool, cache_size: int) -> None:
        self.vocabulary = vocabulary
        self.with_ids = with_ids
        self._cache_size = cache_size
        self._value_type = pa.large_binary() if with_ids else pa.int32()
        self.table = FrequentTokenTable(
            pa.array([], pa.large_binary()), pa.array([], self._value_type)
        )
        self.cache: dict[bytes, bytes | int] = {}

    def fill_table(self, keys: pa.ChunkedArray, values: pa.ChunkedArray) -> None:
        columns = keys.cast(pa.large_binary()), values.cast(self._value_type)
        self.table = FrequentTokenTable(
            *(column.combine_chunks() for column in columns)
        )

    def counts(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the token count of each text. Requires ``with_ids=False``."""
        values, offsets = self._values(texts)
        return np.diff(lengths_to_offsets(values.to_numpy())[offsets])

    def ids(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each text. Requires ``with_ids=True``."""
        values, offsets = self._values(texts)
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, values), pa.scalar(b"", values.type)
        ).to_pylist()

    def encode(self, pre_tokens: Sequence[bytes]) -> list[bytes] | list[int]:
        """Compute lookup values with the tokenizer library, bypassing both tiers."""
        values = []
        for start in range(0, len(pre_tokens), 10_000):
            ids, lengths = self.vocabulary.encode(pre_tokens[start : start + 10_000])
            data, offsets = (
                ids.tobytes(),
                (ID_BYTES * lengths_to_offsets(lengths)).tolist(),
            )
            values += (
                [data[begin:end] for begin, end in pairwise(offsets)]
                if self.with_ids
                else lengths.tolist()
            )
        return values

    def _values(self, texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
        pre_tokens, offsets = self.vocabulary.pre_tokens(texts)
        dict_encoded = pre_tokens.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        entries = self.table.find(dict_encoded.dictionary, distinct)
        misses = np.flatnonzero(entries < 0)
        entries[misses] = len(self.table.values) + np.arange(len(misses))
        values = pa.concat_arrays(
            [self.table.values, self._through_cache(distinct[misses].tolist())]
        )
        return values.take(entries[dict_encoded.indices.to_numpy()]), offsets

    def _through_cache(self, pre_tokens: list[bytes]) -> pa.Array:
        values = list(map(self.cache.get, pre_tokens))
        misses = [idx for idx, value in enumerate(values) if value is None]
        for idx, value in zip(
            misses, self.encode([pre_tokens[idx] for idx in misses]), strict=True
        ):
            values[idx] = value
            if len(pre_tokens[idx]) <= _MAX_KEY_LENGTH:
                self.cache[pre_tokens[idx]] = value
        if len(self.cache) > self._cache_size:
            self.cache.clear()
        return pa.array(values, self._value_type)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, sizes: LookupSizes = LookupSizes()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row.

    No special tokens are added, and there is no truncation or padding. Special tokens that appear in a text get
    the library's default handling. Null and empty texts have no tokens, and invalid UTF-8 bytes count as U+FFFD.
    Null and duplicate ids are allowed. Empty input produces empty output.
    """
    texts = select_utf8_texts(docs)
    lookup = broadcast_lookup(texts, tokenizer_file, with_ids=False, sizes=sizes)

    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        token_counts = lookup.value.counts(batch["text"].to_pylist())
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]),
            "n_tokens": token_counts,
        }

    return map_batches(
        texts, count_batch_tokens, "doc_id BIGINT, n_bytes BIGINT, n_tokens BIGINT"
    )


def select_utf8_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        doc_id(),
        F.make_valid_utf8(text_bytes().cast("string")).cast("binary").alias("text"),
    )


def broadcast_lookup(
    texts: DataFrame, tokenizer_file: str, with_ids: bool, sizes: LookupSizes
) -> Broadcast:
    """Broadcast a ``TokenLookup`` whose first tier is populated from a sample of the texts.

    A fixed number of tasks each encode and emit their most frequent pre-tokens, which bounds the data collected.
    """
    lookup = TokenLookup(Vocabulary(tokenizer_file), with_ids, sizes.cache)

    def encode_top_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            counts.update(
                lookup.vocabulary.pre_tokens(batch["text"].to_pylist())[0].to_numpy(
                    zero_copy_only=False
                )
            )
            if len(counts) > 2 * sizes.table:
                counts = Counter(dict(counts.most_common(sizes.table)))
        top_counts = {
            key: count
            for key, count in counts.most_common(sizes.table)
            if count > 1 and len(key) <= _MAX_KEY_LENGTH
        }
        yield {
            "key": list(top_counts),
            "value": lookup.encode(list(top_counts)),
            "count": list(top_counts.values()),
        }

    fraction = min(1.0, sizes.sample_docs / max(texts.count(), 1))
    sample = texts.select("text").sample(fraction, seed=0).repartition(_SAMPLE_TASKS)
    schema = f"key BINARY, value {'BINARY' if with_ids else 'INT'}, count BIGINT"
    partition_counts = map_partitions(sample, encode_top_pre_tokens, schema).toArrow()
    total_counts = partition_counts.group_by(
        ["key", "value"], use_threads=False
    ).aggregate([("count", "sum")])
    top_entries = total_counts.sort_by([("count_sum", "descending")]).slice(
        0, sizes.table
    )
    lookup.fill_table(top_entries["key"], top_entries["value"])
    return share(texts.sparkSession, lookup)
