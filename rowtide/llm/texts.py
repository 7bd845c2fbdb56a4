"""Document representations used in Spark tasks: UTF-8 bytes, words and word n-gram hashes.

On bytes, ``lower`` affects only A to Z and ``split`` recognizes only the six ASCII whitespace characters, so
results do not depend on the locale or Unicode version.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable
from functools import cached_property
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.arrays import lengths_to_offsets, expand_ranges
from rowtide.llm.tasks import arrow_schema

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

# Join key from a result back to its document, even with null or duplicate ids. Neither column is ever null.
# The text hash needs all 64 bits, since nothing else distinguishes rows with duplicate or null ids.
DOC_KEY = ["doc_key", "text_key"]
DOC_KEY_SCHEMA = "doc_key BIGINT, text_key BIGINT"

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
# The base must be odd so that it has an inverse modulo 2 ** 64.
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15


def text_bytes() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def doc_key() -> list[Column]:
    return [
        F.coalesce(doc_id(), F.lit(0)).alias("doc_key"),
        F.xxhash64(text_bytes()).alias("text_key"),
    ]


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` as non-null bytes, and any extra columns."""
    return docs.select(doc_id(), text_bytes().alias("text"), *extra_cols)


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def apply_text_udf(
    function: Callable[[bytes], Any], data_type: str, once: bool = False
) -> Column:
    """Apply ``function`` to each text. Only the text column is sent to Python, in Arrow batches.

    ``once`` stops Spark from re-evaluating the UDF in another worker process when filtering on the result.
    """
    arrow_type = arrow_schema(f"value {data_type}").types[0]

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([function(text.as_py()) for text in texts], arrow_type)

    udf = F.arrow_udf(apply, data_type)
    return (udf.asNondeterministic() if once else udf)(text_bytes())


def bare(text: bytes) -> bytes:
    """Lowercase ASCII letters and replace non-alphanumeric ASCII characters with spaces."""
    return text.translate(_NORMALIZATION_TABLE)


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64).view(np.int64)


class HashedWords:
    """The concatenated 64-bit word ``hashes`` of several texts. Text ``i`` starts at offset ``bounds[i]``."""

    def __init__(self, texts: Iterable[bytes]) -> None:
        words_by_text = [text.split() for text in texts]
        self.hashes = hash_words(chain.from_iterable(words_by_text))
        self.bounds = lengths_to_offsets([len(words) for words in words_by_text])

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets of all ``length``-word n-grams within each text, and their count per text."""
        counts = np.maximum(np.diff(self.bounds) - length + 1, 0)
        return expand_ranges(self.bounds[:-1], counts), counts

    def digests(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Compute position-independent rolling hashes of word n-grams, each in constant time."""
        prefix_sums, inverse_powers = self._polynomial
        return (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[
            starts
        ]

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.full(len(self.hashes), base, np.uint64).cumprod().view(np.int64)
            for base in (_ROLLING_HASH_BASE, pow(_ROLLING_HASH_BASE, -1, 1 << 64))
        )
        return lengths_to_offsets(self.hashes * powers), inverse_powers
