"""Exact deduplication by two-pass Bloom filtering.

The first pass finds candidate duplicate hashes. The second shuffles only the rows with a candidate hash and
compares them by SHA-256; all other rows skip the shuffle. Texts are equal if they are identical after ASCII
lowercasing, and a null text equals an empty one.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from rowtide.llm.texts import doc_id, apply_text_udf, row_struct
from rowtide.operators.skew import lookup_join
from rowtide.workspace import materialize

# Length of the digest prefix used as the Bloom filter key. Short enough that the 64-bit value is never negative.
_SHORT_HASH_BYTES = 7


def exact_duplicate_groups(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Group rows by text and return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``sha256`` for each row.

    The largest id in each group is kept; null ids sort lowest. Rows with the same id and text are
    indistinguishable, so each is counted and all get the same result. Empty input produces empty output.
    """
    digests = materialize(
        docs.select(doc_id(), apply_text_udf(_sha256, "binary").alias("sha256"))
    )
    is_candidate = BloomFilter.of_repeated(
        digests, _short_hash(), max_filter_bytes
    ).might_hold(_short_hash())
    candidates = digests.filter(is_candidate)
    groups = candidates.groupBy("sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    singletons = digests.filter(~is_candidate).selectExpr(
        "*", "doc_id AS keep_id", "1L AS group_size"
    )
    all_docs = singletons.unionByName(
        lookup_join(candidates, groups, ["sha256"], "inner", sample=digests)
    )
    return all_docs.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate by text, keeping the full row with the largest id. Ties are broken arbitrarily."""
    digests = materialize(
        docs.select(apply_text_udf(_sha256, "binary").alias("sha256"))
    )
    might_be_duplicate = BloomFilter.of_repeated(
        digests, _short_hash(), max_filter_bytes
    ).probe()

    def get_candidate_digest(text: bytes) -> bytes | None:
        digest = _sha256(text)
        return (
            digest
            if might_be_duplicate(np.int64(int.from_bytes(digest[:_SHORT_HASH_BYTES])))
            else None
        )

    candidate_digest = apply_text_udf(get_candidate_digest, "binary", once=True).alias(
        "sha256"
    )
    rows = docs.select(row_struct(), doc_id(), candidate_digest)
    # Partial aggregation emits at most one row per text from each task, so large duplicate groups cause no skew.
    deduplicated = (
        rows.filter("sha256 IS NOT NULL")
        .groupBy("sha256")
        .agg(F.max_by("row", F.struct("doc_id")).alias("row"))
    )
    return (
        rows.filter("sha256 IS NULL")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _sha256(text: bytes) -> bytes:
    return hashlib.sha256(text.lower()).digest()


def _short_hash() -> Column:
    return F.conv(F.hex(F.substring("sha256", 1, _SHORT_HASH_BYTES)), 16, 10).cast(
        "long"
    )
