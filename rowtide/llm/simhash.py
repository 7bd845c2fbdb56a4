"""Near-duplicate detection using SimHash.

Documents are linked if their fingerprints are within a small Hamming distance, and each connected component forms
a group. Fingerprints are deduplicated before the search, so exact duplicates never generate candidate pairs.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.bloom import BloomFilter
from rowtide.llm.components import find_connected_components
from rowtide.llm.pigeonhole import find_hamming_pairs
from rowtide.llm.texts import DOC_KEY, doc_id, doc_key, apply_text_udf, row_struct
from rowtide.operators.skew import lookup_join
from rowtide.workspace import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: bytes, shingle_words: int) -> int:
    """Return a signed 64-bit fingerprint of the bits set in more than half of the text's XXH64 shingle hashes.

    ASCII letters are lowercased. A text with too few words forms a single shingle, and one with no words returns 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    votes = np.zeros(64, np.int64)
    while chunk := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id`` and 64-bit ``fingerprint``, with its group's ``component_id`` and ``group_size``.

    ``component_id`` is the smallest id in the group. Rows with null ids are included, but it is null only if all
    ids in the group are null. Null and blank texts have fingerprint 0 and are linked like any other. Duplicate
    rows are counted individually. Empty input produces an empty result.
    """
    return _compute_group_memberships(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id", "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group: the one with the smallest id, nulls last.

    The texts of documents in singleton groups are not shuffled.
    """
    members = materialize(
        _compute_group_memberships(docs, shingle_words, max_distance).select(
            *DOC_KEY, "group", "group_size"
        )
    )
    key_hash = F.xxhash64(*DOC_KEY)
    maybe_duplicate = BloomFilter.of_all(
        members.filter("group_size > 1"), key_hash
    ).might_hold(key_hash)
    rows = docs.select(row_struct(), doc_id(), *doc_key())
    deduplicated = (
        lookup_join(
            rows.filter(maybe_duplicate),
            members.dropDuplicates(DOC_KEY),
            DOC_KEY,
            "inner",
            sample=members,
        )
        .groupBy("group")
        .agg(F.min_by("row", F.struct(F.isnull("doc_id"), *DOC_KEY)).alias("row"))
    )
    return (
        rows.filter(~maybe_duplicate)
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _compute_group_memberships(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint = apply_text_udf(
        partial(simhash, shingle_words=shingle_words), "long"
    ).alias("fingerprint")
    fingerprints = materialize(docs.select(doc_id(), *doc_key(), fingerprint))
    unique_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    components = find_connected_components(
        find_hamming_pairs(
            unique_fingerprints.selectExpr("fingerprint AS code"), max_distance
        )
    )
    labelled = materialize(
        unique_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).select(
            "fingerprint",
            "first_id",
            "copies",
            F.coalesce("component", "fingerprint").alias("group"),
        )
    )
    groups = labelled.groupBy("group").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("group_size")
    )
    return lookup_join(
        fingerprints,
        lookup_join(labelled, groups, ["group"], "inner"),
        ["fingerprint"],
        "inner",
    )
