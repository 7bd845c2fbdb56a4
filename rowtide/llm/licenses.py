"""Find license names and notices by diagonal voting.

Each document's rolling k-gram hashes are joined to their positions in the templates. A hit votes for its
*diagonal*: the word offset at which the template would start in the document. An inserted or deleted word shifts
the diagonal by one, so neighbouring diagonals are merged into bands. A band with enough votes is verified by
aligning the template with the document's words. An edit affects at most k of the k-grams, so no match within a
template's tolerance is missed.

Words are runs of ASCII alphanumerics and non-ASCII characters. Matching is ASCII case-insensitive.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.llm.arrays import to_list_array, lengths_to_offsets
from rowtide.llm.bloom import BloomFilter
from rowtide.llm.license_templates import TEMPLATES, LicenseTemplate
from rowtide.llm.tasks import Columns, arrow_schema, map_batches, map_partitions
from rowtide.llm.texts import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    HashedWords,
    bare,
    doc_key,
    select_texts,
)
from rowtide.operators.skew import lookup_join
from rowtide.workspace import materialize

_MATCH_TYPE = (
    "STRUCT<start: BIGINT, end: BIGINT, template: STRING, label: STRING, score: DOUBLE>"
)
_POSITION_SCHEMA = (
    "gram BIGINT, template_no INT, offset INT, length INT, max_edits INT, min_votes INT"
)
# Above this many positions, omit the broadcast hint and let Spark choose the join strategy.
_MAX_BROADCAST_POSITIONS = 1_000_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    max_gram_size: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``matches``, ordered by position, for each row.

    A match has the word offsets ``start`` and ``end`` (zero-based, end exclusive), the ``template`` name, its
    ``label``, and a ``score``: one minus the edit distance per template word. Null and empty texts have no
    matches. Rows with null or duplicate ids are scanned independently. Empty input produces empty output.

    Only the texts of documents with a candidate band are shuffled.
    """
    texts = select_texts(docs, *doc_key())
    sizes = [_gram_size(template, max_gram_size) for template in templates]
    grams = map_partitions(
        texts,
        partial(_rolling_hashes, set(sizes)),
        f"{DOC_KEY_SCHEMA}, grams ARRAY<BIGINT>",
    )
    positions = _template_positions(docs.sparkSession, templates, sizes)
    hits = grams.select(*DOC_KEY, F.posexplode("grams").alias("word", "gram")).join(
        positions, "gram"
    )
    bands = materialize(_find_candidate_bands(hits))

    key_hash = F.xxhash64(*DOC_KEY)
    is_candidate = BloomFilter.of_all(bands, key_hash).might_hold(key_hash)
    candidates = lookup_join(texts.filter(is_candidate), bands, DOC_KEY, sample=texts)
    all_docs = candidates.unionByName(
        texts.filter(~is_candidate), allowMissingColumns=True
    )
    return map_batches(
        all_docs,
        partial(_verify_candidates, templates),
        f"doc_id BIGINT, n_words BIGINT, matches ARRAY<{_MATCH_TYPE}>",
    )


def align(pattern: Sequence[bytes], words: Sequence[bytes]) -> tuple[int, int, int]:
    """Return the minimum word edit distance from ``pattern`` to any span of ``words``, and that span's start and end."""
    words, positions, edit_cost = (
        np.array(words, object),
        np.arange(len(words) + 1),
        len(words) + 1,
    )
    # Each cell packs edits * edit_cost + start, so taking the minimum also tracks the start of the best span.
    dp_row = positions
    for word in pattern:
        prev_row, dp_row = dp_row, dp_row + edit_cost
        dp_row[1:] = np.minimum(dp_row[1:], prev_row[:-1] + edit_cost * (words != word))
        dp_row = (
            np.minimum.accumulate(dp_row - edit_cost * positions)
            + edit_cost * positions
        )
    end = len(words) - int(dp_row[::-1].argmin())
    return *divmod(int(dp_row[end]), edit_cost), end


def _gram_size(template: LicenseTemplate, max_gram_size: int) -> int:
    """Return the largest k, up to ``max_gram_size``, for which every match has at least one intact k-gram."""
    size = min(max_gram_size, len(template.words) // (template.max_edits + 1))
    if size < 1:
        raise ValueError(
            f"no word of template {template.name!r} is sure to be in a match"
        )
    return size


def _template_positions(
    spark: SparkSession, templates: Sequence[LicenseTemplate], sizes: Sequence[int]
) -> DataFrame:
    schema, rows = arrow_schema(_POSITION_SCHEMA), []
    for template_no, (template, size) in enumerate(zip(templates, sizes, strict=True)):
        words = HashedWords([b" ".join(template.words)])
        grams = words.digests(words.runs(size)[0], size).tolist()
        limits = (
            len(words.hashes),
            template.max_edits,
            len(grams) - size * template.max_edits,
        )
        rows += [
            dict(zip(schema.names, (gram, template_no, offset, *limits)))
            for offset, gram in enumerate(grams)
        ]
    positions = spark.createDataFrame(pa.Table.from_pylist(rows, schema))
    return (
        F.broadcast(positions) if len(rows) <= _MAX_BROADCAST_POSITIONS else positions
    )


def _find_candidate_bands(hits: DataFrame) -> DataFrame:
    """Return each document's ``bands``: word ranges where a template has enough votes. Omits documents with none."""
    group_keys = [*DOC_KEY, "template_no", "length", "max_edits", "min_votes"]
    window = Window.partitionBy(*group_keys).orderBy("diagonal")
    is_band_start = F.col("diagonal") - F.lag("diagonal").over(window) > F.col(
        "max_edits"
    )
    band_expr = "struct(template_no, greatest(first - max_edits, 0) AS start, last + length + max_edits AS end)"
    return (
        hits.groupBy(*group_keys, F.expr("word - offset AS diagonal"))
        .agg(F.count("*").alias("votes"))
        .withColumn("band_no", F.count_if(is_band_start).over(window))
        .groupBy(*group_keys, "band_no")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("diagonal").alias("first"),
            F.max("diagonal").alias("last"),
        )
        .filter("votes >= min_votes")
        .groupBy(*DOC_KEY)
        .agg(F.collect_list(F.expr(band_expr)).alias("bands"))
    )


def _rolling_hashes(
    sizes: set[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        words = HashedWords(map(bare, batch["text"].to_pylist()))
        for size in sizes:
            starts, counts = words.runs(size)
            grams = to_list_array(
                words.digests(starts, size), lengths_to_offsets(counts)
            )
            yield {**{name: batch[name] for name in DOC_KEY}, "grams": grams}


def _verify_candidates(
    templates: Sequence[LicenseTemplate], batch: pa.RecordBatch
) -> Columns:
    word_counts, matches = [], []
    for text, bands in zip(
        batch["text"].to_pylist(), batch["bands"].to_pylist(), strict=True
    ):
        words = bare(text).split()
        band_matches = (
            _find_matches(
                templates[band["template_no"]], words, band["start"], band["end"]
            )
            for band in bands or []
        )
        word_counts.append(len(words))
        matches.append(sorted(set().union(*band_matches)))
    return {"doc_id": batch["doc_id"], "n_words": word_counts, "matches": matches}


def _find_matches(
    template: LicenseTemplate, words: list[bytes], start: int, end: int
) -> Iterator[tuple[int, int, str, str, float]]:
    """Yield the best match in a band, then search the ranges on either side for more non-overlapping matches."""
    pattern = template.words
    max_edits = template.max_edits
    pending_ranges = [(start, min(end, len(words)))]
    while pending_ranges:
        start, end = pending_ranges.pop()
        if end - start < len(pattern) - max_edits:
            continue
        edits, match_start, match_end = align(pattern, words[start:end])
        if edits <= max_edits:
            yield start + match_start, start + match_end, template.name, template.label, 1 - edits / len(
                pattern
            )
            pending_ranges += [(start, start + match_start), (start + match_end, end)]
