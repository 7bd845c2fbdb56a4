"""Remove long duplicate passages using seed-and-extend matching.

*Seed.* Winnowing (Schleimer, Wilkerson and Aiken, 2003) assigns every window of ``min_words`` words an anchor: its
k-gram with the lowest hash. Identical windows select the same anchor, and adjacent windows usually share one. The
words covered by all windows that selected an anchor form its *candidate span* (see the ``stretches`` column).

*Join.* Seeds are joined on their anchors, and those with a unique anchor are dropped. Seeds with identical candidate
spans match in full and are deduplicated into one *variant*, so exact duplicates are never compared pairwise.

*Extend.* The variants of an anchor are compared word by word in both directions, and matches of at least
``min_words`` are kept. For an anchor with too many variants to compare pairwise, Spark counts each possible
extension instead, which finds the same words. Overlapping matches are then merged into maximal repeats.

Words and word sequences are compared by 64-bit hash, and only among seeds that already share an anchor.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_row_indices,
    expand_ranges,
    find_run_offsets,
    flatten_struct_fields,
)
from rowtide.llm.tasks import Columns, map_batches
from rowtide.llm.texts import (
    WHITESPACE_CHARS,
    DOC_KEY,
    DOC_KEY_SCHEMA,
    WORD_PATTERN,
    HashedWords,
    doc_key,
    select_texts,
)
from rowtide.operators.skew import lookup_join
from rowtide.workspace import materialize

# Locates a candidate span by its first word and length. ``lead`` is the number of its words before the anchor.
_PLACE = [*DOC_KEY, "start", "length", "lead"]
_SEED = (
    f"{DOC_KEY_SCHEMA}, start INT, length INT, lead INT, anchor BIGINT, digest BIGINT"
)
_MATCH = f"{DOC_KEY_SCHEMA}, start INT, end INT"
_RESULT = "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, spans ARRAY<STRUCT<start: INT, end: INT>>, text STRING"
_WORD_AND_BLANKS = re.compile(f"{WORD_PATTERN}[{WHITESPACE_CHARS}]*".encode())
_ANCHORS_AT_A_TIME = 1000

# Joins the texts to a DataFrame with at most one row per document, using the given join type.
_TextJoin = Callable[[DataFrame, str], DataFrame]


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, anchor_words: int = 10, max_variants: int = 16
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also occurs elsewhere in the input.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` (zero-based word
    indices, end exclusive) and the remaining ``text``, in which words retain their trailing whitespace. All
    occurrences are removed, including repeats within a document, and words are compared without normalization.

    Nothing is removed from null or short texts; null becomes an empty string. Null and duplicate ids are treated
    like any others, and duplicate rows match each other. Empty input produces empty output. ``anchor_words`` and
    ``max_variants`` affect only performance. Texts are shuffled once, except for heavily duplicated rows (hot
    keys), whose texts are never shuffled.
    """
    if min_words < 1 or anchor_words < 1:
        raise ValueError("windows and anchors need at least one word")
    anchor_words = min(anchor_words, min_words)
    texts = select_texts(docs, *doc_key())
    keys = materialize(texts.select(*DOC_KEY))

    def join_texts(per_doc_df: DataFrame, how: str) -> DataFrame:
        return lookup_join(texts, per_doc_df, DOC_KEY, how, sample=keys)

    seeds = materialize(
        map_batches(texts, partial(_winnow, min_words, anchor_words), _SEED)
    )
    candidates = materialize(
        lookup_join(seeds, _find_shared_anchors(seeds), ["anchor"], "left_semi")
    )
    variants = materialize(
        candidates.groupBy("anchor", "digest")
        .agg(F.count("*").alias("copies"), F.min(F.struct(*_PLACE)).alias("first"))
        .select("anchor", "digest", "copies", "first.*")
    )
    to_compare = materialize(
        lookup_join(variants, _find_shared_anchors(variants), ["anchor"], "inner")
    )

    full_matches = lookup_join(
        candidates, variants.filter("copies > 1"), ["anchor", "digest"], "left_semi"
    )
    matches = (
        full_matches.selectExpr(*DOC_KEY, "start", "start + length AS end")
        .union(
            _match_by_extension(
                join_texts,
                to_compare.filter(F.col("count") <= max_variants),
                min_words,
                anchor_words,
            )
        )
        .union(
            _match_by_counting(
                join_texts, to_compare.filter(F.col("count") > max_variants), min_words
            )
        )
    )
    matches_by_doc = matches.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("matches")
    )
    return map_batches(join_texts(matches_by_doc, "left"), _remove_matches, _RESULT)


def _find_shared_anchors(rows: DataFrame) -> DataFrame:
    return rows.groupBy("anchor").count().filter("count > 1")


def _with_candidate_spans(join_texts: _TextJoin, variants: DataFrame) -> DataFrame:
    """Return the variants' documents with their candidate spans in ``stretches`` (at most one span per word)."""
    span = F.struct("anchor", "start", "length", "lead")
    return join_texts(
        variants.groupBy(*DOC_KEY).agg(F.collect_list(span).alias("stretches")), "inner"
    )


def _match_by_extension(
    join_texts: _TextJoin, variants: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Match variants pairwise for anchors with few variants. Duplicate rows contribute each variant only once."""
    schema = (
        f"{DOC_KEY_SCHEMA}, anchor BIGINT, start INT, lead INT, words ARRAY<BIGINT>"
    )
    words_df = map_batches(
        _with_candidate_spans(join_texts, variants), _extract_variant_words, schema
    )
    groups = words_df.groupBy("anchor").agg(
        F.collect_set(F.struct(*DOC_KEY, "start", "lead", "words")).alias("rivals")
    )
    return map_batches(
        groups,
        partial(_extend, min_words, anchor_words),
        _MATCH,
        max_rows=_ANCHORS_AT_A_TIME,
    )


def _match_by_counting(
    join_texts: _TextJoin, variants: DataFrame, min_words: int
) -> DataFrame:
    """Find matches for anchors with many variants: all extensions to ``min_words`` not unique to one variant.

    Finding the unique extensions takes a single aggregation, which is combined map-side before the shuffle.
    """
    schema = f"{DOC_KEY_SCHEMA}, anchor BIGINT, start INT, shift INT, digest BIGINT"
    unique_extensions = (
        map_batches(
            _with_candidate_spans(join_texts, variants),
            partial(_hash_extensions, min_words),
            schema,
        )
        .groupBy("anchor", "digest")
        .agg(
            F.count("*").alias("count"),
            *(F.min(name).alias(name) for name in (*DOC_KEY, "start", "shift")),
        )
        .filter("count = 1")
        .groupBy(*DOC_KEY, "start")
        .agg(F.collect_list("shift").alias("lone"))
    )
    return (
        variants.join(unique_extensions, [*DOC_KEY, "start"], "left")
        .withColumn(
            "shifts",
            F.expr(
                f"array_except(sequence(0, length - {min_words}), coalesce(lone, array()))"
            ),
        )
        .filter("size(shifts) > 0")
        .selectExpr(
            *DOC_KEY,
            "start + array_min(shifts) AS start",
            f"start + array_max(shifts) + {min_words} AS end",
        )
    )


def _winnow(min_words: int, anchor_words: int, batch: pa.RecordBatch) -> Columns:
    words = HashedWords(batch["text"].to_pylist())
    positions = np.arange(max(len(words.hashes) - anchor_words + 1, 0))
    kgram_hashes = words.digests(positions, anchor_words)
    # Pack the position into the low 32 bits so a sliding minimum finds the leftmost k-gram with the lowest hash.
    minima = kgram_hashes >> 32 << 32 | positions
    covered = 1
    width = min_words - anchor_words + 1
    while step := min(covered, width - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    window_starts, _ = words.runs(min_words)
    window_anchors = minima[window_starts] & 0xFFFFFFFF
    run_offsets = find_run_offsets(window_anchors)
    anchors = window_anchors[run_offsets[:-1]]
    starts = window_starts[run_offsets[:-1]]
    lengths = np.diff(run_offsets) + min_words - 1
    rows = np.searchsorted(words.bounds, starts, side="right") - 1
    return {
        **_take_doc_keys(batch, rows),
        "start": starts - words.bounds[rows],
        "length": lengths,
        "lead": anchors - starts,
        "anchor": kgram_hashes[anchors],
        "digest": words.digests(starts, lengths),
    }


def _extract_variant_words(batch: pa.RecordBatch) -> Columns:
    words = HashedWords(batch["text"].to_pylist())
    rows = parent_row_indices(batch["stretches"])
    anchors, starts, lengths, leads = flatten_struct_fields(
        batch["stretches"], "anchor", "start", "length", "lead"
    )
    word_hashes = to_list_array(
        words.hashes[expand_ranges(words.bounds[rows] + starts, lengths)],
        lengths_to_offsets(lengths),
    )
    return {
        **_take_doc_keys(batch, rows),
        "anchor": anchors,
        "start": starts,
        "lead": leads,
        "words": word_hashes,
    }


def _extend(min_words: int, anchor_words: int, batch: pa.RecordBatch) -> Columns:
    """Return the span around each variant's anchor that is covered by matches of at least ``min_words``."""
    variants = batch["rivals"].flatten()
    group_ids = parent_row_indices(batch["rivals"])
    starts, leads = flatten_struct_fields(batch["rivals"], "start", "lead")
    # Build a matrix with one row per variant, aligned on the anchor and padded so that every match terminates.
    anchor_col = min_words - anchor_words + 1
    words = variants.field("words")
    indices = parent_row_indices(words), expand_ranges(
        anchor_col - leads, words.value_lengths().to_numpy()
    )
    aligned = np.zeros((len(variants), anchor_col + min_words + 1), np.int64)
    has_word = np.zeros(aligned.shape, bool)
    aligned[indices], has_word[indices] = words.flatten().to_numpy(), True

    max_extent = np.zeros((len(variants), 2), np.int64)
    for lag in range(1, np.bincount(group_ids).max()):
        rows = np.flatnonzero(group_ids[:-lag] == group_ids[lag:])
        is_equal = (
            (aligned[rows] == aligned[rows + lag])
            & has_word[rows]
            & has_word[rows + lag]
        )
        extent = np.column_stack(
            [
                is_equal[:, anchor_col - 1 :: -1].argmin(axis=1),
                is_equal[:, anchor_col:].argmin(axis=1),
            ]
        )
        extent[extent.sum(axis=1) < min_words] = 0
        for side in (rows, rows + lag):
            max_extent[side] = np.maximum(max_extent[side], extent)
    matched = np.flatnonzero(max_extent.any(axis=1))
    anchors = (starts + leads)[matched]
    keys = {name: variants.field(name).take(matched) for name in DOC_KEY}
    return {
        **keys,
        "start": anchors - max_extent[matched, 0],
        "end": anchors + max_extent[matched, 1],
    }


def _hash_extensions(min_words: int, batch: pa.RecordBatch) -> Columns:
    words = HashedWords(batch["text"].to_pylist())
    anchors, starts, lengths = flatten_struct_fields(
        batch["stretches"], "anchor", "start", "length"
    )
    counts = lengths - min_words + 1
    rows, anchors, starts = (
        np.repeat(values, counts)
        for values in (parent_row_indices(batch["stretches"]), anchors, starts)
    )
    shifts = expand_ranges(np.zeros_like(counts), counts)
    digests = words.digests(words.bounds[rows] + starts + shifts, min_words)
    return {
        **_take_doc_keys(batch, rows),
        "anchor": anchors,
        "start": starts,
        "shift": shifts,
        "digest": digests,
    }


def _remove_matches(batch: pa.RecordBatch) -> Columns:
    texts = batch["text"].to_pylist()
    spans = [_merge_spans(matches or []) for matches in batch["matches"].to_pylist()]
    return {
        "doc_id": batch["doc_id"],
        "n_words": [len(text.split()) for text in texts],
        "n_removed": [
            sum(end - start for start, end in doc_spans) for doc_spans in spans
        ],
        "spans": spans,
        "text": pa.array(map(_remove_spans, texts, spans), pa.binary()).view(
            pa.string()
        ),
    }


def _merge_spans(matches: list[dict[str, int]]) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for start, end in sorted((match["start"], match["end"]) for match in matches):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((start, end))
    return spans


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    if not spans:
        return text
    words = _WORD_AND_BLANKS.findall(text)
    offsets = [0, *(offset for span in spans for offset in span), len(words)]
    return b"".join(
        b"".join(words[start:end])
        for start, end in zip(offsets[::2], offsets[1::2], strict=True)
    )


def _take_doc_keys(batch: pa.RecordBatch, rows: np.ndarray) -> Columns:
    return {name: batch[name].take(rows) for name in DOC_KEY}
