from __future__ import annotations

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowtide.llm.license_templates import (
    COMMON_LICENSE_NAMES,
    NOTICES,
    OTHER_LICENSE_NAMES,
    phrase_template,
)
from rowtide.llm.licenses import align, scan_licenses
from tests.llm import brute
from tests.llm.corpus import documents, make_edge_case_docs, generate_text
from tests.support.rows import collect_multiset


def edit_distance(source, target) -> int:
    row = list(range(len(target) + 1))
    for source_word in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_word in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (source_word != target_word),
                )
            )
    return row[-1]


def test_finds_all_phrase_occurrences(large):
    texts = [
        "MIT License",
        "mit license, MIT-LICENSE;mit\n\n_license_ submit license mit licensed émit license mit license",
        "GNU Lesser General Public License or the Apache (License). General public. License!",
        "general license public mit",
        "Licensed under CC BY-NC 4.0. All rights reserved. la la la",
        "mit license " * 3000,
    ]
    docs = [
        *make_edge_case_docs(),
        *enumerate(texts, start=100),
        (100, texts[0]),
        (100, texts[2]),
    ]
    phrases = [
        *COMMON_LICENSE_NAMES,
        *OTHER_LICENSE_NAMES,
        phrase_template("la la", "overlapping"),
    ]
    expected = []
    for doc_id, text in docs:
        words = [
            word.encode()
            for word in re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", brute.lower(text)
            )
        ]
        matches = [
            (start, start + len(pattern), template.name, template.label, 1.0)
            for template, pattern in (
                (template, template.words) for template in phrases
            )
            for start in range(len(words))
            if words[start] == pattern[0]
            and words[start : start + len(pattern)] == pattern
        ]
        expected.append((doc_id, len(words), *sorted(matches)))
    rows = scan_licenses(documents(large, docs), phrases).collect()
    assert collect_multiset(
        (row.doc_id, row.n_words, *map(tuple, row.matches)) for row in rows
    ) == collect_multiset(expected)


def test_notice_matches_iff_edit_distance_is_within_tolerance(spark):
    rng, docs, expected = random.Random(0), [], set()
    for doc_id in range(160):
        template = NOTICES[doc_id % len(NOTICES)]
        # Deliberately corrupt the notice with random edits.
        words = template.words
        for _ in range(rng.randint(0, template.max_edits + 4)):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = rng.choice(
                [[], [b"changed"], [b"added", words[pos]]]
            )
        words = [*generate_text(doc_id, doc_id % 5).encode().split(), *words, b"end"]
        docs.append((doc_id, b" ".join(words).decode()))
        if (edits := align(template.words, words)[0]) <= template.max_edits:
            expected.add((doc_id, template.label, 1 - edits / len(template.words)))
    matches_df = scan_licenses(documents(spark, docs), NOTICES).selectExpr(
        "doc_id", "inline(matches)"
    )
    assert 60 < len(expected) < 150 and collect_multiset(
        matches_df, "doc_id", "label", "score"
    ) == collect_multiset(expected)


def test_rejects_partial_notice_and_matches_consecutive_notices_separately(spark):
    words = [word.decode() for word in NOTICES[0].words]
    docs = [(1, " ".join(words[:30])), (2, " ".join(2 * words))]
    partial, repeated = sorted(scan_licenses(documents(spark, docs)).collect())
    assert not partial.matches
    assert [(match.start, match.end) for match in repeated.matches] == [
        (0, len(words)),
        (len(words), 2 * len(words)),
    ]


@given(*(st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=7),) * 2)
def test_align_finds_span_with_minimum_edit_distance(pattern, words):
    edits, start, end = align(pattern, words)
    spans = (words[i:j] for j in range(len(words) + 1) for i in range(j + 1))
    assert (
        edits
        == edit_distance(pattern, words[start:end])
        == min(edit_distance(pattern, span) for span in spans)
    )


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="no word"):
        scan_licenses(documents(spark, []), [phrase_template("(--)", "nothing")])


def test_empty_input_returns_empty_result(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
