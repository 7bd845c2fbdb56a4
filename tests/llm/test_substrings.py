from __future__ import annotations

import pytest

from rowtide.llm.substrings import remove_repeated_passages
from tests.llm import brute
from tests.llm.corpus import Doc, documents, make_edge_case_docs, generate_text
from tests.support.rows import collect_multiset


def assert_equals_brute_force(
    spark, docs: list[Doc], window: int, **options: int
) -> None:
    retained_by_doc = brute.remove_repeated_spans([text for _, text in docs], window)
    expected = [
        (
            doc_id,
            len(brute.words(text)),
            len(brute.words(text)) - len(retained_words),
            " ".join(retained_words),
        )
        for (doc_id, text), retained_words in zip(docs, retained_by_doc, strict=True)
    ]
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    rows = remove_repeated_passages(documents(spark, docs), window, **options).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(brute.words(row.text)))
        for row in rows
    ]
    assert collect_multiset(actual) == collect_multiset(expected)


def test_matches_brute_force_with_edge_cases_and_frequent_passage(large):
    passage = generate_text(50, 80).split()
    docs_with_passage = [
        (
            100 + n,
            " ".join(
                [
                    generate_text(100 + n, n),
                    *passage[n % 30 : 35 + n % 46],
                    generate_text(300 + n, 30),
                ]
            ),
        )
        for n in range(90)
    ]
    assert_equals_brute_force(large, [*make_edge_case_docs(), *docs_with_passage], 35)


@pytest.mark.parametrize(
    ("anchor_words", "max_variants"),
    [(4, 10_000), (4, 0), (5, 6), (8, 16)],
    ids=["all compared", "all counted", "both ways", "anchor fills the window"],
)
def test_matches_brute_force_with_three_word_vocabulary(
    spark, anchor_words, max_variants
):
    docs = [
        (doc_id, generate_text(doc_id, 3 * doc_id, vocabulary=3))
        for doc_id in range(30)
    ]
    assert_equals_brute_force(
        spark, docs, 8, anchor_words=anchor_words, max_variants=max_variants
    )


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    at_threshold = generate_text(1, 35)
    below_threshold = generate_text(2, 34)
    docs = [
        (1, f"Title\n\n{at_threshold} middle\t{below_threshold} end."),
        (2, f"{below_threshold} then {at_threshold}"),
    ]
    first, second = sorted(remove_repeated_passages(documents(spark, docs)).collect())
    assert (first.spans, first.text) == (
        [(1, 36)],
        f"Title\n\nmiddle\t{below_threshold} end.",
    )
    assert (second.spans, second.text) == ([(35, 70)], f"{below_threshold} then ")


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
