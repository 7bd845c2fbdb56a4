from __future__ import annotations

import sys
from itertools import pairwise

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm.tokenizing import (
    LookupSizes,
    TokenLookup,
    broadcast_lookup,
    count_tokens,
    select_utf8_texts,
)
from rowtide.llm.vocabularies import Vocabulary, tokenizer_path
from tests.llm.corpus import documents, make_edge_case_docs, generate_text
from tests.support.rows import collect_multiset, get_physical_plan

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85  ''stmdaS1²é.!日🙂́",
    "  ",
    "'re",
    "'ve",
    "'ll",
    "'l",
]
SPECIAL_TOKEN_FRAGMENTS = ["<|endoftext|>", "<|endof", "text|>"] * 6
REFERENCE_PRE_TOKENIZER = tokenizers.pre_tokenizers.ByteLevel(
    add_prefix_space=False
).pre_tokenize_str


@pytest.fixture(scope="module")
def vocabulary(byte_level_file):
    return Vocabulary(byte_level_file)


def assert_matches_reference_pre_tokenizer(
    vocabulary: Vocabulary, texts: list[str]
) -> None:
    pre_tokens, offsets = vocabulary.pre_tokens([text.encode() for text in texts])
    actual = [
        [pre_token.decode() for pre_token in pre_tokens[start:end].to_pylist()]
        for start, end in pairwise(offsets)
    ]
    assert actual == [
        [text[start:end] for _, (start, end) in REFERENCE_PRE_TOKENIZER(text)]
        for text in texts
    ]


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=10).map("".join),
        max_size=4,
    )
)
def test_pre_tokens_match_reference(vocabulary, texts):
    assert_matches_reference_pre_tokenizer(vocabulary, texts)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*EDGE_CASE_FRAGMENTS, *SPECIAL_TOKEN_FRAGMENTS]),
            max_size=8,
        ).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_special_tokens_match_within_but_not_across_texts(
    vocabulary, library_ids, texts
):
    id_buffers = TokenLookup(vocabulary, with_ids=True, cache_size=10).ids(
        [text.encode() for text in texts]
    )
    assert [np.frombuffer(buffer, "<u4").tolist() for buffer in id_buffers] == list(
        map(library_ids, texts)
    )


def test_character_classes_match_reference_for_all_code_points(vocabulary):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_matches_reference_pre_tokenizer(
        vocabulary, ["".join(characters[start::97]) for start in range(97)]
    )


@pytest.mark.parametrize(
    "sizes",
    [LookupSizes(), LookupSizes(table=20, cache=50), LookupSizes(table=0)],
    ids=["roomy", "tight", "no table"],
)
def test_token_counts_match_reference_regardless_of_lookup_sizes(
    spark, byte_level_file, library_ids, sizes
):
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in make_edge_case_docs()
    ]
    assert collect_multiset(
        count_tokens(documents(spark, make_edge_case_docs()), byte_level_file, sizes)
    ) == collect_multiset(expected)


def test_cache_is_bounded_and_stores_only_lookup_table_misses(spark, byte_level_file):
    texts_df = select_utf8_texts(documents(spark, [(1, "often often often often")]))
    lookup = broadcast_lookup(
        texts_df, byte_level_file, with_ids=False, sizes=LookupSizes(cache=100)
    ).value
    lookup.counts([b"seldom often"])
    assert list(lookup.cache) == [b"seldom"]
    lookup.counts([generate_text(0, 500).encode()])
    assert len(lookup.cache) <= 100


def test_count_tokens_avoids_shuffle_and_handles_invalid_utf8(
    spark, byte_level_file, library_ids
):
    counts_df = count_tokens(
        spark.range(1).selectExpr("id AS doc_id", "string(X'61FF62') AS text"),
        byte_level_file,
    )
    assert collect_multiset(counts_df) == collect_multiset(
        [(0, 5, len(library_ids("a�b")))]
    )
    assert "Exchange" not in get_physical_plan(counts_df)


def test_token_counts_match_reference_for_other_tokenizer_types():
    texts = ["", "Two  words\n", *(text for _, text in make_edge_case_docs()[2:8])]
    sentencepiece_path = tokenizer_path("piece_bpe_32k.model")
    word_bpe_path = tokenizer_path("word_bpe_49k.json")
    expected = {
        sentencepiece_path: sentencepiece.SentencePieceProcessor(
            model_file=sentencepiece_path
        ).encode(texts),
        word_bpe_path: tokenizers.Tokenizer.from_file(word_bpe_path).encode_batch(
            texts, add_special_tokens=False
        ),
    }
    for path, encodings in expected.items():
        counts = TokenLookup(Vocabulary(path), with_ids=False, cache_size=10).counts(
            [text.encode() for text in texts]
        )
        assert counts.tolist() == [len(encoding) for encoding in encodings]


def test_empty_input_returns_empty_result(spark, byte_level_file):
    assert count_tokens(documents(spark, []), byte_level_file).isEmpty()
