from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from rowtide.llm import language_model, word_classes
from rowtide.llm.language_model import (
    END,
    ENDING_GROUPS,
    fit_class_model,
    load_class_model,
    save_class_model,
    score_documents,
)
from rowtide.llm.word_classes import (
    exchange_clustering,
    compute_move_gains,
    log_likelihood,
)
from rowtide.operators.skew import lookup_join
from rowtide.workspace import materialize
from tests.llm import brute
from tests.llm.corpus import documents, make_edge_case_docs
from tests.support.rows import make_df
from tests.support.sessions import create_isolated_session


def generate_sentences(seed: int, num_sentences: int = 20) -> str:
    """Generate synthetic text that cycles through three word classes."""
    rng = random.Random(seed)
    return " ".join(
        f"{prefix}{rng.randrange(12)}"
        for _ in range(num_sentences)
        for prefix in ("Who", "does", "what")
    )


def tokenize(text: str | None) -> list[bytes]:
    return [*(word.encode() for word in brute.words(brute.lower(text))), END]


def run_class_exchanges(
    initial: np.ndarray,
    class_pairs: np.ndarray,
    movable: np.ndarray,
    profiles: list[bytes],
) -> np.ndarray:
    """Run the exchange step on the given blocks as a single task and return the updated class assignment."""
    assignment = initial.copy()
    batch = pa.record_batch({"block": range(len(profiles)), "profile": profiles})
    for moves in word_classes._exchange_blocks(
        SimpleNamespace(value=(initial, class_pairs, movable)), iter([batch])
    ):
        assignment[moves["word"]] = moves["class_no"]
    return assignment


TRAINING_DOCS = [
    *make_edge_case_docs(),
    *((100 + i, generate_sentences(i)) for i in range(60)),
]


@pytest.fixture(scope="module")
def model(large):
    return fit_class_model(
        documents(large, TRAINING_DOCS), classes=6, sweeps=2, broadcast_words=40
    )


@pytest.fixture(scope="module")
def units_of():
    """Map words to unit IDs without the model: by frequency rank if seen at least ten times, else by suffix hash."""
    counts = Counter(token for _, text in TRAINING_DOCS for token in tokenize(text))
    ranked_words = sorted(
        (-count, word) for word, count in counts.items() if count >= 10
    )
    unit_by_word = {
        word: unit for unit, (_, word) in enumerate(ranked_words, ENDING_GROUPS)
    }
    return lambda words: [
        unit_by_word.get(word, zlib.crc32(word[-3:]) % ENDING_GROUPS) for word in words
    ]


def test_counts_are_exact_and_probabilities_sum_to_one(model, units_of):
    counts = Counter(token for _, text in TRAINING_DOCS for token in tokenize(text))
    assert dict(model.vocabulary.collect()) == counts
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    vocab_classes = model.class_of_unit[units_of(counts)]
    weights = model.transitions() / model.class_masses()
    total = weights[:, vocab_classes] @ list(counts.values()) + weights[
        :, model.class_of_unit[:ENDING_GROUPS]
    ].sum(1)
    assert np.allclose(total, 1)


def test_scores_match_brute_force(large, model, units_of):
    def get_class_sequence(text: str | None) -> list[int]:
        return model.class_of_unit[units_of([END, *tokenize(text)])].tolist()

    class_pairs = Counter(
        pair for _, text in TRAINING_DOCS for pair in pairwise(get_class_sequence(text))
    )
    assert class_pairs == {
        pair: count for pair, count in np.ndenumerate(model.class_pairs) if count
    }

    counts = Counter(dict(model.vocabulary.collect()))
    weights = model.transitions() / model.class_masses()
    docs = [
        *make_edge_case_docs(),
        (50, "never seen " * 40),
        (51, generate_sentences(999)),
    ]
    expected = []
    for doc_id, text in docs:
        freqs = [counts[token] for token in tokenize(text)]
        unigram = sum(
            math.log10((count + 1) / (model.train_tokens + len(counts) + 1))
            for count in freqs
        )
        score = sum(
            math.log10(weights[pair] * max(count, 1))
            for pair, count in zip(pairwise(get_class_sequence(text)), freqs)
        )
        expected.append(
            (
                doc_id or 0,
                len(freqs),
                np.count_nonzero(freqs),
                unigram,
                score,
                10 ** (-score / len(freqs)),
            )
        )
    rows = score_documents(documents(large, docs), model).fillna(0).collect()
    assert np.allclose(sorted(map(tuple, rows)), sorted(expected), rtol=1e-9)


def test_save_and_load_preserves_scores_regardless_of_broadcast_size(
    spark, model, tmp_path
):
    save_class_model(model, str(tmp_path))
    docs_df = documents(spark, TRAINING_DOCS[5:8])
    loaded_model = load_class_model(spark, str(tmp_path))
    assert np.allclose(
        *(
            sorted(map(tuple, score_documents(docs_df, lm).collect()))
            for lm in (model, loaded_model)
        )
    )


def test_every_frequent_word_gets_dedicated_unit_in_large_vocabulary(spark):
    words = [f"w{i}" for i in range(6000)]
    docs = [*((doc_id, " ".join(words)) for doc_id in range(10)), (10, "rare " * 9)]
    model = fit_class_model(
        documents(spark, docs), classes=4, sweeps=1, broadcast_words=100
    )
    assert len(model.class_of_unit) == ENDING_GROUPS + len(words) + 1
    ranked_words = [END, *sorted(word.encode() for word in words)]
    assert dict(model.units.collect()) == {
        word: unit for unit, word in enumerate(ranked_words, ENDING_GROUPS)
    }
    assert model.class_pairs.sum() == model.train_tokens


def test_partial_and_full_broadcast_produce_same_clusters_and_scores(large, model):
    full_model = fit_class_model(documents(large, TRAINING_DOCS), classes=6, sweeps=2)
    assert (
        full_model.lexicon.value.has_all_units and not model.lexicon.value.has_all_units
    )
    assert (full_model.class_of_unit == model.class_of_unit).all() and (
        full_model.class_pairs == model.class_pairs
    ).all()
    docs_df = documents(
        large,
        [
            *make_edge_case_docs(),
            (50, "never seen " * 40),
            (51, generate_sentences(999)),
        ],
    )
    actual, expected = (
        sorted(map(tuple, score_documents(docs_df, lm).fillna(0).collect()))
        for lm in (model, full_model)
    )
    assert np.allclose(actual, expected, rtol=1e-9)


def test_model_beats_unigram_baseline_on_held_out_but_not_shuffled_text(spark):
    model = fit_class_model(
        documents(
            spark, [(doc_id, generate_sentences(doc_id)) for doc_id in range(60)]
        ),
        classes=8,
    )
    shuffled_text = " ".join(
        random.Random(0).sample(generate_sentences(999).split(), 60)
    )
    held_out, shuffled = sorted(
        score_documents(
            documents(spark, [(1, generate_sentences(999)), (2, shuffled_text)]), model
        ).collect()
    )
    assert held_out.perplexity < 15 and held_out.score > held_out.unigram_score + 20
    assert shuffled.score < shuffled.unigram_score


def test_move_gains_match_log_likelihood_delta():
    rng = np.random.default_rng(0)
    bigrams = rng.integers(0, 9, (12, 12)).astype(float)
    assignment = np.arange(12) % 4

    def count_pairs(first_word_class: int) -> np.ndarray:
        membership = np.eye(4)[[first_word_class, *assignment[1:]]]
        return membership.T @ bigrams @ membership

    other_membership = np.eye(4)[assignment[1:]]
    gains = compute_move_gains(
        count_pairs(0),
        0,
        bigrams[0, 1:] @ other_membership,
        bigrams[1:, 0] @ other_membership,
        bigrams[0, 0],
    )
    assert np.allclose(
        gains - gains[0],
        [
            log_likelihood(count_pairs(target)) - log_likelihood(count_pairs(0))
            for target in range(4)
        ],
    )


def test_clustering_separates_two_languages_regardless_of_partitioning(spark):
    rng = random.Random(0)
    counts = [
        (a, b, rng.randint(5, 50))
        for a in range(20)
        for b in range(20)
        if a // 10 == b // 10
    ]
    bigrams_df = make_df(spark, "first INT, second INT, count BIGINT", counts)
    serial, parallel = (
        exchange_clustering(bigrams_df.repartition(n), 20, 2, 8)[0].tolist()
        for n in (1, 5)
    )
    assert serial == parallel and serial in ([0] * 10 + [1] * 10, [1] * 10 + [0] * 10)


def test_clustering_is_independent_of_shuffle_partition_count(spark):
    rng = random.Random(0)
    counts = [
        (rng.randrange(150), rng.randrange(150), rng.choice([1, 300, 70_000]))
        for _ in range(3000)
    ]
    sessions = (
        create_isolated_session(spark, {"spark.sql.shuffle.partitions": n})
        for n in ("1", "9")
    )
    bigram_dfs = (
        make_df(session, "first INT, second INT, count BIGINT", counts)
        for session in sessions
    )
    (serial, _), (parallel, class_pairs) = (
        exchange_clustering(df, 150, 5, 2) for df in bigram_dfs
    )
    expected = np.zeros((5, 5))
    for first, second, count in counts:
        expected[parallel[first], parallel[second]] += count
    assert (serial == parallel).all() and (class_pairs == expected).all()


def test_model_fit_on_empty_corpus_treats_all_words_as_unknown(spark):
    model = fit_class_model(documents(spark, []), sweeps=1)
    (row,) = score_documents(documents(spark, [(1, "two words")]), model).collect()
    assert (row.n_tokens, row.n_known, row.unigram_score) == (3, 0, 0)
    assert row.perplexity == pytest.approx(ENDING_GROUPS)
    assert score_documents(documents(spark, []), model).isEmpty()


def test_fit_does_not_materialize_word_bigram_table(spark, monkeypatch):
    row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(language_model, "materialize", materialize_spy)
    rng = random.Random(0)
    docs = [
        (doc_id, " ".join(f"w{rng.randrange(100)}" for _ in range(500)))
        for doc_id in range(10)
    ]
    model = fit_class_model(
        documents(spark, docs), classes=4, sweeps=0, broadcast_words=50
    )
    assert (
        model.class_pairs.sum() == 5010
        and max(row_counts) == model.distinct_tokens == 101
    )


def test_scoring_joins_each_isolated_non_broadcast_token_once(
    large, model, monkeypatch
):
    row_counts = []

    def lookup_join_spy(facts_df, *args, **kwargs):
        row_counts.append(facts_df.count())
        return lookup_join(facts_df, *args, **kwargs)

    monkeypatch.setattr(language_model, "lookup_join", lookup_join_spy)
    top_word = min(
        (-count, word) for word, count in model.vocabulary.collect() if word != END
    )[1].decode()
    (row,) = score_documents(
        documents(large, [(1, f"{top_word} unheard " * 30 + top_word)]), model
    ).collect()
    assert sum(row_counts) == row.n_tokens - row.n_known == 30


@pytest.mark.parametrize("density", [0.02, 0.5])
@pytest.mark.parametrize("pairs_of_other_words", [0, 30, 10_000])
def test_exchanges_match_sequential_exhaustive_search(density, pairs_of_other_words):
    rng = np.random.default_rng(0)
    num_words = 192
    num_classes = 32
    bigrams = rng.poisson(density * rng.pareto(2, (num_words, num_words)))
    initial = np.arange(num_words) % num_classes
    movable = rng.random(num_words) < 0.6
    one_hot = np.eye(num_classes)
    background_counts = rng.integers(
        0, pairs_of_other_words + 1, (num_classes, num_classes)
    )

    def count_pairs(assignment: np.ndarray) -> np.ndarray:
        return one_hot[assignment].T @ bigrams @ one_hot[assignment] + background_counts

    expected, profiles = initial.copy(), []
    for block in np.arange(num_words).reshape(-1, 64):
        current, external_membership = initial.copy(), one_hot[initial]
        external_membership[block] = 0
        directional_counts = [
            np.hstack([matrix[block] @ external_membership, matrix[block][:, block]])
            for matrix in (bigrams, bigrams.T)
        ]
        profiles.append(np.stack(directional_counts, 1).astype(np.uint32).tobytes())
        for word in block[movable[block]]:
            other_membership = (
                one_hot[current] * (np.arange(num_words) != word)[:, None]
            )
            context_counts = (
                bigrams[word] @ other_membership,
                bigrams[:, word] @ other_membership,
                bigrams[word, word],
            )
            gains = compute_move_gains(
                count_pairs(current), current[word], *context_counts
            )
            if gains.max() > gains[current[word]] + 1e-6:
                current[word] = expected[word] = gains.argmax()
    actual = run_class_exchanges(initial, count_pairs(initial), movable, profiles)
    assert (actual == expected).all() and (actual != initial).any()


def test_exchange_prunes_candidate_classes_for_rare_words(monkeypatch):
    rng = np.random.default_rng(0)
    term_counts = []
    x_log_x = word_classes._x_log_x
    monkeypatch.setattr(
        word_classes,
        "_x_log_x",
        lambda counts: term_counts.append(counts.size) or x_log_x(counts),
    )
    initial = np.arange(64)
    profile = np.zeros((64, 2, 128), np.uint8)
    profile[:, :, :64] = rng.poisson(0.5, (64, 2, 64))
    actual = run_class_exchanges(
        initial,
        rng.integers(0, 10_000, (64, 64)).astype(float),
        np.ones(64, bool),
        [profile.tobytes()],
    )
    exhaustive_term_count = 2 * 64 * np.count_nonzero(profile)
    assert (actual != initial).any() and sum(term_counts) < exhaustive_term_count / 4


@pytest.mark.parametrize("head", [0, 1, 100])
def test_scoring_handles_invalid_utf8_and_whitespace_even_if_end_token_is_not_broadcast(
    spark, head
):
    # Synthetic input with invalid UTF-8 and characters that are whitespace in Unicode but not in ASCII.
    texts = [
        b"",
        b" \t",
        b"\x0bA a\x0c\r\nab  abc abcd ",
        b"\xff\xc3 a\x1cb \xc2\xa0 \x85\x00",
        b"a a B " * 12,
    ]
    docs_df = make_df(spark, "doc_id BIGINT, text BINARY", list(enumerate(texts)))
    model = fit_class_model(docs_df, classes=3, sweeps=0, broadcast_words=head)
    sequences = [[END, *text.lower().split(), END] for text in texts]
    counts = Counter(word for tokens in sequences for word in tokens[1:])
    assert dict(model.vocabulary.collect()) == counts

    unit_by_word = {b"a": ENDING_GROUPS, b"b": ENDING_GROUPS + 1}
    weights = model.transitions() / model.class_masses()
    classes = {
        word: model.class_of_unit[
            unit_by_word.get(word, zlib.crc32(word[-3:]) % ENDING_GROUPS)
        ]
        for word in counts
    }
    class_pairs = Counter(
        (classes[a], classes[b]) for tokens in sequences for a, b in pairwise(tokens)
    )
    assert class_pairs == {
        pair: count for pair, count in np.ndenumerate(model.class_pairs) if count
    }
    expected = [
        sum(
            math.log10(weights[classes[a], classes[b]] * counts[b])
            for a, b in pairwise(tokens)
        )
        for tokens in sequences
    ]
    assert np.allclose(
        [row.score for row in sorted(score_documents(docs_df, model).collect())],
        expected,
        rtol=1e-9,
    )
