"""Score documents with a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(class of word | class of previous word) * P(word | its class)

Texts are ASCII-lowercased and split on whitespace. Each text gets one end-of-text token, which also serves as
the context for its first word. All counts are exact and cover the whole training corpus.

Every word seen at least ten times is its own clustering *unit*, clustered by its neighbours. Rare and unknown
words have too little context for that, so they are grouped into units by suffix; each still has its own emission
probability. The vocabulary and its units grow with the corpus, so they remain DataFrames. The most frequent words
(the head) are broadcast; all other tokens (the tail) are resolved by a join, carrying their two neighbours' units.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.arrays import to_list_array, lengths_to_offsets
from rowtide.llm.tasks import Columns, map_partitions, share
from rowtide.llm.texts import select_texts
from rowtide.llm.word_classes import BigramArrays, exchange_clustering
from rowtide.operators.skew import lookup_join
from rowtide.session import disable_union_output_partitioning
from rowtide.workspace import release_materialized, materialize

# End-of-text token. Words never contain whitespace, so it cannot collide with one.
END = b"\n"
# Unit ids below this value are suffix groups. Each reserves a pseudocount of one for unknown words.
ENDING_GROUPS = 512
BROADCAST_WORDS = 250_000

_ENDING_BYTES = 3
_LEAST_COUNT_OF_OWN_UNIT = 10
# Flush thresholds for map-side aggregation: bytes of words when counting, and batches of tokens when scoring.
_BYTES_PER_FLUSH = 48 << 20
_BATCHES_PER_FLUSH = 50
# Arrow rebuilds the hash table of head words for every batch lookup, so batches should be large.
_BYTES_PER_LOOKUP = 4 << 20
# Marks an *unresolved* token: one outside the head, which may turn out to have its own unit instead of a suffix group.
# It accounts for the bigram with the previous token, and for the one with the next unless that is also unresolved.
_OPEN = -1
_TOKEN = "word BINARY, ending INT, before INT, after INT"
# A text's unresolved tokens. ``chained`` holds those that follow another unresolved token, along with its word.
_OPEN_TOKENS = (
    f"rest ARRAY<STRUCT<{_TOKEN}>>, chained ARRAY<STRUCT<{_TOKEN}, word_before BINARY>>"
)


class Lexicon:
    """The vocabulary head by frequency rank. The ``num_word_units`` individually clustered words may extend past it."""

    def __init__(
        self, words: pa.Array, counts: np.ndarray, num_word_units: int
    ) -> None:
        self.unit_count = ENDING_GROUPS + num_word_units
        self.has_all_units = num_word_units <= len(words)
        self._words = words
        # Words outside the head have rank -1, which indexes the sentinel at the end of each array.
        self.counts = np.append(counts, 0)
        word_units = ENDING_GROUPS + np.arange(min(num_word_units, len(words)))
        self.units = np.concatenate(
            [word_units, _suffix_groups(words[len(word_units) :]), [_OPEN]],
            dtype=np.int32,
        )

    def ranks(self, tokens: pa.Array) -> np.ndarray:
        return pc.index_in(tokens, self._words).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class ClassModel:
    """A fitted model: the ``vocabulary`` table (``word``, ``count``), its totals, and the clustering.

    ``units`` maps each individually clustered ``word`` to its ``unit``.
    """

    vocabulary: DataFrame
    units: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Broadcast
    class_of_unit: np.ndarray
    class_pairs: np.ndarray

    def class_masses(self) -> np.ndarray:
        """Return the per-class totals that normalize word counts into emission probabilities."""
        pseudocounts = np.bincount(
            self.class_of_unit[:ENDING_GROUPS], minlength=len(self.class_pairs)
        )
        return self.class_pairs.sum(axis=0) + pseudocounts

    def transitions(self) -> np.ndarray:
        """Return the class transition probabilities, with Witten-Bell smoothing towards the class priors."""
        class_totals = self.class_masses()
        distinct_successors = np.maximum(
            np.count_nonzero(self.class_pairs, axis=1, keepdims=True), 1
        )
        smoothed = (
            self.class_pairs + distinct_successors * class_totals / class_totals.sum()
        )
        return smoothed / smoothed.sum(axis=1, keepdims=True)


def fit_class_model(
    docs: DataFrame,
    classes: int = 64,
    sweeps: int = 8,
    broadcast_words: int = BROADCAST_WORDS,
) -> ClassModel:
    """Fit a class-based bigram model on all documents.

    Null texts are treated as empty, and duplicate rows are each counted. With empty input, every word is unknown.
    ``broadcast_words`` limits the size of the vocabulary head; it does not affect classes or scores.
    """
    texts = select_texts(docs).select("text")
    vocabulary = materialize(
        _sum_word_counts(
            map_partitions(texts, _count_words, "word BINARY, count BIGINT")
        )
    )
    units = _rank_frequent_words(vocabulary)
    lexicon = _build_lexicon(vocabulary, units.count(), broadcast_words)
    broadcast_lexicon = share(docs.sparkSession, lexicon)
    encoded = materialize(
        _map_texts(
            texts,
            partial(_encode_texts, broadcast_lexicon),
            f"units BINARY, {_OPEN_TOKENS}",
        )
    )
    bigrams = encoded.select("units")
    if not lexicon.has_all_units:
        resolved = _resolve_tokens(encoded, units, units).select(
            "before", "unit", "after"
        )
        bigrams = bigrams.unionByName(resolved, allowMissingColumns=True)
    clustering = exchange_clustering(
        bigrams, lexicon.unit_count, classes, sweeps, _extract_bigrams
    )
    release_materialized(encoded)
    return ClassModel(
        vocabulary, units, *_totals(vocabulary), broadcast_lexicon, *clustering
    )


def save_class_model(model: ClassModel, path: str) -> None:
    """Write the model to two new Parquet directories under ``path``, for scoring other corpora later."""
    class_of_unit = model.class_of_unit.astype(np.int32)
    clustering = pa.table(
        {"class_of_unit": [class_of_unit], "class_pairs": [model.class_pairs.tolist()]}
    )
    model.vocabulary.write.parquet(f"{path}/vocabulary")
    model.vocabulary.sparkSession.createDataFrame(clustering).write.parquet(
        f"{path}/clustering"
    )


def load_class_model(
    spark: SparkSession, path: str, broadcast_words: int = BROADCAST_WORDS
) -> ClassModel:
    vocabulary = spark.read.parquet(f"{path}/vocabulary")
    class_of_unit, class_pairs = map(
        np.array, spark.read.parquet(f"{path}/clustering").first()
    )
    class_of_unit = class_of_unit.astype(np.min_scalar_type(len(class_pairs)))
    units = _rank_frequent_words(vocabulary).filter(F.col("unit") < len(class_of_unit))
    lexicon = _build_lexicon(
        vocabulary, len(class_of_unit) - ENDING_GROUPS, broadcast_words
    )
    return ClassModel(
        vocabulary,
        units,
        *_totals(vocabulary),
        share(spark, lexicon),
        class_of_unit,
        class_pairs,
    )


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the log10 probability of the text; ``unigram_score`` is the same under a unigram baseline with
    add-one smoothing. A null or blank text consists of just the end-of-text token. Rows with null or duplicate
    ids are scored independently. Empty input produces empty output.
    """
    steps = np.log10(
        np.maximum(model.transitions(), np.finfo(float).tiny)
        / np.maximum(model.class_masses(), 1)
    )
    lexicon = model.lexicon
    classes = share(docs.sparkSession, model.class_of_unit)
    schema = f"doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, unigram_score DOUBLE, score DOUBLE, {_OPEN_TOKENS}"
    head_scores = _map_texts(
        select_texts(docs), partial(_score_head_tokens, lexicon, classes, steps), schema
    )
    head_scores = materialize(
        head_scores.withColumn("row_no", F.monotonically_increasing_id())
    )

    resolved = _resolve_tokens(
        head_scores,
        model.units,
        model.vocabulary.join(model.units, "word", "left"),
        "row_no",
    )
    resolved = resolved.selectExpr(
        "row_no", "before", "unit", "after", "zeroifnull(count) AS count"
    )
    # The join scatters each text's tokens across tasks, so partial aggregation only helps after repartitioning by row.
    schema = "row_no BIGINT, n BIGINT, unigram DOUBLE, score DOUBLE"
    tail_scores = (
        map_partitions(
            resolved.repartition("row_no"),
            partial(_score_tail_tokens, classes, steps),
            schema,
        )
        .groupBy("row_no")
        .agg(
            F.expr(
                "struct(sum(n) AS n, sum(unigram) AS unigram, sum(score) AS score) AS more"
            )
        )
    )
    add_one_total = model.train_tokens + model.distinct_tokens + 1
    return (
        head_scores.join(tail_scores, "row_no", "left")
        .selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + zeroifnull(more.n) AS n_known",
            f"unigram_score + zeroifnull(more.unigram) - n_tokens * log10({add_one_total}) AS unigram_score",
            "score + zeroifnull(more.score) AS score",
        )
        .withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
    )


def _rank_frequent_words(vocabulary: DataFrame) -> DataFrame:
    """Assign unit ids to frequent words by rank. Only each sorted partition's size and first id are collected."""
    frequent = vocabulary.filter(F.col("count") >= _LEAST_COUNT_OF_OWN_UNIT).orderBy(
        F.desc("count"), "word"
    )
    id_exprs = "spark_partition_id() AS part", "monotonically_increasing_id() AS id"
    indexed = materialize(frequent.selectExpr("word", *id_exprs))
    partition_stats = sorted(
        indexed.groupBy("part").agg(F.min("id"), F.count("*")).collect()
    )
    starts = (
        ENDING_GROUPS + lengths_to_offsets([size for *_, size in partition_stats])
    ).tolist()
    offsets = {
        part: start - first_id
        for (part, first_id, _), start in zip(partition_stats, starts)
    }
    offset = F.lit(
        np.array([offsets.get(part, 0) for part in range(max(offsets, default=0) + 1)])
    )[F.col("part")]
    return indexed.select("word", (F.col("id") + offset).cast("int").alias("unit"))


def _build_lexicon(vocabulary: DataFrame, num_word_units: int, words: int) -> Lexicon:
    if num_word_units >= words:
        vocabulary = vocabulary.filter(F.col("count") >= _LEAST_COUNT_OF_OWN_UNIT)
    head = vocabulary.orderBy(F.desc("count"), "word").limit(words).toArrow()
    return Lexicon(
        head["word"].combine_chunks(), head["count"].to_numpy(), num_word_units
    )


def _resolve_tokens(
    texts: DataFrame, units: DataFrame, lookup: DataFrame, *keep: str
) -> DataFrame:
    """Return one row per unresolved token, with its final unit and the other ``lookup`` columns for its word."""
    disable_union_output_partitioning(texts.sparkSession)
    unchained, chained = (
        texts.select(*keep, F.inline(name)) for name in ("rest", "chained")
    )
    # Hot key detection only needs to read the words.
    words = texts.select(F.explode(F.concat("rest.word", "chained.word")).alias("word"))
    prev_words = texts.select(F.explode("chained.word_before").alias("word_before"))
    chained = lookup_join(
        chained,
        units.withColumnRenamed("word", "word_before"),
        ["word_before"],
        sample=prev_words,
    )
    chained = chained.withColumn("before", F.coalesce("unit", "before")).select(
        *unchained.columns
    )
    joined = lookup_join(
        unchained.union(chained), lookup, ["word"], sample=words, hashed=True
    )
    return joined.withColumn("unit", F.coalesce("unit", "ending"))


def _totals(vocabulary: DataFrame) -> tuple[int, int]:
    return vocabulary.selectExpr("coalesce(sum(count), 0)", "count(*)").first()


def _sum_word_counts(counts: DataFrame) -> DataFrame:
    # Counts are already aggregated within each task, so skip partial aggregation before the shuffle.
    return counts.repartition("word").groupBy("word").agg(F.sum("count").alias("count"))


def _map_texts(
    texts: DataFrame, kernel: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    return map_partitions(
        texts, partial(map, kernel), schema, text_bytes=_BYTES_PER_LOOKUP
    )


def _suffix_groups(words: pa.Array) -> np.ndarray:
    suffixes = pc.binary_replace_slice(
        words, 0, -_ENDING_BYTES, b""
    ).dictionary_encode()
    groups = [
        zlib.crc32(suffix) % ENDING_GROUPS for suffix in suffixes.dictionary.to_pylist()
    ]
    return np.array(groups, np.int32)[suffixes.indices.to_numpy()]


def _tokenize_batch(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens of all texts and the offsets that delimit each text."""
    # These functions operate on bytes, so the texts need not be valid UTF-8.
    split = pc.ascii_split_whitespace(
        pc.ascii_lower(batch["text"].cast(pa.binary()).view(pa.string()))
    )
    raw_tokens = split.flatten().view(pa.binary())
    # Leading or trailing whitespace produces an empty token.
    word_indices = np.flatnonzero(pc.binary_length(raw_tokens).to_numpy() > 0)
    offsets = np.searchsorted(word_indices, split.offsets.to_numpy())
    tokens = pa.concat_arrays([raw_tokens, pa.array([END])]).take(
        np.insert(word_indices, offsets[1:], len(raw_tokens))
    )
    return tokens, offsets + np.arange(len(offsets))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    pending: list[pa.Array] = []

    def flush() -> Columns:
        words, counts = pa.chunked_array(pending, pa.binary()).value_counts().flatten()
        pending.clear()
        return {"word": words, "count": counts}

    for batch in batches:
        pending.append(_tokenize_batch(batch)[0])
        if sum(tokens.nbytes for tokens in pending) >= _BYTES_PER_FLUSH:
            yield flush()
    yield flush()


def _unresolved_tokens(
    tokens: pa.Array, offsets: np.ndarray, units: np.ndarray
) -> Columns:
    positions = np.flatnonzero(units == _OPEN)
    words = tokens.take(positions)
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    # Neighbours wrap around, since the end-of-text token is also the context for the first word.
    first = offsets[text_indices]
    last = offsets[text_indices + 1] - 1
    prev_pos = np.where(positions == first, last, positions - 1)
    next_pos = np.where(positions == last, first, positions + 1)
    suffix_groups = _suffix_groups(words)
    prev_units = units[prev_pos]
    is_chained = prev_units == _OPEN
    predecessors = np.searchsorted(positions, prev_pos[is_chained])
    prev_units[is_chained] = suffix_groups[predecessors]
    rows = pa.record_batch(
        {
            "word": words,
            "ending": suffix_groups,
            "before": prev_units,
            "after": units[next_pos],
        }
    )

    def group_by_text(mask: np.ndarray, **extra_fields: pa.Array) -> pa.ListArray:
        fields = [*rows.filter(mask).columns, *extra_fields.values()]
        structs = pa.StructArray.from_arrays(
            fields, [*rows.schema.names, *extra_fields]
        )
        return to_list_array(structs, np.searchsorted(positions[mask], offsets))

    return {
        "rest": group_by_text(~is_chained),
        "chained": group_by_text(is_chained, word_before=words.take(predecessors)),
    }


def _encode_texts(lexicon: Broadcast, batch: pa.RecordBatch) -> Columns:
    """Encode each text as the packed ``units`` of its tokens, plus the tokens that are still unresolved."""
    tokens, offsets = _tokenize_batch(batch)
    units = lexicon.value.units[lexicon.value.ranks(tokens)]
    if lexicon.value.has_all_units:
        tail_positions = np.flatnonzero(units == _OPEN)
        units[tail_positions] = _suffix_groups(tokens.take(tail_positions))
    packed = [units[start:end].tobytes() for start, end in pairwise(offsets.tolist())]
    return {"units": packed, **_unresolved_tokens(tokens, offsets, units)}


def _extract_bigrams(batch: pa.RecordBatch) -> BigramArrays:
    """Extract unit bigrams from encoded texts and resolved tail tokens, dropping any with an unresolved unit."""
    units = np.frombuffer(b"".join(batch["units"].drop_null().to_pylist()), np.int32)
    first, second = np.roll(units, 1), units
    if "unit" in batch.schema.names:
        before, unit, after = (
            batch[name].drop_null().to_numpy() for name in ("before", "unit", "after")
        )
        first = np.concatenate([first, before, unit])
        second = np.concatenate([second, unit, after])
    is_resolved = (first != _OPEN) & (second != _OPEN)
    return [first[is_resolved], second[is_resolved]]


def _lookup_transitions(
    class_of_unit: np.ndarray, steps: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Return each bigram's log transition score from ``steps``, or 0 if either unit is unresolved."""
    return np.where(
        (first == _OPEN) | (second == _OPEN),
        0,
        steps[class_of_unit[first], class_of_unit[second]],
    )


def _score_head_tokens(
    lexicon: Broadcast, classes: Broadcast, steps: np.ndarray, batch: pa.RecordBatch
) -> Columns:
    """Return each text's partial scores from the vocabulary head, along with its unresolved tokens."""
    (tokens, offsets), counts = _tokenize_batch(batch), lexicon.value.counts
    ranks = lexicon.value.ranks(tokens)
    units = lexicon.value.units[ranks]
    transitions = _lookup_transitions(classes.value, steps, np.roll(units, 1), units)

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, offsets[:-1])

    return {
        "doc_id": batch["doc_id"],
        "n_tokens": np.diff(offsets),
        "n_known": sum_by_text(np.sign(counts)[ranks]),
        "unigram_score": sum_by_text(np.log10(counts + 1)[ranks]),
        "score": sum_by_text(transitions + np.log10(np.maximum(counts, 1))[ranks]),
        **_unresolved_tokens(tokens, offsets, units),
    }


def _score_tail_tokens(
    classes: Broadcast, steps: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each text's partial scores from resolved tail tokens. Unknown words get a count of 1, so a log count of 0."""
    score_bigrams = partial(_lookup_transitions, classes.value, steps)
    for tokens in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_FLUSH)):
        before, unit, after, counts = (
            tokens[name].to_numpy() for name in ("before", "unit", "after", "count")
        )
        row_ids, text_indices = np.unique(
            tokens["row_no"].to_numpy(), return_inverse=True
        )
        yield {
            "row_no": row_ids,
            "n": np.bincount(text_indices[counts > 0], minlength=len(row_ids)),
            "unigram": np.bincount(text_indices, np.log10(counts + 1)),
            "score": np.bincount(
                text_indices,
                score_bigrams(before, unit)
                + score_bigrams(unit, after)
                + np.log10(np.maximum(counts, 1)),
            ),
        }
