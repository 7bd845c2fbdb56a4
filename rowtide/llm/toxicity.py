"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

The text is the only input. Features are binary and not normalized by document length, so a few abusive words are
not diluted by pages of harmless ones. They are 64-bit hashes, so collisions with a weighted feature are negligible
even for long texts. During training each feature is scaled by its log-count ratio (Wang and Manning, 2012), so
discriminative features are learned quickly and the L1 penalty keeps the rest at zero. Only nonzero weights are
kept and broadcast, and scoring needs no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    find_run_offsets,
    mix64,
)
from rowtide.llm.ftrl import FtrlConfig, sigmoid
from rowtide.llm.tasks import Columns, map_batches, share
from rowtide.llm.texts import bare, doc_id, hash_words, apply_text_udf, select_texts
from rowtide.workspace import materialize

# Distances between the words of a pair feature: bigrams, and skip-grams that skip one or two words.
_PAIR_DISTANCES = (1, 2, 3)
# Standard errors subtracted from each absolute log-count ratio, to suppress features that only reflect noise.
_NOISE_Z_SCORE = 2.0
_INTERCEPT_SCALE = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model. ``weights`` is aligned with the sorted hashes in ``features``."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: bytes) -> float:
        return sigmoid(
            self.intercept
            + self.weights[
                _find_feature_indices(self.features, text_features(text))
            ].sum()
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory so it can be reused to score other corpora."""
        spark.createDataFrame(
            pa.table({name: [value] for name, value in vars(self).items()})
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        features, weights, intercept = spark.read.parquet(path).first()
        return cls(np.array(features, np.int64), np.array(weights), intercept)


def text_features(text: bytes) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's words and word pairs, ignoring case and ASCII punctuation."""
    words = hash_words(bare(text.decode(errors="replace").casefold().encode()).split())
    pairs = (
        mix64(words[:-distance] + distance) + words[distance:]
        for distance in _PAIR_DISTANCES
    )
    features = np.sort(np.concatenate([words, *pairs]))
    return features[find_run_offsets(features)[:-1]]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 8000,
    max_features: int = 1 << 18,
    ftrl: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Train a model on a bounded sample of the documents in ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    At most ``examples_per_label`` documents per label are sampled by hash, and the intercept is corrected for the
    unequal sampling rates. ``max_features`` bounds the model dimension, and therefore all data collected.

    Null labels and labels without a document are ignored; conflicting labels resolve to toxic. Rows are
    deduplicated. With no examples every score is 0.5, and with only one class every text is assigned that class.
    """
    sample, sampling_rates = _draw_sample(docs, labels, examples_per_label)
    label_counts = dict(sample.groupBy("label").count().collect())
    features, scales = _feature_scales(
        sample, label_counts.get(0, 0), label_counts.get(1, 0), max_features
    )
    features_bc = share(docs.sparkSession, features)

    def encode(batch: pa.RecordBatch) -> Columns:
        # The index after the last feature is the intercept.
        doc_indices = (
            _find_feature_indices(features_bc.value, text_features(text))
            for text in batch["text"].to_pylist()
        )
        active = [np.append(indices, len(features_bc.value)) for indices in doc_indices]
        active_array = to_list_array(
            np.concatenate(active),
            lengths_to_offsets([len(indices) for indices in active]),
        )
        return {"key": batch["key"], "label": batch["label"], "active": active_array}

    examples = materialize(
        map_batches(sample, encode, "key BIGINT, label INT, active ARRAY<INT>")
    )
    scales = np.append(scales, _INTERCEPT_SCALE)
    weights = ftrl.fit(examples, scales) * scales
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        features[nonzero],
        weights[nonzero],
        weights[-1] + math.log(sampling_rates[0] / sampling_rates[1]),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 per row. Null and empty texts get the intercept-only score."""
    return docs.select(doc_id(), _score_column(docs, model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged and including duplicates."""
    return docs.filter(_score_column(docs, model) < threshold)


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    model_bc = share(docs.sparkSession, model)
    return apply_text_udf(lambda text: model_bc.value.score(text), "double")


def _draw_sample(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> tuple[DataFrame, list[float]]:
    """Return the materialized training examples and the sampling rates of the clean and toxic labels."""
    raw_labels = labels.select(doc_id(), F.col("toxic").cast("int").alias("label"))
    valid_labels = raw_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    counts = dict(doc_labels.groupBy("label").count().collect())
    clean_df, toxic_df = (
        doc_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_label)
        for label in (0, 1)
    )
    sample = select_texts(docs).join(F.broadcast(clean_df.union(toxic_df)), "doc_id")
    examples = sample.select(
        F.xxhash64("doc_id", "text").alias("key"), "label", "text"
    ).distinct()
    return materialize(examples), [
        max_per_label / max(counts.get(label, 0), max_per_label) for label in (0, 1)
    ]


def _feature_scales(
    sample: DataFrame, n_clean: int, n_toxic: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted discriminative features and their noise-adjusted absolute log-count ratios."""
    # Smooth with one pseudo-count, split by the class prior, so an unseen feature favours neither class.
    toxic_prior = (n_toxic + 1) / (n_clean + n_toxic + 2)
    smoothed_toxic = F.col("toxic") + toxic_prior
    smoothed_clean = F.col("all") - F.col("toxic") + (1 - toxic_prior)
    log_ratio = F.log(smoothed_toxic / smoothed_clean) - math.log(
        toxic_prior / (1 - toxic_prior)
    )
    std_error = F.sqrt(1 / (smoothed_toxic + 1) + 1 / (smoothed_clean + 1))
    top_features = (
        map_batches(sample, _count_features, "feature BIGINT, all INT, toxic INT")
        .groupBy("feature")
        .agg(F.sum("all").alias("all"), F.sum("toxic").alias("toxic"))
        .select(
            "feature",
            (F.abs(log_ratio) - _NOISE_Z_SCORE * std_error).alias("scale"),
            "all",
        )
        .filter("all > 1 AND scale > 0")
        .orderBy(F.desc(F.col("scale") * F.sqrt("all")), "feature")
        .limit(max_features)
        .toArrow()
        .sort_by("feature")
    )
    return top_features["feature"].to_numpy(), top_features["scale"].to_numpy()


def _count_features(batch: pa.RecordBatch) -> Columns:
    features_by_doc = [text_features(text) for text in batch["text"].to_pylist()]
    features, inverse, counts = np.unique(
        np.concatenate(features_by_doc), return_inverse=True, return_counts=True
    )
    is_toxic = np.repeat(
        batch["label"].to_numpy() == 1,
        [len(doc_features) for doc_features in features_by_doc],
    )
    return {
        "feature": features,
        "all": counts,
        "toxic": np.bincount(inverse[is_toxic], minlength=len(features)),
    }


def _find_feature_indices(
    known_features: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Return the indices of ``features`` in the sorted ``known_features``, skipping any that are missing."""
    indices = np.searchsorted(known_features, features)
    return (
        indices[known_features.take(indices, mode="clip") == features]
        if len(known_features)
        else indices[:0]
    )
