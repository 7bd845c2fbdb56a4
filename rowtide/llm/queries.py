"""Queries that run each corpus operator with its production settings on the full tables in a directory.

The tables are ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``, ``toxic``) and
``embeddings`` (``vec_id``, ``embedding``). Where an operator returns texts, spans or token ids, its query reports
digests and counts instead, so that runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.exact_dedup import exact_duplicate_groups
from rowtide.llm.language_model import fit_class_model, score_documents
from rowtide.llm.license_templates import COMMON_LICENSE_NAMES
from rowtide.llm.licenses import scan_licenses
from rowtide.llm.mixing import cyclic_weights, plan_mix
from rowtide.llm.neighbours import VectorSet, fit_lsh_tables, nearest_neighbours
from rowtide.llm.packing import pack_documents
from rowtide.llm.simhash import near_duplicate_groups
from rowtide.llm.substrings import remove_repeated_passages
from rowtide.llm.texts import WHITESPACE_CHARS
from rowtide.llm.tokenizing import count_tokens
from rowtide.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from rowtide.llm.vocabularies import tokenizer_path

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
MIN_REPEAT_WORDS = 35
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.0
MAX_REPEATS = 3
NEIGHBOURS, QUERY_EVERY = 10, 100
TOXICITY_THRESHOLD = 0.5
TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in repeated passages and a digest of the remaining words."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), MIN_REPEAT_WORDS
    )
    remaining_text = F.trim(F.regexp_replace("text", f"[{WHITESPACE_CHARS}]+", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a class-based model trained with one of seven folds held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = fit_class_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, cyclic_weights(*SOURCE_WEIGHTS), [MIX_SHARE], MAX_REPEATS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten approximate nearest neighbours of every hundredth id."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = VectorSet.of(embeddings)
    queries = embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0)
    neighbours = nearest_neighbours(
        vectors, queries, fit_lsh_tables(vectors, NEIGHBOURS), NEIGHBOURS
    )
    return neighbours.withColumnRenamed("distance", "score")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, the id retained from its exact-duplicate group."""
    groups = exact_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("sha256"))).drop("sha256")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier, holding out a fifth of the labels for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match positions for the three common licenses, all matched labels and the top score."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    names = [template.name for template in COMMON_LICENSE_NAMES]
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["template"].isin(names))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def packing_report(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = pack_documents(docs, tokenizer_path(TOKENIZER), END_ID, SEQUENCE_TOKENS)
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing report for all documents."""
    return packing_report(read_table(spark, data_dir, "documents"))


QUERIES = (
    simhash_near_dedup,
    substring_dedup,
    language_model_scores,
    source_mix,
    approximate_neighbours,
    exact_dedup,
    toxicity_scores,
    license_scan,
    token_counts,
    sequence_packing,
)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, where ``of`` is the fold count. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
