"""Small test corpora. All words are synthetic, including the terms that mark a text as toxic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.rows import make_df

Doc = tuple[int | None, str | None]

# Column names that the operators also use for their own columns.
CONFLICTING_COLUMN_NAMES = (
    "row sha256 fingerprint group group_size count hash doc_key text_key start end anchor word score label size draw "
    "copies share target budgets threshold length ids piece bands matches n_words col a.b"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_edge_case_docs() -> list[Doc]:
    """Return documents with nulls, blanks, duplicate rows and IDs, Unicode, near-duplicates and very long texts."""
    base_text = generate_text(1, 400)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "One  Two"),
        (
            6,
            "ÄRGER über Straße und İstanbul \x1c\x85 日本語 🙂 \x00 it's <|endoftext|> done",
        ),
        (
            7,
            "ärger über straße und İstanbul \x1c\x85 日本語 🙂 \x00 IT'S <|endoftext|> done",
        ),
        (8, base_text),
        (8, base_text),
        (9, base_text.upper()),
        (10, base_text.replace(" ", "\n")),
        (11, f"{base_text} and more"),
        (12, generate_text(2, 90)),
        (12, generate_text(3, 80)),
        (None, generate_text(4, 70)),
        (
            None,
            f"{generate_text(5, 20)} {generate_text(2, 50)} MIT License {generate_text(6, 20)}",
        ),
        (None, None),
        (0, generate_text(4, 70)),
        (-5, "x" * 70_000),
        (2**62, generate_text(7, 200_000)),
        (13, "again " * 300),
    ]


def documents(
    spark: SparkSession, docs: Iterable[Doc], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with a nullable ``source`` and extra columns that test for name collisions."""
    rows = [
        (doc_id, text, (None, "web", "books")[len(text or "") % 3])
        for doc_id, text in docs
    ]
    df = make_df(spark, "doc_id BIGINT, text STRING, source STRING", rows).repartition(
        num_partitions
    )
    return df.select(
        "*", *(F.lit(f"extra {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
