"""Distinct documents must stay distinct even when their IDs are duplicated or null."""

from __future__ import annotations

from pyspark.sql import functions as F

from rowtide.llm.simhash import drop_near_duplicates
from rowtide.llm.texts import doc_key
from tests.llm.corpus import documents

# Two synthetic texts with the same 32-bit Murmur3 hash.
HASH_COLLISION_TEXTS = ("note 218083e1926e", "note 61091b7e61a6")


def test_doc_keys_are_unique_for_distinct_texts_with_null_ids(spark):
    docs_df = spark.range(500_000).select(
        F.lit(None).alias("doc_id"), F.md5(F.col("id").cast("string")).alias("text")
    )
    assert docs_df.select(*doc_key()).distinct().count() == 500_000


def test_dedup_keeps_distinct_texts_with_colliding_hashes(spark):
    unique_text, duplicate_text = HASH_COLLISION_TEXTS
    deduplicated_df = drop_near_duplicates(
        documents(
            spark, [(None, unique_text), (None, duplicate_text), (None, duplicate_text)]
        )
    )
    assert sorted(row.text for row in deduplicated_df.collect()) == [
        unique_text,
        duplicate_text,
    ]
