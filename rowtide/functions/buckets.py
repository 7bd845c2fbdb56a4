"""Hash bucketing that other engines can reproduce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import IntegralType, StructType

DEFAULT_BUCKETS = 16

# Spark's hash() is Murmur3 with seed 42, and seeds each argument with the hash of the preceding ones.
# This is the only integer that hashes to 0, so the next argument is hashed with seed 0.
_ZERO_HASH_INPUT = -1693959553


def bucket_sql(
    schema: StructType, keys: Sequence[str], num_buckets: int = DEFAULT_BUCKETS
) -> str:
    """Return the SQL for a key's bucket: 32-bit Murmur3 with seed 0, sign bit cleared, modulo ``num_buckets``.

    Integers are hashed as BIGINT, so widening a key column does not change bucket assignments.
    """
    key_exprs = [
        (
            f"CAST(`{key}` AS BIGINT)"
            if isinstance(schema[key].dataType, IntegralType)
            else f"`{key}`"
        )
        for key in keys
    ]
    return f"(hash({_ZERO_HASH_INPUT}, {', '.join(key_exprs)}) & 2147483647) % {num_buckets}"
