"""Flatten nested CDC envelopes into rows.

There are two variants. ``flatten`` is lenient: each column falls back to the before image, so a delete
retains the deleted values, but an update to null keeps the old value. ``row_changes`` is strict: it keeps
only well-formed changes and takes values from the after image, including nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.envelope import ALL_OPS, CapturedTable


def either_image(field: str) -> Column:
    """Return a field from the after image, falling back to the before image, aliased to its lowercase name."""
    return F.expr(f"coalesce(after.`{field}`, before.`{field}`) AS `{field.lower()}`")


def image_columns(*fields: str) -> list[Column]:
    """Return the fields of both images as flat columns: ``before_id``, ..., ``after_id``, ..."""
    images = ("before", "after")
    return [
        F.expr(f"{image}.`{field}` AS `{image}_{field.lower()}`")
        for image in images
        for field in fields
    ]


def transaction_id() -> Column:
    return F.expr("source.txId AS tx_id")


def record_dedup_key(table: CapturedTable) -> Column:
    """Build the deduplication key: log position plus op and row key, since a whole snapshot shares one position."""
    return F.struct("seq", "op", *map(either_image, table.key_fields)).alias("record")


def all_not_null(*columns: str) -> Column:
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def without_tombstones(envelopes: DataFrame) -> DataFrame:
    """Drop tombstones (records with neither image), which only mark a key for removal from a compacted topic."""
    return envelopes.filter("before IS NOT NULL OR after IS NOT NULL")


def flatten(
    envelopes: DataFrame, table: CapturedTable, *extra_columns: Column | str
) -> DataFrame:
    """Select ``seq``, keys, values, ``op`` and ``ts_ms`` from every envelope with a non-null key, regardless of op."""
    columns = map(either_image, (*table.key_fields, *table.value_fields))
    return envelopes.select("seq", *columns, "op", "ts_ms", *extra_columns).filter(
        all_not_null(*table.keys)
    )


def row_changes(
    envelopes: DataFrame,
    table: CapturedTable,
    *extra_columns: Column | str,
    ops: Sequence[str] = ALL_OPS,
) -> DataFrame:
    """Flatten envelopes that have an op in ``ops``, a timestamp and a complete key. Deletes have null values.

    Duplicates are kept because most aggregations are unaffected by them. Call ``distinct`` on the
    relevant columns before counting.
    """
    values = [
        F.expr(f"if(op = 'd', NULL, after.`{field}`) AS `{field.lower()}`")
        for field in table.value_fields
    ]
    valid_envelopes = envelopes.filter(F.col("op").isin(*ops) & all_not_null("ts_ms"))
    return valid_envelopes.select(
        "seq", *_key_columns(table), *values, "op", "ts_ms", *extra_columns
    ).filter(all_not_null(*table.keys))


def _key_columns(table: CapturedTable) -> list[Column]:
    if len(table.key_fields) == 1:
        return [either_image(table.key_fields[0])]
    # Mixing fields from both images could produce a composite key that never existed, so select one image by op.
    return [
        F.expr(f"if(op = 'd', before.`{field}`, after.`{field}`) AS `{field.lower()}`")
        for field in table.key_fields
    ]


def column_changes(envelopes: DataFrame, table: CapturedTable) -> DataFrame:
    """Return one row per update and changed value field, with the old and new values as strings."""
    stack_args = ", ".join(
        f"'{field}', string(before.`{field}`), string(after.`{field}`)"
        for field in table.value_fields
    )
    return (
        envelopes.filter("op = 'u' AND before IS NOT NULL AND after IS NOT NULL")
        .selectExpr(
            "seq",
            *(f"after.`{field}` AS `{field.lower()}`" for field in table.key_fields),
            "ts_ms",
            f"stack({len(table.value_fields)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .select("seq", "column_name", *table.keys, "ts_ms", "old_value", "new_value")
        .distinct()
    )
