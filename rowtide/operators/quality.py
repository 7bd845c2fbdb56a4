"""Data quality checks for a change log: malformed envelopes, missing or late changes, and ambiguous ordering."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.envelope import ALL_OPS, TIME_ORDER, WRITE_OPS, CapturedTable
from rowtide.functions.times import MINUTE_MS, floor_to_multiple
from rowtide.operators.changes import flatten, row_changes
from rowtide.operators.ordered import KeyedWindow, last_before
from rowtide.operators.skew import lookup_join
from rowtide.workspace import materialize


@dataclass(frozen=True)
class SourceLimits:
    """Source column size limits, keyed by image field, in decimal digits or UTF-8 bytes."""

    digits: Mapping[str, int] = field(default_factory=dict)
    text_bytes: Mapping[str, int] = field(default_factory=dict)


def classify_envelope(table: CapturedTable, limits: SourceLimits) -> Column:
    """Return a column with the name of the first validation rule an envelope fails, or ``ok``."""
    keys = table.key_fields
    images = ("before", "after")
    has_null_key = " OR ".join(
        f"coalesce(after.`{key}`, before.`{key}`) IS NULL" for key in keys
    )
    keys_match = " AND ".join(f"before.`{key}` = after.`{key}`" for key in keys)
    rules = {
        "tombstone": "before IS NULL AND after IS NULL AND op IS NULL",
        "bad_op": f"(op IN {ALL_OPS}) IS NOT TRUE",
        "no_id": has_null_key,
        "no_time": "ts_ms IS NULL",
        "missing_image": "(after IS NULL AND op <> 'd') OR (before IS NULL AND op IN ('u', 'd'))",
        "id_mismatch": f"before IS NOT NULL AND after IS NOT NULL AND ({keys_match}) IS NOT TRUE",
    }
    for name, digits in limits.digits.items():
        out_of_range = (
            f"{image}.`{name}` NOT BETWEEN {1 - 10**digits} AND {10**digits - 1}"
            for image in images
        )
        rules[f"{name.lower()}_too_long"] = " OR ".join(out_of_range)
    for name, size in limits.text_bytes.items():
        rules[f"{name.lower()}_too_long"] = " OR ".join(
            f"octet_length({image}.`{name}`) > {size}" for image in images
        )
    cases = " ".join(
        f"WHEN {condition} THEN '{rule_name}'" for rule_name, condition in rules.items()
    )
    return F.expr(f"CASE {cases} ELSE 'ok' END")


def deduplicate_and_validate_envelopes(
    envelopes: DataFrame, table: CapturedTable, limits: SourceLimits
) -> DataFrame:
    """Deduplicate envelopes on all columns, adding the count (``copies``) and validation result (``verdict``)."""
    deduped_df = envelopes.groupBy(*envelopes.columns).agg(F.count("*").alias("copies"))
    return deduped_df.withColumn("verdict", classify_envelope(table, limits))


def find_chain_breaks(envelopes: DataFrame, table: CapturedTable) -> DataFrame:
    """Return changes that are inconsistent with their key's previous change, which suggests a missing change.

    ``kind`` is ``not_live`` for an update or delete of a nonexistent row, ``already_live`` for a create of an
    existing row, and ``<column>_mismatch`` when the before image differs from the previous after image.
    """
    images = [
        F.struct(*(f"{image}.`{name}`" for name in table.value_fields)).alias(alias)
        for image, alias in (("before", "old"), ("after", "new"))
    ]
    changes = row_changes(
        envelopes, table, *images, F.expr("before IS NOT NULL AS has_before")
    )
    window = KeyedWindow.sampled(changes, table.keys, TIME_ORDER)
    deduped_df = changes.groupBy(*table.keys, "op", "ts_ms", "old", "new").agg(
        F.min("seq").alias("seq"), F.min_by("has_before", "seq").alias("has_before")
    )
    mismatch_cases = " ".join(
        f"WHEN has_before AND old.`{name}` IS DISTINCT FROM previous.new.`{name}` THEN '{name.lower()}_mismatch'"
        for name in table.value_fields
    )
    kind_expr = f"""CASE
        WHEN op = 'r' THEN NULL
        WHEN op = 'c' THEN if(previous.op <> 'd', 'already_live', NULL)
        WHEN previous IS NULL OR previous.op = 'd' THEN 'not_live'
        {mismatch_cases}
    END AS kind"""
    return (
        window.annotate(deduped_df, previous=last_before(F.struct("seq", "op", "new")))
        .select(
            "seq",
            *table.keys,
            "op",
            "ts_ms",
            F.expr(kind_expr),
            F.expr("previous.seq AS previous_seq"),
        )
        .filter("kind IS NOT NULL")
    )


def find_writes_behind_watermark(
    envelopes: DataFrame, table: CapturedTable, run_interval_ms: int = MINUTE_MS
) -> DataFrame:
    """Return late-arriving writes at or behind the job's watermark, with ``mark`` and ``behind_ms``.

    Assumes the job runs at a fixed interval and advances its watermark to the maximum ``ts_ms`` seen.
    The running maximum uses one row per run, so the window grows with the time range, not the log size.
    """
    run_bucket = floor_to_multiple(F.unix_millis("record_ts"), run_interval_ms).alias(
        "run_ms"
    )
    changes = flatten(envelopes.filter("ts_ms IS NOT NULL"), table, run_bucket)
    preceding_runs = Window.orderBy("run_ms").rowsBetween(Window.unboundedPreceding, -1)
    watermarks = materialize(
        changes.groupBy("run_ms")
        .agg(F.max("ts_ms").alias("reached"))
        .select(
            "run_ms",
            F.greatest(F.max("reached").over(preceding_runs), F.lit(0)).alias("mark"),
        )
    )
    return (
        lookup_join(
            changes.filter(F.col("op").isin(*WRITE_OPS)),
            watermarks,
            ["run_ms"],
            "inner",
        )
        .filter("ts_ms <= mark")
        .select(
            "seq",
            *table.keys,
            "op",
            "ts_ms",
            "mark",
            F.expr("mark - ts_ms AS behind_ms"),
        )
        .distinct()
    )


def find_order_dependent_keys(envelopes: DataFrame, table: CapturedTable) -> DataFrame:
    """Return keys whose final state differs when ordered by event time (``time_*``) or position (``position_*``)."""
    fields = ["seq", "op", *table.values]
    mismatch_conditions = [
        "(time.op = 'd') <> (position.op = 'd')",
        *(
            f"time.`{column}` IS DISTINCT FROM position.`{column}`"
            for column in table.values
        ),
    ]
    output_exprs = [
        f"{order}.`{name}` AS `{order}_{name}`"
        for order in ("time", "position")
        for name in fields
    ]
    return (
        row_changes(envelopes, table)
        .groupBy(*table.keys)
        .agg(
            F.max(F.struct("ts_ms", *fields)).alias("time"),
            F.max(F.struct(*fields)).alias("position"),
        )
        .filter(" OR ".join(mismatch_conditions))
        .select(*table.keys, *map(F.expr, output_exprs))
    )
