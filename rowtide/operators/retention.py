"""Compact, truncate or erase personal data from a log or topic while preserving the resulting table state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.envelope import CapturedTable
from rowtide.functions.times import instant
from rowtide.operators.changes import either_image, row_changes
from rowtide.operators.latest import last_changes, latest_per_key
from rowtide.operators.skew import lookup_join
from rowtide.workspace import materialize


def compact_messages(messages: DataFrame, tombstone_cutoff_ms: int) -> DataFrame:
    """Keep the latest message per partition and key, dropping tombstones older than the cutoff."""
    keyed_df = messages.filter("msg_key IS NOT NULL")
    latest_df = latest_per_key(keyed_df, ["msg_partition", "msg_key"], ["msg_offset"])
    return latest_df.filter(
        F.isnotnull("msg_value") | (F.col("record_ts") >= instant(tombstone_cutoff_ms))
    )


def truncate_log(
    envelopes: DataFrame, table: CapturedTable, cutoff_ms: int
) -> DataFrame:
    """Return one snapshot read per key live at the cutoff, plus the distinct well-formed changes from then on."""
    changes = row_changes(
        envelopes, table.narrowed_to(), F.struct(*envelopes.columns).alias("envelope")
    )
    live_df = latest_per_key(changes.filter(f"ts_ms < {cutoff_ms}"), table.keys).filter(
        "op <> 'd'"
    )
    null_image = F.lit(None).cast(envelopes.schema["before"].dataType)
    # Take keys from either image: they may only be set in the before image, which the snapshot read drops.
    fields = {name: F.col("after")[name] for name in table.image.names}
    fields |= {name: either_image(name) for name in table.key_fields}
    after_image = F.struct(*(value.alias(name) for name, value in fields.items()))
    snapshot = live_df.select("envelope.*").withColumns(
        {"op": F.lit("r"), "before": null_image, "after": after_image}
    )
    return snapshot.union(
        changes.filter(f"ts_ms >= {cutoff_ms}").select("envelope.*").distinct()
    )


def get_keys_deleted_before(
    envelopes: DataFrame, table: CapturedTable, cutoff_ms: int
) -> DataFrame:
    """Return the keys whose latest change is a delete before the cutoff."""
    latest_df = last_changes(envelopes, table.narrowed_to())
    return latest_df.filter(f"op = 'd' AND ts_ms < {cutoff_ms}").select(*table.keys)


def erase_personal_fields(
    envelopes: DataFrame,
    keys_to_erase: DataFrame,
    key_cols: Sequence[str],
    personal_fields: Sequence[str],
) -> DataFrame:
    """Return all envelopes, nulling ``personal_fields`` and setting ``erased`` on those matching ``keys_to_erase``.

    ``keys_to_erase`` must have one column; ``key_cols`` lists the envelope columns that can reference that key.
    The rare envelopes that reference multiple keys are resolved first, so the wide log is joined only once.
    """
    (key,) = keys_to_erase.columns
    keyed_df = envelopes.withColumn(
        "_mentions", F.array_distinct(F.array_compact(F.array(*key_cols)))
    )
    multi_key_df = keyed_df.filter(
        F.array_min(F.array(*key_cols)) < F.array_max(F.array(*key_cols))
    )
    exploded_df = (
        multi_key_df.select("_mentions")
        .distinct()
        .withColumn(key, F.explode("_mentions"))
    )
    matched_df = (
        lookup_join(exploded_df, keys_to_erase, [key], "left_semi")
        .select("_mentions")
        .distinct()
    )
    erasure_lookup = materialize(
        matched_df.union(keys_to_erase.select(F.array(key))).withColumn(
            "erased", F.lit(True)
        )
    )

    def redact(image_col: str) -> Column:
        image = F.col(image_col)
        for field in personal_fields:
            image = image.withField(
                field, F.when(F.isnull("erased"), F.col(image_col)[field])
            )
        return image

    return (
        lookup_join(keyed_df, erasure_lookup, ["_mentions"])
        .withColumns(
            {
                "before": redact("before"),
                "after": redact("after"),
                "erased": F.isnotnull("erased"),
            }
        )
        .select(*envelopes.columns, "erased")
    )
