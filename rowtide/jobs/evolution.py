"""Schema evolution: propagate source schema changes to a target table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rowtide.envelope import CapturedTable
from rowtide.lake.keyed import KeyedTable
from rowtide.sources.topic import (
    SchemaRegistry,
    split_by_schema,
    decode_topic_envelopes,
)
from rowtide.streaming.merging import OrderSafeMergeJob


def merge_schema_versions(
    messages: DataFrame,
    registry: SchemaRegistry,
    name: str,
    keys: Sequence[str],
    root: str,
) -> KeyedTable:
    """Merge an archived topic into an order-safe target, one schema version at a time.

    Before each version, new columns are added to the target and numeric types are widened, without a rewrite.
    The merge handles out-of-order changes, so versions may overlap in time. An interrupted run is safe to rerun.
    """
    spark = messages.sparkSession
    seen_schemas = SchemaRegistry({}, {})
    target = KeyedTable(spark, root)
    for schema_id, version_messages in split_by_schema(messages, registry).items():
        seen_schemas.envelopes[schema_id] = registry.envelopes[schema_id]
        table = CapturedTable.from_log(
            name, seen_schemas.envelope_type, keys
        ).with_wide_positions()
        if target.exists():
            target.widen(table.row_schema)
        OrderSafeMergeJob(spark, table, root).backfill(
            [decode_topic_envelopes(version_messages, seen_schemas)],
            f"schema-{schema_id}",
        )
    return target
