"""Parse change files landed as JSON Lines, which may contain malformed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from rowtide.envelope import CapturedTable
from rowtide.functions.json_values import parse_json_strict, extract_typed_field
from rowtide.operators.changes import all_not_null
from rowtide.operators.ordered import KeyedWindow, first_after

# topics/TOPIC/year=YYYY/month=MM/day=DD/hour=HH/TOPIC+PARTITION+STARTOFFSET.json
_OBJECT_KEY_PATTERN = r"\Atopics/([^/+]+)/(year=\d{4}/month=\d\d/day=\d\d/hour=\d\d)/\1\+(\d{1,9})\+(\d{1,18})\.json\z"


def parse_envelopes(
    lines: DataFrame, table: CapturedTable, json_col: str = "body"
) -> DataFrame:
    """Add a ``status`` and the flattened change columns to each line. A type mismatch nulls only that field.

    The status is the first match among tombstone, malformed, no_id, no_op and ok.
    """
    # Wrap the parse in a generator (explode) so it runs once per row instead of being inlined for every field.
    parsed_df = lines.withColumn(
        "_document", F.explode(F.array(parse_json_strict(F.col(json_col))))
    )
    document = F.col("_document")
    fields = {
        field.name.lower(): F.coalesce(
            *(
                extract_typed_field(
                    document, f"$.{image}['{field.name}']", field.dataType
                )
                for image in ("after", "before")
            )
        )
        for field in table.image
    }
    fields["op"] = extract_typed_field(document, "$.op", StringType())
    fields["ts_ms"] = extract_typed_field(document, "$.ts_ms", LongType())
    status = (
        F.when(F.is_variant_null(document), "tombstone")
        .when(document.isNull() | ~F.col(json_col).rlike(r"\A\s*\{"), "malformed")
        .when(~all_not_null(*table.keys), "no_id")
        .when(F.isnull("op"), "no_op")
        .otherwise("ok")
    )
    return parsed_df.withColumns(fields).select(
        *lines.columns, status.alias("status"), *fields
    )


def line_position() -> Column:
    """Return a line's position in its topic, derived from the start offset in its file name and its ``line_no``.

    The object key breaks ties between overlapping files. Lines from files with nonconforming names sort first.
    """
    key_parts = _parse_object_key()
    return F.struct(
        key_parts["start_offset"] + F.col("line_no"),
        key_parts["msg_partition"],
        "object_key",
        "line_no",
    )


def build_object_inventory(lines: DataFrame) -> DataFrame:
    """Return one row per ``object_key`` with its record count, parsed key components and ``gap_after``.

    ``gap_after`` is the number of offsets between the file's last record and the next file in the same topic
    partition: positive for missing offsets, negative for an overlap.
    """
    objects = (
        lines.groupBy("object_key")
        .agg(F.count("*").alias("records"))
        .withColumns(_parse_object_key())
    )
    window = KeyedWindow.sampled(
        objects, ["topic", "msg_partition"], ["start_offset", "object_key"]
    )
    return window.annotate(
        objects, next_start=first_after(F.col("start_offset"))
    ).selectExpr(*objects.columns, "next_start - start_offset - records AS gap_after")


def _parse_object_key() -> dict[str, Column]:
    """Return a ``well_named`` flag and the components of ``object_key``, null if it does not match the pattern."""
    matches_pattern = F.col("object_key").rlike(_OBJECT_KEY_PATTERN)
    column_types = {
        "topic": "string",
        "folder": "string",
        "msg_partition": "int",
        "start_offset": "long",
    }
    return {"well_named": matches_pattern} | {
        name: F.when(
            matches_pattern, F.regexp_extract("object_key", _OBJECT_KEY_PATTERN, group)
        ).cast(data_type)
        for group, (name, data_type) in enumerate(column_types.items(), start=1)
    }
