"""Typed access to JSON text in which any field may have the wrong type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

# JSON objects may contain duplicate keys; the last value is used.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def parse_json_strict(text: Column) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is parsed as
    ``[text, checksum]``: the checksum is the second element only if there is no trailing content.
    """
    checksum = F.xxhash64(text)
    pair = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]"))
    )
    is_single_value = F.try_variant_get(pair, "$[1]", "bigint") == checksum
    return F.when(is_single_value, F.try_variant_get(pair, "$[0]", "variant"))


def extract_typed_field(document: Column, path: str, data_type: DataType) -> Column:
    """Return the value at ``path`` as ``data_type``, or null if it cannot be cast unambiguously.

    Strings must be JSON strings. Integers must be JSON integers or digit strings, and must be in range:
    truncating a fractional key would apply the change to the wrong row.
    """
    value = F.try_variant_get(document, path, "variant")
    variant_type = F.schema_of_variant(value)
    text = F.when(variant_type == "STRING", value.cast("string"))
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        parsed_int = F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast(data_type))
        return F.when(variant_type == "BIGINT", value.try_cast(data_type)).otherwise(
            parsed_int
        )
    return value.try_cast(data_type)
