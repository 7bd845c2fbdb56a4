"""Encode structs as Avro in the schema registry wire format using only built-in expressions; the inverse of ``avro``."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from rowtide.functions.avro import Shape, header, shape_of


def to_framed_avro(
    record: Column, record_type: StructType, schema_id: int, schema: Any
) -> Column:
    """Encode each record as a framed Avro message, or null if a required value is null or a number overflows.

    Fields are matched by name. Fields not in the Avro schema are dropped, and optional fields may be missing.
    """
    return F.concat(
        F.lit(header(schema_id)), _encode_value(record, record_type, shape_of(schema))
    )


def _encode_value(value: Column, value_type: DataType, shape: Shape) -> Column:
    if isinstance(shape, list):
        non_null_index = 1 - shape.index("null")
        encoded = F.concat(
            _encode_union_index(non_null_index),
            _encode_value(value, value_type, shape[non_null_index]),
        )
        return F.when(
            value.isNull(), _encode_union_index(1 - non_null_index)
        ).otherwise(encoded)
    if isinstance(shape, dict):
        return F.concat(
            *(
                _encode_field(value, value_type, name, field)
                for name, field in shape.items()
            )
        )
    if shape in ("string", "bytes"):
        data = value.cast("binary")
        return F.concat(_encode_varint(F.octet_length(data)), data)
    if shape in ("int", "long"):
        return _encode_varint(value.try_cast(shape))
    if shape == "boolean":
        return F.when(value, b"\1").when(~value, b"\0")
    raise ValueError(f"cannot encode the Avro type {shape}")


def _encode_field(
    record: Column, record_type: StructType, name: str, shape: Shape
) -> Column:
    if name in record_type.names:
        return _encode_value(record[name], record_type[name].dataType, shape)
    if isinstance(shape, list):
        return _encode_union_index(shape.index("null"))
    raise ValueError(f"the schema requires a field {name}")


def _encode_union_index(index: int) -> Column:
    return F.lit(bytes([2 * index]))


def _encode_varint(number: Column) -> Column:
    """Encode a zigzag varint: seven bits per byte, least significant first, plus a continuation bit."""
    zigzag = F.shiftleft(number.cast("long"), 1).bitwiseXOR(
        F.shiftright(number.cast("long"), 63)
    )
    size = ((F.length(F.bin(zigzag)) + 6) / 7).cast("int")

    def encode_byte_at(bits: Column, index: Column) -> Column:
        shifted = F.call_function("shiftrightunsigned", bits, 7 * index)
        return _encode_byte(
            F.when(F.shiftrightunsigned(shifted, 7) == 0, shifted).otherwise(
                shifted.bitwiseAND(127) + 128
            )
        )

    varint = F.aggregate(
        F.transform(F.array_repeat(zigzag, size), encode_byte_at),
        F.lit(b""),
        lambda acc, x: F.concat(acc, x),
    )
    # Fast path: most values are short string lengths, which fit in one byte and need no loop.
    return F.when(number.between(0, 63), _encode_byte(2 * number)).otherwise(varint)


def _encode_byte(value: Column) -> Column:
    return F.substring(F.lit(bytes(range(256))), value.cast("int") + 1, 1)
