"""A simple reference Avro codec, written from the specification, used to verify the library's decoder."""

from __future__ import annotations

import io
import struct
from collections.abc import Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from typing import Any

_FIXED_WIDTH_FORMATS = {"float": "<f", "double": "<d", "boolean": "B"}
# Epoch and unit of each temporal logical type.
_TEMPORAL_ORIGINS_AND_UNITS = {
    "date": (date(1970, 1, 1), timedelta(days=1)),
    "timestamp-millis": (datetime(1970, 1, 1, tzinfo=UTC), timedelta(milliseconds=1)),
    "timestamp-micros": (datetime(1970, 1, 1, tzinfo=UTC), timedelta(microseconds=1)),
}


def record(name: str, **fields: Any) -> dict[str, Any]:
    return {
        "type": "record",
        "name": name,
        "fields": [
            {"name": field_name, "type": field_type}
            for field_name, field_type in fields.items()
        ],
    }


def envelope(**image: Any) -> dict[str, Any]:
    before = ["null", record("Value", **image)]
    return record(
        "Envelope",
        before=before,
        after=["null", "Value"],
        op="string",
        ts_ms=["null", "long"],
    )


_NULLABLE_STRING = ["null", "string"]
KEY_SCHEMAS = {1: record("Key", ID="long")}
ENVELOPE_SCHEMAS = {
    2: envelope(ID="int", NAME=_NULLABLE_STRING),
    3: envelope(ID="int", NAME=_NULLABLE_STRING, EMAIL=_NULLABLE_STRING),
    4: envelope(ID="long", EMAIL=_NULLABLE_STRING, NAME=_NULLABLE_STRING),
}


def nullable_logical_type(
    base_type: str, logical_type: str, **attributes: int
) -> list[Any]:
    return ["null", {"type": base_type, "logicalType": logical_type, **attributes}]


def _envelope_with_source(**image: Any) -> dict[str, Any]:
    schema = envelope(**image)
    schema["fields"].insert(
        2,
        {
            "name": "source",
            "type": record(
                "Source", table="string", ts_ms="long", txId=_NULLABLE_STRING
            ),
        },
    )
    return schema


_ACCOUNT_FIELDS = {
    "CUSTOMER_ID": "int",
    "ACCOUNT_NO": "int",
    "STATUS": _NULLABLE_STRING,
    "BALANCE": nullable_logical_type("bytes", "decimal", precision=12, scale=2),
    "CHANGED_AT": nullable_logical_type("long", "timestamp-millis"),
    "NOTE": _NULLABLE_STRING,
}
# Schemas by subject, oldest version first.
SHARED_SCHEMAS = {
    "accounts-key": {
        11: record("Key", CUSTOMER_ID="int", ACCOUNT_NO="int"),
        16: record("Key", CUSTOMER_ID="long", ACCOUNT_NO="long"),
    },
    "accounts-value": {
        12: _envelope_with_source(**_ACCOUNT_FIELDS),
        20: _envelope_with_source(
            **_ACCOUNT_FIELDS,
            CURRENCY=_NULLABLE_STRING,
            OPENED_ON=nullable_logical_type("int", "date"),
        ),
        17: _envelope_with_source(
            CUSTOMER_ID="long",
            ACCOUNT_NO="long",
            CURRENCY=_NULLABLE_STRING,
            STATUS=_NULLABLE_STRING,
            OPENED_ON=nullable_logical_type("int", "date"),
            BALANCE=nullable_logical_type("bytes", "decimal", precision=20, scale=4),
            CHANGED_AT=nullable_logical_type("long", "timestamp-micros"),
        ),
    },
    "contacts-value": {
        13: envelope(ID="string", TAGS={"type": "array", "items": "string"}),
        14: envelope(
            ID="string",
            KIND={"type": "enum", "name": "Kind", "symbols": ["HOME", "WORK"]},
        ),
    },
}


def encode_confluent_message(schema_id: int, schema: Any, value: Any) -> bytes:
    return (
        b"\0"
        + schema_id.to_bytes(4, "big")
        + _write(_resolve_named_types(schema, {}), value)
    )


def unframed(
    message: bytes | None, schemas: Mapping[int, Any]
) -> dict[str, Any] | None:
    """Decode a Confluent wire-format message. Return None unless it holds a valid header and exactly one record."""
    if (
        message is None
        or len(message) < 5
        or (schema_id := int.from_bytes(message[:5], "big")) not in schemas
    ):
        return None
    buffer = io.BytesIO(message[5:])
    try:
        value = _read(_resolve_named_types(schemas[schema_id], {}), buffer)
    except (ValueError, OverflowError):
        return None
    return None if buffer.read() else value


def encode_varint(value: int) -> bytes:
    remaining = value * 2 if value >= 0 else -value * 2 - 1
    encoded = bytearray()
    while remaining > 127:
        encoded.append(remaining % 128 + 128)
        remaining //= 128
    return bytes([*encoded, remaining])


def _resolve_named_types(schema: Any, named_types: dict[str, Any]) -> Any:
    if isinstance(schema, list):
        return [_resolve_named_types(branch, named_types) for branch in schema]
    if isinstance(schema, dict) and "logicalType" in schema:
        return schema["type"], schema
    if isinstance(schema, dict):
        named_types[schema["name"]] = {
            field["name"]: _resolve_named_types(field["type"], named_types)
            for field in schema["fields"]
        }
        return named_types[schema["name"]]
    return named_types.get(schema, schema)


def _to_base_type(logical_schema: dict[str, Any], value: Any) -> int | bytes:
    if logical_schema["logicalType"] == "decimal":
        unscaled = int(f"{value:.{logical_schema['scale']}f}".replace(".", ""))
        return unscaled.to_bytes(unscaled.bit_length() // 8 + 1, signed=True)
    epoch, unit = _TEMPORAL_ORIGINS_AND_UNITS[logical_schema["logicalType"]]
    return (value - epoch) // unit


def _from_base_type(logical_schema: dict[str, Any], value: int | bytes) -> Any:
    if logical_schema["logicalType"] == "decimal":
        bound = 10 ** logical_schema["precision"]
        return Decimal(
            f"{_check_range(int.from_bytes(value, signed=True), 1 - bound, bound)}e-{logical_schema['scale']}"
        )
    epoch, unit = _TEMPORAL_ORIGINS_AND_UNITS[logical_schema["logicalType"]]
    return epoch + value * unit


def _write(avro_type: Any, value: Any) -> bytes:
    if isinstance(avro_type, tuple):
        return _write(avro_type[0], _to_base_type(avro_type[1], value))
    if isinstance(avro_type, list):
        branch_index = (
            avro_type.index("null") if value is None else 1 - avro_type.index("null")
        )
        return encode_varint(branch_index) + _write(avro_type[branch_index], value)
    if isinstance(avro_type, dict):
        return b"".join(
            _write(field_type, value.get(name))
            for name, field_type in avro_type.items()
        )
    if avro_type in ("string", "bytes"):
        data = value.encode() if isinstance(value, str) else value
        return encode_varint(len(data)) + data
    if avro_type in _FIXED_WIDTH_FORMATS:
        return struct.pack(_FIXED_WIDTH_FORMATS[avro_type], value)
    return b"" if avro_type == "null" else encode_varint(value)


def _read(avro_type: Any, buffer: io.BytesIO) -> Any:
    if isinstance(avro_type, tuple):
        return _from_base_type(avro_type[1], _read(avro_type[0], buffer))
    if isinstance(avro_type, list):
        return _read(
            avro_type[_check_range(_read("long", buffer), 0, len(avro_type))], buffer
        )
    if isinstance(avro_type, dict):
        return {
            name: _read(field_type, buffer) for name, field_type in avro_type.items()
        }
    if avro_type == "null":
        return None
    if avro_type in ("string", "bytes"):
        data = _read_exact(buffer, _read("long", buffer))
        return data.decode() if avro_type == "string" else data
    if avro_type in _FIXED_WIDTH_FORMATS:
        (value,) = struct.unpack(
            _FIXED_WIDTH_FORMATS[avro_type],
            _read_exact(buffer, struct.calcsize(_FIXED_WIDTH_FORMATS[avro_type])),
        )
        return bool(_check_range(value, 0, 2)) if avro_type == "boolean" else value
    varint_bytes = [_read_exact(buffer, 1)[0]]
    while varint_bytes[-1] > 127:
        varint_bytes.append(_read_exact(buffer, 1)[0])
    _check_range(len(varint_bytes), 1, 11)
    unsigned = sum(byte % 128 * 128**index for index, byte in enumerate(varint_bytes))
    _check_range(unsigned, 0, 2**32 if avro_type == "int" else 2**64)
    return -(unsigned + 1) // 2 if unsigned % 2 else unsigned // 2


def _read_exact(buffer: io.BytesIO, size: int) -> bytes:
    if len(data := buffer.read(size)) != size:
        raise ValueError("the message ends too early")
    return data


def _check_range(value: int, start: int, stop: int) -> int:
    if not start <= value < stop:
        raise ValueError(f"{value} is out of range")
    return value
