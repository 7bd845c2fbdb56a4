"""The CDC envelope: before and after row images, the operation and its timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from rowtide.functions.positions import WIDE_POSITION_SCHEMA

# Envelope operation codes: create, update, delete and snapshot read.
WRITE_OPS = ("c", "u", "d")
ALL_OPS = ("c", "u", "d", "r")

# Changes are ordered by capture time, with the log position as the tiebreaker.
TIME_ORDER = ("ts_ms", "seq")

_SOURCE_METADATA_SCHEMA = StructType(
    [StructField("ts_ms", LongType()), StructField("txId", StringType())]
)


@dataclass(frozen=True)
class CapturedTable:
    """A source table whose changes are captured.

    ``image`` is the row schema as it appears in the envelopes and ``key_fields`` is its primary key.
    Derived tables use the same column names in lowercase. ``position`` is the data type of ``seq``.
    """

    name: str
    image: StructType
    key_fields: tuple[str, ...]
    position: DataType = LongType()

    def __post_init__(self) -> None:
        if not self.key_fields or not set(self.key_fields) <= set(self.image.names):
            raise ValueError(
                f"key {self.key_fields} must be among the fields {self.image.names}"
            )

    @classmethod
    def from_log(
        cls,
        name: str,
        log_schema: StructType,
        keys: Sequence[str],
        value_fields: Sequence[str] | None = None,
    ) -> CapturedTable:
        """Derive the column types from a log's after image; ``value_fields`` defaults to all non-key fields."""
        image = log_schema["after"].dataType
        if value_fields is not None:
            image = StructType([image[field] for field in (*keys, *value_fields)])
        return cls(name, image, tuple(keys))

    def narrowed_to(self, *value_fields: str) -> CapturedTable:
        """Return a copy with only the key fields and the given value fields."""
        return replace(
            self,
            image=StructType(
                [self.image[field] for field in (*self.key_fields, *value_fields)]
            ),
        )

    def with_wide_positions(self) -> CapturedTable:
        """Return a copy that uses struct positions, for logs whose positions may not fit in a long."""
        return replace(self, position=WIDE_POSITION_SCHEMA)

    @property
    def value_fields(self) -> list[str]:
        return [field for field in self.image.names if field not in self.key_fields]

    @property
    def keys(self) -> list[str]:
        return [field.lower() for field in self.key_fields]

    @property
    def values(self) -> list[str]:
        return [field.lower() for field in self.value_fields]

    @property
    def row_schema(self) -> StructType:
        """The target row schema: key columns followed by value columns."""
        fields = (*self.key_fields, *self.value_fields)
        return StructType(
            [StructField(field.lower(), self.image[field].dataType) for field in fields]
        )

    @property
    def envelope_schema(self) -> StructType:
        """The declared schema of landed files. Columns missing from a file are read as null."""
        return StructType(
            [
                StructField("seq", self.position),
                StructField("before", self.image),
                StructField("after", self.image),
                StructField("op", StringType()),
                StructField("ts_ms", LongType()),
                StructField("source", _SOURCE_METADATA_SCHEMA),
                StructField("record_ts", TimestampType()),
            ]
        )
