"""The log position of a change, stored in the envelope's ``seq`` column.

A position is a long when it fits in one. Otherwise it is a *wide* position: a struct that sorts field by field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WIDE_POSITION_SCHEMA = (
    StructType()
    .add("offset", "long")
    .add("partition", "long")
    .add("file", "string")
    .add("row", "long")
)

_PARTITIONS_PER_OFFSET = 65536
# Sink connectors name files TOPIC+PARTITION+STARTOFFSET, followed by the file extensions.
_CONNECTOR_FILE_NAME_PATTERN = r"\+(\d+)\+(\d+)\.[^+]*\z"


def position_in_topic(
    offset: Column | str = "msg_offset", partition: Column | str = "msg_partition"
) -> Column:
    """Pack a message's offset (high bits) and partition (low bits) into a long; null if they do not fit."""
    partition = F.col(partition) if isinstance(partition, str) else partition
    packed = F.try_add(F.try_multiply(offset, F.lit(_PARTITIONS_PER_OFFSET)), partition)
    return F.when(partition.between(0, _PARTITIONS_PER_OFFSET - 1), packed)


def wide_position_in_topic() -> Column:
    """Return a wide position ordered by message offset, then partition, without the size limits of packing."""
    return _build_wide_position(F.col("msg_offset"), F.col("msg_partition"))


def position_in_files() -> Column:
    """Return a Parquet row's position: ``seq``, falling back to the file name's start offset plus the row index.

    A row with neither fails the job, since an arbitrary position could put changes out of order.
    """
    error_message = F.concat(
        "_metadata.file_path",
        F.lit(" has no positions that fit one number; use wide positions"),
    )
    return F.coalesce(
        "seq",
        position_in_topic(*_position_from_file_name()),
        F.raise_error(error_message),
    )


def wide_position_in_files() -> Column:
    """Return a Parquet row's wide position from the first available of message offset, ``seq`` and file name offset.

    Files with none of these are ordered by modification time, then by path.
    """
    mtime_ms = F.unix_millis("_metadata.file_modification_time")
    fallback = _build_wide_position(
        mtime_ms, None, F.col("_metadata.file_path"), F.col("_metadata.row_index")
    )
    return F.coalesce(
        wide_position_in_topic(),
        _build_wide_position(F.col("seq")),
        _build_wide_position(*_position_from_file_name()),
        fallback,
    )


def _position_from_file_name() -> tuple[Column, Column]:
    partition, start_offset = (
        F.regexp_extract("_metadata.file_name", _CONNECTOR_FILE_NAME_PATTERN, group)
        for group in (1, 2)
    )
    return F.try_add(
        start_offset.try_cast("long"), F.col("_metadata.row_index")
    ), partition.try_cast("long")


def _build_wide_position(
    offset: Column,
    partition: Column | None = None,
    file_path: Column | None = None,
    row_index: Column | None = None,
) -> Column:
    return F.when(
        offset.isNotNull(),
        F.struct(*map(F.lit, (offset, partition, file_path, row_index))).cast(
            WIDE_POSITION_SCHEMA
        ),
    )
