"""UTC calendar arithmetic on epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

import time
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
# Exclusive upper bound: the first millisecond after the year 9999.
MAX_TIMESTAMP_MS = 253_402_300_800_000

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_ARRIVAL_DATE_SQL = (
    f"date_from_unix_date(int(floor(unix_millis(record_ts) / {DAY_MS})))"
)
# SQL for each partition column in ``year=YYYY/month=MM/day=DD/hour=HH``, derived from the record's arrival time.
HOURLY_LAYOUT = {
    "year": f"string(year({_ARRIVAL_DATE_SQL}))",
    "month": f"lpad(month({_ARRIVAL_DATE_SQL}), 2, '0')",
    "day": f"lpad(day({_ARRIVAL_DATE_SQL}), 2, '0')",
    "hour": f"lpad(pmod(unix_millis(record_ts), {DAY_MS}) div {HOUR_MS}, 2, '0')",
}


def epoch_ms(iso_timestamp: str) -> int:
    """Convert an ISO date or timestamp to epoch milliseconds, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(iso_timestamp)
    return (parsed.replace(tzinfo=parsed.tzinfo or UTC) - _EPOCH) // timedelta(
        milliseconds=1
    )


def now_ms() -> int:
    return time.time_ns() // 1_000_000


def to_datetime(millis: int) -> datetime:
    return _EPOCH + timedelta(milliseconds=millis)


def instant(millis: int) -> Column:
    """Return a timestamp literal for the given epoch milliseconds."""
    return F.timestamp_millis(F.lit(millis))


def floor_to_multiple(number: Column | str, step: int) -> Column:
    """Round ``number`` down to a multiple of ``step``, toward negative infinity."""
    number = F.col(number) if isinstance(number, str) else number
    return number - F.pmod(number, F.lit(step))


def utc_date(millis: Column | str) -> Column:
    return F.date_from_unix_date(
        (floor_to_multiple(millis, DAY_MS) / DAY_MS).cast("int")
    )


def utc_hour(millis: Column | str) -> Column:
    return (F.pmod(millis, F.lit(DAY_MS)) / HOUR_MS).cast("int")


def event_time(millis: str = "ts_ms") -> Column:
    """Return the capture time as a timestamp, or null outside the years 1970 to 9999."""
    return F.when(
        F.col(millis).between(0, MAX_TIMESTAMP_MS - 1), F.timestamp_millis(millis)
    )


def hourly_partition_columns() -> dict[str, Column]:
    return {name: F.expr(sql) for name, sql in HOURLY_LAYOUT.items()}
