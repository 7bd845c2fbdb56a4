"""Backfill daily snapshots of a captured table from its change log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowtide.envelope import CapturedTable
from rowtide.functions.times import DAY_MS, to_datetime
from rowtide.lake.versioned import VersionedTable
from rowtide.operators.changes import row_changes
from rowtide.operators.history import end_of_day_states

_ROWS_PER_FILE = 5_000_000


def backfill_days(
    envelopes: DataFrame, table: CapturedTable, root: str, start_ms: int, end_ms: int
) -> VersionedTable:
    """Write the end-of-day snapshot for each UTC day in the range to its ``day=YYYY-MM-DD`` partition.

    Rerunning a range overwrites its partitions in a single commit and leaves all others unchanged.
    """
    if start_ms % DAY_MS or end_ms % DAY_MS or end_ms <= start_ms:
        raise ValueError("the range must run from one UTC midnight to a later one")
    states = end_of_day_states(row_changes(envelopes, table), table, start_ms, end_ms)
    snapshots = VersionedTable(envelopes.sparkSession, root).create(
        states.schema, {"day": "snapshot_day"}, table.keys
    )
    partitions = [
        f"day={to_datetime(day_ms):%Y-%m-%d}"
        for day_ms in range(start_ms, end_ms, DAY_MS)
    ]
    # Every task holds rows for every day. Repartitioning by day would shuffle one copy of the table per day.
    snapshots.replace_partitions(states, partitions, rows_per_file=_ROWS_PER_FILE)
    return snapshots
