"""An append-only table of deduplicated change events, for streams that need their full history."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.functions.buckets import bucket_sql
from rowtide.functions.times import DAY_MS
from rowtide.jobs.compaction import compact_crowded
from rowtide.lake.versioned import Commit, WriterPosition, VersionedTable
from rowtide.operators.skew import join_on_keys, lookup_join
from rowtide.workspace import cached

# Each day adds one directory per bucket, so journals default to fewer buckets than other tables.
JOURNAL_BUCKETS = 4
# Spark's partition directory name for rows with a null timestamp.
_NULL_DAY_PARTITION = "day_no=__HIVE_DEFAULT_PARTITION__"


class Journal(VersionedTable):
    """Change events partitioned by hash bucket of the key and day of ``ts_ms``.

    Duplicates can arrive arbitrarily late, so no watermark can bound the deduplication state. A duplicate has
    the same key and timestamp as its original, though, so a batch is only checked against partitions it touches.
    """

    @classmethod
    def declare(
        cls,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        buckets: int = JOURNAL_BUCKETS,
    ) -> Self:
        layout = {
            "bucket": bucket_sql(schema, keys, buckets),
            "day_no": f"ts_ms div {DAY_MS}",
        }
        return cls(spark, root).create(schema, layout, sort_by=keys)

    def admit(self, rows: DataFrame, position: WriterPosition) -> DataFrame:
        """Append and return the rows not already stored. Replaying the last batch returns the same rows."""
        if not self.head().holds(position):
            head = compact_crowded(self)
            self._append_unseen(
                head, self._conform(head.struct(), rows).distinct(), position
            )
        version = self.head().version
        return self.read_appended(version - 1, version)

    def read_around_admitted(self, before_ms: int, after_ms: int | None) -> DataFrame:
        """Read previously stored entries for the last batch's keys, covering at least the window around each new entry.

        If ``after_ms`` is None, the window has no upper bound. Partitions of other buckets and days are pruned.
        """
        head = self.head()
        previous = self.commit_at(head.version - 1)
        new_days_by_bucket = defaultdict(list)
        for name in head.changed_since(previous):
            bucket, day = _parse_bucket_and_day(name)
            new_days_by_bucket[bucket].append(day)
        days_before = math.ceil(before_ms / DAY_MS)
        days_after = math.inf if after_ms is None else math.ceil(after_ms / DAY_MS)

        def is_in_window(bucket: str, day: int) -> bool:
            return any(
                -days_before <= day - new_day <= days_after
                for new_day in new_days_by_bucket[bucket]
            )

        window_partitions = [
            name
            for name in previous.partitions
            if is_in_window(*_parse_bucket_and_day(name))
        ]
        keys = (
            self.read_appended(previous.version, head.version)
            .select(*head.sort_by)
            .distinct()
        )
        entries = self.read_partitions(window_partitions, previous.version)
        return lookup_join(entries, keys, head.sort_by, "left_semi").select(
            *entries.columns
        )

    def _append_unseen(
        self, head: Commit, distinct_rows: DataFrame, position: WriterPosition
    ) -> Commit:
        """Append rows not already stored. Rows whose day is not yet in the journal skip the duplicate check."""
        days = {
            _parse_bucket_and_day(name)[1]
            for name in head.partitions
            if not name.endswith(_NULL_DAY_PARTITION)
        }
        if not days:
            return self.append(distinct_rows, position)
        is_stored_day = F.expr(
            f"({head.layout['day_no']} IN ({', '.join(map(str, sorted(days)))})) IS TRUE"
        )
        candidates = distinct_rows.filter(is_stored_day)
        row_hash = F.xxhash64(*distinct_rows.columns)
        hashes = candidates.select(
            *dict.fromkeys([*head.sort_by, "ts_ms"]), row_hash.alias("_hash")
        )
        with cached(distinct_rows), cached(hashes):
            stored = self.read_partitions(head.partitions_of(hashes))
            # Spark now knows the size of the hashes. If small, they are broadcast to filter stored rows without a shuffle.
            hash_matches = stored.join(
                hashes.select("_hash"), row_hash == F.col("_hash"), "left_semi"
            )
            new_rows = join_on_keys(
                candidates, hash_matches, stored.columns, "left_anti", null_safe=True
            )
            return self.append(
                distinct_rows.filter(~is_stored_day).union(new_rows), position
            )


def _parse_bucket_and_day(partition: str) -> tuple[str, int]:
    bucket, day = partition.split("/day_no=")
    return bucket, int(day)
