"""Fault injection helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import count
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rowtide.lake.versioned import Commit, VersionedTable

_INJECTED_CRASH_MESSAGE = "crash staged by the test"


def run_crashing_after_every_commit(action: Callable[[], object]) -> int:
    """Inject a crash after each commit and retry ``action`` until it makes no new commit. Return the crash count."""
    original_publish = VersionedTable._publish

    def publish_and_crash(table: VersionedTable, commit: Commit) -> Commit:
        original_publish(table, commit)
        raise OSError(_INJECTED_CRASH_MESSAGE)

    with patch.object(VersionedTable, "_publish", publish_and_crash):
        for crash_count in count():
            assert crash_count < 10, "the job commits the same work again"
            try:
                action()
            except Exception as error:
                if _INJECTED_CRASH_MESSAGE not in str(error):
                    raise
            else:
                return crash_count


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted all of its output."""

    def yield_then_fail_once(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("task failure staged by the test")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def corrupt_other_buckets(tables: Iterable[VersionedTable], spared: int) -> None:
    """Corrupt the data files of every bucket except ``spared``, so that any job reading them fails."""
    files = [
        file
        for table in tables
        for file in table.read().inputFiles()
        if f"/bucket={spared}/" not in file
    ]
    assert files
    for file in files:
        Path(urlparse(file).path).write_text("not Parquet")
