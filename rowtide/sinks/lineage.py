"""Record job runs as lineage events that ``operators.lineage`` can query."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.files import FileSystemClient
from rowtide.lake.versioned import VersionedTable
from rowtide.workspace import create_empty_df

_EVENT_COLUMNS = """
    run_id STRING, event_type STRING, event_ts TIMESTAMP, job_name STRING,
    inputs ARRAY<STRING>, outputs ARRAY<STRING>, rows_written BIGINT
"""


@dataclass
class LineageRun:
    """Metadata for a job run. The job sets ``rows_written`` once the count is available."""

    job_name: str
    inputs: Sequence[str]
    outputs: Sequence[str]
    rows_written: int | None = None
    run_id: str = field(default_factory=lambda: str(uuid4()))


class LineageLog:
    """A log of run events, stored as one small JSON file per event.

    Writing an event does not launch a Spark job, so failures are recorded even when no executors are available.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._files = FileSystemClient(spark, path)

    @contextmanager
    def record(
        self,
        job_name: str,
        inputs: Sequence[str],
        outputs: Sequence[str],
        tables: Sequence[VersionedTable] = (),
    ) -> Iterator[LineageRun]:
        """Emit START on entry, then COMPLETE on success, FAIL on an error or ABORT on an interrupt.

        If ``tables`` is given, ``rows_written`` is the row count of the new files the block commits to them.
        """
        run = LineageRun(job_name, inputs, outputs)
        start_heads = [table.head() for table in tables]
        self.emit(run, "START")
        try:
            yield run
            if tables:
                run.rows_written = sum(
                    map(VersionedTable.rows_written_since, tables, start_heads)
                )
        except BaseException as error:
            self.emit(run, "FAIL" if isinstance(error, Exception) else "ABORT")
            raise
        self.emit(run, "COMPLETE")

    def emit(self, run: LineageRun, event_type: str) -> None:
        now = datetime.now(UTC)
        event = {**asdict(run), "event_type": event_type, "event_ts": now.isoformat()}
        self._files.create_text(
            f"{self.path}/{now:%Y-%m-%d}/{uuid4().hex}.json", json.dumps(event) + "\n"
        )

    def events(self) -> DataFrame:
        schema = StructType.fromDDL(_EVENT_COLUMNS)
        if not self._files.exists(self.path):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).json(self.path, recursiveFileLookup=True)
