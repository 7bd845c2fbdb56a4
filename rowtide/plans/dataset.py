"""Table definitions, readers and reference timestamps shared by the plans."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructType

from rowtide.envelope import CapturedTable
from rowtide.functions.times import epoch_ms
from rowtide.jobs.progress import ProgressTable
from rowtide.lake.keyed import KeyedTable
from rowtide.operators.merge import target_schema
from rowtide.operators.offsets import get_stored_watermark
from rowtide.operators.quality import SourceLimits
from rowtide.sources.landed import stream_landed
from rowtide.sources.replay import deliver, split_by_arrival
from rowtide.sources.topic import MESSAGE_COLUMNS, REGISTRY_COLUMNS
from rowtide.streaming.runner import MicroBatchJob

CUSTOMERS = CapturedTable(
    "customers", StructType().add("ID", "long").add("NAME", "string"), ("ID",)
)
ACCOUNTS = CapturedTable(
    "accounts",
    StructType()
    .add("CUSTOMER_ID", "long")
    .add("ACCOUNT_NO", "long")
    .add("STATUS", "string")
    .add("CURRENCY", "string")
    .add("BALANCE", DecimalType(18, 2))
    .add("NOTE", "string"),
    ("CUSTOMER_ID", "ACCOUNT_NO"),
)
LOGS = {CUSTOMERS.name: "change_log", ACCOUNTS.name: "account_log"}
# Column size limits of the customers table in the source database.
CUSTOMER_LIMITS = SourceLimits(digits={"ID": 9}, text_bytes={"NAME": 50})

LOG_START_MS = epoch_ms("2024-12-26")
LOG_END_MS = epoch_ms("2025-01-09")
# The logs are replayed in three deliveries, split at these arrival times.
DELIVERY_BOUNDARIES_MS = (epoch_ms("2025-01-01"), epoch_ms("2025-01-05"))
# The stored target table has been loaded up to this timestamp.
TARGET_LOADED_MS = epoch_ms("2025-01-05")
# Timestamp of the source table snapshot.
SOURCE_READ_MS = epoch_ms("2025-01-10")

_CUSTOMER = CUSTOMERS.image.simpleString()
_ACCOUNT = ACCOUNTS.image.simpleString()
SCHEMAS = {
    "change_log": f"""
        seq BIGINT, key_id BIGINT, before {_CUSTOMER}, after {_CUSTOMER}, op STRING, ts_ms BIGINT,
        source STRUCT<ts_ms: BIGINT, txId: STRING>, record_ts TIMESTAMP
    """,
    "account_log": f"seq BIGINT, before {_ACCOUNT}, after {_ACCOUNT}, op STRING, ts_ms BIGINT, record_ts TIMESTAMP",
    "topic_messages": MESSAGE_COLUMNS,
    "registry_schemas": REGISTRY_COLUMNS,
    "account_messages": MESSAGE_COLUMNS,
    "shared_schemas": REGISTRY_COLUMNS,
    "consumer_commits": "group_name STRING, msg_partition INT, committed_offset BIGINT, commit_ts TIMESTAMP",
    "json_lines": "object_key STRING, line_no BIGINT, body STRING",
    "source_customers": "id BIGINT, name STRING",
    "source_exports": "id BIGINT, name STRING, export_ts TIMESTAMP",
    "target_customers": "id BIGINT, name STRING, last_updated TIMESTAMP",
    "cdc_watermark": "table_name STRING, last_ts BIGINT",
    "lineage_events": """
        run_id STRING, event_type STRING, event_ts TIMESTAMP, job_name STRING,
        inputs ARRAY<STRING>, outputs ARRAY<STRING>, rows_written BIGINT
    """,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_log(
    spark: SparkSession, data_dir: str, table: CapturedTable, with_source: bool = False
) -> DataFrame:
    """Read a table's change log with its envelope schema. The large, rarely needed ``source`` struct is opt-in."""
    change_log = spark.read.schema(table.envelope_schema).parquet(
        table_path(data_dir, LOGS[table.name])
    )
    return change_log if with_source else change_log.drop("source")


def read_watermark(spark: SparkSession, data_dir: str, table: CapturedTable) -> int:
    """Return the timestamp up to which a table's changes are considered applied, or 0 if none is stored."""
    return get_stored_watermark(
        read_table(spark, data_dir, "cdc_watermark"), table.name
    )


def create_working_target(
    spark: SparkSession, data_dir: str, work_dir: str
) -> KeyedTable:
    """Create a writable table initialized from ``target_customers``. Writes do not affect the original."""
    target = KeyedTable.declare(
        spark,
        f"{work_dir}/target",
        target_schema(CUSTOMERS),
        CUSTOMERS.keys,
        buckets=None,
    )
    target.adopt(table_path(data_dir, "target_customers"))
    return target


def create_working_progress(
    spark: SparkSession, data_dir: str, work_dir: str
) -> ProgressTable:
    """Create a writable progress table initialized from ``cdc_watermark``. Writes do not affect the original."""
    progress = ProgressTable(spark, f"{work_dir}/progress")
    progress.rows.adopt(table_path(data_dir, "cdc_watermark"))
    return progress


def split_into_deliveries(log: DataFrame) -> Iterator[DataFrame]:
    return split_by_arrival(log, DELIVERY_BOUNDARIES_MS)


def stream_deliveries(
    log: DataFrame,
    landing_dir: str,
    boundaries_ms: Sequence[int] = DELIVERY_BOUNDARIES_MS,
) -> Iterator[DataFrame]:
    """Land a log one delivery at a time, yielding after each a stream whose next micro-batch is that delivery."""
    for _ in deliver(log, landing_dir, boundaries_ms):
        yield stream_landed(
            log.sparkSession, landing_dir, log.schema, files_per_batch=None
        )


def replay(job: MicroBatchJob, work_dir: str, *logs: DataFrame) -> None:
    """Replay full logs through a streaming job, which stops after each delivery and resumes from its checkpoint."""
    sources = (
        stream_deliveries(log, f"{work_dir}/landed-{i}")
        for i, log in enumerate(logs, start=1)
    )
    for streams in zip(*sources, strict=True):
        job.catch_up(*streams, checkpoint=f"{work_dir}/checkpoint")
