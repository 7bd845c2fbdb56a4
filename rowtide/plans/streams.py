"""Streaming plans that maintain tables derived from the change streams.

Each plan replays its logs as a series of deliveries. The job stops after each one and resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.plans.dataset import (
    ACCOUNTS,
    CUSTOMERS,
    SOURCE_READ_MS,
    TARGET_LOADED_MS,
    stream_deliveries,
    read_log,
    read_table,
    replay,
    table_path,
)
from rowtide.sinks.landing import land_once
from rowtide.sources.landed import get_next_position
from rowtide.sources.snapshots import snapshot_envelopes
from rowtide.streaming.aggregates import StateTables, create_hourly_volume_job
from rowtide.streaming.clean import read_clean_stream, start_clean_stream
from rowtide.streaming.journaled import (
    EditSessionsJob,
    HistoryJob,
    RecreatedKeysJob,
    RedeliveryFilter,
)
from rowtide.streaming.read_models import JoinedViewJob, TotalsJob
from rowtide.workspace import new_workspace


def stream_clean_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean stream for downstream jobs: flattened changes with an event time, bucketed by id."""
    work_dir = new_workspace(spark, "clean")
    for envelopes in stream_deliveries(
        read_log(spark, data_dir, CUSTOMERS), f"{work_dir}/landed"
    ):
        query = start_clean_stream(
            envelopes,
            CUSTOMERS,
            f"{work_dir}/clean",
            f"{work_dir}/checkpoint",
            interval=None,
        )
        query.awaitTermination()
    return read_clean_stream(spark, f"{work_dir}/clean", CUSTOMERS).drop("bucket")


def _build_state_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    work_dir = new_workspace(spark, "state")
    state_tables = StateTables(
        spark, CUSTOMERS, f"{work_dir}/state", parts=[] if name == "current" else [name]
    )
    for envelopes in stream_deliveries(
        read_log(spark, data_dir, CUSTOMERS), f"{work_dir}/landed"
    ):
        state_tables.catch_up(envelopes)
    return state_tables.tables[name].read()


def stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known name, op and timestamp, by log position, of every customer in the log."""
    return _build_state_table(spark, data_dir, "current")


def stream_live_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the export table of customers whose latest op is a create or update. Any other op removes the row."""
    return _build_state_table(spark, data_dir, "live")


def stream_deleted_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit table of customers whose latest op is a delete. Customers that reappear are removed."""
    return _build_state_table(spark, data_dir, "deleted")


def replay_after_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the current state after a mid-stream reset by replaying the full log followed by a fresh snapshot."""
    work_dir = new_workspace(spark, "reset")
    change_log = read_log(spark, data_dir, CUSTOMERS)
    state_tables = StateTables(
        spark, CUSTOMERS, f"{work_dir}/state", parts=[], database=""
    )
    deliveries = stream_deliveries(change_log, f"{work_dir}/landed", [TARGET_LOADED_MS])
    state_tables.catch_up(next(deliveries))

    state_tables.reset()
    next_seq = get_next_position(spark, table_path(data_dir, "change_log"))
    snapshot = snapshot_envelopes(
        read_table(spark, data_dir, "source_customers"),
        CUSTOMERS,
        SOURCE_READ_MS,
        next_seq,
    )
    land_once(snapshot, f"{work_dir}/landed/snapshot-{SOURCE_READ_MS}")
    state_tables.catch_up(next(deliveries))
    return state_tables.views["current"].read()


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by event hour and op for a live dashboard, including arbitrarily late arrivals."""
    work_dir = new_workspace(spark, "volume")
    job = create_hourly_volume_job(spark, CUSTOMERS, f"{work_dir}/volume")
    replay(job, work_dir, read_log(spark, data_dir, CUSTOMERS))
    return job.target.read()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the change stream, regardless of how late a redelivery arrives."""
    work_dir = new_workspace(spark, "once")
    job = RedeliveryFilter(spark, CUSTOMERS, f"{work_dir}/changes")
    replay(job, work_dir, read_log(spark, data_dir, CUSTOMERS, with_source=True))
    return job.journal.read()


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's writes with a 30-minute inactivity gap, so a cache refreshes once per session."""
    work_dir = new_workspace(spark, "sessions")
    job = EditSessionsJob(spark, CUSTOMERS, f"{work_dir}/edits")
    replay(job, work_dir, read_log(spark, data_dir, CUSTOMERS))
    return job.sessions.read().drop("last_seq")


def stream_recreated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on ids recreated within a day of a delete, for which the three-clause merge can keep a stale name."""
    work_dir = new_workspace(spark, "recreated")
    job = RecreatedKeysJob(spark, CUSTOMERS, f"{work_dir}/recreated")
    replay(job, work_dir, read_log(spark, data_dir, CUSTOMERS))
    return job.alerts.read()


def stream_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each account's status and currency, correcting it as late changes arrive."""
    work_dir = new_workspace(spark, "history")
    job = HistoryJob(
        spark, ACCOUNTS.narrowed_to("STATUS", "CURRENCY"), f"{work_dir}/accounts"
    )
    replay(job, work_dir, read_log(spark, data_dir, job.table))
    return job.history.read()


def stream_balance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total balance of live accounts by status and currency."""
    work_dir = new_workspace(spark, "totals")
    accounts = ACCOUNTS.narrowed_to("STATUS", "CURRENCY", "BALANCE")
    job = TotalsJob(
        spark,
        accounts,
        f"{work_dir}/balances",
        group_by=["status", "currency"],
        amount="balance",
    )
    replay(job, work_dir, read_log(spark, data_dir, accounts))
    return job.totals.read().withColumnsRenamed(
        {"row_count": "accounts", "total": "total_balance"}
    )


def stream_joined_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join live accounts to the names of their live customers, updating the view when either table changes."""
    work_dir = new_workspace(spark, "joined")
    job = JoinedViewJob(
        spark,
        ACCOUNTS.narrowed_to("STATUS", "BALANCE"),
        CUSTOMERS,
        ["customer_id"],
        f"{work_dir}/view",
    )
    replay(
        job,
        work_dir,
        read_log(spark, data_dir, job.child),
        read_log(spark, data_dir, job.parent),
    )
    return job.joined.read().select(
        "customer_id", "account_no", "name", "status", "balance"
    )
