"""Guards that make a job safe to schedule every minute: mutual exclusion, retries and timeouts."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from typing import TypeVar
from uuid import uuid4

from pyspark.sql import SparkSession

from rowtide.files import FileSystemClient, SequentialJsonLog
from rowtide.functions.times import MINUTE_MS, now_ms

RUN_TIME_LIMIT_MS = 55 * MINUTE_MS
RETRY_DELAY_SECONDS = 60.0
_CANCEL_INTERVAL_SECONDS = 0.2

Result = TypeVar("Result")
logger = logging.getLogger(__name__)


class AlreadyRunningError(RuntimeError):
    """Another run holds the lease."""


@contextmanager
def exclusive_run(
    spark: SparkSession, root: str, time_limit_ms: int = RUN_TIME_LIMIT_MS
) -> Iterator[None]:
    """Hold an exclusive lease on a table for the duration of the block.

    A crashed run's lease expires after its time limit. If that run is in fact still alive, it and the next
    lease holder cannot both commit against the same version, so the table stays consistent.
    """
    leases = SequentialJsonLog(FileSystemClient(spark, root), f"{root}/_leases")
    last_index = leases.last()
    if last_index >= 0 and leases.read(last_index)["held_until_ms"] > now_ms():
        raise AlreadyRunningError(f"another run is working on {root}")
    try:
        leases.write(last_index + 1, {"held_until_ms": now_ms() + time_limit_ms})
    except FileExistsError as error:
        raise AlreadyRunningError(f"another run has just started on {root}") from error
    try:
        yield
    finally:
        with suppress(FileExistsError):
            leases.write(last_index + 2, {"held_until_ms": 0})


@contextmanager
def cancelled_after(spark: SparkSession, time_limit_ms: int) -> Iterator[None]:
    """Keep cancelling the block's Spark jobs after the time limit, and raise ``TimeoutError`` if it then fails."""
    sc = spark.sparkContext
    tag = f"rowtide-{uuid4().hex}"
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        wait_seconds = time_limit_ms / 1000
        while not finished.wait(wait_seconds):
            timed_out.set()
            sc.cancelJobsWithTag(tag)
            wait_seconds = _CANCEL_INTERVAL_SECONDS

    sc.addJobTag(tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    except Exception as error:
        if timed_out.is_set():
            raise TimeoutError(
                f"the run took longer than {time_limit_ms} ms"
            ) from error
        raise
    finally:
        finished.set()
        sc.removeJobTag(tag)


def with_retries(
    func: Callable[[], Result],
    retries: int = 1,
    delay_seconds: float = RETRY_DELAY_SECONDS,
) -> Result:
    """Call ``func``, retrying up to ``retries`` times on failure. Raises the last error if every attempt fails."""
    for _ in range(retries):
        try:
            return func()
        except Exception as error:
            logger.warning("run failed, trying again in %g s: %s", delay_seconds, error)
            time.sleep(delay_seconds)
    return func()
