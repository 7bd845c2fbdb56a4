from __future__ import annotations

from unittest.mock import Mock

import pytest

from rowtide.jobs.guards import (
    AlreadyRunningError,
    cancelled_after,
    exclusive_run,
    with_retries,
)


def test_exclusive_run_rejects_concurrent_run_and_releases_lease_on_error(
    spark, tmp_path
):
    with pytest.raises(AlreadyRunningError), exclusive_run(
        spark, str(tmp_path)
    ), exclusive_run(spark, str(tmp_path)):
        pass
    with exclusive_run(spark, str(tmp_path)):
        pass


def test_expired_run_loses_lease_and_cannot_release_new_lease(spark, tmp_path):
    expired_run = exclusive_run(spark, str(tmp_path), time_limit_ms=0)
    expired_run.__enter__()
    with exclusive_run(spark, str(tmp_path)):
        expired_run.__exit__(None, None, None)
        with pytest.raises(AlreadyRunningError), exclusive_run(spark, str(tmp_path)):
            pass


def test_retries_once_then_raises_last_error():
    assert with_retries(Mock(side_effect=[OSError, "done"]), delay_seconds=0) == "done"
    with pytest.raises(KeyError):
        with_retries(Mock(side_effect=[OSError, KeyError, "too late"]), delay_seconds=0)


def test_timeout_cancels_running_jobs_but_not_later_jobs(spark):
    slow_df = spark.range(0, 100, 1, 1).filter(
        "reflect('java.lang.Thread', 'sleep', 100L) IS NULL"
    )
    with pytest.raises(TimeoutError), cancelled_after(spark, 300):
        slow_df.collect()
    assert spark.range(3).count() == 3
