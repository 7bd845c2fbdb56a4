"""Collect input and shuffle record counts from Spark's task metrics."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class JobMetrics(NamedTuple):
    """Input and shuffle record counts. Each cached batch of up to 10,000 rows counts as one input record."""

    rows_read: int
    rows_shuffled: int


def collect_job_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> JobMetrics:
    """Run ``action`` and sum the metrics of all Spark jobs it starts in this thread."""
    sc, job_tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stages = [
        scala_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in {sid for job in jobs for sid in job.stageIds}
    ]
    return JobMetrics(
        sum(stage.inputRecords() for stage in stages),
        sum(stage.shuffleWriteRecords() for stage in stages),
    )
