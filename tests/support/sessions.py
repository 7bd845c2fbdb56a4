"""Spark sessions for tests."""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from rowtide.session import HOT_KEY_ROWS, build_session

# Lower the thresholds to force hot-key splitting and shuffle joins for lookups.
LARGE_DATA_CONF = {
    HOT_KEY_ROWS.key: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# The tests run thousands of tiny jobs, so the optimizing JIT compiler and concurrent GC are not worth their overhead.
_SHORT_LIVED_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"
    " -XX:MetaspaceSize=512m -XX:+IgnoreUnrecognizedVMOptions"
)


def start_session(temp_dir: Path) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": _SHORT_LIVED_JVM_OPTIONS,
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    # Allow two attempts per task so that failed tasks are retried, as on a cluster.
    session = build_session("rowtide-tests", "local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def create_isolated_session(
    spark: SparkSession, conf: Mapping[str, str]
) -> SparkSession:
    """Create a session with its own configuration and temporary views in the same Spark application."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session
