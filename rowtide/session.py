"""Session configuration: recommended Spark settings and rowtide-specific settings."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that can be configured per session through the Spark conf."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A key is hot, and split across tasks, if its row count reaches both this threshold and half the average per task.
HOT_KEY_ROWS = IntSetting("spark.rowtide.hotKeyRows", 50_000)

# State holds one entry per key ever seen, so store it on disk rather than on the heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the stored keys would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A plain rename is atomic on a mounted file system, and Spark's default manager spawns subprocesses for each rename.
CHECKPOINT_FILE_MANAGER_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}
# Keep small writes parallel: each output directory costs several file system calls regardless of its row count.
PARALLEL_SMALL_WRITES_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"
}
# Let a task that writes to a few partition directories keep a file open in each, avoiding a sort before the write.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "6"}
# Without this, a small cached DataFrame keeps all of its shuffle partitions and is written as many small files.
COALESCE_CACHED_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

# Number of active ``unless_set`` blocks using each config key, per session.
_CONF_REF_COUNTS: WeakKeyDictionary[SparkSession, Counter[str]] = WeakKeyDictionary()
_CONF_LOCK = threading.Lock()

_SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Jobs rebuild their query plans for every micro-batch; capturing call sites would slow each one.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Starting a streaming query clones the session. These two settings let the clones reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "rowtide",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SESSION_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def disable_union_output_partitioning(spark: SparkSession) -> None:
    """Prevent Spark from assuming that a union of co-partitioned DataFrames preserves their partitioning.

    Spark 4.1 can eliminate a shuffle on that assumption and then execute a regular union anyway, which breaks
    the downstream join or aggregation. DataFrames are evaluated lazily, so this must stay set on the session.
    """
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")


def get_parallel_listing_conf(spark: SparkSession) -> dict[str, str]:
    """Return the config that limits parallel file listing to one task per core instead of one per directory."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session.

    A session's streaming queries run in separate threads, so each setting is reference-counted and is only
    unset when the last block using it exits.
    """
    with _CONF_LOCK:
        ref_counts = _CONF_REF_COUNTS.setdefault(spark, Counter())
        acquired_keys = [
            key
            for key in settings
            if ref_counts[key] or spark.conf.get(key, None) is None
        ]
        for key in acquired_keys:
            spark.conf.set(key, settings[key])
        ref_counts.update(acquired_keys)
    try:
        yield
    finally:
        with _CONF_LOCK:
            ref_counts.subtract(acquired_keys)
            for key in acquired_keys:
                if not ref_counts[key]:
                    spark.conf.unset(key)
