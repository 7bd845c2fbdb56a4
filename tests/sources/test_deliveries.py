from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from rowtide.files import SequentialJsonLog
from rowtide.lake.versioned import VersionedTable
from rowtide.sources.deliveries import DeliveryLog

SCHEMA = StructType().add("id", "long")


@pytest.fixture
def log(spark, tmp_path):
    return DeliveryLog(spark, f"{tmp_path}/log", SCHEMA)


def test_log_grows_linearly_and_ignores_duplicate_deliveries(log, tmp_path):
    def add_and_measure_log(delivery_ids: range) -> int:
        for delivery_id in delivery_ids:
            (tmp_path / f"delivery-{delivery_id:02}").mkdir(exist_ok=True)
            log.add(f"{tmp_path}/delivery-{delivery_id:02}")
        return sum(
            log_file.stat().st_size for log_file in (tmp_path / "log").rglob("*.json")
        )

    first_half_bytes = add_and_measure_log(range(20))
    total_bytes = add_and_measure_log(range(20, 40))
    assert (
        total_bytes < 2.1 * first_half_bytes
        and add_and_measure_log(range(40)) == total_bytes
        and log.version() == 40
    )


def test_delivery_is_logged_once_when_its_version_is_reused_after_crash(
    spark, log, tmp_path, monkeypatch
):
    for delivery_id in (1, 2):
        spark.range(delivery_id, delivery_id + 1).write.parquet(
            f"{tmp_path}/{delivery_id}"
        )
    original_write = SequentialJsonLog.write

    def write_and_crash(*args):
        original_write(*args)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(SequentialJsonLog, "write", write_and_crash)
        log.add(f"{tmp_path}/1")
    for delivery_id in (2, 1, 1, 2):
        log.add(f"{tmp_path}/{delivery_id}")
    assert (
        log.version() == 2
        and log.read(1, 2).collect() == [(1,)]
        and log.read(2, 2).isEmpty()
    )


def test_rejects_missing_deliveries_and_table_directories(spark, log, tmp_path):
    with pytest.raises(FileNotFoundError):
        log.add(f"{tmp_path}/nowhere")
    with pytest.raises(ValueError, match="holds a table"):
        DeliveryLog(
            spark,
            VersionedTable(spark, f"{tmp_path}/table").create(SCHEMA).root,
            SCHEMA,
        )
