"""Estimates from persisted sketches and fitted models, for sizing, alerting and capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import DAY_MS, epoch_ms
from rowtide.models.delete_risk import fit_delete_risk, live_row_features, with_risk
from rowtide.models.volume import (
    fit_seasonal_baseline,
    with_expected_volume,
    with_anomaly_verdict,
)
from rowtide.operators import sketches
from rowtide.operators.activity import hourly_volume
from rowtide.operators.changes import row_changes
from rowtide.operators.reconcile import get_pending_keys
from rowtide.plans.dataset import (
    CUSTOMERS,
    LOG_END_MS,
    LOG_START_MS,
    read_watermark,
    read_table,
)
from rowtide.workspace import new_workspace, save


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct changed customers per day and trailing week from stored daily sketches, to size merges."""
    daily_sketches = sketches.build_daily_key_sketches(
        read_table(spark, data_dir, "change_log"), CUSTOMERS
    )
    return sketches.estimate_distinct_keys(
        save(daily_sketches, f"{new_workspace(spark, 'key-counts')}/sketches")
    )


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily arrival delay quantiles, to help choose a load's lookback window."""
    quantiles = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99, "p999_ms": 0.999}
    return sketches.estimate_delay_quantiles(
        read_table(spark, data_dir, "change_log"), quantiles
    )


def approx_changed_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of the ids with pending changes and probe it to flag target ids that may be stale."""
    pending = get_pending_keys(
        read_table(spark, data_dir, "change_log"),
        CUSTOMERS,
        read_watermark(spark, data_dir, CUSTOMERS),
    )
    bloom_filter = save(
        sketches.build_bloom_filter(pending),
        f"{new_workspace(spark, 'stale-keys')}/filter",
    )
    target_ids = read_table(spark, data_dir, "target_customers").select("id").distinct()
    return sketches.probe_bloom_filter(target_ids, bloom_filter, "maybe_stale")


def approx_drift_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of rows found only in the source or only in the target, from a stored sketch of each."""
    work_dir = new_workspace(spark, "drift")
    source_sketch, target_sketch = (
        save(
            sketches.build_row_set_sketch(read_table(spark, data_dir, name), CUSTOMERS),
            f"{work_dir}/{name}",
        )
        for name in ("source_customers", "target_customers")
    )
    return source_sketch.withColumn(
        "target", target_sketch.select(F.struct("*")).scalar()
    ).select(
        F.col("row_count").alias("source_rows"),
        F.col("target.row_count").alias("target_rows"),
        sketches.drift(F.col("sketch"), F.col("target.sketch")).alias("drift"),
    )


def forecast_change_volume(
    spark: SparkSession, data_dir: str, start: str = "2025-01-06", days: int = 3
) -> DataFrame:
    """Fit a seasonal baseline on the hours before ``start``; return forecast and actual volume for ``days`` days."""
    work_dir = new_workspace(spark, "forecast")
    start_ms = epoch_ms(start)
    log = read_table(spark, data_dir, "change_log")
    model = save(
        fit_seasonal_baseline(hourly_volume(log, CUSTOMERS, LOG_START_MS, start_ms)),
        f"{work_dir}/model",
    )
    forecast = with_expected_volume(
        hourly_volume(log, CUSTOMERS, start_ms, start_ms + days * DAY_MS), model
    )
    return forecast.withColumnsRenamed({"volume": "actual", "expected": "forecast"})


def detect_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    start_ms: int = LOG_START_MS,
    end_ms: int = LOG_END_MS,
) -> DataFrame:
    """Fit a seasonal baseline and flag hours whose volume suggests a bulk update or capture outage."""
    work_dir = new_workspace(spark, "anomalies")
    log = read_table(spark, data_dir, "change_log")
    volumes = save(
        hourly_volume(log, CUSTOMERS, start_ms, end_ms), f"{work_dir}/volumes"
    )
    return with_anomaly_verdict(
        volumes, save(fit_seasonal_baseline(volumes), f"{work_dir}/model")
    )


def predict_deletes(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-01-06", days: int = 3
) -> DataFrame:
    """Predict each live customer's risk of deletion within ``days`` of the cutoff, alongside the actual outcome.

    The model is trained on the most recent window of that length whose labels are known at the cutoff.
    """
    changes = row_changes(read_table(spark, data_dir, "change_log"), CUSTOMERS)
    cutoff_ms = epoch_ms(cutoff)
    horizon_ms = days * DAY_MS
    model = fit_delete_risk(
        live_row_features(changes, CUSTOMERS, cutoff_ms - horizon_ms, horizon_ms)
    )
    model.save(f"{new_workspace(spark, 'delete-risk')}/model")
    return with_risk(
        live_row_features(changes, CUSTOMERS, cutoff_ms, horizon_ms), model
    )
