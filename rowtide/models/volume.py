"""Seasonal baseline for change volume: an hour-of-day profile, scaled separately for weekdays and weekends.

Both components use medians, so the model is robust to the outages and bulk updates it is meant to detect.
``volumes`` has one row per hour, as returned by ``activity.hourly_volume``; the model has 48 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.times import utc_date, utc_hour

# Anomaly thresholds relative to the expected volume for the day type (weekday or weekend).
_HIGH_FACTOR, _LOW_FACTOR = 2.5, 0.25
# Anomaly thresholds relative to the typical volume for the hour of day, regardless of day type.
_ALWAYS_HIGH, _ALWAYS_LOW = 4, 0.1
# Small counts are noisy, so an anomaly must also be this many Poisson standard deviations from the typical volume.
_ANOMALY_THRESHOLD_DEVIATIONS = 2.5


def fit_seasonal_baseline(volumes: DataFrame) -> DataFrame:
    """Compute the ``expected`` volume by ``hour_of_day`` and ``weekend``, and the ``typical`` volume over all days."""
    hours = _with_seasonal_features(volumes).withColumn(
        "typical", F.median("volume").over(Window.partitionBy("hour_of_day"))
    )
    scale_factors = {
        name: F.expr(
            f"median(if({day_filter}, try_divide(volume, typical), NULL)) OVER ()"
        )
        for name, day_filter in (
            ("weekend_level", "weekend"),
            ("weekday_level", "NOT weekend"),
        )
    }
    return (
        hours.withColumns(scale_factors)
        .select("hour_of_day", "typical", *scale_factors)
        .distinct()
        .selectExpr(
            "*",
            "stack(2, true, weekend_level, false, weekday_level) AS (weekend, level)",
        )
        .selectExpr(
            "hour_of_day",
            "weekend",
            "typical",
            "typical * coalesce(level, 1) AS expected",
        )
    )


def with_expected_volume(hours: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``expected`` volume for each ``hour_ms``, or 0 if its hour of day is missing from the model."""
    joined = _with_seasonal_features(hours).join(
        model, ["hour_of_day", "weekend"], "left"
    )
    return joined.select(*hours.columns, F.zeroifnull("expected").alias("expected"))


def with_anomaly_verdict(volumes: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``expected`` and a ``verdict``: high for a bulk update, low for an outage, otherwise normal.

    A short history has few weekends, so one long incident can skew the weekend baseline. Each hour is therefore
    also compared with the typical volume, which replaces any expected volume that is itself out of bounds.
    """
    is_plausible = (
        f"expected > {_ALWAYS_LOW} * typical AND expected < {_ALWAYS_HIGH} * typical"
    )
    verdict = f"""CASE
        WHEN abs(volume - typical) < {_ANOMALY_THRESHOLD_DEVIATIONS} * sqrt(typical + 1) THEN 'normal'
        WHEN volume >= least({_HIGH_FACTOR} * greatest(expected, typical), {_ALWAYS_HIGH} * typical) THEN 'high'
        WHEN volume <= greatest({_LOW_FACTOR} * least(expected, typical), {_ALWAYS_LOW} * typical) THEN 'low'
        ELSE 'normal'
    END"""
    return (
        _with_seasonal_features(volumes)
        .join(model, ["hour_of_day", "weekend"], "left")
        .withColumn(
            "expected", F.expr(f"zeroifnull(if({is_plausible}, expected, typical))")
        )
        .select(*volumes.columns, "expected", F.expr(verdict).alias("verdict"))
    )


def _with_seasonal_features(hours: DataFrame) -> DataFrame:
    return hours.withColumns(
        {
            "hour_of_day": utc_hour("hour_ms"),
            "weekend": F.weekday(utc_date("hour_ms")) >= 5,
        }
    )
