"""Models must be deterministic and must not leak future data. Accuracy is covered by the plan tests."""

from __future__ import annotations

from rowtide.functions.times import DAY_MS, HOUR_MS
from rowtide.models.delete_risk import fit_delete_risk, live_row_features
from rowtide.models.volume import (
    fit_seasonal_baseline,
    with_expected_volume,
    with_anomaly_verdict,
)
from tests.support.rows import PEOPLE, collect_multiset


def random_changes(spark):
    return spark.range(3000).selectExpr(
        "id AS seq",
        "pmod(hash(id), 400) AS id",
        "if(id % 5 = 0, NULL, 'Ann') AS name",
        "if(id % 7 = 0, 'd', 'u') AS op",
        "id AS ts_ms",
    )


def test_features_do_not_depend_on_changes_after_cutoff(spark):
    changes_df = random_changes(spark)
    with_future_df = live_row_features(changes_df, PEOPLE, 2000, 500)
    without_future_df = live_row_features(
        changes_df.filter("ts_ms < 2000"), PEOPLE, 2000, 500
    )
    assert collect_multiset(with_future_df.drop("deleted")) == collect_multiset(
        without_future_df.drop("deleted")
    )
    assert not with_future_df.filter("deleted").isEmpty()


def test_model_fit_is_independent_of_partitioning(spark):
    training_df = live_row_features(random_changes(spark), PEOPLE, 2000, 500)
    model = fit_delete_risk(training_df)
    repartitioned_model = fit_delete_risk(training_df.repartition(7))
    assert (model.coefficients, model.intercept) == (
        repartitioned_model.coefficients,
        repartitioned_model.intercept,
    )


def test_seasonal_baseline_is_robust_to_outliers(spark):
    volumes_df = spark.range(0, 14 * DAY_MS, HOUR_MS).selectExpr(
        "id AS hour_ms",
        f"decode(id div {HOUR_MS}, 30, 1000000, 200, 0, 100 + id % {DAY_MS} div {HOUR_MS}) AS volume",
    )
    anomalies_df = with_anomaly_verdict(
        volumes_df, fit_seasonal_baseline(volumes_df)
    ).filter("verdict <> 'normal'")
    assert collect_multiset(
        anomalies_df, "volume", "expected", "verdict"
    ) == collect_multiset([(1_000_000, 106, "high"), (0, 108, "low")])


def test_forecast_captures_weekend_seasonality_but_flags_near_zero_volume(spark):
    def make_two_week_volumes(weekend_volume):
        is_weekend = f"id div {DAY_MS} % 7 IN (2, 3)"
        hours_df = spark.range(0, 14 * DAY_MS, HOUR_MS)
        return hours_df.selectExpr(
            "id AS hour_ms", f"if({is_weekend}, {weekend_volume}, 100) AS volume"
        )

    low_volume_df = make_two_week_volumes(30)
    near_zero_df = make_two_week_volumes(2)
    assert set(
        collect_multiset(
            with_expected_volume(low_volume_df, fit_seasonal_baseline(low_volume_df)),
            "volume",
            "expected",
        )
    ) == {(30, 30), (100, 100)}
    assert set(
        collect_multiset(
            with_anomaly_verdict(low_volume_df, fit_seasonal_baseline(low_volume_df)),
            "verdict",
        )
    ) == {("normal",)}
    assert set(
        collect_multiset(
            with_anomaly_verdict(near_zero_df, fit_seasonal_baseline(near_zero_df)),
            "expected",
            "verdict",
        )
    ) == {(100, "low"), (100, "normal")}


def test_activity_features_do_not_saturate_at_high_change_counts(spark):
    changes_df = random_changes(spark).selectExpr(
        "seq", "int(seq < 100) AS id", "name", "'u' AS op", "ts_ms"
    )
    more_active, less_active = (
        live_row_features(changes_df, PEOPLE, 3000, 3000).orderBy("id").collect()
    )
    assert (
        more_active.activity > less_active.activity
        and more_active.recent_activity > less_active.recent_activity
    )
