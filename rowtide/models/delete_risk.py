"""Predict the probability that a live row will be deleted soon, based on activity before past deletes."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.envelope import CapturedTable
from rowtide.workspace import materialize

# Rows with at least this many changes are treated as automated, and behave differently from manually edited rows.
_AUTOMATED_CHANGES_THRESHOLD = 64

# Counts are binned on a log scale, so any table has only a few distinct feature combinations.
FEATURES = {
    "activity": "log1p(floor(log2(changes)))",
    "recent_activity": "floor(2 * log2(recent_changes + 1))",
    "blanked": "int(last.blank)",
    "deleted_before": "int(deletes > 0)",
    "automated": f"int(changes >= {_AUTOMATED_CHANGES_THRESHOLD})",
}


def live_row_features(
    changes: DataFrame, table: CapturedTable, cutoff_ms: int, horizon_ms: int
) -> DataFrame:
    """Compute features for each key live at the cutoff, labelled by whether it was ``deleted`` within the horizon.

    Features use only changes before the cutoff.
    """
    has_null_value = " OR ".join(
        ["false", *(f"`{column}` IS NULL" for column in table.values)]
    )
    before_cutoff = f"ts_ms < {cutoff_ms}"
    agg_exprs = [
        f"max(if({before_cutoff}, struct(ts_ms, seq, op, blank), NULL)) AS last",
        f"count_if({before_cutoff}) AS changes",
        f"count_if({before_cutoff} AND op <> 'r' AND ts_ms >= {cutoff_ms - horizon_ms}) AS recent_changes",
        f"count_if({before_cutoff} AND op = 'd') AS deletes",
        f"any(NOT {before_cutoff} AND op = 'd') AS deleted",
    ]
    return (
        changes.filter(f"ts_ms < {cutoff_ms + horizon_ms}")
        .select(
            *table.keys, "seq", "ts_ms", "op", F.expr(has_null_value).alias("blank")
        )
        .distinct()
        .groupBy(*table.keys)
        .agg(*map(F.expr, agg_exprs))
        .filter("last.op <> 'd'")
        .select(
            *table.keys,
            "deleted",
            *(F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()),
        )
    )


def fit_delete_risk(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the output of ``live_row_features``.

    Examples are aggregated in one pass into sorted, weighted rows, one per feature combination and label.
    Iteration cost is therefore independent of table size, and the fit is deterministic.
    """
    example_counts = examples.groupBy(
        *FEATURES, F.col("deleted").cast("double").alias("label")
    ).count()
    # Add one synthetic example per label so the fit is well defined for a history with no deletes.
    prior = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
        *("0D" for _ in FEATURES), "double(id)", "1L"
    )
    sorted_counts = materialize(
        example_counts.union(prior)
        .repartition(1)
        .sortWithinPartitions(*example_counts.columns)
    )
    training_data = sorted_counts.withColumn(
        "features", array_to_vector(F.array(*FEATURES))
    )
    return LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-5).fit(
        training_data
    )


def with_risk(features: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Replace the feature columns with ``risk``, the predicted delete probability."""
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients, strict=True)
    )
    return features.withColumn(
        "risk", 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    ).drop(*FEATURES)
