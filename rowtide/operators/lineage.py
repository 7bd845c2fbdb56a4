"""Derive run outcomes, schedule violations and dataset lineage from a log of run events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.graph import shortest_paths
from rowtide.operators.ordered import KeyedWindow, max_before

_RUN_KEYS = ("job_name", "run_id")
_RUN_TIME_AGGREGATES = (
    "unix_millis(min(if(event_type = 'START', event_ts, NULL))) AS started_ms",
    "unix_millis(max(if(event_type IN ('COMPLETE', 'FAIL', 'ABORT'), event_ts, NULL))) AS ended_ms",
)
# If a run's input and output counts both exceed this, use a junction node instead of one edge per pair.
_MAX_NARROW_RUN_DATASETS = 4


def summarize_runs(events: DataFrame) -> DataFrame:
    """Return one row per run with its worst outcome, timings, input and output datasets, and rows written."""
    # arrays_zip pads the shorter array with nulls. Exploding duplicates the event, which affects no aggregate.
    io_expr = "inline_outer(arrays_zip(coalesce(inputs, array()), coalesce(outputs, array()))) AS (input, output)"
    outcomes = " ".join(
        f"WHEN any(event_type = '{state}') THEN '{state}'"
        for state in ("FAIL", "ABORT", "COMPLETE")
    )
    agg_exprs = [
        f"CASE {outcomes} ELSE 'OPEN' END AS outcome",
        *_RUN_TIME_AGGREGATES,
        "sort_array(collect_set(input)) AS inputs",
        "sort_array(collect_set(output)) AS outputs",
        "max(rows_written) AS rows_written",
    ]
    runs = (
        events.selectExpr("*", io_expr).groupBy(*_RUN_KEYS).agg(*map(F.expr, agg_exprs))
    )
    timing_exprs = ["started_ms", "ended_ms", "ended_ms - started_ms AS duration_ms"]
    return runs.selectExpr(
        *_RUN_KEYS, "outcome", *timing_exprs, "inputs", "outputs", "rows_written"
    )


def schedule_violations(events: DataFrame, time_limit_ms: int) -> DataFrame:
    """Return runs that overlap an earlier run of the same job or exceed the time limit."""
    window = KeyedWindow.sampled(
        events.withColumn("started_ms", F.unix_millis("event_ts")),
        ["job_name"],
        ["started_ms", "run_id"],
    )
    runs = (
        events.groupBy(*_RUN_KEYS)
        .agg(*map(F.expr, _RUN_TIME_AGGREGATES))
        .filter("started_ms IS NOT NULL")
    )
    return (
        window.annotate(runs, busy_until=max_before(F.col("ended_ms")))
        .selectExpr(
            *runs.columns,
            "(busy_until > started_ms) IS TRUE AS overlapped",
            f"(ended_ms - started_ms > {time_limit_ms}) IS TRUE AS timed_out",
        )
        .filter("overlapped OR timed_out")
    )


def downstream_datasets(events: DataFrame, start: str) -> DataFrame:
    """Return every ``dataset`` transitively downstream of ``start``, with ``hops`` and its predecessor ``via``."""
    run_io = summarize_runs(events).select("inputs", "outputs").distinct()
    is_narrow = f"least(size(inputs), size(outputs)) <= {_MAX_NARROW_RUN_DATASETS}"
    direct_edges = (
        run_io.filter(is_narrow)
        .selectExpr("explode(inputs) AS input", "outputs")
        .selectExpr("input", "explode(outputs) AS output")
        .selectExpr(
            "'=' || input AS origin", "'=' || output AS destination", "true AS counts"
        )
    )
    # Prefix dataset nodes with = and junction nodes with # to avoid ID collisions.
    wide_df = run_io.filter(f"NOT {is_narrow}").withColumn(
        "junction", F.expr("'#' || sha2(to_json(struct(*)), 256)")
    )
    in_edges = wide_df.selectExpr("junction", "explode(inputs) AS name").selectExpr(
        "'=' || name", "junction", "true"
    )
    out_edges = wide_df.selectExpr("junction", "explode(outputs) AS name").selectExpr(
        "junction", "'=' || name", "false"
    )

    start_nodes = events.sparkSession.range(1, numPartitions=1).select(
        F.lit(f"={start}").alias("node")
    )
    paths = shortest_paths(
        direct_edges.union(in_edges).union(out_edges).distinct(), start_nodes
    )
    datasets = paths.filter("hops > 0 AND startswith(node, '=')")
    return datasets.selectExpr(
        "substr(node, 2) AS dataset", "hops", "substr(via, 2) AS via"
    )
