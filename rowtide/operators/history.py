"""Historical table state: version histories, daily snapshots, net changes and as-of joins.

Throughout this module, ``changes`` is the output of ``changes.row_changes``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.envelope import TIME_ORDER, CapturedTable
from rowtide.functions.times import DAY_MS, HOUR_MS, floor_to_multiple, utc_date
from rowtide.operators.latest import latest_per_key
from rowtide.operators.ordered import KeyedWindow, first_after, last_before, sum_before
from rowtide.operators.skew import lookup_join
from rowtide.workspace import materialize


def validity_intervals(changes: DataFrame, table: CapturedTable) -> DataFrame:
    """Build an SCD Type 2 history: one row per maximal interval in which a key exists with unchanged values.

    Adds ``version_no``, ``valid_from`` and an exclusive ``valid_to``, which is null for the current version.
    Only a key's last change in each millisecond is used, so no interval is empty.
    """
    state = F.when(F.col("op") != "d", F.struct(*table.values)).alias("state")
    events = changes.select(*table.keys, *TIME_ORDER, state)
    window = KeyedWindow.sampled(events, table.keys, ["ts_ms"])
    latest_per_ms = window.last_of_ties(events, "seq")
    with_previous = window.annotate(
        latest_per_ms, previous=last_before(F.struct("state"))
    )
    transitions = with_previous.filter("state IS DISTINCT FROM previous.state")
    intervals = window.annotate(
        transitions,
        valid_to=first_after(F.col("ts_ms")),
        older=sum_before(F.expr("int(state IS NOT NULL)")),
    )
    return intervals.filter("state IS NOT NULL").select(
        *table.keys,
        F.expr("older + 1 AS version_no"),
        "state.*",
        F.expr("ts_ms AS valid_from"),
        "valid_to",
    )


def export_intervals(exports: DataFrame, table: CapturedTable) -> DataFrame:
    """Build a history from full exports: one row per run of consecutive exports in which a key is unchanged.

    ``export_ts`` identifies a row's export. A key has at most one row per export, which bounds the window sizes.
    """
    export_window = Window.orderBy("export_ts")
    export_index = materialize(
        exports.select("export_ts")
        .distinct()
        .withColumns(
            {
                "export_no": F.row_number().over(export_window),
                "next_ts": F.lead("export_ts").over(export_window),
            }
        )
    )
    columns = [*table.keys, *table.values]
    # Gaps and islands: the export number minus the row number is constant within a consecutive run.
    run_id = F.col("export_no") - F.row_number().over(
        Window.partitionBy(*columns).orderBy("export_no")
    )
    return (
        lookup_join(exports, export_index, ["export_ts"])
        .withColumn("run", run_id)
        .groupBy(*columns, "run")
        .agg(
            F.min("export_ts").alias("valid_from"),
            F.max_by("next_ts", "export_no").alias("valid_to"),
            F.count("*").alias("exports_seen"),
        )
        .drop("run")
    )


def end_of_day_states(
    changes: DataFrame, table: CapturedTable, start_ms: int, end_ms: int
) -> DataFrame:
    """Return an end-of-day snapshot for each UTC day in ``[start_ms, end_ms)``, with ``last_ts``.

    The log is scanned once. A key's last change of each day is forward-filled until the next day it changes.
    """
    day = F.greatest(floor_to_multiple("ts_ms", DAY_MS), F.lit(start_ms))
    daily_latest = latest_per_key(
        changes.filter(f"ts_ms < {end_ms}").withColumn("day_ms", day),
        [*table.keys, "day_ms"],
    )
    next_change = F.lead("day_ms", default=end_ms).over(
        Window.partitionBy(*table.keys).orderBy("day_ms")
    )
    return (
        daily_latest.withColumn("until_ms", next_change)
        .filter("op <> 'd'")
        .withColumn(
            "day_ms", F.expr(f"explode(sequence(day_ms, until_ms - 1, {DAY_MS}))")
        )
        .select(
            utc_date("day_ms").alias("snapshot_day"),
            *table.keys,
            *table.values,
            F.expr("ts_ms AS last_ts"),
        )
    )


def net_changes(
    changes: DataFrame, table: CapturedTable, from_ms: int, to_ms: int
) -> DataFrame:
    """Return at most one net change per key over ``[from_ms, to_ms)``, as ``net_op``, ``old_*`` and ``new_*``."""
    change = F.struct(
        *TIME_ORDER, F.when(F.col("op") != "d", F.struct(*table.values)).alias("state")
    )
    value_exprs = [
        f"{side}.`{column}` AS `{side}_{column}`"
        for side in ("old", "new")
        for column in table.values
    ]
    net_op = "CASE WHEN old IS NULL THEN 'c' WHEN new IS NULL THEN 'd' ELSE 'u' END AS net_op"
    return (
        changes.filter(f"ts_ms < {to_ms}")
        .groupBy(*table.keys)
        .agg(
            F.max(F.when(F.col("ts_ms") < from_ms, change))["state"].alias("old"),
            F.max(change)["state"].alias("new"),
        )
        .filter("old IS DISTINCT FROM new")
        .select(*table.keys, *map(F.expr, [net_op, *value_exprs]))
    )


def with_change_as_of(
    facts: DataFrame, changes: DataFrame, keys: Sequence[str], alias: str
) -> DataFrame:
    """As-of join each distinct fact to its key's latest change at or before its ``ts_ms``, added as a struct.

    Uses a union and a per-key window instead of a range join, so the cost scales with the sum of the input
    sizes rather than their product. The struct is null if no change matches.
    """
    payload = F.struct(
        *(column for column in changes.columns if column not in keys)
    ).alias(alias)
    tagged_changes = changes.select(
        *keys, *TIME_ORDER, F.lit(0).alias("_side"), payload
    )
    tagged_facts = facts.withColumn("_side", F.lit(1))
    window = KeyedWindow.sampled(
        tagged_facts.unionByName(tagged_changes, allowMissingColumns=True),
        keys,
        ["ts_ms", "_side", "seq"],
    )
    timeline = tagged_facts.distinct().unionByName(
        window.without_heavy_copies(tagged_changes), allowMissingColumns=True
    )
    enriched = window.annotate(timeline, **{alias: last_before(F.col(alias))})
    return enriched.filter("_side = 1").select(*facts.columns, alias)


def hourly_live_row_counts(
    changes: DataFrame, keys: Sequence[str], start_ms: int, end_ms: int
) -> DataFrame:
    """Count keys that ``appeared`` and ``vanished`` in each hour of a range, and ``live_rows`` at the hour's end."""
    events = changes.filter(f"ts_ms < {end_ms}").select(
        *keys, *TIME_ORDER, F.expr("int(op <> 'd') AS present")
    )
    window = KeyedWindow.sampled(events, keys, TIME_ORDER)
    # Bucket all changes before the range into one extra hour, which seeds the running total.
    hour = F.greatest(floor_to_multiple("ts_ms", HOUR_MS), F.lit(start_ms - HOUR_MS))
    deltas = window.annotate(
        window.without_heavy_copies(events), was_present=last_before(F.col("present"))
    ).select(hour.alias("hour_ms"), F.expr("present - zeroifnull(was_present) AS step"))
    hour_spine = changes.sparkSession.range(start_ms, end_ms, HOUR_MS, 1).selectExpr(
        "id AS hour_ms", "0 AS step"
    )
    return (
        deltas.union(hour_spine)
        .groupBy("hour_ms")
        .agg(
            F.expr("count_if(step = 1) AS appeared"),
            F.expr("count_if(step = -1) AS vanished"),
        )
        .withColumn(
            "live_rows", F.expr("sum(appeared - vanished) OVER (ORDER BY hour_ms)")
        )
        .filter(f"hour_ms >= {start_ms}")
    )
