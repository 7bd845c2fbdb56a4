"""DuckDB reference queries for the ``lineage`` plans."""

from rowtide.plans.dataset_sql import to_epoch_ms

_RUNS = f"""
runs AS (
    SELECT job_name, run_id,
           CASE WHEN bool_or(event_type = 'FAIL') THEN 'FAIL' WHEN bool_or(event_type = 'ABORT') THEN 'ABORT'
                WHEN bool_or(event_type = 'COMPLETE') THEN 'COMPLETE' ELSE 'OPEN' END AS outcome,
           min({to_epoch_ms("event_ts")}) FILTER (event_type = 'START') AS started_ms,
           max({to_epoch_ms("event_ts")}) FILTER (event_type IN ('COMPLETE', 'FAIL', 'ABORT')) AS ended_ms,
           list_sort(list_distinct(flatten(list(inputs)))) AS inputs,
           list_sort(list_distinct(flatten(list(outputs)))) AS outputs,
           max(rows_written) AS rows_written
    FROM lineage_events
    GROUP BY job_name, run_id
)"""

LINEAGE_RUN_SUMMARY = f"""
WITH {_RUNS}
SELECT job_name, run_id, outcome, started_ms, ended_ms, ended_ms - started_ms AS duration_ms,
       inputs, outputs, rows_written
FROM runs
"""

SCHEDULE_AUDIT = f"""
WITH {_RUNS}
SELECT job_name, run_id, started_ms, ended_ms,
       coalesce(max(ended_ms) OVER earlier > started_ms, false) AS overlapped,
       coalesce(ended_ms - started_ms > 3300000, false) AS timed_out
FROM runs
WHERE started_ms IS NOT NULL
WINDOW earlier AS (PARTITION BY job_name ORDER BY started_ms, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY overlapped OR timed_out
"""

LINEAGE_DOWNSTREAM = f"""
WITH RECURSIVE {_RUNS},
feeds AS (
    SELECT DISTINCT origin, unnest(outputs) AS destination FROM (SELECT unnest(inputs) AS origin, outputs FROM runs)
),
reached(dataset, hops, via) USING KEY (dataset) AS (
    SELECT 'landing.customers', 0, NULL::VARCHAR
    UNION ALL
    SELECT destination, min(hops) + 1, min(dataset)
    FROM reached JOIN feeds ON origin = dataset
    WHERE destination NOT IN (SELECT dataset FROM recurring.reached)
    GROUP BY destination
)
SELECT dataset, hops, via FROM reached WHERE hops > 0
"""
