"""DuckDB reference queries for the ``activity`` plans."""

from rowtide.plans.dataset_sql import CHANGES, floor_to

HOT_KEYS = f"""
WITH {CHANGES}, counts AS (SELECT {floor_to("ts_ms", 86400000)} AS day_ms, id, count(*) AS n FROM writes GROUP BY ALL)
SELECT day_ms, row_number() OVER (PARTITION BY day_ms ORDER BY n DESC, id)::INT AS rank_no, id, n AS changes,
       n::DOUBLE / sum(n) OVER (PARTITION BY day_ms)::DOUBLE AS share
FROM counts
QUALIFY rank_no <= 20
"""

CAPTURE_LATENCY = f"""
WITH latencies AS (
    SELECT DISTINCT seq, {floor_to("source.ts_ms", 3600000)} AS hour_ms, ts_ms - source.ts_ms AS latency
    FROM change_log
    WHERE op IN ('c', 'u', 'd') AND ts_ms IS NOT NULL AND source.ts_ms IS NOT NULL
),
hours AS (SELECT hour_ms, count(*) AS n, list(latency ORDER BY latency) AS rising FROM latencies GROUP BY hour_ms)
SELECT hour_ms, n AS changes, rising[(50 * n + 99) // 100] AS p50_ms, rising[(95 * n + 99) // 100] AS p95_ms,
       rising[(99 * n + 99) // 100] AS p99_ms, rising[n] AS max_ms
FROM hours
"""

COLUMN_CHANGE_FEED = " UNION ".join(
    f"""
    SELECT seq, '{column}' AS column_name, after.CUSTOMER_ID AS customer_id, after.ACCOUNT_NO AS account_no, ts_ms,
           before.{column}::VARCHAR AS old_value, after.{column}::VARCHAR AS new_value
    FROM account_log
    WHERE op = 'u' AND before IS NOT NULL AND after IS NOT NULL AND before.{column} IS DISTINCT FROM after.{column}"""
    for column in ("STATUS", "CURRENCY", "BALANCE", "NOTE")
)

TRANSACTION_SUMMARY = f"""
WITH {CHANGES}
SELECT tx_id, count(*) FILTER (op = 'c') AS creates, count(*) FILTER (op = 'u') AS updates,
       count(*) FILTER (op = 'd') AS deletes, count(DISTINCT id) AS ids, max(commit_ms) AS commit_ms,
       min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT {floor_to("epoch_us(record_ts)", 3600000000)}) AS folders
FROM writes
WHERE tx_id IS NOT NULL
GROUP BY tx_id
"""

KEY_CHANGE_CHAINS = f"""
WITH RECURSIVE {CHANGES},
pairs AS (SELECT tx_id, op, id, min(ts_ms) AS ts_ms FROM writes WHERE tx_id IS NOT NULL GROUP BY ALL),
moves AS (
    SELECT tx_id, min(id) FILTER (op = 'd') AS old_id, min(id) FILTER (op = 'c') AS new_id,
           row_number() OVER (ORDER BY min(ts_ms), tx_id) AS place
    FROM pairs
    GROUP BY tx_id
    HAVING count(*) = 2 AND old_id <> new_id
),
links AS MATERIALIZED (
    SELECT m.place, min(n.place) AS successor
    FROM moves m JOIN moves n ON n.old_id = m.new_id AND m.place < n.place
    GROUP BY m.place
),
walks(start, reached, hops) AS (
    SELECT place, place, 1::BIGINT FROM moves
    UNION ALL SELECT start, successor, hops + 1 FROM walks JOIN links ON place = reached
)
SELECT m.tx_id, m.old_id, m.new_id, e.new_id AS final_id, hops
FROM walks JOIN moves m ON m.place = start JOIN moves e ON e.place = reached
QUALIFY hops = max(hops) OVER (PARTITION BY start)
"""
