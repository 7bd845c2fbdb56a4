"""DuckDB reference queries for the ``history`` plans."""

from rowtide.plans.dataset_sql import (
    ACCOUNT_CHANGES,
    CHANGES,
    FLAT,
    IS_LATEST,
    floor_to,
)

_LATEST_PER_TIMESTAMP = """
moments AS (SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY id, ts_ms ORDER BY seq DESC) = 1)"""

STATE_AS_OF = f"""
WITH {FLAT}
SELECT id, name, 'state as of 2025-01-03 00:00:00 UTC' AS description
FROM flat WHERE ts_ms < 1735862400000 QUALIFY {IS_LATEST} AND op <> 'd'
ORDER BY id
"""

HISTORY_SCD2 = f"""
WITH {CHANGES}, {_LATEST_PER_TIMESTAMP},
states AS (SELECT id, ts_ms, if(op = 'd', NULL, [name]) AS state FROM moments),
turns AS (SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY ts_ms)),
spans AS (SELECT *, lead(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms) AS valid_to FROM turns)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY ts_ms) AS version_no, state[1] AS name,
       ts_ms AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM spans
WHERE state IS NOT NULL
"""

HISTORY_FROM_EXPORTS = """
WITH exports AS (
    SELECT export_ts, lag(export_ts) OVER by_time AS previous_ts, lead(export_ts) OVER by_time AS next_ts
    FROM (SELECT DISTINCT export_ts FROM source_exports)
    WINDOW by_time AS (ORDER BY export_ts)
),
marked AS (
    SELECT *, lag(export_ts) OVER by_id IS DISTINCT FROM previous_ts
              OR lag(name) OVER by_id IS DISTINCT FROM name AS opens
    FROM source_exports JOIN exports USING (export_ts)
    WINDOW by_id AS (PARTITION BY id ORDER BY export_ts)
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY export_ts) AS run FROM marked)
SELECT id, name, min(export_ts) AS valid_from, last(next_ts ORDER BY export_ts) AS valid_to, count(*) AS exports_seen
FROM numbered
GROUP BY id, name, run
"""

DAILY_STATE_SNAPSHOTS = f"""
WITH {CHANGES}
SELECT DATE '1970-01-01' + day_no::INT AS snapshot_day, id, name, ts_ms AS last_ts
FROM range(20083, 20097) days(day_no) JOIN changes ON ts_ms < (day_no + 1) * 86400000
QUALIFY row_number() OVER (PARTITION BY day_no, id ORDER BY ts_ms DESC, seq DESC) = 1 AND op <> 'd'
"""

NET_CHANGES_BETWEEN = f"""
WITH {CHANGES},
o AS (SELECT id, name FROM changes WHERE ts_ms < 1735689600000 QUALIFY {IS_LATEST} AND op <> 'd'),
n AS (SELECT id, name FROM changes WHERE ts_ms < 1736035200000 QUALIFY {IS_LATEST} AND op <> 'd')
SELECT coalesce(o.id, n.id) AS id, CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS net_op,
       o.name AS old_name, n.name AS new_name
FROM o FULL JOIN n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR o.name IS DISTINCT FROM n.name
"""

LIVE_ROWS_BY_HOUR = f"""
WITH {CHANGES},
steps AS (
    SELECT {floor_to("ts_ms", 3600000)} AS hour_ms,
           (op <> 'd')::INT - lag((op <> 'd')::INT, 1, 0) OVER (PARTITION BY id ORDER BY ts_ms, seq) AS step
    FROM changes
),
hours AS (
    SELECT hour_ms, count(*) FILTER (step = 1) AS appeared, count(*) FILTER (step = -1) AS vanished
    FROM steps GROUP BY 1
)
SELECT h.hour_ms, coalesce(appeared, 0) AS appeared, coalesce(vanished, 0) AS vanished,
       (SELECT coalesce(sum(e.appeared - e.vanished), 0)::BIGINT FROM hours e WHERE e.hour_ms <= h.hour_ms) AS live_rows
FROM range(1735171200000, 1736380800000, 3600000) h(hour_ms) LEFT JOIN hours USING (hour_ms)
"""

ACCOUNTS_WITH_NAME_AS_OF = f"""
WITH {ACCOUNT_CHANGES}, {CHANGES}, {_LATEST_PER_TIMESTAMP}
SELECT a.seq, customer_id, account_no, a.ts_ms,
       CASE WHEN c.op IS NULL THEN 'unknown' WHEN c.op = 'd' THEN 'deleted' ELSE 'live' END AS customer_state,
       if(c.op = 'd', NULL, c.name) AS customer_name, c.ts_ms AS customer_ts
FROM account_changes a ASOF LEFT JOIN moments c ON c.id = a.customer_id AND a.ts_ms >= c.ts_ms
"""
