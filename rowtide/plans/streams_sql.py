"""DuckDB reference queries that compute the final results of ``streams`` in one batch over the full logs."""

from rowtide.plans import basics_sql
from rowtide.plans.dataset_sql import (
    ACCOUNT_CHANGES,
    CHANGES,
    FLAT,
    floor_to,
    to_epoch_ms,
)

STREAM_CLEAN_CHANGES = f"""
WITH {FLAT}
SELECT seq, id, name, op, ts_ms,
       make_timestamptz(if(ts_ms BETWEEN 0 AND 253402300799999, ts_ms, NULL) * 1000) AS event_time
FROM flat
"""

STREAM_CURRENT_STATE = basics_sql.CURRENT_STATE

STREAM_LIVE_ROWS = basics_sql.LIVE_ROWS

STREAM_DELETED_AUDIT = basics_sql.DELETED_AUDIT

REPLAY_AFTER_RESET = f"""
SELECT coalesce(s.id, logged.id) AS id, coalesce(s.name, logged.name) AS name,
       if(s.id IS NULL, last_op, 'r') AS last_op, if(s.id IS NULL, last_ts, 1736467200000) AS last_ts
FROM ({basics_sql.CURRENT_STATE}) logged FULL JOIN source_customers s ON s.id = logged.id
"""

STREAM_HOURLY_VOLUME = f"""
SELECT hour_ms, count(*) FILTER (op = 'c') AS creates, count(*) FILTER (op = 'u') AS updates,
       count(*) FILTER (op = 'd') AS deletes, count(*) FILTER (op = 'r') AS snapshot_reads,
       count(*) FILTER (op IS NULL OR op NOT IN ('c', 'u', 'd', 'r')) AS other_ops,
       count(*) FILTER ({to_epoch_ms("record_ts")} - 3600000 >= hour_ms) AS arrived_later
FROM (SELECT *, {floor_to("ts_ms", 3600000)} AS hour_ms FROM change_log WHERE ts_ms IS NOT NULL)
GROUP BY hour_ms
"""

STREAM_DROP_REDELIVERIES = """
SELECT DISTINCT coalesce(after.ID, before.ID) AS id, op, ts_ms, source.txId AS tx_id,
       before.NAME AS before_name, after.NAME AS after_name
FROM change_log
WHERE ts_ms IS NOT NULL AND coalesce(after.ID, before.ID) IS NOT NULL
"""

STREAM_EDIT_SESSIONS = f"""
WITH {CHANGES},
marked AS (
    SELECT *, coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms, seq) >= 1800000, true) AS opens
    FROM writes
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY ts_ms, seq) AS session_no FROM marked)
SELECT id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS changes, last(op ORDER BY ts_ms, seq) AS last_op
FROM numbered
GROUP BY id, session_no
"""

STREAM_RECREATED_KEYS = f"""
WITH {CHANGES}
SELECT d.id, d.seq AS delete_seq, c.seq AS create_seq, c.ts_ms - d.ts_ms AS gap_ms,
       d.before_name AS old_name, c.name AS new_name
FROM writes d JOIN writes c ON c.id = d.id
WHERE d.op = 'd' AND c.op = 'c' AND (c.ts_ms, c.seq) > (d.ts_ms, d.seq) AND c.ts_ms - d.ts_ms <= 86400000
"""

STREAM_HISTORY_SCD2 = f"""
WITH {ACCOUNT_CHANGES},
moments AS (
    SELECT customer_id, account_no, ts_ms, if(op = 'd', NULL, [status, currency]) AS state
    FROM account_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id, account_no, ts_ms ORDER BY seq DESC) = 1
),
turns AS (
    SELECT * FROM moments
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id, account_no ORDER BY ts_ms)
)
SELECT customer_id, account_no, state[1] AS status, state[2] AS currency, ts_ms AS valid_from,
       lead(ts_ms) OVER (PARTITION BY customer_id, account_no ORDER BY ts_ms) AS valid_to
FROM turns
QUALIFY state IS NOT NULL
"""

STREAM_BALANCE_TOTALS = f"""
WITH {ACCOUNT_CHANGES}
SELECT status, currency, count(*) AS accounts, coalesce(sum(balance), 0)::DECIMAL(38, 2) AS total_balance
FROM live_accounts
GROUP BY status, currency
"""

STREAM_JOINED_VIEW = f"""
WITH {ACCOUNT_CHANGES}, {CHANGES}
SELECT customer_id, account_no, name, status, balance
FROM live_accounts JOIN last_changes c ON c.id = customer_id
WHERE c.op <> 'd'
"""
