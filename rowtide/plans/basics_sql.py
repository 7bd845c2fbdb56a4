"""DuckDB reference queries for the ``basics`` plans."""

from rowtide.plans.dataset_sql import FLAT, MAX_WATERMARK, IS_LATEST

FLATTEN_CHANGES = (
    f"WITH {FLAT} SELECT seq, id, name, op, ts_ms FROM flat WHERE op IS NOT NULL"
)

DROP_TOMBSTONES = """
SELECT seq, key_id, before.ID AS before_id, before.NAME AS before_name,
       after.ID AS after_id, after.NAME AS after_name, op, ts_ms
FROM change_log
WHERE before IS NOT NULL OR after IS NOT NULL
"""

LATEST_CHANGE = f"""
WITH {FLAT} SELECT seq, id, name, op, ts_ms FROM flat WHERE op IN ('c', 'u', 'd') QUALIFY {IS_LATEST}
"""

LATEST_CHANGE_BY_PATH = (
    f"WITH {FLAT} SELECT seq, id, name, op, ts_ms FROM flat QUALIFY {IS_LATEST}"
)

CURRENT_STATE = f"""
WITH {FLAT}
SELECT id, arg_max(name, seq) AS name, arg_max(op, seq) AS last_op, arg_max(ts_ms, seq) AS last_ts
FROM flat
GROUP BY id
"""

LIVE_ROWS = f"SELECT * FROM ({CURRENT_STATE}) WHERE last_op IN ('c', 'u')"

DELETED_AUDIT = f"SELECT * FROM ({CURRENT_STATE}) WHERE last_op = 'd'"

INCREMENTAL_CHANGES = f"""
WITH {FLAT} SELECT seq, id, name, op, ts_ms FROM flat WHERE ts_ms > {MAX_WATERMARK} QUALIFY {IS_LATEST}
"""

_REPLACED_IDS = f"(SELECT id FROM ({INCREMENTAL_CHANGES}) WHERE op IN ('d', 'u'))"

DELETE_BY_KEYS = f"SELECT id, name, last_updated FROM target_customers ANTI JOIN {_REPLACED_IDS} USING (id)"

DELETED_ROWS = f"SELECT id, name, last_updated FROM target_customers SEMI JOIN {_REPLACED_IDS} USING (id)"

WATERMARK_UPSERT = """
SELECT table_name, last_ts FROM cdc_watermark WHERE table_name NOT IN ('customers', 'accounts')
UNION ALL SELECT 'customers', coalesce(max(ts_ms), 0) FROM change_log
UNION ALL SELECT 'accounts', coalesce(max(ts_ms), 0) FROM account_log
"""
