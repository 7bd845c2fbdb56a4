"""DuckDB reference queries for the ``merging`` plans."""

from rowtide.plans.dataset_sql import ACCOUNT_CHANGES, CHANGES, FLAT, IS_LATEST

_DELIVERIES = (1, 2, 3)


def _build_version_ctes(op_sql: str = "op") -> str:
    """Build the CTEs for each three-clause merge result (``target_N``) and its input changes (``acting_N``)."""
    return f"{FLAT}, target_0 AS (SELECT id, name FROM flat LIMIT 0), " + ", ".join(f"""
        acting_{n} AS (
            SELECT id, name, op, id IN (SELECT id FROM target_{n - 1}) AS present
            FROM (SELECT * REPLACE ({op_sql} AS op) FROM flat)
            WHERE delivery = {n} AND op IN ('c', 'u', 'd') QUALIFY {IS_LATEST}
        ),
        target_{n} AS (
            SELECT id, name FROM target_{n - 1} WHERE id NOT IN (SELECT id FROM acting_{n} WHERE op <> 'c')
            UNION ALL SELECT id, name FROM acting_{n} WHERE op = 'u' OR (op = 'c' AND NOT present)
        )""" for n in _DELIVERIES)


_VERSIONS = _build_version_ctes()
_VERSIONS_WITH_SNAPSHOT_READS = _build_version_ctes("if(op = 'r', 'u', op)")

MERGED_NAMES = f"WITH {_VERSIONS} SELECT id, name FROM target_3"

MERGE_WITH_SNAPSHOT_READS = (
    f"WITH {_VERSIONS_WITH_SNAPSHOT_READS} SELECT id, name FROM target_3"
)

TARGET_AT_COMMIT = f"""
WITH {_VERSIONS} SELECT 1 AS version, id, name FROM target_1 UNION ALL SELECT 2, id, name FROM target_2
"""

COMMIT_CHANGE_FEED = f"WITH {_VERSIONS} " + " UNION ALL ".join(
    f"""
    SELECT {n} AS version, coalesce(o.id, n.id) AS id,
           CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
           o.name AS old_name, n.name AS new_name
    FROM target_{n - 1} o FULL JOIN target_{n} n ON o.id = n.id
    WHERE o.id IS NULL OR n.id IS NULL OR o.name IS DISTINCT FROM n.name"""
    for n in _DELIVERIES
)

BATCH_AUDIT = f"WITH {_VERSIONS} " + " UNION ALL ".join(
    f"""
    SELECT {n} AS batch_no, count(*) AS rows_read,
           count(*) FILTER (op = 'c') AS rows_c, count(*) FILTER (op = 'u') AS rows_u,
           count(*) FILTER (op = 'd') AS rows_d, count(*) FILTER (op = 'r') AS rows_r,
           min(ts_ms) AS min_ts, max(ts_ms) AS max_ts,
           (SELECT count(*) FROM acting_{n} WHERE NOT present AND op <> 'd') AS inserted,
           (SELECT count(*) FROM acting_{n} WHERE present AND op = 'u') AS updated,
           (SELECT count(*) FROM acting_{n} WHERE present AND op = 'd') AS deleted,
           (SELECT count(*) FROM target_{n}) AS target_rows
    FROM change_log
    WHERE 1 + (epoch_us(record_ts) >= 1735689600000000)::INT + (epoch_us(record_ts) >= 1736035200000000)::INT = {n}"""
    for n in _DELIVERIES
)

MERGE_ON_BRANCH = f"""
WITH {FLAT},
acting AS (
    SELECT id, name, op, TIMESTAMPTZ '2025-01-09 00:00:00+00' AS written
    FROM flat WHERE ts_ms > 1736035200000 AND op IN ('c', 'u', 'd') QUALIFY {IS_LATEST}
)
SELECT 'main' AS branch, id, name, last_updated FROM target_customers
UNION ALL SELECT 'trial', id, name, last_updated FROM target_customers
    WHERE id NOT IN (SELECT id FROM acting WHERE op <> 'c')
UNION ALL SELECT 'trial', id, acting.name, written FROM target_customers JOIN acting USING (id) WHERE op = 'u'
UNION ALL SELECT 'trial', id, name, written FROM acting ANTI JOIN target_customers USING (id) WHERE op <> 'd'
"""

STREAM_MERGE_ORDER_SAFE = f"""
WITH {CHANGES}
SELECT id, if(op = 'd', NULL, name) AS name, op = 'd' AS is_deleted, ts_ms AS last_ts, seq AS last_seq FROM last_changes
"""

MERGE_COMPOSITE_KEY = f"""
WITH {ACCOUNT_CHANGES}
SELECT customer_id, account_no, status, currency, balance, note, ts_ms AS last_ts FROM live_accounts
"""
