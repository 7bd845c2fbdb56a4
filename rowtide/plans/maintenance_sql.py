"""DuckDB reference queries for the ``maintenance`` plans."""

from rowtide.plans.dataset_sql import CHANGES, IS_LATEST

RESYNC_TARGET = """
WITH t AS (
    SELECT id, count(*) AS stored, min(name) AS name, min(last_updated) AS written FROM target_customers GROUP BY id
),
judged AS (
    SELECT s.id, s.name, written,
           CASE WHEN t.id IS NULL THEN 'inserted' WHEN stored = 1 AND s.name IS NOT DISTINCT FROM t.name THEN 'kept'
                ELSE 'rewritten' END AS action
    FROM source_customers s LEFT JOIN t ON s.id = t.id
)
SELECT id, name, if(action = 'kept', written, TIMESTAMPTZ '2025-01-10 00:00:00+00') AS last_updated, action FROM judged
"""

DEDUPE_TARGET = """
SELECT id, name, last_updated, count(*) OVER (PARTITION BY id) - 1 AS removed
FROM target_customers
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC NULLS LAST, name DESC NULLS LAST) = 1
"""

ROLLBACK_BY_BEFORE_IMAGES = f"""
WITH {CHANGES},
earliest AS (
    SELECT * FROM writes
    WHERE ts_ms BETWEEN 1735862400000 AND 1736035200000 AND (op = 'c' OR has_before)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms, seq) = 1
)
SELECT id, name, false AS restored FROM target_customers ANTI JOIN earliest USING (id)
UNION ALL SELECT id, before_name, true FROM earliest WHERE op <> 'c'
"""

# Row count and seq range per hourly partition, independent of its file count.
HOURLY_FOLDER_CONTENTS = """
SELECT strftime(make_timestamp(epoch_us(record_ts)), 'year=%Y/month=%m/day=%d/hour=%H') AS folder,
       count(*) AS records, min(seq) AS min_seq, max(seq) AS max_seq
FROM change_log
GROUP BY folder
"""

TRUNCATE_LOG_WITH_CHECKPOINT = f"""
WITH {CHANGES}, folded AS (SELECT * FROM changes WHERE ts_ms < 1736035200000 QUALIFY {IS_LATEST})
SELECT seq, id, op, ts_ms, before_name, name AS after_name FROM changes WHERE ts_ms >= 1736035200000
UNION ALL SELECT seq, id, 'r', ts_ms, NULL, name FROM folded WHERE op <> 'd'
"""

ERASE_DELETED_CUSTOMERS = f"""
WITH {CHANGES},
due AS (SELECT id FROM last_changes WHERE op = 'd' AND ts_ms < 1736035200000),
flagged AS (
    SELECT *, coalesce(key_id IN (FROM due) OR before.ID IN (FROM due) OR after.ID IN (FROM due), false) AS erased
    FROM change_log
)
SELECT seq, before.ID AS before_id, if(erased, NULL, before.NAME) AS before_name,
       after.ID AS after_id, if(erased, NULL, after.NAME) AS after_name, op, erased
FROM flagged
"""
