"""DuckDB reference queries for the ``quality`` plans."""

from rowtide.plans.dataset_sql import (
    ACCOUNT_CHANGES,
    CHANGES,
    CUSTOMERS_WATERMARK,
    FLAT,
    IS_LATEST,
    LAST_EXPORT,
    floor_to,
)

VALIDATE_ENVELOPES = """
SELECT seq, coalesce(after.ID, before.ID) AS id,
       CASE WHEN before IS NULL AND after IS NULL AND op IS NULL THEN 'tombstone'
            WHEN op IS NULL OR op NOT IN ('c', 'u', 'd', 'r') THEN 'bad_op'
            WHEN after.ID IS NULL AND before.ID IS NULL THEN 'no_id'
            WHEN ts_ms IS NULL THEN 'no_time'
            WHEN (after IS NULL AND op IN ('c', 'u', 'r')) OR (before IS NULL AND op IN ('u', 'd')) THEN 'missing_image'
            WHEN before IS NOT NULL AND after IS NOT NULL AND before.ID IS DISTINCT FROM after.ID THEN 'id_mismatch'
            WHEN greatest(abs(before.ID::HUGEINT), abs(after.ID::HUGEINT)) >= 1000000000 THEN 'id_too_long'
            WHEN greatest(strlen(before.NAME), strlen(after.NAME)) > 50 THEN 'name_too_long'
            ELSE 'ok' END AS verdict,
       count(*) AS copies
FROM change_log
GROUP BY ALL
"""

IMAGE_CHAIN_BREAKS = f"""
WITH {CHANGES},
firsts AS (
    SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY id, op, ts_ms, before_name, name ORDER BY seq) = 1
),
chained AS (
    SELECT *, lag(seq) OVER w AS previous_seq, lag(op, 1, 'd') OVER w AS previous_op, lag(name) OVER w AS previous_name
    FROM firsts
    WINDOW w AS (PARTITION BY id ORDER BY ts_ms, seq)
)
SELECT seq, id, op, ts_ms,
       CASE WHEN op IN ('u', 'd') AND previous_op = 'd' THEN 'not_live'
            WHEN op = 'c' AND previous_op <> 'd' THEN 'already_live'
            WHEN op IN ('u', 'd') AND has_before AND before_name IS DISTINCT FROM previous_name THEN 'name_mismatch'
       END AS kind,
       previous_seq
FROM chained
WHERE kind IS NOT NULL
"""

CHANGES_BEHIND_MARK = f"""
WITH {FLAT},
timed AS (
    SELECT DISTINCT seq, id, op, ts_ms, {floor_to("epoch_us(record_ts)", 60000000)} AS run
    FROM flat WHERE ts_ms IS NOT NULL
),
marked AS (
    SELECT *, greatest(max(ts_ms) OVER (ORDER BY run RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS mark
    FROM timed
)
SELECT seq, id, op, ts_ms, mark, mark - ts_ms AS behind_ms FROM marked WHERE op IN ('c', 'u', 'd') AND ts_ms <= mark
"""

ORDER_CONFLICTS = f"""
WITH {CHANGES},
by_position AS (SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT id, t.seq AS time_seq, t.op AS time_op, if(t.op = 'd', NULL, t.name) AS time_name,
       p.seq AS position_seq, p.op AS position_op, if(p.op = 'd', NULL, p.name) AS position_name
FROM last_changes t JOIN by_position p USING (id)
WHERE (t.op = 'd') <> (p.op = 'd') OR time_name IS DISTINCT FROM position_name
"""

RECONCILE_TARGET_WITH_SOURCE = f"""
WITH {CHANGES}, t AS (SELECT id, count(*) AS stored, min(name) AS name FROM target_customers GROUP BY id)
SELECT coalesce(s.id, t.id) AS id,
       CASE WHEN t.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra' WHEN stored > 1 THEN 'repeated'
            WHEN s.name IS DISTINCT FROM t.name THEN 'different' END AS finding,
       s.name AS source_name, if(stored = 1, t.name, NULL) AS target_name, coalesce(stored, 0) AS target_rows,
       coalesce(s.id, t.id) IN (SELECT id FROM writes WHERE ts_ms > {CUSTOMERS_WATERMARK}) AS pending
FROM source_customers s FULL JOIN t ON s.id = t.id
WHERE finding IS NOT NULL
"""

# Uses the same key ranges as the checksum report, but compares rows directly instead of checksums.
RANGE_AGREEMENT = f"""
WITH {CHANGES}, {LAST_EXPORT},
logged AS (
    SELECT id, name FROM changes
    WHERE ts_ms::HUGEINT * 1000 < (SELECT epoch_us(max(export_ts)) FROM source_exports)
    QUALIFY {IS_LATEST} AND op <> 'd'
)
SELECT {floor_to("coalesce(e.id, l.id)", 100)} AS range_start, count(e.id) AS export_rows, count(l.id) AS log_rows,
       bool_and(e.id IS NOT DISTINCT FROM l.id AND e.name IS NOT DISTINCT FROM l.name) AS agrees
FROM last_export e FULL JOIN logged l ON e.id = l.id
GROUP BY range_start
"""

ORPHAN_ACCOUNTS = f"""
WITH {ACCOUNT_CHANGES}, {CHANGES}
SELECT customer_id, account_no, if(c.id IS NULL, 'unknown', 'deleted') AS reason, balance, c.ts_ms AS deleted_ts
FROM live_accounts LEFT JOIN last_changes c ON c.id = customer_id
WHERE c.id IS NULL OR c.op = 'd'
"""
