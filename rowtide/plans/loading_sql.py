"""DuckDB reference queries for the ``loading`` plans."""

from rowtide.plans.dataset_sql import (
    CHANGES,
    FLAT,
    MAX_WATERMARK,
    IS_LATEST,
    LAST_EXPORT,
)


def _build_run_ctes(run_number: int, watermark_sql: str, delivered: int) -> str:
    """Build the ``target_N`` and ``mark_N`` CTEs for one delete-and-insert run against the previous target."""
    return f"""
    taken_{run_number} AS (SELECT * FROM flat WHERE delivery <= {delivered} AND ts_ms > {watermark_sql} QUALIFY {IS_LATEST}),
    mark_{run_number} AS (SELECT coalesce(max(ts_ms), {watermark_sql}) AS mark FROM taken_{run_number}),
    target_{run_number} AS (
        SELECT id, name FROM target_{run_number - 1} WHERE id NOT IN (SELECT id FROM taken_{run_number} WHERE op IN ('d', 'u'))
        UNION ALL SELECT id, name FROM taken_{run_number} WHERE op IN ('c', 'u')
    )"""


INCREMENTAL_BATCH_JOB = f"""
WITH {FLAT}, target_0 AS (SELECT id, name FROM target_customers),
{_build_run_ctes(1, MAX_WATERMARK, delivered=3)}
SELECT id, name, (SELECT mark FROM mark_1) AS new_mark FROM target_1
"""

INCREMENTAL_SCHEDULED_RUNS = f"""
WITH {FLAT}, target_0 AS (SELECT id, name FROM flat LIMIT 0),
{_build_run_ctes(1, "0", delivered=1)}, {_build_run_ctes(2, "0", delivered=2)}, {_build_run_ctes(3, "(SELECT mark FROM mark_2)", delivered=3)}
SELECT id, name, (SELECT mark FROM mark_3) AS last_ts FROM target_3
"""

INCREMENTAL_EXACTLY_ONCE = f"""
WITH {CHANGES}
SELECT id, name, ts_ms AS last_ts, changes_seen
FROM last_changes JOIN (SELECT id, count(*) AS changes_seen FROM changes GROUP BY id) USING (id)
WHERE op <> 'd'
"""

BOOTSTRAP_THEN_CATCH_UP = f"""
WITH {CHANGES}, {LAST_EXPORT},
deciding AS (
    SELECT * FROM last_changes
    WHERE coalesce(ts_ms::HUGEINT * 1000 >= (SELECT epoch_us(max(export_ts)) FROM source_exports), true)
)
SELECT id, name, 'log' AS origin, ts_ms AS last_ts FROM deciding WHERE op <> 'd'
UNION ALL SELECT id, name, 'export', NULL FROM last_export ANTI JOIN deciding USING (id)
"""

WATERMARK_LAG = " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS table_name, last_ts, (SELECT count(*) FROM {log_name}) AS log_rows,
           (SELECT coalesce(max(ts_ms), 0) FROM {log_name}) AS max_ts,
           greatest((SELECT coalesce(max(ts_ms), 0) FROM {log_name}) - last_ts, 0) AS lag_ms,
           (SELECT count(DISTINCT seq) FROM {log_name} WHERE ts_ms > last_ts) AS pending
    FROM (SELECT coalesce(max(last_ts), 0) AS last_ts FROM cdc_watermark WHERE table_name = '{table_name}')"""
    for table_name, log_name in (
        ("customers", "change_log"),
        ("accounts", "account_log"),
    )
)

CATALOG_LOAD_AND_REPAIR = f"""
WITH {FLAT},
acting AS (SELECT * FROM flat WHERE ts_ms > {MAX_WATERMARK} QUALIFY {IS_LATEST}),
loaded AS (
    SELECT id, name, false AS added, last_updated FROM target_customers
    WHERE id NOT IN (SELECT id FROM acting WHERE op IN ('d', 'u'))
    UNION ALL SELECT id, name, true, NULL FROM acting WHERE op IN ('c', 'u')
),
deduped AS (
    SELECT * FROM loaded
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY added DESC, last_updated DESC NULLS LAST, name DESC NULLS LAST
    ) = 1
)
SELECT 'load' AS stage, id, name FROM loaded
UNION ALL SELECT 'dedupe', id, name FROM deduped
UNION ALL SELECT 'resync', id, name FROM source_customers
"""
