"""DuckDB reference queries for the ``capture`` plans."""

from rowtide.plans.dataset_sql import LAST_EXPORT

INITIAL_SNAPSHOT = """
SELECT NULL::BIGINT AS before_id, NULL::VARCHAR AS before_name, id AS after_id, name AS after_name,
       'r' AS op, 1736467200000 AS ts_ms
FROM source_customers
"""

CAPTURE_BY_SNAPSHOT_DIFF = f"""
WITH {LAST_EXPORT}
SELECT coalesce(e.id, s.id) AS id, CASE WHEN e.id IS NULL THEN 'c' WHEN s.id IS NULL THEN 'd' ELSE 'u' END AS op,
       e.id AS before_id, e.name AS before_name, s.id AS after_id, s.name AS after_name, 1736467200000 AS ts_ms
FROM last_export e FULL JOIN source_customers s ON e.id = s.id
WHERE e.id IS NULL OR s.id IS NULL OR e.name IS DISTINCT FROM s.name
"""

ORDERED_SOURCE_EXPORT = """
SELECT row_number() OVER (ORDER BY id) AS row_no, id, name, count(*) OVER () AS total_records FROM source_customers
"""
