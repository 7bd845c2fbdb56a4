"""DuckDB reference queries for the ``landing`` plans."""

SCAN_HOUR_RANGE = """
SELECT seq, coalesce(after.ID, before.ID) AS id, op, ts_ms,
       year(utc)::INT AS year, month(utc)::INT AS month, day(utc)::INT AS day, hour(utc)::INT AS hour
FROM (SELECT *, make_timestamp(epoch_us(record_ts)) AS utc FROM change_log)
WHERE utc >= TIMESTAMP '2024-12-31 20:00:00' AND utc < TIMESTAMP '2025-01-01 04:00:00'
"""

LAND_JSON_BY_OP = """
SELECT seq, before.ID AS before_id, before.NAME AS before_name, after.ID AS after_id, after.NAME AS after_name,
       op, ts_ms, 'op=' || CASE WHEN op IN ('c', 'u', 'd', 'r') THEN op ELSE 'other' END AS folder
FROM change_log
WHERE before IS NOT NULL OR after IS NOT NULL
"""

LAND_AVRO_BY_OP = f"SELECT * REPLACE (replace(folder, 'op=', 'op_group=') AS folder) FROM ({LAND_JSON_BY_OP})"

LANDED_OBJECT_INVENTORY = r"""
WITH parsed AS (
    SELECT object_key, count(*) AS records,
           regexp_extract(
               object_key,
               '^topics/([^/+]+)/(year=\d{4}/month=\d\d/day=\d\d/hour=\d\d)/([^/+]+)\+(\d{1,9})\+(\d{1,18})\.json$',
               ['topic', 'folder', 'again', 'part', 'start']
           ) AS p
    FROM json_lines
    GROUP BY object_key
),
objects AS (
    SELECT object_key, records, p.topic <> '' AND p.topic = p.again AS well_named,
           if(well_named, p.topic, NULL) AS topic, if(well_named, p.folder, NULL) AS folder,
           if(well_named, p.part, NULL)::INT AS msg_partition, if(well_named, p.start, NULL)::BIGINT AS start_offset
    FROM parsed
)
SELECT *, lead(start_offset) OVER (PARTITION BY topic, msg_partition ORDER BY start_offset, object_key)
          - start_offset - records AS gap_after
FROM objects
"""
