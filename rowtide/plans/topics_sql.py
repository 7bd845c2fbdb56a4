"""DuckDB reference queries for the ``topics`` plans that do not decode messages."""

LAND_BY_SOURCE_PARTITION = """
SELECT msg_partition, min(msg_offset) AS start_offset, max(msg_offset) AS end_offset, count(*) AS records,
       sum(octet_length(msg_value))::BIGINT AS value_bytes
FROM (
    SELECT *, (row_number() OVER (PARTITION BY msg_partition ORDER BY msg_offset) - 1) // 500 AS chunk
    FROM topic_messages
    WHERE msg_value IS NOT NULL
)
GROUP BY msg_partition, chunk
"""

COMPACT_TOPIC = """
SELECT msg_partition, msg_offset, hex(msg_key) AS key_hex, octet_length(msg_value) AS value_bytes
FROM topic_messages
WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_key ORDER BY msg_offset DESC) = 1
    AND (msg_value IS NOT NULL OR epoch_us(record_ts) >= 1735776000000000)
"""

OFFSET_GAPS = """
SELECT msg_partition, msg_offset + 1 AS gap_start, next_offset - 1 AS gap_end, next_offset - msg_offset - 1 AS missing
FROM (
    SELECT *, lead(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS next_offset FROM topic_messages
)
WHERE next_offset > msg_offset + 1
"""

CONSUMER_LAG = """
WITH ends AS (SELECT msg_partition, max(msg_offset) + 1 AS end_offset FROM topic_messages GROUP BY msg_partition),
latest AS (
    SELECT * FROM consumer_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_name, msg_partition ORDER BY commit_ts DESC, committed_offset DESC
    ) = 1
),
readers AS (
    SELECT group_name, msg_partition, end_offset, committed_offset
    FROM (SELECT *, unnest((SELECT list(DISTINCT group_name) FROM consumer_commits)) AS group_name FROM ends)
    LEFT JOIN latest USING (group_name, msg_partition)
)
SELECT r.group_name, r.msg_partition, r.end_offset, r.committed_offset,
       r.end_offset - r.committed_offset AS offset_lag, count(m.msg_offset) AS pending,
       min(m.record_ts) AS oldest_pending_ts
FROM readers r
LEFT JOIN topic_messages m
       ON m.msg_partition = r.msg_partition AND m.msg_offset >= coalesce(r.committed_offset, -9223372036854775807)
GROUP BY ALL
"""
