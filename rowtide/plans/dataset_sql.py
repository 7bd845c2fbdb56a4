"""Common table expressions and other SQL fragments shared by the DuckDB reference queries."""

# Flattened customer envelopes with a non-null id. Each field falls back to the before image.
FLAT = """
flat AS (
    SELECT seq, coalesce(after.ID, before.ID) AS id, coalesce(after.NAME, before.NAME) AS name, op, ts_ms,
           record_ts, 1 + (epoch_us(record_ts) >= 1735689600000000)::INT
                        + (epoch_us(record_ts) >= 1736035200000000)::INT AS delivery
    FROM change_log
    WHERE coalesce(after.ID, before.ID) IS NOT NULL
)"""

# Valid, deduplicated customer changes, the subset that are writes, and the latest change per id.
CHANGES = """
changes AS (
    SELECT DISTINCT seq, coalesce(after.ID, before.ID) AS id, op, ts_ms, after.NAME AS name,
           before.NAME AS before_name, before IS NOT NULL AS has_before,
           source.txId AS tx_id, source.ts_ms AS commit_ms, record_ts
    FROM change_log
    WHERE op IN ('c', 'u', 'd', 'r') AND ts_ms IS NOT NULL AND coalesce(after.ID, before.ID) IS NOT NULL
),
writes AS (SELECT * FROM changes WHERE op <> 'r'),
last_changes AS (
    SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, seq DESC) = 1
)"""

# Valid, deduplicated account changes, and the accounts that still exist after applying them.
ACCOUNT_CHANGES = """
account_changes AS (
    SELECT DISTINCT seq, image.CUSTOMER_ID AS customer_id, image.ACCOUNT_NO AS account_no, op, ts_ms,
           after.STATUS AS status, after.CURRENCY AS currency, after.BALANCE AS balance, after.NOTE AS note
    FROM (SELECT *, CASE WHEN op = 'd' THEN before ELSE after END AS image FROM account_log)
    WHERE op IN ('c', 'u', 'd', 'r') AND ts_ms IS NOT NULL
      AND image.CUSTOMER_ID IS NOT NULL AND image.ACCOUNT_NO IS NOT NULL
),
live_accounts AS (
    SELECT * FROM account_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id, account_no ORDER BY ts_ms DESC, seq DESC) = 1
        AND op <> 'd'
)"""

IS_LATEST = (
    "row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC NULLS LAST, seq DESC) = 1"
)

MAX_WATERMARK = "(SELECT coalesce(max(last_ts), 0) FROM cdc_watermark)"
CUSTOMERS_WATERMARK = "(SELECT coalesce(max(last_ts), 0) FROM cdc_watermark WHERE table_name = 'customers')"

LAST_EXPORT = """
last_export AS (SELECT * FROM source_exports WHERE export_ts = (SELECT max(export_ts) FROM source_exports))"""


def floor_to(expr: str, step: int) -> str:
    """Return SQL that rounds ``expr`` down (toward negative infinity) to a multiple of ``step``."""
    return f"(({expr}) - (({expr}) % {step} + {step}) % {step})"


def to_epoch_ms(timestamp: str) -> str:
    """Return SQL that converts ``timestamp`` to epoch milliseconds, rounding toward negative infinity."""
    return f"({floor_to(f'epoch_us({timestamp})', 1000)} // 1000)"
