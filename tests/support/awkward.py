"""A small dataset covering the edge cases the table schemas allow. All names and malformed payloads are synthetic.

One hot key accounts for a third of each change log. Every nullable column has nulls; rows are duplicated, redelivered,
late-arriving and tied; timestamps fall exactly on the plans' cutoffs, before 1970 and beyond the year 9999.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, epoch_ms, to_datetime
from rowtide.plans.dataset import LOG_END_MS, LOG_START_MS, SCHEMAS
from tests.support import avro
from tests.support.rows import to_money_decimal
from tests.support.topic import make_registry_rows

Rows = list[dict[str, Any]]

HOT_ID = 7
_CANDIDATE_IDS = [
    *range(-3, 90),
    199,
    200,
    -101,
    999_999_999,
    1_000_000_000,
    2**40,
    2**62,
    -(2**62),
]
_NAMES = [
    None,
    "",
    " ",
    "Ann",
    "ann",
    "Ann ",
    "Zoë",
    "Zoë",
    'a "b"\n\\',
    "null",
    "￮",
    "🌿",
    "é" * 26,
]
_OPS = [*"cccuuuuuuddr" * 2, None, "t", "U", ""]
_EXPORT_TIMES_MS = [
    epoch_ms(f"{day} 22:30")
    for day in ("2024-12-27", "2024-12-28", "2025-01-01", "2025-01-05")
]
_BOUNDARY_TIMES_MS = [
    0,
    -1,
    253_402_300_800_000,
    LOG_START_MS - DAY_MS,
    _EXPORT_TIMES_MS[-1],
] + [
    midnight + offset
    for midnight in range(LOG_START_MS, LOG_END_MS + 1, DAY_MS)
    for offset in (-1, 0, 1)
]
_EDGE_CASE_JSON_LINES = [
    *(
        "",
        " ",
        "null",
        " null ",
        "nul",
        "[]",
        "[{}]",
        "7",
        '"text"',
        "{}",
        "{} {}",
        "{},",
        "{}]",
        "{'op': 'c'}",
    ),
    '{"after": {"ID": 1}, "op": "c"',
    '{"after": {"ID": 1}, "op": "c"} trailing',
    '{"after": {"ID": 1}, "op": "c", "ts_ms": NaN}',
    '{"after": {"ID": 01}, "op": "c"}',
    '{"after": {"ID": 1, "NAME": "raw\ttab"}, "op": "c"}',
    '{"after": {"id": 1}, "OP": "c"}',
    '{"after": [{"ID": 1}], "before": "text", "op": "c"}',
    '{"after": {"ID": 1, "ID": 2}, "op": "c", "op": "u"}',
    '{"after": {"ID": 1e3}, "before": {"ID": -0}, "op": "", "ts_ms": 5.0}',
    '{"after": {"ID": 3}, "op": "c", "extra": [1e999, 1234567890123456789012345678901234567890123]}',
    ' {"after": {"I\\u0044": 4, "NAME": "\\ud83c\\udf3f\\/"}, "op": "c"}\r',
]
_EDGE_CASE_JSON_VALUES = [
    None,
    "12",
    "0012",
    "-5",
    " 5",
    "٣",
    "",
    "x",
    1.5,
    2.0,
    -7,
    2**63 - 1,
    2**63,
    str(2**63),
    True,
    {},
]


def write_tables(output_dir: Path, tables: dict[str, Rows]) -> Path:
    """Write every dataset table as Parquet; omitted data tables are empty. Requires an active Spark session."""
    customer_schemas = {
        "customers-key": avro.KEY_SCHEMAS,
        "customers-value": avro.ENVELOPE_SCHEMAS,
    }
    registries = {
        "registry_schemas": make_registry_rows(customer_schemas),
        "shared_schemas": make_registry_rows(avro.SHARED_SCHEMAS),
    }
    for name, schema_ddl in SCHEMAS.items():
        rows = (registries | tables).get(name, [])
        table = pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(schema_ddl))
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return output_dir


def generate_edge_case_tables(seed: int = 1) -> dict[str, Rows]:
    rng = _RandomDataGenerator(seed)
    tables = {
        "change_log": _build_change_log(
            rng, _generate_customer_changes(rng) + _generate_primary_key_changes(rng)
        ),
        "account_log": _build_change_log(rng, _generate_account_changes(rng)),
        "topic_messages": _generate_messages(rng),
        "consumer_commits": _commits(rng),
        "json_lines": _generate_json_lines(rng),
        "source_customers": [
            {"id": key, "name": rng.choice(_NAMES[:5])}
            for key in rng.sample(_CANDIDATE_IDS, 70)
        ],
        "source_exports": [
            {
                "id": key,
                "name": rng.choice(_NAMES[:3]),
                "export_ts": to_datetime(export_ms),
            }
            for export_ms in _EXPORT_TIMES_MS
            for key in rng.sample(_CANDIDATE_IDS, 80)
        ],
        "target_customers": [
            {
                "id": rng.key(),
                "name": rng.choice(_NAMES[:5]),
                "last_updated": rng.maybe(rng.arrival(), 0.3),
            }
            for _ in range(150)
        ],
        "cdc_watermark": [
            {"table_name": "customers", "last_ts": epoch_ms("2025-01-07")},
            {"table_name": "Customers", "last_ts": epoch_ms("2025-01-07 12:00")},
        ],
        "lineage_events": _generate_run_events(rng),
        "account_messages": _generate_account_messages(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


class _RandomDataGenerator(random.Random):
    def maybe(self, value: Any, null_probability: float = 0.05) -> Any:
        return None if self.random() < null_probability else value

    def key(self) -> int:
        return HOT_ID if self.random() < 1 / 3 else self.choice(_CANDIDATE_IDS)

    def time(self) -> int:
        return self.choice(
            _BOUNDARY_TIMES_MS
            if self.random() < 0.15
            else range(LOG_START_MS, LOG_END_MS, 15 * MINUTE_MS)
        )

    def arrival(self) -> datetime:
        base_times = [
            "2024-12-27",
            "2024-12-31 20:00",
            "2025-01-01",
            "2025-01-01 04:00",
            "2025-01-05",
            "2025-01-08",
        ]
        offset = timedelta(
            microseconds=self.choice([-1, 0, 1500, 59_999_999, 60_000_000, 900_000_000])
        )
        return (
            datetime.fromisoformat(self.choice(base_times)).replace(tzinfo=UTC) + offset
        )

    def images(
        self, op: str | None, before: dict[str, Any], after: dict[str, Any]
    ) -> dict[str, Any]:
        return {
            "op": op,
            "before": self.maybe(before, 0.9 if op in ("c", "r", None) else 0.08),
            "after": self.maybe(after, 0.8 if op in ("d", None) else 0.05),
        }


def _build_change_log(rng: _RandomDataGenerator, changes: Rows) -> Rows:
    delivered_changes = changes + rng.sample(changes, 60)
    sequence_numbers = rng.sample(range(-50, 5000), len(delivered_changes))
    change_log = [
        {**change, "seq": seq, "record_ts": rng.arrival()}
        for change, seq in zip(delivered_changes, sequence_numbers)
    ]
    return change_log + rng.sample(change_log, 60) + change_log[:1] * 40


def _generate_customer_changes(rng: _RandomDataGenerator) -> Rows:
    def make_change() -> dict[str, Any]:
        key, ts_ms = rng.key(), rng.time()
        ids = [rng.maybe(key), rng.maybe(key if rng.random() < 0.95 else rng.key())]
        images = (
            {"ID": customer_id, "NAME": rng.choice(_NAMES)} for customer_id in ids
        )
        transaction_id = (
            f"tx-{key // 4}-{rng.randrange(12)}"
            if rng.random() < 0.99
            else rng.choice(["", "TX", "tx"])
        )
        source = {
            "ts_ms": rng.maybe(ts_ms - rng.randrange(-5, 40)),
            "txId": rng.maybe(transaction_id),
        }
        if rng.random() < 0.3:
            source["ts_ms"] = LOG_START_MS
        metadata = {
            "ts_ms": rng.maybe(ts_ms),
            "source": rng.maybe(source),
            "key_id": rng.maybe(rng.choice(ids)),
        }
        return {**rng.images(rng.choice(_OPS), *images), **metadata}

    return [make_change() for _ in range(900)] + [
        {"key_id": key} for key in rng.sample(_CANDIDATE_IDS, 40)
    ]


def _generate_primary_key_changes(rng: _RandomDataGenerator) -> Rows:
    """Generate primary key changes as delete/create pairs: one long chain, plus cycles among a few IDs."""
    key_changes = [
        (1000 + step, 1001 + step, LOG_START_MS + step // 2 * HOUR_MS)
        for step in range(12)
    ]
    key_changes += [(*rng.sample([500, 501, 502], 2), rng.time()) for _ in range(40)]
    return [
        {
            "op": op,
            image_field: {"ID": key, "NAME": "Moe"},
            "ts_ms": ts_ms,
            "source": {"txId": f"move-{index:02d}"},
        }
        for index, (old_key, new_key, ts_ms) in enumerate(key_changes)
        for op, image_field, key in (("d", "before", old_key), ("c", "after", new_key))
    ]


def _generate_account_changes(rng: _RandomDataGenerator) -> Rows:
    def make_image(customer_id: int, account_no: int) -> dict[str, Any]:
        return {
            "CUSTOMER_ID": rng.maybe(customer_id, 0.03),
            "ACCOUNT_NO": rng.maybe(account_no, 0.03),
            "STATUS": rng.choice(
                [None, "", "open", "open", "open", "OPEN", f"rare-{rng.randrange(30)}"]
            ),
            "CURRENCY": rng.choice([None, "EUR", "EUR", "EUR"]),
            "BALANCE": rng.maybe(
                to_money_decimal(
                    rng.choice(["0", "-0.5", "12.3", "9999999999999999.99"])
                ),
                0.2,
            ),
            "NOTE": rng.choice(_NAMES),
        }

    def make_change() -> dict[str, Any]:
        customer_id = rng.key() if rng.random() < 0.95 else 4242
        account_no = (
            rng.choice([1, rng.randrange(60)])
            if customer_id == HOT_ID
            else rng.randrange(2)
        )
        images = rng.images(
            rng.choice(_OPS),
            make_image(customer_id, account_no),
            make_image(customer_id, account_no),
        )
        return {**images, "ts_ms": rng.maybe(rng.time())}

    return [make_change() for _ in range(700)]


def _generate_account_messages(rng: _RandomDataGenerator) -> Rows:
    key_schemas = avro.SHARED_SCHEMAS["accounts-key"]
    value_schemas = avro.SHARED_SCHEMAS["accounts-value"]

    def make_image(key: dict[str, int], schema_id: int) -> dict[str, Any]:
        max_balance = "9999999999999999.9999" if schema_id == 17 else "9999999999.99"
        return key | {
            "STATUS": rng.choice(_NAMES),
            "NOTE": rng.choice(_NAMES),
            "CURRENCY": rng.maybe("EUR", 0.3),
            "BALANCE": rng.maybe(
                Decimal(
                    rng.choice(["0", "-1.28", "1.28", max_balance, f"-{max_balance}"])
                ),
                0.2,
            ),
            "OPENED_ON": rng.maybe(
                rng.choice([date(1931, 2, 28), date(2024, 2, 29)]), 0.3
            ),
            "CHANGED_AT": rng.maybe(rng.choice([to_datetime(-1), rng.arrival()]), 0.3),
        }

    def maybe_corrupt(data: bytes) -> bytes | None:
        wrong_schema_variants = (
            b"\0\0\0\0" + bytes([schema_id]) + data[5:]
            for schema_id in (11, 13, 14, 99)
        )
        corrupt_variants = [
            None,
            b"",
            b"plain text",
            data[:4],
            data[:-1],
            data + b"\0",
            *wrong_schema_variants,
        ]
        return rng.choice(corrupt_variants) if rng.random() < 0.25 else data

    def make_message(offset: int) -> dict[str, Any]:
        key = {"CUSTOMER_ID": rng.key() % 50, "ACCOUNT_NO": rng.randrange(3)}
        key_schema_id = rng.choice(list(key_schemas))
        value_schema_id = rng.choice(list(value_schemas))
        source = {
            "table": "ACCOUNTS",
            "ts_ms": offset,
            "txId": rng.maybe(f"tx-{offset}", 0.3),
        }
        change = rng.images(
            rng.choice("cuudt"),
            make_image(key, value_schema_id),
            make_image(key, value_schema_id),
        )
        return {
            "msg_partition": (key["ACCOUNT_NO"] * key_schema_id + (rng.random() < 0.05))
            % 4,
            "msg_offset": offset,
            "record_ts": rng.arrival() + timedelta(days=value_schema_id // 15),
            "msg_key": maybe_corrupt(
                avro.encode_confluent_message(
                    key_schema_id, key_schemas[key_schema_id], key
                )
            ),
            "msg_value": maybe_corrupt(
                avro.encode_confluent_message(
                    value_schema_id,
                    value_schemas[value_schema_id],
                    change | {"source": source},
                )
            ),
        }

    return [make_message(offset) for offset in range(500)]


def _generate_messages(rng: _RandomDataGenerator) -> Rows:
    def maybe_corrupt(data: bytes) -> bytes | None:
        corrupt_variants = [
            None,
            None,
            b"",
            data[:-1],
            data[:4],
            data + b"\0",
            b"\1" + data[1:],
            b"\0\0\0\0\x09" + data[5:],
        ]
        return rng.choice(corrupt_variants) if rng.random() < 0.25 else data

    def make_message(partition: int, offset: int) -> dict[str, Any]:
        key, schema_id = rng.key(), rng.choice([2, 3, 4])
        images = (
            {
                "ID": key,
                "NAME": rng.choice([*_NAMES, b"\xff"]),
                "EMAIL": rng.choice(_NAMES),
            }
            for _ in "ba"
        )
        change = {
            **rng.images(rng.choice("ccuuuddrt"), *images),
            "ts_ms": rng.maybe(rng.randrange(3), 0.2),
        }
        return {
            "msg_partition": partition,
            "msg_offset": offset,
            "record_ts": rng.arrival(),
            "msg_key": maybe_corrupt(
                avro.encode_confluent_message(1, avro.KEY_SCHEMAS[1], {"ID": key})
            ),
            "msg_value": maybe_corrupt(
                avro.encode_confluent_message(
                    schema_id, avro.ENVELOPE_SCHEMAS[schema_id], change
                )
            ),
        }

    offsets_by_partition = {
        0: rng.sample(range(1500), 1200),
        1: range(40),
        5: [2**20 - 1, 2**20, 2**21 + 3, 2**60],
        11: [9],
    }
    return [
        make_message(partition, offset)
        for partition, offsets in offsets_by_partition.items()
        for offset in offsets
    ]


def _commits(rng: _RandomDataGenerator) -> Rows:
    return [
        {
            "group_name": rng.choice(["sink", "Sink", "audit", ""]),
            "msg_partition": rng.choice([0, 0, 1, 5, 99]),
            "committed_offset": rng.choice([0, 17, 40, 700, 2**20, 2**20 + 1, 2**61]),
            "commit_ts": to_datetime(rng.randrange(3)),
        }
        for _ in range(30)
    ]


def _generate_json_lines(rng: _RandomDataGenerator) -> Rows:
    def maybe_inject_edge_case(value: Any) -> Any:
        return rng.choice(_EDGE_CASE_JSON_VALUES) if rng.random() < 0.4 else value

    def make_body() -> str:
        images = (
            {
                "NAME": maybe_inject_edge_case(rng.choice(_NAMES)),
                "ID": maybe_inject_edge_case(rng.key()),
            }
            for _ in "ba"
        )
        change = {
            **rng.images("u", *images),
            "op": maybe_inject_edge_case(rng.choice(_OPS)),
            "ts_ms": maybe_inject_edge_case(rng.time()),
        }
        return json.dumps(change, ensure_ascii=rng.random() < 0.5)

    def make_object_key(topic: str, hour: int, suffix: str) -> str:
        return (
            f"topics/{topic}/year=2025/month=01/day=02/hour={hour:02d}/{topic}+{suffix}"
        )

    object_keys = [
        make_object_key("a.b", rng.randrange(2), f"0+{rng.randrange(150):010d}.json")
        for _ in range(50)
    ]
    object_keys += [
        make_object_key("c", 1, suffix)
        for suffix in (
            "1+9999999999.json",
            "01+10000000000.json",
            "1+5.json\n",
            "1+.json",
        )
    ]
    object_keys += [
        make_object_key("c+d", 1, "1+1.json"),
        object_keys[0].replace("a.b+", "axb+"),
        "stray.json",
        "",
    ]
    bodies = [make_body() for _ in range(300)] + _EDGE_CASE_JSON_LINES
    return [
        {"object_key": rng.choice(object_keys), "line_no": line_no, "body": body}
        for line_no, body in enumerate(bodies)
    ]


def _generate_run_events(rng: _RandomDataGenerator) -> Rows:
    def make_event(
        job_name: str, run_id: str, inputs: Any, outputs: Any
    ) -> dict[str, Any]:
        event_type = rng.choice(
            [
                "START",
                "START",
                "RUNNING",
                "COMPLETE",
                "COMPLETE",
                "FAIL",
                "ABORT",
                "start",
                None,
            ]
        )
        event_ts = to_datetime(rng.randrange(200) * 11 * MINUTE_MS) + timedelta(
            microseconds=rng.choice([-1, 0, 999])
        )
        columns = (
            "job_name",
            "run_id",
            "inputs",
            "outputs",
            "event_type",
            "event_ts",
            "rows_written",
        )
        return dict(
            zip(
                columns,
                (
                    job_name,
                    run_id,
                    inputs,
                    outputs,
                    event_type,
                    event_ts,
                    rng.maybe(rng.randrange(9), 0.5),
                ),
            )
        )

    def sample_datasets() -> list[str | None] | None:
        return rng.maybe(
            [rng.maybe(f"set-{rng.randrange(300)}") for _ in range(rng.randrange(2))],
            0.2,
        )

    job_names = [rng.choice(["load", "load", "Load", "other", ""]) for _ in range(300)]
    events = [
        make_event(
            job_name, f"run-{rng.randrange(40)}", sample_datasets(), sample_datasets()
        )
        for job_name in job_names
    ]
    lineage_cycle = [
        "landing.customers",
        *(f"step-{index}" for index in range(11)),
        "set-1",
        "landing.customers",
    ]
    events += [
        make_event("chain", source, [source], [source, target])
        for source, target in zip(lineage_cycle, lineage_cycle[1:])
    ]
    events += [
        make_event("hub", str(index), ["step-1"], [f"set-{index}"])
        for index in range(40, 70)
    ]
    events.append(
        make_event(
            "wide", "1", ["step-2", *"ab#=c"], [f"set-{index}" for index in range(8)]
        )
    )
    return events + rng.sample(events, 20)
