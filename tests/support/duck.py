"""DuckDB views over a dataset's Parquet files, used to check results against reference SQL."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa

from rowtide.plans.dataset import SCHEMAS


class DuckDBTables:
    def __init__(self, folder: Path) -> None:
        self._connection = duckdb.connect()
        self._connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            self._connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )

    def query(self, sql: str) -> pa.Table:
        return pa.table(self._connection.sql(sql))

    def rows(self, sql: str) -> list[dict[str, Any]]:
        return self.query(sql).to_pylist()

    def assert_states(self, sql: str, actual: pa.Table) -> None:
        """Assert that ``actual`` matches the query's columns, in order, and its rows, as a multiset."""
        expected = self.query(sql)
        assert (
            actual.column_names == expected.column_names
        ), f"{actual.column_names} != {expected.column_names}"
        actual_rows = to_row_multiset(actual)
        expected_rows = to_row_multiset(expected)
        assert (
            actual_rows == expected_rows
        ), f"unexpected: {list(actual_rows - expected_rows)[:5]}, missing: {list(expected_rows - actual_rows)[:5]}"


def to_row_multiset(table: pa.Table) -> Counter:
    columns = (column.to_pylist() for column in table.columns)
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in zip(*columns)
    )
