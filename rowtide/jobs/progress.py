"""The progress table for incremental loads, with one watermark row per captured table."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.lake.keyed import KeyedTable
from rowtide.lake.versioned import WriterPosition
from rowtide.operators.offsets import get_stored_watermark


class ProgressTable:
    """A table of ``table_name`` and a watermark column, ``last_ts`` by default. Created if it does not exist."""

    def __init__(
        self, spark: SparkSession, root: str, watermark_column: str = "last_ts"
    ) -> None:
        self.mark_column = watermark_column
        schema = StructType().add("table_name", "string").add(watermark_column, "long")
        self.rows = KeyedTable.declare(
            spark, root, schema, ["table_name"], buckets=None
        )

    def mark(self, table_name: str | None = None) -> int | None:
        """Return a table's watermark, or the maximum across all tables if no name is given; None if none is stored."""
        return get_stored_watermark(
            self.rows.read(), table_name, self.mark_column, default=None
        )

    def store(
        self, table_name: str, watermark: int, position: WriterPosition | None = None
    ) -> None:
        watermark_df = self.rows.spark.range(1, numPartitions=1).select(
            F.lit(table_name), F.lit(watermark).cast("long")
        )
        head = self.rows.head()
        if not head.holds(position):
            other_tables_df = self.rows.read(head.version).filter(
                F.col("table_name") != table_name
            )
            self.rows.replace_partitions(
                other_tables_df.union(watermark_df).coalesce(1),
                [""],
                head,
                position=position,
            )
