"""Post-commit observers for ``MergeJob``: a run log of batch metrics and a change feed for downstream consumers."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.envelope import ALL_OPS, CapturedTable
from rowtide.jobs.compaction import compact_crowded
from rowtide.lake.versioned import VersionedTable
from rowtide.operators.merge import diff_states, compute_merge_metrics
from rowtide.streaming.merging import MergedBatch

_RUN_LOG_COLUMNS = """
    batch_no INT, source STRING, target_version INT,
    rows_read BIGINT, rows_c BIGINT, rows_u BIGINT, rows_d BIGINT, rows_r BIGINT, min_ts BIGINT, max_ts BIGINT,
    inserted BIGINT, updated BIGINT, deleted BIGINT, target_rows BIGINT
"""


class RunLog:
    """Log one row per batch with input metrics for ``source`` and merge metrics for the target."""

    def __init__(self, spark: SparkSession, root: str, source: str) -> None:
        self.source = source
        self.entries = VersionedTable(spark, root).create(
            StructType.fromDDL(_RUN_LOG_COLUMNS)
        )

    def __call__(self, batch: MergedBatch) -> None:
        target = batch.target
        input_metrics = batch.rows.selectExpr(
            "count(*) AS rows_read",
            *(f"count_if(op = '{op}') AS rows_{op}" for op in ALL_OPS),
            "min(ts_ms) AS min_ts",
            "max(ts_ms) AS max_ts",
        )
        pre_merge_df = target.lookup(
            batch.changes.select(*target.keys), batch.version - 1
        )
        merge_metrics = compute_merge_metrics(pre_merge_df, batch.changes, target.keys)
        metrics = input_metrics.unionByName(merge_metrics, allowMissingColumns=True)
        metadata = {
            "batch_no": batch.position.number + 1,
            "source": self.source,
            "target_version": batch.version,
        }
        entry = metrics.selectExpr(
            *(f"max({metric}) AS {metric}" for metric in metrics.columns)
        )
        entry = entry.withColumn(
            "target_rows", F.col("gained") + self._rows_at(target, batch.version - 1)
        )
        compact_crowded(self.entries)
        self.entries.append(
            entry.withColumns({name: F.lit(value) for name, value in metadata.items()}),
            batch.position,
        )

    def _rows_at(self, target: VersionedTable, version: int) -> int:
        """Return the logged row count at ``version``, or count the rows if another writer committed that version."""
        log_entry = (
            self.entries.read()
            .filter(F.col("target_version") == version)
            .select("target_rows")
            .first()
        )
        return log_entry[0] if log_entry else target.read(version).count()


class ChangeFeed:
    """Record the row-level changes in each target version, with 1,000 versions per partition.

    Only the keys in the batch are compared, so the cost scales with batch size rather than table size.
    """

    def __init__(self, spark: SparkSession, root: str, table: CapturedTable) -> None:
        self.table = table
        row_schema = table.row_schema
        schema = StructType(
            [
                *StructType().add("version", "integer"),
                *(row_schema[key] for key in table.keys),
            ]
        )
        schema.add("change_type", "string")
        for prefix in ("old", "new"):
            for column in table.values:
                schema.add(f"{prefix}_{column}", row_schema[column].dataType)
        self.entries = VersionedTable(spark, root).create(
            schema, {"thousand": "version div 1000"}, ["version"]
        )

    def __call__(self, batch: MergedBatch) -> None:
        keys_df = batch.changes.select(*self.table.keys)
        old, new = (
            batch.target.lookup(keys_df, version)
            for version in (batch.version - 1, batch.version)
        )
        values = [
            f"{image}.`{field}` AS `{prefix}_{field.lower()}`"
            for prefix, image in (("old", "before"), ("new", "after"))
            for field in self.table.value_fields
        ]
        change_type = (
            "decode(op, 'c', 'insert', 'u', 'update', 'd', 'delete') AS change_type"
        )
        feed_df = diff_states(old, new, self.table).selectExpr(
            "*", f"{batch.version} AS version", change_type, *values
        )
        compact_crowded(self.entries)
        self.entries.append(feed_df, batch.position)
