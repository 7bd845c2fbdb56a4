"""Run numpy code inside Spark tasks, on Arrow batches of bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.llm.arrays import find_run_offsets

# Output rows, as one list, numpy array or Arrow array per column.
Columns = Mapping[str, Any]

# Approximate text size per batch. Intermediate arrays use tens of bytes of memory per byte of text.
_BATCH_TEXT_BYTES = 1 << 20
_BATCH_ROWS = 10_000


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    max_rows: int = _BATCH_ROWS,
    text_bytes: int = _BATCH_TEXT_BYTES,
) -> DataFrame:
    """Stream each partition through ``kernel`` in batches limited by row count and by ``text`` size in bytes."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in kernel(
            chunk
            for batch in batches
            for chunk in _split_batch(batch, max_rows, text_bytes)
        ):
            yield pa.RecordBatch.from_pydict(columns, output_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_rows: int = _BATCH_ROWS,
) -> DataFrame:
    """Apply ``kernel`` to each batch independently, using ``map_partitions``."""
    return map_partitions(df, partial(map, kernel), schema, max_rows)


def sum_arrays(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    max_rows: int = _BATCH_ROWS,
) -> np.ndarray:
    """Sum the per-batch arrays element-wise. Spark aggregates them, so only one array is collected to the driver."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = sum(map(kernel, batches), np.zeros(shape))
        yield {"cell": np.arange(total.size), "value": total.ravel()}

    by_cell = map_partitions(
        df, sum_partition, "cell INT, value DOUBLE", max_rows
    ).groupBy("cell")
    cell_sums = by_cell.agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    return total


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object with its class definition. Each worker process deserializes it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(value)))


class _PickledPayload:
    """Wrapper that unpickles to the object in its payload. Spark's broadcast pickling omits class definitions."""

    def __init__(self, payload: bytes) -> None:
        self.payload = payload

    def __reduce__(self) -> tuple[Callable[[bytes], Any], tuple[bytes]]:
        return pickle.loads, (self.payload,)


def _split_batch(
    batch: pa.RecordBatch, max_rows: int, text_bytes: int
) -> Iterator[pa.RecordBatch]:
    chunk_ids = np.arange(len(batch)) // max_rows
    if "text" in batch.schema.names:
        chunk_ids += (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // text_bytes
        )
    for start, end in pairwise(find_run_offsets(chunk_ids)):
        yield batch.slice(start, end - start)
