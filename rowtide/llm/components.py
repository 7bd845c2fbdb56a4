"""Connected components of a graph with 64-bit node ids, computed by partition-local graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.arrays import mix64
from rowtide.llm.tasks import Columns, map_partitions
from rowtide.operators.graph import connected_components

EDGES_PER_TASK = 500_000


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint of the edges ``(a, b)``.

    A component is identified by one of its nodes. Each pass repartitions the edges evenly, regardless of their
    endpoints, so high-degree nodes and giant components cause no skew. Each node takes the label with the lowest
    hash that it is connected to in any partition, which contracts the graph much faster than considering only
    direct neighbours.
    """

    def contract(remaining_edges: DataFrame, pass_no: int) -> DataFrame:
        partitioned_edges = remaining_edges.repartition(
            math.ceil(remaining_edges.count() / edges_per_task)
        )
        local_labels = map_partitions(
            partitioned_edges,
            partial(_label_local_components, pass_no),
            "node BIGINT, label BIGINT, draw BIGINT",
        )
        return local_labels.groupBy("node").agg(
            F.min_by("label", "draw").alias("component")
        )

    return connected_components(edges, contract)


def _label_local_components(
    pass_no: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    edge_arrays = [
        np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    endpoints = np.concatenate(edge_arrays).ravel()
    hashes, first_indices, node_indices = np.unique(
        mix64(mix64(endpoints) + pass_no), return_index=True, return_inverse=True
    )
    roots = np.arange(len(hashes))
    while ((a := roots[node_indices[::2]]) != (b := roots[node_indices[1::2]])).any():
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    yield {
        "node": endpoints[first_indices],
        "label": endpoints[first_indices[roots]],
        "draw": hashes[roots],
    }
