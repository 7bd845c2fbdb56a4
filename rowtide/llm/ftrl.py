"""Logistic regression with FTRL-Proximal (McMahan et al., 2013), trained in shards on Spark.

Each coordinate accumulates gradients in ``z`` and squared gradients in ``n``. ``n`` sets the per-coordinate
learning rate, and the weight is exactly zero as long as ``|z|`` does not exceed the L1 penalty.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.tasks import share


def sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * float(np.tanh(margin / 2))


@dataclass(frozen=True)
class FtrlConfig:
    """Training hyperparameters. The per-coordinate learning rate is ``alpha / (beta + sqrt(n))``."""

    alpha: float = 1.5
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.1
    epochs: int = 4
    examples_per_shard: int = 2500

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        indices: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update ``z`` and ``n`` in place from one sparse example, given its feature ``indices`` and ``values``."""
        old_z, old_n = z[indices], n[indices]
        weights = self.weights(old_z, old_n)
        gradient = (sigmoid(weights @ values) - label) * values
        n[indices] = new_n = old_n + gradient**2
        z[indices] = (
            old_z + gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )

    def fit(self, examples: DataFrame, values: np.ndarray) -> np.ndarray:
        """Fit and return weights for materialized examples with ``key``, ``label`` and ``active`` columns.

        ``active`` holds feature indices into ``values``. In each epoch every shard starts from the global state,
        and Spark averages the shards' updates per coordinate. Keys determine shard assignment and example order,
        so the result does not depend on partitioning.
        """
        num_shards = 1 + examples.count() // self.examples_per_shard
        state = np.zeros((2, len(values)))
        for epoch in range(self.epochs):
            deltas = self._epoch(
                examples.withColumn("draw", F.xxhash64("key", F.lit(epoch))),
                num_shards,
                state,
                values,
            )
            state[:, deltas["coordinate"].to_numpy()] += [
                deltas["z"].to_numpy(),
                deltas["n"].to_numpy(),
            ]
        return self.weights(*state)

    def _epoch(
        self,
        examples: DataFrame,
        num_shards: int,
        state: np.ndarray,
        values: np.ndarray,
    ) -> pa.Table:
        broadcast_state = share(examples.sparkSession, (state, values))

        def train_shard(shard: pa.Table) -> pa.Table:
            initial_state, values = broadcast_state.value
            z, n = initial_state.copy()
            shard = shard.sort_by("draw")
            for label, example in zip(
                shard["label"].to_pylist(), shard["active"], strict=True
            ):
                indices = example.values.to_numpy()
                self.learn(z, n, indices, values[indices], label)
            updated = np.flatnonzero(n != initial_state[1])
            return pa.table(
                {
                    "coordinate": updated,
                    "z": (z - initial_state[0])[updated],
                    "n": (n - initial_state[1])[updated],
                }
            )

        sharded = examples.withColumn("shard", F.pmod("draw", num_shards)).groupBy(
            "shard"
        )
        deltas = sharded.applyInArrow(
            train_shard, "coordinate BIGINT, z DOUBLE, n DOUBLE"
        )
        mean_deltas = (
            deltas.groupBy("coordinate")
            .agg(F.avg("z").alias("z"), F.avg("n").alias("n"))
            .toArrow()
        )
        broadcast_state.destroy()
        return mean_deltas
