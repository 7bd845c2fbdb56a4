"""Operators that group and analyze change events by source transaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.envelope import WRITE_OPS, CapturedTable
from rowtide.functions.times import HOUR_MS, floor_to_multiple
from rowtide.operators.changes import row_changes, transaction_id
from rowtide.operators.graph import resolve_chain_ends, connected_components
from rowtide.operators.ordered import KeyedWindow, first_after
from rowtide.operators.skew import lookup_join
from rowtide.workspace import materialize


def _get_transaction_writes(
    envelopes: DataFrame, table: CapturedTable, *extra_cols: Column
) -> DataFrame:
    """Return writes that have a transaction id. ``id`` holds the primary key, as a struct if it is composite."""
    changes = row_changes(
        envelopes, table.narrowed_to(), transaction_id(), *extra_cols, ops=WRITE_OPS
    )
    key = F.col(table.keys[0]) if len(table.keys) == 1 else F.struct(*table.keys)
    return changes.filter("tx_id IS NOT NULL").withColumn("id", key)


def summarize_transactions(envelopes: DataFrame, table: CapturedTable) -> DataFrame:
    """Return one row per transaction. If ``folders`` > 1, readers of hourly partitions may see only part of it."""
    hour_partition = floor_to_multiple(F.unix_millis("record_ts"), HOUR_MS).alias(
        "folder"
    )
    writes = _get_transaction_writes(
        envelopes, table, F.expr("source.ts_ms AS commit_ms"), hour_partition
    )
    agg_exprs = [
        "count_if(op = 'c') AS creates",
        "count_if(op = 'u') AS updates",
        "count_if(op = 'd') AS deletes",
        "count(DISTINCT id) AS ids",
        "max(commit_ms) AS commit_ms",
        "min(seq) AS first_seq",
        "max(seq) AS last_seq",
        "count(DISTINCT folder) AS folders",
    ]
    deduplicated = writes.select(
        "seq", "tx_id", "id", "op", "commit_ms", "folder"
    ).distinct()
    return deduplicated.groupBy("tx_id").agg(*map(F.expr, agg_exprs))


def find_key_changes(envelopes: DataFrame, table: CapturedTable) -> DataFrame:
    """Find primary key changes: transactions that only delete ``old_id`` and create a different ``new_id``."""
    deleted_id = "if(op = 'd', id, NULL)"
    created_id = "if(op = 'c', id, NULL)"
    agg_exprs = [
        f"min({deleted_id}) AS old_id",
        f"min({created_id}) AS new_id",
        "min(ts_ms) AS ts_ms",
        f"min({deleted_id}) = max({deleted_id}) AND min({created_id}) = max({created_id}) AND every(op <> 'u') AS only_pair",
    ]
    per_transaction = (
        _get_transaction_writes(envelopes, table)
        .groupBy("tx_id")
        .agg(*map(F.expr, agg_exprs))
    )
    return per_transaction.filter("only_pair AND old_id <> new_id").drop("only_pair")


def resolve_key_change_chains(key_changes: DataFrame) -> DataFrame:
    """Resolve each key change to the row's ``final_id`` after all later changes, with the number of ``hops``."""
    # The successor of a key change is the next change whose old_id equals its new_id.
    events = materialize(key_changes).selectExpr(
        "*", "stack(2, old_id, true, new_id, false) AS (id, leaves)"
    )
    window = KeyedWindow.sampled(events, ["id"], ["ts_ms", "tx_id"])
    edges = window.annotate(
        events, successor=first_after(F.expr("if(leaves, tx_id, NULL)"))
    ).filter("NOT leaves")
    resolved = resolve_chain_ends(
        edges.selectExpr(
            "tx_id AS node", "successor", "new_id AS value", "old_id", "new_id"
        )
    )
    return resolved.selectExpr(
        "node AS tx_id", "old_id", "new_id", "value AS final_id", "hops"
    )


def assign_replay_groups(envelopes: DataFrame, table: CapturedTable) -> DataFrame:
    """Assign transactions to groups with disjoint keys, adding each group's id (its minimum key) and size."""
    tx_keys = materialize(
        _get_transaction_writes(envelopes, table).select("tx_id", "id").distinct()
    )
    min_keys = materialize(tx_keys.groupBy("tx_id").agg(F.min("id").alias("anchor")))
    # Linking each key to its transaction's minimum key gives the same connected components as linking all pairs.
    edges = lookup_join(tx_keys, min_keys, ["tx_id"], "inner").selectExpr(
        "id AS a", "anchor AS b"
    )

    key_nodes = tx_keys.selectExpr("id AS node", "NULL AS tx_id").distinct()
    members = min_keys.selectExpr("anchor AS node", "tx_id").union(key_nodes)
    with_component = lookup_join(members, connected_components(edges), ["node"])
    members = materialize(
        with_component.withColumn("component", F.coalesce("component", "node"))
    )
    groups = members.groupBy("component").agg(
        F.expr("min(node) AS group_id"),
        F.expr("count(tx_id) AS group_transactions"),
        F.expr("count_if(tx_id IS NULL) AS group_ids"),
    )
    return lookup_join(members.filter("tx_id IS NOT NULL"), groups, ["component"]).drop(
        "component", "node"
    )
