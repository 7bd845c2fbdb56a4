"""Graph algorithms implemented as iterative joins.

Each pass is materialized, which truncates the lineage, survives executor loss and gives Spark accurate
size statistics for the next pass. There is no iteration limit: each algorithm runs until it converges.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.skew import HotKeys, lookup_join
from rowtide.workspace import AppendOnlyTable, release_materialized, materialize


def _min_neighbour_labels(edges: DataFrame, pass_no: int) -> DataFrame:
    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    candidate = f"struct(xxhash64(neighbour, {pass_no}) AS draw, neighbour AS label)"
    # Excluding a node's own label forces it to take a neighbour's, which contracts a star graph in one pass.
    # An isolated pair would only swap labels, so include the node's own label on every second pass.
    if pass_no % 2:
        candidate = f"least({candidate}, struct(xxhash64(node, {pass_no}) AS draw, node AS label))"
    return adjacency.groupBy("node").agg(F.expr(f"min({candidate}).label AS component"))


def connected_components(
    input_edges: DataFrame,
    contract: Callable[[DataFrame, int], DataFrame] = _min_neighbour_labels,
) -> DataFrame:
    """Return ``node`` and ``component`` (a member node's ID) for every node with an edge ``(a, b)`` to another.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node takes the label of the neighbour
    with the lowest hash, nodes with equal labels merge, and the contracted graph feeds the next pass. The
    number of passes is logarithmic in the graph's size, regardless of its diameter. ``contract`` can override
    the labelling step, as long as each label is a node of the same component.
    """
    edges = materialize(_normalize_edges(input_edges))
    mappings = []
    for pass_no in count():
        if edges.isEmpty():
            break
        mapping = materialize(contract(edges, pass_no))
        mappings.append(mapping)
        previous_edges = edges
        edges = materialize(
            _normalize_edges(_relabel(_relabel(edges, "a", mapping), "b", mapping))
        )
        release_materialized(previous_edges)

    # A label may represent different nodes in later passes, but always within the same component.
    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = _relabel(mapping, "component", components)
    return components.select("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    labels = mapping.selectExpr(f"node AS {column}", "component AS _label")
    return (
        lookup_join(df, labels, [column])
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )


def resolve_chain_ends(nodes: DataFrame) -> DataFrame:
    """Follow ``successor`` from each ``node`` and replace its ``value`` with that of the chain's terminal node.

    ``hops`` counts the nodes on the path, including the first; other columns are preserved. Uses pointer
    jumping, which doubles the distance covered in each pass. The chains must be acyclic.
    """
    nodes = materialize(nodes.withColumn("hops", F.lit(1).cast("long")))
    while not (unresolved := nodes.filter("successor IS NOT NULL")).isEmpty():
        successors = nodes.selectExpr(
            "node AS successor", "struct(successor, value, hops) AS _ahead"
        )
        update_exprs = {
            "successor": "_ahead.successor",
            "value": "_ahead.value",
            "hops": "hops + _ahead.hops",
        }
        updated = lookup_join(unresolved, successors, ["successor"]).withColumns(
            {name: F.expr(sql) for name, sql in update_exprs.items()}
        )
        previous_nodes = nodes
        nodes = materialize(
            nodes.filter("successor IS NULL").unionByName(updated.drop("_ahead"))
        )
        release_materialized(previous_nodes)
    return nodes.drop("successor")


def shortest_paths(
    edges: DataFrame, sources: DataFrame, hops_per_pass: int = 4
) -> DataFrame:
    """Return every ``node`` reachable from ``sources``, with its distance ``hops`` and smallest predecessor ``via``.

    Edges are directed from ``origin`` to ``destination``. An edge with ``counts`` false leads from a junction node
    to a regular node: it adds no hop and propagates the predecessor, so many-to-many relationships need not be
    expanded into pairs.

    Each breadth-first pass expands only the frontier and stores only unvisited nodes. Its hops share one scan of the
    edges and one anti-join with the visited nodes, and adaptive execution skips hops after an empty frontier.
    ``hops_per_pass`` does not affect the result: the search runs until the frontier is empty.
    """
    if hops_per_pass < 1:
        raise ValueError("a pass needs at least one hop")
    edges = materialize(edges.withColumnRenamed("origin", "node"))
    hot_keys = HotKeys.find(edges, ["node"])
    edges = hot_keys.deal(edges, "lane")
    has_junctions = not edges.filter("NOT counts").isEmpty()

    def join_edges(nodes: DataFrame, edge_filter: str, how: str) -> DataFrame:
        return hot_keys.repeat(nodes, "lane").join(
            edges.filter(edge_filter), ["node", "lane"], how
        )

    def expand_frontier(nodes: DataFrame) -> DataFrame:
        candidates = join_edges(nodes, "counts", "inner").selectExpr(
            "destination AS node", "node AS via"
        )
        if not has_junctions:
            return candidates
        expanded = join_edges(
            candidates.groupBy("node").agg(F.min("via").alias("via")),
            "NOT counts",
            "left",
        )
        return expanded.selectExpr(
            "explode(array_compact(array(node, destination))) AS node", "via"
        )

    null_node = F.lit(None).cast(sources.schema["node"].dataType)
    visited = AppendOnlyTable(
        sources.select(
            "node", F.lit(0).alias("hops"), null_node.alias("via")
        ).distinct()
    )
    for depth in count(step=hops_per_pass):
        frontier = visited.newest.filter(F.col("hops") == depth).select("node")
        layers = []
        if frontier.isEmpty():
            return visited.read()
        for hop in range(1, hops_per_pass + 1):
            layers.append(expand_frontier(frontier).withColumn("hop", F.lit(hop)))
            frontier = layers[-1].select("node").distinct()
        shortest = (
            reduce(DataFrame.union, layers)
            .groupBy("node")
            .agg(F.expr("min(struct(hop, via)) AS best"))
        )
        unvisited = shortest.join(visited.read(), "node", "left_anti")
        visited.append(unvisited.selectExpr("node", f"{depth} + best.hop", "best.via"))
