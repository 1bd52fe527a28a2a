"""Connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobiota.functions.pairs import explode_both_directions, ordered_pair
from cobiota.graph.bundles import Bundle, per_node
from cobiota.graph.spread import SpreadGraph
from cobiota.operators.edges import ENDS, drop_self_loops
from cobiota.plans.scratch import RollingCheckpoint, stage_with_metric, stage
from cobiota.plans.skew import lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node's ``component`` (the smallest reachable node id) and ``component_size``."""
    return per_node(
        edges,
        _local_components,
        _distributed_components,
        "component string, component_size bigint",
    )


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's component. Edges must be given in both directions."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, src, dst)
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return root


def _local_components(graph: Bundle) -> dict:
    root = find_component_roots(graph.n, graph.tail, graph.head)
    return {
        "component": graph.names.take(root),
        "component_size": np.bincount(root)[root],
    }


def _distributed_components(edges: DataFrame) -> DataFrame:
    graph = SpreadGraph(edges)
    return with_components(graph.nodes, graph.links).select(
        "network_id", "node", "component", "component_size"
    )


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` and ``component_size`` to ``nodes`` by randomised contraction of ``edges``.

    Each node is merged into the node with the lowest hash among itself and its neighbours. This shrinks the
    graph by a constant factor per iteration, so even a long chain takes a logarithmic number of iterations.
    """
    contractions, checkpoint = [], RollingCheckpoint()
    edges, n_edges = stage_with_metric(checkpoint.stage, edges, F.count("*"))
    while n_edges:
        node_hash, partner_hash = (
            F.xxhash64(F.lit(len(contractions)), endpoint)
            for endpoint in ("node", "partner")
        )
        leader = F.when(
            F.min(partner_hash) < node_hash, F.min_by("partner", partner_hash)
        ).otherwise(F.col("node"))
        leaders = stage(
            edges.select(explode_both_directions())
            .groupBy("node")
            .agg(leader.alias("leader"))
        )
        for endpoint in ENDS:
            edges = _map_to_leaders(edges, endpoint, leaders)
        contracted_edges = drop_self_loops(edges).withColumns(ordered_pair()).distinct()
        edges, n_edges = stage_with_metric(
            checkpoint.stage, contracted_edges, F.count("*")
        )
        contractions.append(leaders)

    # Compose the mappings in reverse order, so each join is no larger than the contraction it undoes.
    roots = None
    for leaders in [*reversed(contractions), nodes.withColumn("leader", F.col("id"))]:
        roots = leaders if roots is None else _map_to_leaders(leaders, "leader", roots)
    node_roots = stage(roots)
    components = node_roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return lookup(node_roots, components, "leader").drop("leader")


def _map_to_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    mapping = leaders.select(
        F.col("node").alias(column), F.col("leader").alias("moved_to")
    )
    return (
        lookup(df, mapping, column, "left")
        .withColumn(column, F.coalesce("moved_to", column))
        .drop("moved_to")
    )
