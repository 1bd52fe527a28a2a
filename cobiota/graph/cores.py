"""K-core decomposition, which measures how deep a node lies in the densely connected centre of its network."""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobiota.graph.bundles import Bundle, per_node
from cobiota.graph.spread import SpreadGraph
from cobiota.operators.edges import drop_self_loops
from cobiota.plans.combine import union_all
from cobiota.plans.scratch import RollingCheckpoint, stage_with_metric, stage
from cobiota.plans.skew import lookup
from cobiota.session import disable_adaptive_execution

CHECKPOINT_INTERVAL = 8

# Prune converged networks after this many checkpoints, and again each time the checkpoint count doubles.
FIRST_PRUNING_ROUND = 1

_H_INDEX = """aggregate(around, named_struct('seen', 0L, 'h', 0L), (so_far, next) -> named_struct(
    'seen', so_far.seen + next.n, 'h', greatest(so_far.h, least(next.estimate, so_far.seen + next.n)))).h"""
_CORE_DECREASED = "core < before"
_INITIAL_COUNTS = "array(named_struct('estimate', core, 'n', if(own, 0L, 1L)))"
_COUNT_DELTAS = "array(named_struct('estimate', before, 'n', -1L), named_struct('estimate', core, 'n', 1L))"


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return the ``degree`` and ``core`` number of each non-isolated node.

    The core number is the largest k for which the node belongs to a subgraph with minimum degree k.
    """
    return per_node(
        drop_self_loops(edges),
        _local_core_numbers,
        _distributed_core_numbers,
        "degree bigint, core int",
    )


def _local_core_numbers(graph: Bundle) -> dict:
    """Peel nodes whose remaining degree is at most k, for increasing k. Each arc is traversed once."""
    remaining_degree = graph.degree.copy()
    core = np.zeros(graph.n, np.int32)
    remaining_nodes = np.arange(graph.n)
    while len(remaining_nodes):
        k = remaining_degree[remaining_nodes].min()
        frontier = remaining_nodes[remaining_degree[remaining_nodes] == k]
        while len(frontier):
            core[frontier] = k
            _, neighbours = graph.leaving(frontier)
            affected_nodes, decrements = np.unique(
                neighbours[core[neighbours] == 0], return_counts=True
            )
            remaining_degree[affected_nodes] -= decrements
            frontier = affected_nodes[remaining_degree[affected_nodes] <= k]
        remaining_nodes = remaining_nodes[core[remaining_nodes] == 0]
    return {"degree": graph.degree, "core": core}


def _distributed_core_numbers(edges: DataFrame) -> DataFrame:
    """Iteratively lower each estimate from the degree to the h-index of the neighbours' estimates (Montresor et al.).

    Each node keeps a histogram of those estimates, so only nodes whose estimate just decreased send messages.
    """
    with SpreadGraph(edges) as graph:
        graph.prepare()
        state = _update_core_estimates(
            graph.send(graph.nodes.select("id"), "sender_degree AS core", echo=True),
            _INITIAL_COUNTS,
        )
        checkpoint = RollingCheckpoint()
        converged_dfs = []
        for n_checkpoints in count(1):
            for _ in range(CHECKPOINT_INTERVAL):
                messages = graph.send(
                    state,
                    "before",
                    "core",
                    "if(own, around, NULL) AS around",
                    echo=True,
                    only=_CORE_DECREASED,
                )
                state = _update_core_estimates(
                    graph.by_receiver(messages), f"if(own, around, {_COUNT_DELTAS})"
                )
            with disable_adaptive_execution(edges.sparkSession):
                state, n_decreased = stage_with_metric(
                    checkpoint.stage, state, F.expr(f"count_if({_CORE_DECREASED})")
                )
            if not n_decreased:
                break
            if n_checkpoints == FIRST_PRUNING_ROUND << len(converged_dfs):
                state, converged_df = _split_converged_networks(state, graph.nodes)
                converged_dfs.append(converged_df)
    cores = graph.nodes.join(
        union_all([*converged_dfs, state.select("id", "core")]), "id"
    )
    return cores.select("network_id", "node", "degree", F.col("core").cast("int"))


def _split_converged_networks(
    state: DataFrame, nodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the state of networks in which an estimate just decreased, and the final core numbers of the rest."""
    state_with_network = state.join(nodes.select("id", "network_id"), "id")
    active_networks = stage(
        state_with_network.filter(_CORE_DECREASED)
        .selectExpr("network_id", "true AS restless")
        .distinct()
    )
    flagged_state = lookup(state_with_network, active_networks, "network_id", "left")
    flagged_state = stage(
        flagged_state.selectExpr(
            "id", "before", "core", "restless", "if(restless, around, NULL) AS around"
        )
    )
    return flagged_state.filter("restless").drop("restless"), flagged_state.filter(
        "restless IS NULL"
    ).select("id", "core")


def _update_core_estimates(messages: DataFrame, counts_expr: str) -> DataFrame:
    """Compute the next state. ``counts_expr`` maps each message to an array of ``(estimate, n)`` structs.

    A node's ``around`` histogram has one entry per distinct neighbour estimate, so it stays small even for hubs.
    """
    counts = messages.selectExpr(
        "id", "if(own, core, NULL) AS core", f"inline({counts_expr})"
    ).groupBy("id", "estimate")
    counts = counts.agg(F.expr("sum(n) AS n"), F.expr("max(core) AS core"))
    histogram = F.expr(
        "sort_array(collect_list(if(n > 0, struct(estimate, n), NULL)), false) AS around"
    )
    return (
        counts.groupBy("id")
        .agg(histogram, F.expr("max(core) AS before"))
        .selectExpr("*", f"{_H_INDEX} AS core")
    )
