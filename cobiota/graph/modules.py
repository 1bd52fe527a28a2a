"""Detect modules (communities) of co-occurring taxa with a parallel variant of the Louvain method (Blondel et al.).

In each iteration, every node finds the neighbouring module with the highest modularity gain and a random subset
of the nodes moves; if all moved at once, neighbours would swap modules indefinitely. On convergence, each module is
contracted to a single node and the next level begins, until a level yields no gain. Finally, any disconnected module
is split into its connected components, which can only increase modularity.
"""

from __future__ import annotations

from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobiota.functions.hashing import hash_bucket_numpy, hash_bucket
from cobiota.functions.pairs import explode_both_directions
from cobiota.graph.bundles import Bundle, per_node, run_starts
from cobiota.graph.components import find_component_roots, with_components
from cobiota.graph.spread import SpreadGraph
from cobiota.operators.edges import ENDS, drop_self_loops
from cobiota.plans.scratch import RollingCheckpoint, stage_with_metric, stage
from cobiota.plans.skew import lookup

# The fraction of nodes allowed to move decays from 1/2 to 1/3, 1/4 and so on, which stops oscillation.
SWEEPS_PER_DECAY = 16

_Arrays = tuple[np.ndarray, np.ndarray, np.ndarray]


def detect_modules(edges: DataFrame, min_gain: float = 0.005) -> DataFrame:
    """Return the ``module`` of each node with a positive-weight edge, labelled by the module's smallest node.

    A network has converged once the modularity gains of its nodes' best moves sum to less than ``min_gain``.
    """
    implementations = (
        partial(func, min_gain=min_gain)
        for func in (_local_modules, _distributed_modules)
    )
    return per_node(
        drop_self_loops(edges).filter(F.col("weight") > 0),
        *implementations,
        "module string",
        {"lot": F.xxhash64},
    )


def _local_modules(graph: Bundle, min_gain: float) -> dict:
    """Run Louvain locally with the same moves as :func:`_distributed_modules`, so both return the same modules."""
    nodes = (graph.network, graph.degree, graph.trait("lot"))
    arcs = (graph.tail, graph.head, np.ones_like(graph.tail))
    membership = np.arange(graph.n)
    while (module := _optimize_modularity_local(nodes, arcs, min_gain)) is not None:
        (network, strength, tiebreaker), (src, dst, weight) = nodes, arcs
        module_ids, module = np.unique(module, return_inverse=True)
        is_inter_module = module[src] != module[dst]
        arcs = _sum_parallel_arcs(
            len(module_ids),
            module[src[is_inter_module]],
            module[dst[is_inter_module]],
            weight[is_inter_module],
        )
        nodes = (
            network[module_ids],
            np.bincount(module, strength),
            _min_tiebreaker_per_module(module, tiebreaker)[: len(module_ids)],
        )
        membership = module[membership]
    is_intra_module = membership[graph.tail] == membership[graph.head]
    return {
        "module": graph.names.take(
            find_component_roots(
                graph.n, graph.tail[is_intra_module], graph.head[is_intra_module]
            )
        )
    }


def _optimize_modularity_local(
    nodes: _Arrays, arcs: _Arrays, min_gain: float
) -> np.ndarray | None:
    """Mirror :func:`_optimize_modularity` on (network, strength, tiebreaker) arrays, pruning converged networks."""
    network, strength, tiebreaker = nodes
    module = np.arange(len(tiebreaker))
    total_strength = np.bincount(network, strength)[network]
    self_loops = module, module, np.zeros_like(module)
    src, dst, weight = (
        np.concatenate(arrays, dtype=np.int32) for arrays in zip(arcs, self_loops)
    )
    for iteration in count():
        node, candidate, score = _sum_parallel_arcs(
            len(tiebreaker), src, module[dst], weight
        )
        is_current = candidate == module[node]
        offsets = run_starts(node)
        score = score - (strength / total_strength)[node] * (
            np.bincount(module, strength)[candidate] - is_current * strength[node]
        )
        active_nodes = node[offsets]
        max_score = np.maximum.reduceat(score, offsets)
        gain = 2 * (max_score - score[is_current]) / total_strength[active_nodes]
        is_unconverged = (
            np.bincount(network[active_nodes], gain, network.max() + 1).round(9)
            >= min_gain
        )[network]
        if not is_unconverged.any():
            return module if iteration else None
        can_move = (
            hash_bucket_numpy(
                2 + iteration // SWEEPS_PER_DECAY, iteration, tiebreaker[active_nodes]
            )
            == 0
        )
        target_score = np.where(
            is_unconverged[active_nodes] & can_move & (gain > 0), max_score, np.nan
        )
        best_idx = np.flatnonzero(
            score == np.repeat(target_score, np.diff(offsets, append=len(node)))
        )
        best_idx = best_idx[
            np.lexsort(
                (
                    ~_min_tiebreaker_per_module(module, tiebreaker)[
                        candidate[best_idx]
                    ],
                    node[best_idx],
                )
            )
        ]
        best_idx = best_idx[run_starts(node[best_idx])]
        module[node[best_idx]] = candidate[best_idx]
        if not is_unconverged[active_nodes].all():
            is_active_arc = is_unconverged[src]
            src = src[is_active_arc]
            dst = dst[is_active_arc]
            weight = weight[is_active_arc]


def _sum_parallel_arcs(
    n_nodes: int, src: np.ndarray, dst: np.ndarray, weight: np.ndarray
) -> _Arrays:
    keys = src.astype(np.int64) * n_nodes + dst
    order = np.argsort(keys, kind="stable")
    offsets = run_starts(keys := keys[order])
    return *np.divmod(keys[offsets], n_nodes), np.add.reduceat(weight[order], offsets)


def _min_tiebreaker_per_module(
    module: np.ndarray, tiebreaker: np.ndarray
) -> np.ndarray:
    min_tiebreaker = np.full_like(tiebreaker, tiebreaker.max())
    np.minimum.at(min_tiebreaker, module, tiebreaker)
    return min_tiebreaker


def _distributed_modules(edges: DataFrame, min_gain: float) -> DataFrame:
    graph = SpreadGraph(edges)
    indexed_edges = stage(graph.links)
    total_degrees = graph.nodes.groupBy("network_id").agg(
        F.sum("degree").alias("all_ends")
    )
    # Break ties and schedule moves by a hash of the node name, since numeric ids depend on the input partitioning.
    state = lookup(graph.nodes, total_degrees, "network_id").select(
        "id",
        "network_id",
        "all_ends",
        F.col("degree").alias("strength"),
        F.xxhash64("node").alias("lot"),
    )
    arcs = indexed_edges.select(
        explode_both_directions().alias("id", "partner"), F.lit(1).alias("weight")
    )
    membership = graph.nodes.select("id", F.col("id").alias("module"))
    checkpoint = RollingCheckpoint(keep=2)

    while (state := _optimize_modularity(state, arcs, min_gain)) is not None:
        membership = checkpoint.stage(_map_to_modules(membership, state, "module"))
        inter_module_arcs = _map_to_modules(arcs, state, "id", "partner").filter(
            F.col("id") != F.col("partner")
        )
        arcs = checkpoint.stage(
            inter_module_arcs.groupBy("id", "partner").agg(
                F.sum("weight").alias("weight")
            )
        )
        state = _contract_modules(state)

    edge_modules = _map_to_modules(
        indexed_edges.withColumns({"a": F.col("source"), "b": F.col("target")}),
        membership,
        "a",
        "b",
    )
    components = with_components(
        graph.nodes, edge_modules.filter(F.col("a") == F.col("b")).select(*ENDS)
    )
    return components.select("network_id", "node", F.col("component").alias("module"))


def _optimize_modularity(
    nodes: DataFrame, arcs: DataFrame, min_gain: float
) -> DataFrame | None:
    """Return each node's ``module`` once all networks converge, or None if all had converged from the start."""
    checkpoint = RollingCheckpoint(keep=2)
    state = checkpoint.stage(nodes.withColumn("module", F.col("id")))
    for iteration in count():
        best_moves = checkpoint.stage(_find_best_moves(state, arcs))
        network_status = best_moves.groupBy("network_id").agg(
            (F.round(F.sum("gain"), 9) >= min_gain).alias("restless")
        )
        can_move = (
            hash_bucket(2 + iteration // SWEEPS_PER_DECAY, F.lit(iteration), "lot") == 0
        )
        next_module = F.when(F.col("restless") & can_move, F.col("best")).otherwise(
            F.col("module")
        )
        state = (
            lookup(best_moves, network_status, "network_id")
            .withColumn("module", next_module)
            .drop("best", "gain")
        )
        state, any_unconverged = stage_with_metric(
            checkpoint.stage, state, F.bool_or("restless")
        )
        if not any_unconverged:
            return state if iteration else None


def _find_best_moves(state: DataFrame, arcs: DataFrame) -> DataFrame:
    """Return ``state`` with each node's ``best`` module and the modularity ``gain`` if only that node moved."""
    candidates = (
        _map_to_modules(arcs, state, "partner")
        .union(state.select("id", "module", F.lit(0)))
        .groupBy("id", F.col("partner").alias("choice"))
        .agg(F.sum("weight").alias("weight"))
    )
    modules = (
        _contract_modules(state)
        .select("id", "strength", "lot")
        .toDF("choice", "volume", "tie")
    )
    is_current = F.col("choice") == F.col("module")
    strength = F.col("strength")
    score = F.col("weight") - strength / F.col("all_ends") * (
        F.col("volume") - F.when(is_current, strength).otherwise(0)
    )
    gain = 2 * (F.max(score) - F.max(F.when(is_current, score))) / F.col("all_ends")
    return (
        lookup(lookup(candidates, modules, "choice"), state, "id")
        .groupBy("id", "network_id", "all_ends", "strength", "lot", "module")
        .agg(
            F.max_by("choice", F.struct(score, is_current, "tie")).alias("best"),
            gain.alias("gain"),
        )
    )


def _contract_modules(state: DataFrame) -> DataFrame:
    modules = state.groupBy(F.col("module").alias("id"), "network_id", "all_ends")
    return modules.agg(F.sum("strength").alias("strength"), F.min("lot").alias("lot"))


def _map_to_modules(df: DataFrame, state: DataFrame, *columns: str) -> DataFrame:
    """Replace the node ids in the given columns with their module ids."""
    for column in columns:
        mapping = state.select(
            F.col("id").alias(column), F.col("module").alias("moved_to")
        )
        df = (
            lookup(df, mapping, column)
            .withColumn(column, F.col("moved_to"))
            .drop("moved_to")
        )
    return df
