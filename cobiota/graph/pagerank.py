"""PageRank, used to score candidate keystone taxa.

Scores are scaled to a mean of 1 during iteration. The iteration stops once a further step would change no score by
more than ``tolerance * (1 - DAMPING)``, which guarantees a relative error of at most ``tolerance`` for every score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobiota.graph.bundles import Bundle, per_node
from cobiota.graph.spread import SpreadGraph
from cobiota.operators.edges import drop_self_loops
from cobiota.plans.scratch import RollingCheckpoint, stage_with_metric
from cobiota.plans.skew import lookup
from cobiota.session import disable_adaptive_execution

DAMPING = 0.85
CHECKPOINT_INTERVAL = 4


def pagerank(edges: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Return the ``degree`` and PageRank ``score`` of each non-isolated node. Scores sum to 1 per network."""
    implementations = (
        partial(func, tolerance=tolerance)
        for func in (_local_pagerank, _distributed_pagerank)
    )
    return per_node(
        drop_self_loops(edges), *implementations, "degree bigint, score double"
    )


def _local_pagerank(graph: Bundle, tolerance: float) -> dict:
    score = prev_score = np.ones(graph.n)
    weights = _chebyshev_weights()
    while True:
        for weight in islice(weights, CHECKPOINT_INTERVAL):
            propagated_score = (
                1
                - DAMPING
                + DAMPING * np.bincount(graph.tail, (score / graph.degree)[graph.head])
            )
            score, prev_score = (
                prev_score + weight * (propagated_score - prev_score),
                score,
            )
        if np.abs(propagated_score - prev_score).max() <= tolerance * (1 - DAMPING):
            return {
                "degree": graph.degree,
                "score": propagated_score / np.bincount(graph.network)[graph.network],
            }


def _distributed_pagerank(edges: DataFrame, tolerance: float) -> DataFrame:
    unconverged_metric = F.count_if(
        F.abs(F.col("stepped") - F.col("before")) > tolerance * (1 - DAMPING)
    )
    with SpreadGraph(edges) as graph:
        graph.prepare()
        state = graph.nodes.selectExpr("id", "1D AS score", "1D AS before")
        checkpoint, weights, any_unconverged = (
            RollingCheckpoint(),
            _chebyshev_weights(),
            True,
        )
        while any_unconverged:
            for weight in islice(weights, CHECKPOINT_INTERVAL):
                state = _pagerank_step(graph, state, weight)
            with disable_adaptive_execution(edges.sparkSession):
                state, any_unconverged = stage_with_metric(
                    checkpoint.stage, state, unconverged_metric
                )
    scored_nodes = lookup(
        graph.nodes.join(state.select("id", "stepped"), "id"),
        graph.network_sizes(),
        "network_id",
    )
    return scored_nodes.select(
        "network_id", "node", "degree", (F.col("stepped") / F.col("n")).alias("score")
    )


def _pagerank_step(graph: SpreadGraph, state: DataFrame, weight: float) -> DataFrame:
    messages_by_node = graph.send(
        state, "score / sender_degree AS share", "score", "before", echo=True
    ).groupBy("id")
    scores = messages_by_node.agg(
        F.expr(f"{1 - DAMPING}D + {DAMPING}D * sum(if(own, 0D, share)) AS stepped"),
        *[
            F.expr(f"max(if(own, {name}, NULL)) AS {name}")
            for name in ("score", "before")
        ],
    )
    return scores.selectExpr(
        "id",
        "stepped",
        "score AS before",
        f"before + {weight}D * (stepped - before) AS score",
    )


def _chebyshev_weights() -> Iterator[float]:
    """Yield Chebyshev weights, which cut iterations by about two thirds on an undirected graph (Golub and Varga)."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - DAMPING**2 * weight / 4)
        yield weight
