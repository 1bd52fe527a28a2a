"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobiota.plans.scratch import RollingCheckpoint, stage_with_metric
from cobiota.plans.skew import lookup


def star_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a staged two-column edge list with ``root``, the smallest node in its component.

    Self-loops are ignored. Neighbourhoods are aggregated to their minimum and joined back, never collected, so
    nodes may have any degree. The number of iterations is roughly logarithmic in the length of the longest path.
    """
    src, dst = input_edges.columns
    edges = input_edges.select(
        F.greatest(src, dst).alias("big"), F.least(src, dst).alias("small")
    )
    edges = edges.filter("big > small")
    edge_checkpoint = RollingCheckpoint()
    root_checkpoint = RollingCheckpoint()
    while True:
        endpoints = edges.select(
            F.explode(F.array("big", "small")).alias("node"), "small"
        )
        roots = endpoints.groupBy("node").agg(
            F.min("small").alias("root"), F.count("*").alias("degree")
        )
        roots, n_unconverged = stage_with_metric(
            root_checkpoint.stage, roots, F.expr("count_if(root < node AND degree > 1)")
        )
        if not n_unconverged:
            return roots.select("node", "root")
        edges = edge_checkpoint.stage(_small_star(_large_star(edges, roots)))


def _large_star(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    with_roots = lookup(
        edges, roots.select(F.col("node").alias("small"), "root"), "small"
    )
    return with_roots.select("big", F.col("root").alias("small"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_roots = lookup(
        edges, edges.groupBy("big").agg(F.min("small").alias("root")), "big"
    )
    return with_roots.selectExpr(
        "if(small = root, big, small) AS big", "root AS small"
    ).distinct()
