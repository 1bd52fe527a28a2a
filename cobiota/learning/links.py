"""Link prediction: rank the edges most likely to be missing from each network."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobiota.functions.hashing import held_out
from cobiota.functions.pairs import explode_both_directions, ordered_pair
from cobiota.operators.edges import EDGE_KEY, ENDS, drop_self_loops
from cobiota.plans.combine import union_all
from cobiota.plans.placement import BucketedStrategy, PartitionStrategy
from cobiota.plans.sizing import stage_by_group_size
from cobiota.plans.skew import repartition_by_row_count, tiled_pairs, top_per_group

# Nodes above this degree are hubs, whose neighbour pairs are not enumerated exhaustively.
HUB_DEGREE = 64
# Scores are fixed-point integers, so that sums and ties do not depend on the order of addition.
_FIXED_POINT_SCALE = 2**36


def evaluate_link_suggestions(edges: DataFrame, top: int = 10) -> DataFrame:
    """Hold out 1/8 of each network's links, predict from the rest, and flag each recovered link as a ``hit``."""
    return stage_by_group_size(
        partial(_evaluate_holdout, top=top),
        "network_id",
        [drop_self_loops(edges).select(*EDGE_KEY)],
    )


def _evaluate_holdout(
    edges: DataFrame, top: int, placement: PartitionStrategy
) -> DataFrame:
    is_held_out = held_out(F.concat_ws("|", *ENDS), sixteenths=2)
    links = placement.stage(edges.distinct().withColumn("hit", is_held_out))
    suggested = suggest_links(
        links.filter(~F.col("hit")).drop("hit"), top, placement=placement
    )
    flagged = placement.lookup(suggested, links.filter("hit"), EDGE_KEY, "left")
    return flagged.fillna(False, ["hit"]).select(*suggested.columns, "hit")


def suggest_links(
    links: DataFrame,
    top: int = 10,
    hub_degree: int = HUB_DEGREE,
    placement: PartitionStrategy = PartitionStrategy(),
) -> DataFrame:
    """Return each network's ``top`` unlinked pairs by resource allocation index (Zhou, Lü and Zhang).

    ``links`` must have no duplicates or self-loops and list the smaller endpoint first. A pair's score is the sum
    of ``1 / degree`` over its common neighbours. The ranking is exact without enumerating every pair around a hub:
    an initial ranking sets a score threshold, and hub neighbours that cannot exceed it are pruned.
    """
    stage, lookup = placement.stage, placement.lookup
    arcs = links.select("network_id", explode_both_directions())
    degrees = stage(
        arcs.groupBy("network_id", "node").agg(F.count("*").alias("degree"))
    )
    inverse_degree = F.expr(f"{_FIXED_POINT_SCALE} div degree").alias("credit")
    hubs = stage(
        degrees.filter(F.col("degree") > hub_degree).select(
            "network_id", "node", inverse_degree
        )
    )
    hub_arcs = stage(lookup(arcs, hubs, ["network_id", "node"]))
    # "reach" is an upper bound on a node's hub score, attained when the other endpoint shares all its hubs.
    hub_bounds = hub_arcs.groupBy("network_id", "partner").agg(
        F.sum("credit").alias("reach")
    )
    hub_neighbours = stage(lookup(hub_arcs, hub_bounds, ["network_id", "partner"]))
    non_hub_arcs = lookup(arcs, hubs, ["network_id", "node"], "left_anti").dropna()
    if not isinstance(placement, BucketedStrategy):
        non_hub_arcs = repartition_by_row_count(
            non_hub_arcs, 2 * links.count(), "network_id", "node"
        )
    scored = stage(_score_via_non_hubs(non_hub_arcs, links))

    # Seed the ranking with the top non-hub pairs, the most promising pairs per hub, and fallbacks to fill it.
    top_neighbours = top_per_group(
        hub_neighbours, ["network_id", "node"], [F.desc("reach"), "partner"], top + 1
    )
    seeds = [
        _best(scored, top),
        _hub_pairs(top_neighbours),
        _low_degree_candidates(degrees, scored, top, placement),
    ]
    initial_top = stage(
        _best(_add_hub_scores(union_all(seeds), links, hub_arcs, placement), top)
    )

    # A pair's hub score is bounded by the smaller "reach" of its endpoints, and hence by the network's maximum.
    thresholds = initial_top.groupBy("network_id").agg(F.min("score").alias("bar"))
    max_bounds = hub_neighbours.groupBy("network_id").agg(
        F.max("reach").alias("longest")
    )
    thresholds = stage(lookup(thresholds, max_bounds, ["network_id"]))
    viable_pairs = lookup(scored, thresholds, ["network_id"]).filter(
        "score + longest > bar"
    )
    for end in ENDS:
        viable_pairs = lookup(
            viable_pairs,
            hub_bounds.toDF("network_id", end, f"{end}_reach"),
            ["network_id", end],
        )
    candidates = [
        viable_pairs.filter(
            F.col("score") + F.least("source_reach", "target_reach") > F.col("bar")
        ),
        _hub_pairs(
            lookup(hub_neighbours, thresholds, ["network_id"]).filter(
                F.col("reach") > F.col("bar")
            )
        ),
    ]
    rescored = _add_hub_scores(union_all(candidates), links, hub_arcs, placement).union(
        initial_top.drop("link_rank")
    )
    return _best(rescored.distinct(), top).select("network_id", "link_rank", *ENDS)


def _best(scored: DataFrame, top: int) -> DataFrame:
    return top_per_group(
        scored.select(*EDGE_KEY, "score"),
        ["network_id"],
        [F.desc("score"), *ENDS],
        top,
        "link_rank",
    )


def _score_via_non_hubs(arcs: DataFrame, links: DataFrame) -> DataFrame:
    """Score unlinked pairs by their common non-hub neighbours, whose bounded degree keeps adjacency lists small."""
    adjacency = arcs.groupBy("network_id", "node").agg(
        F.sort_array(F.collect_list("partner")).alias("partners"),
        F.expr(f"{_FIXED_POINT_SCALE} div count(*)").alias("credit"),
    )
    sources = adjacency.select("*", F.posexplode("partners").alias("place", "source"))
    pairs = sources.withColumn(
        "target", F.explode(F.slice("partners", F.col("place") + 2, F.size("partners")))
    )
    scores = pairs.groupBy(*EDGE_KEY).agg(F.sum("credit").alias("score"))
    return scores.join(links.hint("shuffle_hash"), EDGE_KEY, "left_anti")


def _hub_pairs(arcs: DataFrame) -> DataFrame:
    pairs = tiled_pairs(
        arcs.select("network_id", "node", "partner"), ["network_id", "node"], "partner"
    )
    return pairs.select(
        "network_id",
        F.col("a.partner").alias("source"),
        F.col("b.partner").alias("target"),
    )


def _low_degree_candidates(
    degrees: DataFrame, scored: DataFrame, top: int, placement: PartitionStrategy
) -> DataFrame:
    """In networks with fewer than ``top`` scored pairs, pair every node with the ``2 * top`` lowest-degree nodes.

    Either each of those is missing a link, which gives at least ``top`` unlinked pairs, or no other node is.
    """
    filled_networks = scored.groupBy("network_id").count().filter(F.col("count") >= top)
    nodes = placement.lookup(degrees, filled_networks, ["network_id"], "left_anti")
    low_degree = top_per_group(nodes, ["network_id"], ["degree", "node"], 2 * top)
    sources = nodes.select("network_id", F.col("node").alias("source"))
    pairs = placement.lookup(
        sources,
        low_degree.select("network_id", F.col("node").alias("target")),
        ["network_id"],
    )
    return drop_self_loops(pairs).withColumns(ordered_pair())


def _add_hub_scores(
    candidates: DataFrame,
    links: DataFrame,
    hub_arcs: DataFrame,
    placement: PartitionStrategy,
) -> DataFrame:
    """Deduplicate candidates, drop existing links, and add the contribution of common hubs to each ``score``."""
    deduplicated = candidates.groupBy(*EDGE_KEY).agg(
        F.zeroifnull(F.max("score")).alias("score")
    )
    pairs = placement.stage(
        placement.lookup(deduplicated, links, EDGE_KEY, "left_anti")
    )
    source_hubs = placement.lookup(
        pairs, hub_arcs.withColumnRenamed("partner", "source"), ["network_id", "source"]
    )
    target_hubs = hub_arcs.withColumnRenamed("partner", "target")
    common_hubs = placement.lookup(
        source_hubs, target_hubs, ["network_id", "node", "target"], "left_semi"
    )
    partial_scores = pairs.select(*EDGE_KEY, "score").union(
        common_hubs.select(*EDGE_KEY, "credit")
    )
    return partial_scores.groupBy(*EDGE_KEY).agg(F.sum("score").alias("score"))
