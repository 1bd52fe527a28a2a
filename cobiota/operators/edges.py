"""Select, label, match and count network edges.

An edge DataFrame has ``network_id``, ``source``, ``target`` and ``weight``. Edges are undirected, and
parallel edges and self-loops are allowed. It is *canonical* when ``source <= target`` and no weight is NaN or
infinite; :func:`select_networks` returns that form, with ``study_id``, as input for the other operators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobiota.functions.numbers import finite_or_null
from cobiota.functions.pairs import explode_endpoints, ordered_pair
from cobiota.plans.skew import lookup
from cobiota.schema import Rank

ENDS = ["source", "target"]
EDGE_KEY = ["network_id", *ENDS]


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Put the smaller endpoint first and replace non-finite weights with null. No rows are added or dropped."""
    return edges.withColumns({**ordered_pair(), "weight": finite_or_null("weight")})


def named(df: DataFrame, names: Sequence[str] | None) -> DataFrame:
    """Filter to the named networks, if any are given. Unlike a join, this filter is pushed down to the Parquet scan."""
    return df.filter(F.col("network_id").isin(list(names))) if names else df


def filter_networks_by_name(
    networks: DataFrame, names: Sequence[str] | None
) -> DataFrame:
    """Filter ``networks`` to ``names``, if any are given. Raise ``ValueError`` for unknown names."""
    selected = named(networks, names)
    if names and (
        unknown := set(names)
        - {row.network_id for row in selected.select("network_id").collect()}
    ):
        raise ValueError(f"unknown networks: {', '.join(sorted(unknown))}")
    return selected


def select_networks(edges: DataFrame, networks: DataFrame) -> DataFrame:
    """Return the canonical edges of the given networks, each with its network's ``study_id``."""
    selected_edges = lookup(
        edges, networks.select("network_id", "study_id"), "network_id"
    )
    return canonicalize_edges(
        selected_edges.select("network_id", "study_id", *ENDS, "weight")
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions as ``node`` and ``partner``. Self-loops are emitted once."""
    forward = F.struct(F.col("source").alias("node"), F.col("target").alias("partner"))
    backward = F.struct(F.col("target").alias("node"), F.col("source").alias("partner"))
    directed_edges = F.when(
        F.col("source") == F.col("target"), F.array(forward)
    ).otherwise(F.array(forward, backward))
    return edges.select(
        *[name for name in edges.columns if name not in ENDS], F.inline(directed_edges)
    )


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Keep only the edges between two different nodes."""
    return edges.filter(F.col("source") != F.col("target"))


def network_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct endpoints of each network's edges as ``network_id``, ``study_id`` and ``node``."""
    return edges.select(
        "network_id", "study_id", explode_endpoints().alias("node")
    ).distinct()


def to_simple_graph(edges: DataFrame) -> DataFrame:
    """Deduplicate canonical edges by network and node pair, keeping the maximum weight."""
    return edges.groupBy(*EDGE_KEY).agg(F.max("weight").alias("weight"))


def with_label(
    df: DataFrame,
    taxonomy: DataFrame,
    rank: Rank | str,
    taxon_column: str,
    label_column: str,
    how: str = "inner",
) -> DataFrame:
    """Look up the name at ``rank`` by ``study_id`` and ``taxon_column``, and add it as ``label_column``.

    An inner join drops rows whose taxon is unknown or unassigned at that rank; a left join keeps them.
    """
    labels = taxonomy.select(
        "study_id",
        F.col("taxon").alias(taxon_column),
        F.col(Rank.of(rank).column).alias(label_column),
    )
    return lookup(
        df,
        labels.filter(F.col(label_column).isNotNull()),
        ["study_id", taxon_column],
        how,
    )


def annotate_edges(
    edges: DataFrame, taxonomy: DataFrame, rank: Rank | str, how: str = "inner"
) -> DataFrame:
    """Add ``source_label`` and ``target_label``, the names of both endpoints at ``rank``."""
    for endpoint in ENDS:
        edges = with_label(edges, taxonomy, rank, endpoint, f"{endpoint}_label", how)
    return edges


def map_edges_to_rank(
    edges: DataFrame, taxonomy: DataFrame, rank: Rank | str
) -> DataFrame:
    """Return the edges whose endpoints both have a label at ``rank``, adding the labels as ``label_a <= label_b``."""
    labelled = annotate_edges(edges, taxonomy, rank)
    renamed = labelled.withColumnsRenamed(
        {"source_label": "label_a", "target_label": "label_b"}
    )
    return renamed.withColumns(ordered_pair("label_a", "label_b"))


def node_neighbors(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges incident to the given nodes, oriented from those nodes as in :func:`symmetrize_edges`.

    ``nodes`` has a ``node`` column and may include ``study_id`` or ``network_id`` as additional join keys.
    """
    return lookup(symmetrize_edges(edges), nodes, nodes.columns, "left_semi")


def match_edges(candidates: DataFrame, edges: DataFrame) -> DataFrame:
    """For each candidate edge, count the stored edges in its network that connect the same two nodes.

    Both inputs keep their original direction. Adds ``n_matches``, ``n_same_weight`` (null weights never
    match) and ``n_reversed``. Stored edges are pre-aggregated to avoid join fan-out when a pair is duplicated
    on both sides.
    """
    direction = F.when(F.col("source") < F.col("target"), 1).when(
        F.col("source") > F.col("target"), -1
    )
    stored = canonicalize_edges(
        edges.select(*EDGE_KEY, "weight", direction.alias("direction"))
    )
    pair_counts = stored.groupBy(*EDGE_KEY).agg(
        F.count("*").alias("n_matches"),
        F.count_if(F.col("direction") == 1).alias("n_forward"),
        F.count_if(F.col("direction") == -1).alias("n_backward"),
    )
    weight_counts = stored.groupBy(*EDGE_KEY, "weight").agg(
        F.count("*").alias("n_same_weight")
    )

    keyed_candidates = candidates.select(
        F.struct("*").alias("given"), *EDGE_KEY, "weight", direction.alias("direction")
    )
    joined = lookup(canonicalize_edges(keyed_candidates), pair_counts, EDGE_KEY, "left")
    joined = lookup(joined, weight_counts, [*EDGE_KEY, "weight"], "left")
    n_reversed = F.when(F.col("direction") == 1, F.col("n_backward")).when(
        F.col("direction") == -1, F.col("n_forward")
    )
    return joined.select(
        "given.*",
        F.zeroifnull("n_matches").alias("n_matches"),
        F.zeroifnull("n_same_weight").alias("n_same_weight"),
        F.zeroifnull(n_reversed).alias("n_reversed"),
    )


def remove_edges(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Remove the given pairs from canonical edges, regardless of weight or direction."""
    keys_to_remove = pairs.select(*EDGE_KEY).withColumns(ordered_pair()).distinct()
    return lookup(edges, keys_to_remove, EDGE_KEY, "left_anti")


def network_sizes(edges: DataFrame) -> DataFrame:
    """Compute ``node_num`` (distinct endpoints) and ``edge_num`` (rows) for each non-empty network in one scan."""
    degrees = (
        edges.select("network_id", explode_endpoints().alias("node"))
        .groupBy("network_id", "node")
        .count()
    )
    return degrees.groupBy("network_id").agg(
        F.count("*").alias("node_num"), F.expr("sum(count) div 2").alias("edge_num")
    )


def recount_networks(networks: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``networks`` with ``node_num`` and ``edge_num`` recomputed from ``edges``, or 0 for empty networks."""
    with_sizes = networks.drop("node_num", "edge_num").join(
        network_sizes(edges), "network_id", "left"
    )
    return with_sizes.fillna(0, ["node_num", "edge_num"])
