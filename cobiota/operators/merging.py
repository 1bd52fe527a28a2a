"""Individual agglomeration steps for manual network curation.

List the merge candidates at a rank, then merge selected edges or nodes and leave the rest unchanged.
The input is canonical edges with ``study_id``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobiota.functions.lineage import truncate_lineage, merged_taxon_id
from cobiota.functions.numbers import sign_of
from cobiota.functions.pairs import ordered_pair, swap_columns_when
from cobiota.operators.edges import (
    EDGE_KEY,
    ENDS,
    annotate_edges,
    map_edges_to_rank,
    network_nodes,
    with_label,
)
from cobiota.plans.scratch import stage
from cobiota.plans.skew import lookup, top_per_group
from cobiota.schema import RANK_COLUMNS, Rank


class MergeResult(NamedTuple):
    """The result of a merge: all ``edges``, changed or not, and ``taxa``, one taxonomy row per study and new node."""

    edges: DataFrame
    taxa: DataFrame


def mergeable_edges(
    edges: DataFrame, taxonomy: DataFrame, rank: Rank | str, signed: bool = True
) -> DataFrame:
    """Find groups of two or more edges in a network with the same endpoint labels and, if ``signed``, the same sign.

    The ``sources`` and ``targets`` arrays have one element per edge in the group. For very large networks at a high
    rank, :func:`cobiota.operators.edges.map_edges_to_rank` returns the same information as one row per edge.
    """
    sign_columns = [sign_of("weight").alias("sign")] if signed else []
    groups = (
        map_edges_to_rank(edges, taxonomy, rank)
        .groupBy("network_id", "label_a", "label_b", *sign_columns)
        .agg(
            F.count("*").alias("n_edges"),
            F.sort_array(F.collect_list(F.struct(*ENDS))).alias("rows"),
        )
    )
    endpoint_arrays = {"sources": F.col("rows.source"), "targets": F.col("rows.target")}
    return groups.filter(F.col("n_edges") > 1).withColumns(endpoint_arrays).drop("rows")


def mergeable_taxa(
    edges: DataFrame, taxonomy: DataFrame, rank: Rank | str
) -> DataFrame:
    """Find labels shared by two or more nodes in a network, with those ``nodes`` as an array.

    :func:`label_groups` returns the same information as one row per node.
    """
    return (
        with_label(network_nodes(edges), taxonomy, rank, "node", "label")
        .groupBy("network_id", "label")
        .agg(
            F.count("*").alias("n_nodes"),
            F.sort_array(F.collect_list("node")).alias("nodes"),
        )
        .filter(F.col("n_nodes") > 1)
    )


def label_groups(edges: DataFrame, taxonomy: DataFrame, rank: Rank | str) -> DataFrame:
    """Build groups for :func:`merge_taxa` by mapping nodes that share a label to ``<Rank>:<label>``."""
    nodes = with_label(network_nodes(edges), taxonomy, rank, "node", "label")
    shared_labels = (
        nodes.groupBy("network_id", "label").count().filter(F.col("count") > 1)
    )
    return lookup(nodes, shared_labels, ["network_id", "label"], "left_semi").select(
        "network_id",
        "study_id",
        "node",
        merged_taxon_id(Rank.of(rank), "label").alias("new_node"),
    )


def merge_taxa(
    edges: DataFrame, groups: DataFrame, taxonomy: DataFrame, rank: Rank | str
) -> MergeResult:
    """Contract arbitrary groups of nodes, which need not share a label, and rewire their edges.

    ``groups`` has one row of ``network_id``, ``study_id``, ``node`` and ``new_node`` per node to be merged.
    Rewired edges with the same endpoints and non-null weight are deduplicated; weights are never changed. Each new
    node inherits the lineage of its smallest member, truncated to ``rank``.
    """
    groups = stage(groups)
    for end in ENDS:
        node_mapping = groups.select(
            "network_id",
            F.col("node").alias(end),
            F.col("new_node").alias(f"new_{end}"),
        )
        edges = lookup(edges, node_mapping, ["network_id", end], "left")
    # Filter both branches below on one predicate that is opaque to the optimizer, so they reuse the joins above.
    should_deduplicate = F.when(
        F.coalesce("new_source", "new_target").isNotNull(), F.col("weight")
    ).isNotNull()
    rewired = edges.withColumns(
        {end: F.coalesce(f"new_{end}", end) for end in ENDS}
    ).withColumns(ordered_pair())
    columns = [*EDGE_KEY, "weight"]
    merged = (
        rewired.filter(should_deduplicate)
        .select(*columns)
        .distinct()
        .union(rewired.filter(~should_deduplicate).select(*columns))
    )
    return MergeResult(merged, _derive_merged_taxonomy(groups, taxonomy, Rank.of(rank)))


def first_edge_pairs(
    edges: DataFrame, taxonomy: DataFrame, rank: Rank | str, signed: bool = True
) -> DataFrame:
    """Select the two smallest node pairs for each pair of distinct labels, as input to :func:`merge_edge_pairs`.

    The endpoint with the smaller label comes first. The new ``weight`` is the shared sign, or null if unsigned.
    """
    labelled = annotate_edges(edges, taxonomy, rank).filter(
        F.col("source_label") != F.col("target_label")
    )
    group_key = ["network_id", "study_id", "source_label", "target_label", "weight"]
    oriented = labelled.withColumns(
        {
            **swap_columns_when(F.col("source_label") > F.col("target_label")),
            "weight": (sign_of("weight") if signed else F.lit(None)).cast("double"),
            **ordered_pair("source_label", "target_label"),
        }
    )
    top_edges = top_per_group(
        oriented.select(*group_key, *ENDS).distinct(), group_key, ENDS, 2
    )
    pairs = top_edges.groupBy(*group_key).agg(
        F.sort_array(F.collect_list(F.struct(*ENDS))).alias("two")
    )
    return pairs.filter(F.size("two") == 2).select(
        "network_id",
        "study_id",
        F.col("two.source").alias("sources"),
        F.col("two.target").alias("targets"),
        "weight",
    )


def merge_edge_pairs(
    edges: DataFrame,
    pairs: DataFrame,
    taxonomy: DataFrame,
    rank: Rank | str,
    signed: bool = True,
) -> MergeResult:
    """Replace each given pair of edges with a single edge between two new taxa, flagged as ``merged``.

    ``pairs`` has ``network_id``, ``study_id``, the aligned two-element arrays ``sources`` and ``targets``, and
    the new edge's ``weight``. If ``signed``, only rows with the sign of that weight are replaced. Each new taxon
    gets an ID from the MD5 of its two members and inherits the first member's lineage, truncated to ``rank``.
    """
    rank, pairs = Rank.of(rank), stage(pairs)
    # Replace a null sign with a sentinel value so it can be used as a join key.
    sign_class = (
        F.coalesce(sign_of("weight"), F.lit(2)) if signed else F.lit(0)
    ).alias("sign_class")
    old_edges = F.inline(
        F.arrays_zip(F.col("sources").alias("source"), F.col("targets").alias("target"))
    )
    replaced_edges = pairs.select("network_id", sign_class, old_edges).withColumns(
        ordered_pair()
    )
    unchanged_edges = lookup(
        edges.select(*EDGE_KEY, "weight", sign_class),
        replaced_edges,
        [*EDGE_KEY, "sign_class"],
        "left_anti",
    )

    def build_node_id(end: str) -> Column:
        return merged_taxon_id(rank, F.md5(F.array_join(F.sort_array(f"{end}s"), "|")))

    new_edges = pairs.select(
        "network_id", *[build_node_id(end).alias(end) for end in ENDS], "weight"
    )
    node_mappings = [
        F.struct(
            F.col(f"{end}s")[0].alias("node"), build_node_id(end).alias("new_node")
        )
        for end in ENDS
    ]
    return MergeResult(
        unchanged_edges.drop("sign_class")
        .withColumn("merged", F.lit(False))
        .union(new_edges.withColumns({**ordered_pair(), "merged": F.lit(True)})),
        _derive_merged_taxonomy(
            pairs.select("study_id", F.inline(F.array(*node_mappings))), taxonomy, rank
        ),
    )


def _derive_merged_taxonomy(
    members: DataFrame, taxonomy: DataFrame, rank: Rank
) -> DataFrame:
    lineages = taxonomy.select(
        "study_id",
        F.col("taxon").alias("node"),
        F.struct(*RANK_COLUMNS).alias("lineage"),
    )
    first_known_lineage = F.min_by(
        "lineage", F.when(F.col("lineage").isNotNull(), F.col("node"))
    )
    return (
        lookup(members, lineages, ["study_id", "node"], "left")
        .groupBy(F.col("new_node").alias("taxon"), "study_id")
        .agg(first_known_lineage.alias("lineage"))
        .select("taxon", "study_id", *truncate_lineage(rank, F.col("lineage")))
    )
