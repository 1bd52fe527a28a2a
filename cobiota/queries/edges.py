"""Queries that look up, label and filter edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobiota.operators import edges
from cobiota.operators.metadata import habitat_term
from cobiota.queries.inputs import listed_edges, weak_pairs
from cobiota.schema import Rank
from cobiota.sources.snapshot import Snapshot


def list_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the networks that set operations and agglomeration use by default."""
    return edges.filter_networks_by_name(Snapshot(spark, data_dir)["networks"], None)


def canonicalize_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all edges, including those of unlisted networks, with the smaller endpoint first."""
    return edges.canonicalize_edges(Snapshot(spark, data_dir)["edges"])


def symmetrize_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjacency list of all listed networks, with each edge in both directions."""
    adjacency_df = edges.symmetrize_edges(listed_edges(Snapshot(spark, data_dir)))
    return adjacency_df.select("network_id", "node", "partner", "weight")


def to_simple_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate parallel edges in all listed networks, keeping the maximum weight."""
    return edges.to_simple_graph(listed_edges(Snapshot(spark, data_dir)))


def select_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of networks whose study has a soil sample."""
    tables = Snapshot(spark, data_dir)
    soil_studies_df = (
        tables["sample_meta"]
        .filter(habitat_term() == "soil")
        .select("study_id")
        .distinct()
    )
    return edges.select_networks(
        tables["edges"],
        tables["networks"].join(soil_studies_df, "study_id", "left_semi"),
    )


def annotate_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label edges with the family of each endpoint, dropping edges where either is missing."""
    tables = Snapshot(spark, data_dir)
    labelled_df = edges.annotate_edges(
        listed_edges(tables), tables["taxonomy"], Rank.Family
    ).drop("study_id")
    return labelled_df.withColumnsRenamed(
        {"source_label": "source_family", "target_label": "target_family"}
    )


def node_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbors of taxa with no genus, to help identify those taxa."""
    tables = Snapshot(spark, data_dir)
    unclassified_df = (
        tables["taxonomy"]
        .filter(F.col("genus").isNull())
        .select("study_id", F.col("taxon").alias("node"))
    )
    neighbors_df = edges.node_neighbors(listed_edges(tables), unclassified_df)
    labelled_df = edges.with_label(
        neighbors_df, tables["taxonomy"], Rank.Genus, "partner", "partner_genus", "left"
    )
    return labelled_df.select(
        "network_id", "node", "partner", "partner_genus", "weight"
    )


def match_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed edge's existing matches in its network: in total, with the same weight, and reversed."""
    tables = Snapshot(spark, data_dir)
    candidates_df = (
        tables["edge_feed"]
        .dropna(subset=edges.EDGE_KEY)
        .select("feed_id", *edges.EDGE_KEY, "weight")
    )
    return edges.match_edges(candidates_df.distinct(), tables["edges"]).drop(
        *edges.EDGE_KEY, "weight"
    )


def remove_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of listed networks, excluding node pairs with a near-zero weight in any feed row."""
    tables = Snapshot(spark, data_dir)
    return edges.remove_edges(listed_edges(tables), weak_pairs(tables)).drop("study_id")
