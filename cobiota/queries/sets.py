"""Set operations and comparisons on networks, per study or across the whole store."""

from pyspark.sql import DataFrame, SparkSession

from cobiota.jobs import extraction
from cobiota.operators import comparison, overlap, sets
from cobiota.operators.metadata import study_habitats
from cobiota.plans.scratch import create_scratch_folder
from cobiota.queries.inputs import listed_edges, study_edges, study_networks
from cobiota.schema import Rank
from cobiota.sources.snapshot import Snapshot

PER_STUDY = ["study_id"]


def _graphml_folder(spark: SparkSession) -> str:
    return str(create_scratch_folder(spark, "graphml"))


def edge_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows supporting each signed association across the store."""
    return sets.edge_support(listed_edges(Snapshot(spark, data_dir)), provenance=False)


def intersection_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return associations that occur at least twice with the same sign across the store."""
    return sets.intersection(listed_edges(Snapshot(spark, data_dir)), at_least=2)


def intersection_unsigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs that occur at least twice in a study's networks, with all their weights."""
    return sets.intersection(
        study_edges(Snapshot(spark, data_dir)),
        at_least=2,
        signed=False,
        within=PER_STUDY,
    )


def intersection_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's signed consensus edges, using half its network count as the support threshold."""
    snapshot = Snapshot(spark, data_dir)
    return sets.consensus_edges(
        study_edges(snapshot),
        study_networks(snapshot),
        size=0.5,
        within=PER_STUDY,
        provenance=False,
    )


def difference_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signed associations that occur exactly once in a study's networks."""
    return sets.difference(
        study_edges(Snapshot(spark, data_dir)), within=PER_STUDY
    ).drop("weight")


def difference_unsigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs that occur exactly once across the store, ignoring sign."""
    return sets.difference(listed_edges(Snapshot(spark, data_dir)), signed=False)


def network_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of each study's networks, with the contributing networks and weights for each pair."""
    return sets.union(study_edges(Snapshot(spark, data_dir)), within=PER_STUDY)


def extract_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed intersection of all networks in each study and export it as GraphML."""
    edges = extraction.extract_set(
        Snapshot(spark, data_dir),
        _graphml_folder(spark),
        "intersection",
        per_study=True,
    )
    return edges.drop("support", "threshold")


def extract_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's unsigned consensus (support threshold of half its networks) and export it as GraphML."""
    snapshot = Snapshot(spark, data_dir)
    folder = _graphml_folder(spark)
    return extraction.extract_set(
        snapshot, folder, "intersection", size=0.5, signed=False, per_study=True
    )


def extract_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signed associations that occur exactly once across the store and export them as one GraphML graph."""
    return extraction.extract_set(
        Snapshot(spark, data_dir), _graphml_folder(spark), "difference"
    ).drop("weight")


def extract_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of all networks with edge provenance and export it as one GraphML graph."""
    return extraction.extract_set(
        Snapshot(spark, data_dir), _graphml_folder(spark), "union"
    )


def export_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each network to a separate GraphML file and return the exported edges."""
    return extraction.export_networks(Snapshot(spark, data_dir), _graphml_folder(spark))


def support_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's signed intersection size by support threshold, to help choose a consensus level."""
    return comparison.support_spectrum(study_edges(Snapshot(spark, data_dir)))


def sign_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs reported with both positive (co-occurrence) and negative (exclusion) signs."""
    return comparison.sign_conflicts(listed_edges(Snapshot(spark, data_dir)))


def network_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intersection and difference sizes for each pair of networks in a study."""
    snapshot = Snapshot(spark, data_dir)
    return overlap.network_overlap(snapshot["edges"], snapshot["networks"])


def similar_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate networks (edge Jaccard similarity >= 0.8) across the store, such as misfiled reruns."""
    return overlap.similar_networks(
        listed_edges(Snapshot(spark, data_dir)), min_jaccard=0.8
    )


def habitat_specific_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return associations found in multiple studies of one habitat and in no other habitat."""
    snapshot = Snapshot(spark, data_dir)
    return comparison.habitat_specific_links(
        listed_edges(snapshot), study_habitats(snapshot["sample_meta"])
    )


def genus_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signed genus-level links reported by at least two studies."""
    snapshot = Snapshot(spark, data_dir)
    links = comparison.label_consensus(
        listed_edges(snapshot), snapshot["taxonomy"], Rank.Genus
    )
    return links.withColumnsRenamed({"label_a": "genus_a", "label_b": "genus_b"})


def frequent_family_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return family-level links that account for at least 0.1% of edges with a family label on both endpoints."""
    snapshot = Snapshot(spark, data_dir)
    links = comparison.frequent_label_links(
        listed_edges(snapshot), snapshot["taxonomy"], Rank.Family, min_share=0.001
    )
    return links.withColumnsRenamed({"label_a": "family_a", "label_b": "family_b"})


def approx_union_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the union network, per study and overall, without extracting it."""
    return comparison.approx_union_size(listed_edges(Snapshot(spark, data_dir)))


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate edge strength quantiles per network, to help choose thresholds."""
    quantiles = {"q10": 0.1, "q50": 0.5, "q90": 0.9}
    return comparison.approx_weight_quantiles(
        listed_edges(Snapshot(spark, data_dir)), quantiles
    )
