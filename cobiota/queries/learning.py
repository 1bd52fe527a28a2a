"""Machine learning queries that fit models across all studies in the snapshot."""

from pyspark.sql import DataFrame, SparkSession

from cobiota.learning import embedding, links, neighbours, samples, signs
from cobiota.operators.metadata import sample_habitats, sample_measurements
from cobiota.queries.inputs import listed_edges, valid_counts
from cobiota.schema import Rank
from cobiota.sources.snapshot import Snapshot


def classify_habitat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict habitats from composition to impute missing metadata and flag mislabelled samples."""
    snapshot = Snapshot(spark, data_dir)
    return samples.classify_habitat(
        valid_counts(snapshot), sample_habitats(snapshot["sample_meta"])
    )


def predict_ph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict pH from composition, including for samples without a measurement."""
    snapshot = Snapshot(spark, data_dir)
    measurements = sample_measurements(snapshot["sample_meta"], "ph")
    return samples.predict_measurement(
        valid_counts(snapshot), measurements
    ).withColumnRenamed("value", "ph")


def cluster_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster samples from all studies into eight community types by phylum composition."""
    return samples.cluster_samples(
        valid_counts(Snapshot(spark, data_dir)), Rank.Phylum, k=8
    )


def ordinate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all samples onto the two main axes of variation in phylum composition."""
    return samples.ordinate_samples(
        valid_counts(Snapshot(spark, data_dir)), Rank.Phylum
    )


def nearest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sample's five nearest neighbours in other studies by family composition."""
    return neighbours.nearest_samples(
        valid_counts(Snapshot(spark, data_dir)), Rank.Family, k=5
    )


def predict_edge_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict edge signs (co-occurrence or exclusion) from lineages, including for unweighted links."""
    snapshot = Snapshot(spark, data_dir)
    return signs.predict_edge_signs(listed_edges(snapshot), snapshot["taxonomy"])


def predict_missing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the ten most likely missing links per network and evaluate them against held-out links."""
    return links.evaluate_link_suggestions(
        listed_edges(Snapshot(spark, data_dir)), top=10
    )


def embed_taxa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn an embedding per genus from its links in all networks; genera with similar roles get similar vectors."""
    snapshot = Snapshot(spark, data_dir)
    vectors = embedding.embed_labels(
        listed_edges(snapshot), snapshot["taxonomy"], Rank.Genus
    )
    return vectors.withColumnRenamed("label", "genus")
