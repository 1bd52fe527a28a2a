"""Queries that run the streaming jobs over all snapshot input and return their final result tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobiota.schema import Rank
from cobiota.sources.snapshot import Snapshot
from cobiota.store import Store
from cobiota.streaming import aggregates, imports


def stream_import_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import a stream of matrix files and summarise each stored study. A newer file overwrites its study."""
    snapshot = Snapshot(spark, data_dir)
    store = Store.trial(spark)
    imports.stream_studies(
        store, snapshot.stream("matrix_files"), snapshot["name_map"]
    ).awaitTermination()
    abundance_stats = (
        store["counts"]
        .groupBy("study_id")
        .agg(
            F.count_if(F.col("abundance") != 0).alias("n_nonzero"),
            F.sum("abundance").alias("total"),
        )
    )
    studies = store["studies"].select("study_id", "file_name", "tax_num", "sample_num")
    return studies.join(abundance_stats, "study_id", "left").fillna(0)


def stream_import_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import a stream of network files and summarise each stored network. A newer file overwrites its network."""
    snapshot = Snapshot(spark, data_dir)
    store = Store.trial(spark)
    files = snapshot.stream("network_files")
    imports.stream_networks(
        store, files, snapshot["name_map"], snapshot["source_map"]
    ).awaitTermination()
    negative_counts = (
        store["edges"]
        .filter(F.col("weight") < 0)
        .groupBy("network_id")
        .agg(F.count("*").alias("n_negative"))
    )
    networks = store["networks"].select(
        "network_id", "study_id", "file_name", "node_num", "edge_num"
    )
    return networks.join(negative_counts, "network_id", "left").fillna(0)


def stream_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signed associations that occur at least twice in the edge feed."""
    snapshot = Snapshot(spark, data_dir)
    return aggregates.stream_intersection(
        Store.trial(spark), snapshot.stream("edge_feed"), snapshot
    ).final()


def stream_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs that occur exactly once per study across the stored edges and the edge feed."""
    snapshot = Snapshot(spark, data_dir)
    return aggregates.stream_difference(
        Store.trial(spark), snapshot.stream("edge_feed"), snapshot
    ).final()


def stream_genus_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the edge feed into genus-level link counts per network."""
    snapshot = Snapshot(spark, data_dir)
    links = aggregates.stream_label_links(
        Store.trial(spark), snapshot.stream("edge_feed"), snapshot, Rank.Genus
    ).final()
    return links.withColumnsRenamed({"label_a": "genus_a", "label_b": "genus_b"})


def stream_upload_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, rejected and late edge feed rows by day and study."""
    snapshot = Snapshot(spark, data_dir)
    return aggregates.stream_upload_days(
        Store.trial(spark), snapshot.stream("edge_feed"), snapshot
    ).final()


def stream_sample_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate streamed count rows into read totals per sample and phylum."""
    snapshot = Snapshot(spark, data_dir)
    return aggregates.stream_sample_totals(
        Store.trial(spark), snapshot.stream("counts"), snapshot, Rank.Phylum
    ).final()
