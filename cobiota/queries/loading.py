"""Queries that import the snapshot's raw files into a trial store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobiota.jobs import imports, workflows
from cobiota.plans.combine import union_all
from cobiota.plans.scratch import create_scratch_folder
from cobiota.plans.skew import lookup
from cobiota.schema import Rank
from cobiota.sources.files import RawFiles
from cobiota.sources.snapshot import Snapshot
from cobiota.store import Store


def load_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import matrix and network files and return a per-file report.

    The store is seeded with the snapshot's studies and networks.
    """
    snapshot = Snapshot(spark, data_dir)
    store = Store.trial(spark).restore(snapshot, ["studies", "networks"])
    matrix_files = RawFiles(snapshot["matrix_files"])
    network_files = RawFiles(snapshot["network_files"])
    report = imports.load_store(
        store, matrix_files, network_files, snapshot["name_map"], snapshot["source_map"]
    )
    return report.drop("reason", "detail")


def import_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import matrices for studies not already in the store and return the counts written, including zeros."""
    snapshot = Snapshot(spark, data_dir)
    store = Store.trial(spark).restore(snapshot, ["studies"])
    imports.import_studies(
        store, RawFiles(snapshot["matrix_files"]), snapshot["name_map"]
    )
    return store["counts"]


def import_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the network files of existing studies and return the new networks with their edges."""
    snapshot = Snapshot(spark, data_dir)
    store = Store.trial(spark).restore(snapshot, ["studies", "networks"])
    imports.import_networks(
        store,
        RawFiles(snapshot["network_files"]),
        snapshot["name_map"],
        snapshot["source_map"],
    )
    imported = (
        store["networks"]
        .dropna(subset="file_name")
        .select("network_id", "study_id", "node_num", "edge_num")
    )
    edges = lookup(store["edges"].drop("feed_id"), imported, "network_id", "left")
    return union_all([imported.filter(F.col("edge_num") == 0), edges])


def files_to_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each study's signed consensus (minimum support of two) from network files and export it as GraphML."""
    snapshot = Snapshot(spark, data_dir)
    files = RawFiles(snapshot["network_files"])
    folder = str(create_scratch_folder(spark, "graphml"))
    return workflows.files_to_consensus(
        Store.trial(spark), files, folder, snapshot["name_map"], snapshot["source_map"]
    )


def files_to_genus_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build genus-level networks from raw matrix and network files and return their edges."""
    snapshot = Snapshot(spark, data_dir)
    matrix_files = RawFiles(snapshot["matrix_files"])
    network_files = RawFiles(snapshot["network_files"])
    edges = workflows.files_to_rank_networks(
        Store.trial(spark),
        matrix_files,
        network_files,
        Rank.Genus,
        snapshot["name_map"],
        snapshot["source_map"],
    )
    return edges.drop("base_id", "status")
