"""Queries that inspect raw files without importing them. The readers return no rows for invalid files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobiota.operators import admission, matrices, relabel
from cobiota.sources import abundance_tsv, biom, edge_list, graph_documents
from cobiota.sources.files import RawFiles
from cobiota.sources.formats import explain_invalid_files, read_matrices, read_networks
from cobiota.sources.snapshot import Snapshot


def _matrix_files(spark: SparkSession, data_dir: str) -> RawFiles:
    return RawFiles(Snapshot(spark, data_dir)["matrix_files"])


def _network_files(spark: SparkSession, data_dir: str) -> RawFiles:
    return RawFiles(Snapshot(spark, data_dir)["network_files"])


def read_biom_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero cells of the BIOM 1.0 matrices."""
    return biom.read_biom_json(_matrix_files(spark, data_dir)).cells


def read_abundance_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero cells of the TSV matrices."""
    return abundance_tsv.read_abundance_tsv(_matrix_files(spark, data_dir)).cells


def split_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taxa of every matrix with their lineages split into the seven rank columns."""
    return matrices.split_taxonomy(read_matrices(_matrix_files(spark, data_dir)))


def extract_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples of every matrix, including those with no reads."""
    return read_matrices(_matrix_files(spark, data_dir)).samples.drop("metadata")


def unpivot_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the BIOM sample metadata to long format, with text and numeric value columns."""
    return matrices.unpivot_metadata(
        biom.read_biom_json(_matrix_files(spark, data_dir))
    )


def long_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matrix cells in long format, including zeros."""
    return matrices.long_counts(read_matrices(_matrix_files(spark, data_dir)))


def read_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the edge list files, keeping the last weight for each node pair."""
    return edge_list.read_edge_lists(_network_files(spark, data_dir)).edges


def read_graphml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw edges of the GraphML files with their endpoint names."""
    graphs = graph_documents.read_graphml(_network_files(spark, data_dir))
    named_edges_df = relabel.with_end_attributes(
        graphs.edges, graphs.nodes.filter(F.col("name").isNotNull())
    )
    return named_edges_df.select(
        "file_name", "source", "target", "source_name", "target_name", "weight"
    )


def read_gml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw edges of the GML files, with node labels as endpoints."""
    return graph_documents.read_gml(_network_files(spark, data_dir)).edges


def relabel_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel GraphML and GML nodes with their taxon names and report which are merged or isolated."""
    return relabel.relabelling_report(
        graph_documents.read_graph_documents(_network_files(spark, data_dir))
    )


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size each file's network would have after import, including isolated nodes."""
    return read_networks(_network_files(spark, data_dir)).sizes()


def explain_unsound_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each invalid matrix or network file is rejected, so it can be fixed and resubmitted."""
    return explain_invalid_files(
        _matrix_files(spark, data_dir), _network_files(spark, data_dir)
    )


def name_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each matrix file's study name in the name map, to check the mapping before an import."""
    tables = Snapshot(spark, data_dir)
    return admission.name_datasets(
        tables["matrix_files"].select("file_name"), tables["name_map"]
    )


def link_networks_to_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each network file's name and study in the name map and source map."""
    tables = Snapshot(spark, data_dir)
    named_files_df = admission.name_datasets(
        tables["network_files"].select("file_name"), tables["name_map"]
    )
    return admission.link_networks_to_studies(named_files_df, tables["source_map"])
