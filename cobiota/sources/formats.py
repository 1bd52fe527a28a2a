"""Read folders that contain a mix of file formats."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobiota.operators.relabel import relabel_nodes
from cobiota.plans.combine import run_concurrently, union_all
from cobiota.plans.scratch import stage
from cobiota.sources.abundance_tsv import HEADER_START, read_abundance_tsv
from cobiota.sources.biom import read_biom_json
from cobiota.sources.edge_list import read_edge_lists
from cobiota.sources.files import RawFiles
from cobiota.sources.graph_documents import read_graph_documents
from cobiota.sources.parsed import Graphs, Matrices


def read_matrices(files: RawFiles) -> Matrices:
    """Read all abundance matrices, detecting each file's format from its content."""
    readers = [read_biom_json, read_abundance_tsv]
    results = run_concurrently(
        files.entries.sparkSession, *[partial(reader, files) for reader in readers]
    )
    matrices = Matrices(*(union_all(dfs) for dfs in zip(*results)))
    unknown_format_detail = (
        f"the text is not JSON and has no header line that starts with {HEADER_START}"
    )
    return matrices._replace(
        faults=_get_all_errors(
            files, matrices.headers, matrices.faults, unknown_format_detail
        )
    )


def read_networks(files: RawFiles) -> Graphs:
    """Read all networks, with relabelled nodes and ``source <= target``. The file extension determines the format."""

    def read_documents() -> Graphs:
        graphs = relabel_nodes(read_graph_documents(files))
        return graphs._replace(edges=stage(graphs.edges))

    results = run_concurrently(
        files.entries.sparkSession, read_documents, lambda: read_edge_lists(files)
    )
    graphs = Graphs(*(union_all(dfs) for dfs in zip(*results)))
    unknown_format_detail = "the extension is none of txt, graphml and gml"
    return graphs._replace(
        faults=_get_all_errors(
            files, graphs.files, graphs.faults, unknown_format_detail
        )
    )


def explain_invalid_files(
    matrices: RawFiles | None = None, networks: RawFiles | None = None
) -> DataFrame:
    """Return the ``kind``, ``file_name``, ``reason`` and ``detail`` of each file that an import would reject.

    The reason is the first match among ``hidden``, ``too_large``, ``unknown_format``, ``syntax``, ``bad_length``,
    ``bad_id``, ``bad_reference``, ``bad_number`` and ``long_lineage``.
    """
    inputs = [("matrix", read_matrices, matrices), ("network", read_networks, networks)]
    return union_all(
        reader(files).faults.select(F.lit(kind).alias("kind"), "*")
        for kind, reader, files in inputs
        if files
    )


def _get_all_errors(
    files: RawFiles,
    valid_df: DataFrame,
    errors_df: DataFrame,
    unknown_format_detail: str,
) -> DataFrame:
    """Return an error row for every invalid file. Files that no reader handled are reported as ``unknown_format``."""
    invalid_df = (
        files.listing().select("file_name").join(valid_df, "file_name", "left_anti")
    )
    with_errors_df = invalid_df.join(
        errors_df.union(files.faults()), "file_name", "left"
    )
    return with_errors_df.fillna(
        {"reason": "unknown_format", "detail": unknown_format_detail}
    )
