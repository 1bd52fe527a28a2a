"""Export results from the store as GraphML files for network viewers."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobiota.functions.numbers import format_decimal
from cobiota.operators import sets
from cobiota.operators.edges import (
    filter_networks_by_name,
    select_networks,
    to_simple_graph,
)
from cobiota.plans.paths import HadoopPath
from cobiota.plans.scratch import stage
from cobiota.plans.skew import lookup
from cobiota.schema import Tables
from cobiota.sinks.graphml import OUTDATED_TITLE, Written, file_safe, write_graphml
from cobiota.sinks.manifest import Manifest
from cobiota.store import of_networks

SET_NAMES = ("intersection", "difference", "union")


def extract_set(
    tables: Tables,
    folder: str,
    name: str,
    networks: Sequence[str] | None = None,
    size: float | None = None,
    signed: bool = True,
    per_study: bool = False,
) -> DataFrame:
    """Apply a set operation to the given networks (default: all), write the result as GraphML and return its edges.

    ``name`` is ``intersection``, ``difference`` or ``union``. ``size`` is the fraction of networks required for
    an intersection (default: all). Unions are always unsigned. The graph is written to
    ``<folder>/<name>.graphml``, or to ``<folder>/<study>/<name>.graphml`` with ``per_study``. Graphs containing
    invalid XML characters are skipped with a warning and excluded from the result.

    A rerun overwrites the previous output of the same operation and empties any stale graphs. The folder's
    :class:`~cobiota.sinks.manifest.Manifest` for ``name`` lists the studies whose graphs are up to date.
    """
    if name not in SET_NAMES:
        raise ValueError(f"unknown set {name!r}; choose from {', '.join(SET_NAMES)}")
    group_cols = ["study_id"] if per_study else []
    selected = filter_networks_by_name(
        of_networks(tables, "networks", networks), networks
    ).dropna(subset=["network_id", *group_cols])
    edges = select_networks(of_networks(tables, "edges", networks), selected)

    if name == "intersection":
        pairs = sets.consensus_edges(edges, selected, size, signed, group_cols)
    elif name == "difference":
        pairs = sets.difference(edges, signed, group_cols)
    else:
        pairs = sets.union(edges, group_cols)
    pairs = stage(
        sets.deduplicate_by_highest_sign(pairs, group_cols)
        if "sign" in pairs.columns
        else pairs
    )
    write_result = write_set(pairs, folder, name, selected if per_study else None)
    return filter_written_graphs(
        pairs, F.col("study_id") if per_study else F.lit(name), write_result
    )


def write_set(
    pairs: DataFrame, folder: str, name: str, studies: DataFrame | None = None
) -> Written:
    """Write an edge set (one row per pair) as a single graph, or as one graph per ``study_id`` in ``studies``.

    An edge's ``source`` attribute is a comma-separated list of its network names. Its ``weight`` is the sign for
    a signed set, and otherwise a comma-separated list of its non-null weights.
    """
    if studies is None:
        graphs = pairs.sparkSession.range(1, numPartitions=1)
        graph_id = F.lit(name)
        stem = F.lit(name)
    else:
        graphs = studies.select("study_id").distinct()
        graph_id = F.col("study_id")
        stem = F.concat(file_safe(graph_id), F.lit(f"/{name}"))
    graphs = graphs.withColumns({"graph": graph_id, "stem": stem, "title": F.lit(name)})
    edges = pairs.withColumn("graph", graph_id)
    spark = pairs.sparkSession
    if studies is not None:
        return write_graphml(
            graphs,
            edges,
            _provenance_columns(pairs),
            folder,
            Manifest(spark, folder, name),
        )
    write_result = write_graphml(graphs, edges, _provenance_columns(pairs), folder)
    if (
        write_result.refused is not None
        and (HadoopPath(spark, folder) / f"{name}.graphml").exists()
    ):
        write_graphml(
            graphs.withColumn("title", F.lit(OUTDATED_TITLE)),
            edges.limit(0),
            {},
            folder,
        )
    return write_result


def _provenance_columns(pairs: DataFrame) -> dict[str, Column]:
    is_aggregated = "networks" in pairs.columns
    source = F.array_join("networks", ",") if is_aggregated else F.col("network_id")
    if "sign" in pairs.columns:
        return {"source": source, "weight": F.col("sign")}
    weights = F.array_join(
        F.transform("weights" if is_aggregated else F.array("weight"), format_decimal),
        ",",
    )
    return {"source": source, "weight": F.nullif(weights, F.lit(""))}


def export_networks(
    tables: Tables, folder: str, networks: Sequence[str] | None = None
) -> DataFrame:
    """Write each network as a simple weighted graph to ``<folder>/<network>.graphml`` and return the edges.

    Networks containing invalid XML characters are skipped with a warning and excluded from the result.
    """
    selected = filter_networks_by_name(
        of_networks(tables, "networks", networks), networks
    )
    edges = stage(
        to_simple_graph(
            select_networks(of_networks(tables, "edges", networks), selected)
        )
    )
    return filter_written_graphs(
        edges, F.col("network_id"), write_networks(selected, edges, folder)
    )


def write_networks(networks: DataFrame, edges: DataFrame, folder: str) -> Written:
    """Write the given networks to GraphML as is, including parallel edges."""
    network_id = F.col("network_id")
    graphs = networks.withColumns(
        {"graph": network_id, "stem": file_safe(network_id), "title": network_id}
    )
    return write_graphml(
        graphs,
        edges.withColumn("graph", network_id),
        {"weight": F.col("weight")},
        folder,
    )


def filter_written_graphs(
    df: DataFrame, graph_id: Column, write_result: Written
) -> DataFrame:
    """Drop the rows of graphs that the writer rejected, and warn with up to ten examples."""
    if write_result.refused is None:
        return df
    examples = ", ".join(
        f"{row.graph!r} for {row.text!r}"
        for row in write_result.refused.orderBy("graph").head(10)
    )
    warnings.warn(
        f"{write_result.refused.count()} graphs hold characters that XML cannot and were not written: {examples}"
    )
    return lookup(
        df.withColumn("graph", graph_id), write_result.refused, "graph", "left_anti"
    ).drop("graph")
