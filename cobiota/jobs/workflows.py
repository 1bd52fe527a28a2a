"""End-to-end pipelines that turn raw files into a final result in one call."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobiota.jobs.agglomeration import agglomerate_networks
from cobiota.jobs.extraction import filter_written_graphs, write_set
from cobiota.jobs.imports import Location, Renames, import_networks, load_store
from cobiota.operators import sets
from cobiota.operators.edges import select_networks
from cobiota.plans.scratch import stage
from cobiota.schema import Rank
from cobiota.store import Store


def files_to_consensus(
    store: Store,
    networks: Location,
    folder: str,
    names: Renames = None,
    sources: Renames = None,
    min_count: int = 2,
) -> DataFrame:
    """Import network files and return, per study, the signed associations that occur at least ``min_count`` times.

    The studies need not exist in the store. Each study's ``<folder>/<study>/intersection.graphml`` holds the highest
    sign per pair; the returned rows keep all signs. Invalid files are recorded in the store's ``file_log``.
    """
    report = import_networks(store, networks, names, sources, require_study=False)
    loaded_ids = report.filter(F.col("status") == "loaded").select(
        F.col("name").alias("network_id")
    )
    imported = store["networks"].join(loaded_ids, "network_id", "left_semi")
    consensus = stage(
        sets.intersection(
            select_networks(store["edges"], imported), min_count, within=["study_id"]
        )
    )
    write_result = write_set(
        sets.deduplicate_by_highest_sign(consensus, ["study_id"]),
        folder,
        "intersection",
        imported,
    )
    return filter_written_graphs(consensus, F.col("study_id"), write_result)


def files_to_rank_networks(
    store: Store,
    matrices: Location,
    networks: Location,
    rank: Rank | str,
    names: Renames = None,
    sources: Renames = None,
) -> DataFrame:
    """Import matrices and networks, agglomerate by sign to ``rank``, store the result and return its edges."""
    load_store(store, matrices, networks, names, sources)
    return agglomerate_networks(store, rank).edges
