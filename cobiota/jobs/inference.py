"""Infer a network from each stored study's counts and store it alongside the imported networks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobiota.operators.abundance import cells, positive_counts, valid_reads
from cobiota.operators.edges import ENDS, recount_networks
from cobiota.operators.inference import find_correlated_taxa
from cobiota.operators.metadata import sample_keys
from cobiota.plans.combine import run_concurrently
from cobiota.plans.placement import PartitionStrategy
from cobiota.plans.scratch import stage
from cobiota.plans.sizing import stage_by_group_size
from cobiota.store import Store

METHOD = "pearson"
MIN_SAMPLES = 3


def infer_networks(
    store: Store,
    threshold: float = 0.7,
    studies: Sequence[str] | None = None,
    prefix: str = "inferred_",
) -> DataFrame:
    """Infer and store a network ``<prefix><study_id>`` for each given study (default: all) and return the edges.

    Two taxa are linked if the absolute correlation of their abundances is at least ``threshold``. Studies with fewer
    than three samples are skipped. A rerun overwrites previously inferred networks. If a name conflicts with a
    network from another source, ``ValueError`` is raised and nothing is written.
    """
    store.open()

    def read_selected(table: str) -> DataFrame:
        return (
            store[table]
            if studies is None
            else store[table].filter(F.col("study_id").isin(list(studies)))
        )

    network_id = F.concat(F.lit(prefix), "study_id").alias("network_id")
    sizes = (
        sample_keys(read_selected("samples"))
        .groupBy("study_id")
        .agg(F.count("*").alias("n_samples"))
    )
    sizes = stage(
        sizes.filter(F.col("n_samples") >= MIN_SAMPLES).join(
            read_selected("studies"), "study_id", "left_semi"
        )
    )
    network_ids = sizes.select(network_id)
    other_networks = store["networks"].filter(~F.col("method").eqNullSafe(METHOD))
    if conflict := other_networks.join(network_ids, "network_id", "left_semi").head():
        raise ValueError(
            f"the network {conflict.network_id!r} is stored and was not inferred; choose another prefix"
        )

    def compute_correlations(
        counts: DataFrame,
        samples: DataFrame,
        taxa: DataFrame,
        sizes: DataFrame,
        placement: PartitionStrategy,
    ) -> DataFrame:
        reads = valid_reads(
            counts, samples, taxa.dropDuplicates(["study_id", "taxon"]), placement
        )
        return find_correlated_taxa(cells(reads), sizes, threshold, placement=placement)

    inputs = [
        positive_counts(read_selected("counts")),
        read_selected("samples"),
        read_selected("taxonomy"),
        sizes,
    ]
    correlations = stage_by_group_size(
        compute_correlations,
        "study_id",
        [df.dropna(subset="study_id") for df in inputs],
    )
    edges = correlations.select(network_id, "study_id", *ENDS, "weight")
    networks = recount_networks(
        sizes.select(network_id, "study_id", F.lit(METHOD).alias("method")), edges
    )
    with store.change() as change:
        tables = {"edges": edges, "networks": networks}
        run_concurrently(
            store.spark,
            *[
                partial(store.table(name).replace, network_ids, tables[name], change)
                for name in tables
            ],
        )
    return edges
