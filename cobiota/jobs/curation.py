"""Manual curation of stored networks: remove taxon pairs, merge edges and merge nodes.

Each edit rewrites only the networks it references. Their edges, new taxa and summary rows are committed
together. Original taxa are retained, as are edges whose network is missing from the ``networks`` table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from cobiota.operators import merging
from cobiota.operators.edges import (
    EDGE_KEY,
    recount_networks,
    remove_edges,
    select_networks,
)
from cobiota.plans.combine import run_concurrently
from cobiota.plans.scratch import stage
from cobiota.plans.skew import lookup
from cobiota.schema import Rank
from cobiota.store import Store


def remove_pairs(store: Store, pairs: DataFrame) -> None:
    """Remove all edges between each ``source`` and ``target`` in ``pairs``, within the given ``network_id``."""
    networks, edges, pairs = _load_edit_targets(store, pairs.select(*EDGE_KEY))
    _store(store, networks, remove_edges(edges, pairs))


def merge_edges(
    store: Store, pairs: DataFrame, rank: Rank | str, signed: bool = True
) -> None:
    """Merge each pair of edges into one edge between two new taxa, with lineages truncated at ``rank``.

    ``pairs`` has ``network_id``, the aligned two-element arrays ``sources`` and ``targets``, and the new ``weight``.
    """
    networks, edges, pairs = _load_edit_targets(store, pairs)
    _store(
        store,
        networks,
        *merging.merge_edge_pairs(
            edges, pairs, _load_taxonomy(store, networks), rank, signed
        ),
    )


def merge_nodes(store: Store, groups: DataFrame, rank: Rank | str) -> None:
    """Contract each ``node`` of a ``network_id`` into its ``new_node``, with the lineage truncated at ``rank``."""
    networks, edges, groups = _load_edit_targets(
        store, groups.select("network_id", "node", "new_node").distinct()
    )
    _store(
        store,
        networks,
        *merging.merge_taxa(edges, groups, _load_taxonomy(store, networks), rank),
    )


def _load_edit_targets(
    store: Store, edits: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the stored networks referenced by ``edits``, their edges, and the matching edits with ``study_id``."""
    networks_table = store.open().table("networks")
    edits = stage(edits.drop("study_id"))
    networks = stage(networks_table.matching(edits.select("network_id").distinct()))
    edges = select_networks(store.table("edges").around(networks), networks)
    return (
        networks,
        edges,
        lookup(edits, networks.select("network_id", "study_id"), "network_id"),
    )


def _load_taxonomy(store: Store, networks: DataFrame) -> DataFrame:
    return store.table("taxonomy").around(networks)


def _store(
    store: Store, networks: DataFrame, edges: DataFrame, taxa: DataFrame | None = None
) -> None:
    network_ids = networks.select("network_id")
    edges = stage(edges)
    with store.change() as change:
        writes = [
            partial(store.table("edges").replace, network_ids, edges, change),
            partial(
                store.table("networks").replace,
                network_ids,
                recount_networks(networks, edges),
                change,
            ),
        ]
        if taxa is not None:
            existing_taxa = _load_taxonomy(store, networks)
            new_taxa = taxa.dropna(subset="study_id").join(
                existing_taxa, ["study_id", "taxon"], "left_anti"
            )
            writes.append(partial(store.table("taxonomy").append, new_taxa, change))
        run_concurrently(store.spark, *writes)
