"""Tests for merging and agglomerating a six-taxon network against hand-computed results, and for storing cascades."""

from hashlib import md5

import pytest
from cobiota.jobs.agglomeration import agglomerate_cascade, agglomerate_networks
from cobiota.operators import merging
from cobiota.schema import Rank
from cobiota.store import Table
from tests.helpers import (
    assert_same_rows,
    collect_store_tables,
    make_df,
    network,
    collect_sorted_rows,
)


def make_taxon_row(name, clade, genus, species=None):
    return (
        name,
        "s",
        "K",
        f"P{clade}",
        f"C{clade}",
        f"O{clade}",
        f"F{clade}",
        genus,
        species,
    )


TAXA = [
    make_taxon_row("1", "a", "Ga"),
    make_taxon_row("5", "a", "Ga"),
    make_taxon_row("2", "b", "Gb"),
    make_taxon_row("3", "c", "G3"),
    make_taxon_row("4", "c", "G4"),
    make_taxon_row("6", "c", "G6"),
    make_taxon_row("x", "b", None),
]
EDGES = [("1", "3", 1.0), ("2", "5", 1.0), ("4", "5", -1.0), ("2", "6", -1.0)]
A, B, C = "Family:Fa", "Family:Fb", "Family:Fc"


@pytest.fixture(scope="module")
def taxonomy(spark):
    return make_df(spark, "taxonomy", TAXA)


@pytest.fixture(scope="module")
def edges(spark):
    return network(spark, EDGES)


def test_rank_lookup_ignores_case_and_rejects_unknown_names():
    assert Rank.of("oRDer").column == "tax_order"
    with pytest.raises(ValueError):
        Rank.of("Tribe")


def test_finds_mergeable_edges_and_taxa(edges, taxonomy):
    assert merging.mergeable_edges(edges, taxonomy, "family").isEmpty()
    assert collect_sorted_rows(
        merging.mergeable_edges(edges, taxonomy, "family", signed=False)
    ) == [("g", "Fa", "Fc", 2, ["1", "4"], ["3", "5"])]
    assert collect_sorted_rows(merging.mergeable_taxa(edges, taxonomy, "family")) == [
        ("g", "Fa", 2, ["1", "5"]),
        ("g", "Fc", 3, ["3", "4", "6"]),
    ]


def test_merges_arbitrary_edge_pair(spark, edges, taxonomy):
    schema = "network_id string, study_id string, sources array<string>, targets array<string>, weight double"
    merged = merging.merge_edge_pairs(
        edges,
        make_df(spark, schema, [("g", "s", ["2", "1"], ["5", "3"], 1.0)]),
        taxonomy,
        "family",
    )
    source_node, target_node = (
        f"Family:{md5(members).hexdigest()}" for members in (b"1|2", b"3|5")
    )
    assert_same_rows(
        merged.edges,
        [
            ("g", *sorted([source_node, target_node]), 1.0, True),
            ("g", "4", "5", -1.0, False),
            ("g", "2", "6", -1.0, False),
        ],
    )
    assert_same_rows(
        merged.taxa,
        [
            make_taxon_row(source_node, "b", None),
            make_taxon_row(target_node, "a", None),
        ],
    )


def test_merges_arbitrary_nodes(spark, edges, taxonomy):
    groups = make_df(
        spark,
        "network_id string, study_id string, node string, new_node string",
        [("g", "s", n, "new") for n in "12"],
    )
    merged = merging.merge_taxa(edges, groups, taxonomy, "class")
    assert_same_rows(
        merged.edges.drop("network_id"),
        [("3", "new", 1.0), ("5", "new", 1.0), ("6", "new", -1.0), ("4", "5", -1.0)],
    )
    assert collect_sorted_rows(merged.taxa) == [
        ("new", "s", "K", "Pa", "Ca", None, None, None, None)
    ]


def seed_network(store):
    rows_by_table = {
        "networks": [("g", "s")],
        "edges": [("g", *edge) for edge in EDGES],
        "taxonomy": TAXA,
    }
    return store.restore(
        {
            name: make_df(store.spark, name, rows)
            for name, rows in rows_by_table.items()
        },
        rows_by_table,
    )


def test_reports_name_conflict_and_overwrites_only_with_replace(store):
    agglomerate_networks(seed_network(store), "family", signed=False)
    tables_before = collect_store_tables(store)
    rejected = agglomerate_networks(store, "family", signed=True)
    assert collect_sorted_rows(rejected.networks.select("network_id", "status")) == [
        ("Family_g", "name_taken")
    ]
    assert collect_store_tables(store) == tables_before

    signed_edges = collect_sorted_rows(
        rejected.edges.select("network_id", "source", "target", "weight")
    )
    replaced = agglomerate_networks(store, "family", signed=True, replace=True)
    assert collect_sorted_rows(replaced.networks.select("status")) == [("stored",)]
    assert (
        collect_sorted_rows(store["edges"].filter("network_id != 'g'").drop("feed_id"))
        == signed_edges
    )
