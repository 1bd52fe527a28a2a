"""Tests that small networks and studies are shuffled once, and large ones give the same results when repartitioned."""

import re
from datetime import datetime

import numpy as np

from cobiota.jobs.agglomeration import agglomerate_cascade
from cobiota.jobs.inference import infer_networks
from cobiota.jobs.statements import execute_modification
from cobiota.jobs.updates import upsert_edges
from cobiota.learning import neighbours
from cobiota.learning.links import evaluate_link_suggestions
from cobiota.learning.samples import classify_habitat
from cobiota.learning.signs import predict_edge_signs
from cobiota.operators.correlation import edge_abundance_correlation
from cobiota.plans import sizing
from cobiota.queries.inputs import stored_edges
from tests.helpers import (
    assert_same_rows,
    make_df,
    network,
    get_executed_plan,
    collect_sorted_rows,
)

TAXA = [
    (name, "s", "K", "P", "C", "O", "F", genus, None)
    for name, genus in zip("abc", "GGH")
]
LINKS = [("a", "c", 0.5), ("b", "c", 0.25)]
ABUNDANCES = {"a": [1.0, 2.0, 3.0], "b": [2.0, 4.0, 6.0], "c": [7.0, 4.0, 1.0]}
ROWS = {
    "studies": [("s",)],
    "networks": [("g_1", "s")],
    "taxonomy": TAXA,
    "samples": [(sample, "s") for sample in "xyz"],
    "counts": [
        ("s", taxon, *cell)
        for taxon, values in ABUNDANCES.items()
        for cell in zip("xyz", values)
    ],
    "edges": [("g_1", *link) for link in LINKS],
}


def tables(spark, *names):
    return [make_df(spark, name, ROWS[name]) for name in names]


def seed_store(store, *names):
    return store.restore(dict(zip(names, tables(store.spark, *names))), names)


def count_shuffles(column, plans):
    return len(
        re.findall(rf"Exchange hashpartitioning\(.*\b{column}#", "\n".join(plans))
    )


def get_join_types(column, plans):
    return re.findall(rf"(\w+Join) \[.*\b{column}#", "\n".join(plans))


def test_cascade_writes_and_returns_edges_without_shuffle(store, written):
    derived_edges = agglomerate_cascade(
        seed_store(store, "networks", "edges", "taxonomy"), "genus"
    ).edges
    assert collect_sorted_rows(derived_edges) == [
        ("g_1", "Genus_g_1", "Genus:G", "Genus:H", 1.0, "stored")
    ]
    (write_plan,) = [plan for plan in written if "source_taxon" in plan]
    assert "Exchange" not in write_plan + get_executed_plan(derived_edges)


def test_nearest_samples_skips_shuffle_for_few_pivots_and_matches_shuffled_path(
    spark, written, monkeypatch
):
    points = np.random.default_rng(0).random((200, 4))
    rows = [
        (str(n % 50), str(n), str(family), abundance)
        for (n, family), abundance in np.ndenumerate(points)
    ]
    abundances = make_df(
        spark,
        "study_id string, sample_id string, family string, abundance double",
        rows,
    )
    result = collect_sorted_rows(
        neighbours.nearest_samples(abundances, "family", k=2, probes=2, tile=32)
    )
    assert len(result) == 400 and count_shuffles("seeker_tile", written) == 1
    monkeypatch.setattr(neighbours, "SHARED_ENTRIES", 0)
    assert_same_rows(
        neighbours.nearest_samples(abundances, "family", k=2, probes=2, tile=32), result
    )


def test_stored_edges_join_small_networks_table_without_shuffle(store):
    edges = stored_edges(seed_store(store, "networks", "edges"))
    assert not count_shuffles("network_id", [get_executed_plan(edges)])
    assert collect_sorted_rows(edges) == [("g_1", "s", *link) for link in LINKS]


def test_bucketed_link_scoring_avoids_shuffle_and_matches_repartitioned_path(
    spark, written, monkeypatch
):
    edges = network(
        spark,
        [(f"n{n}", f"n{(n + step) % 12}", 1.0) for n in range(12) for step in (1, 3)],
    )
    result = collect_sorted_rows(evaluate_link_suggestions(edges))
    (scoring_plan,) = [plan for plan in written if "collect_list" in plan]
    assert len(result) == 10 and "Exchange" not in scoring_plan
    monkeypatch.setattr(sizing, "BUCKET_ROWS", 5)
    assert collect_sorted_rows(evaluate_link_suggestions(edges)) == result


def test_batch_changes_are_joined_to_target_table_once(store, written):
    execute_modification(
        seed_store(store, "networks", "edges"),
        "DELETE FROM edges WHERE source = ?",
        [["a"], ["d"]],
    )
    assert collect_sorted_rows(store["edges"].drop("feed_id")) == [
        ("g_1", "b", "c", 0.25)
    ]
    assert len(get_join_types(r"_version\w*", written)) == 1


def test_sign_prediction_does_not_broadcast_lineages_or_evidence(spark, written):
    result = predict_edge_signs(
        network(spark, [*LINKS, ("a", "unknown", None)]), *tables(spark, "taxonomy")
    )
    assert "Broadcast" not in "".join([*written, get_executed_plan(result)])
    assert collect_sorted_rows(result.select("source", "target", "predicted")) == [
        ("a", "c", 1),
        ("a", "unknown", 1),
        ("b", "c", 1),
    ]


def test_bucketed_count_vectors_avoid_shuffle_and_match_repartitioned_path(
    store, written, monkeypatch
):
    expected = [
        ("inferred_s", "s", *link)
        for link in [("a", "b", 1.0), ("a", "c", -1.0), ("b", "c", -1.0)]
    ]
    assert_same_rows(
        infer_networks(seed_store(store, "studies", "counts", "samples", "taxonomy")),
        expected,
    )
    assert not count_shuffles(
        "sample_id", [plan for plan in written if "abundance#" in plan]
    )
    monkeypatch.setattr(sizing, "BUCKET_ROWS", 5)
    assert_same_rows(infer_networks(store), expected)


def test_bucketed_edge_correlation_avoids_shuffle_and_matches_repartitioned_path(
    spark, written, monkeypatch
):
    inputs = *tables(spark, "counts", "samples", "taxonomy"), network(spark, LINKS)
    result = edge_abundance_correlation(*inputs)
    expected = [("s", taxon, "c", 3, -1.0) for taxon in "ab"]
    assert not count_shuffles("word", [*written, get_executed_plan(result)])
    assert_same_rows(result, expected)
    monkeypatch.setattr(sizing, "BUCKET_ROWS", 5)
    assert_same_rows(edge_abundance_correlation(*inputs), expected)


def test_upsert_joins_stored_edges_to_deduplicated_feed_once(store, written):
    timestamp = datetime(2025, 1, 1)
    feed = make_df(
        store.spark,
        "edge_feed",
        [
            (n, "g_1", node, "a", 0.9, timestamp, timestamp)
            for n, node in enumerate("bc")
        ],
    )
    merged = upsert_edges(seed_store(store, "networks", "edges"), feed).drop(
        "network_id"
    )
    assert collect_sorted_rows(merged) == [
        ("a", "b", 0.9, "inserted"),
        ("a", "c", 0.9, "updated"),
        ("b", "c", 0.25, "kept"),
    ]
    assert get_join_types("_lookup_source", written) == ["ShuffledHashJoin"]
