"""Tests for store tables and the jobs that modify them, including crash recovery."""

import re
from datetime import datetime

import pytest

from cobiota.jobs import deletions, updates
from cobiota.jobs.constraints import load_related_rows
from cobiota.jobs.statements import run_sql
from cobiota.operators.integrity import check_foreign_keys
from cobiota.plans.bloom import bloom_might_contain
from cobiota.sources.snapshot import Snapshot
from cobiota.store import Store, Table, of_networks
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    collect_store_tables,
    inject_failure,
    make_df,
    collect_sorted_rows,
    write_files,
)

NOON = datetime(2025, 1, 1, 12)
EDGES = [(f"n{i}", "a", "b", float(i)) for i in range(8)]


def names(spark, *network_ids):
    return make_df(
        spark, "network_id string", [(network_id,) for network_id in network_ids]
    )


def collect_stored_edges(store):
    return collect_sorted_rows(store["edges"].drop("feed_id"))


def list_edge_files(tmp_path):
    return set(tmp_path.glob("store/_data/*/edges/*/*.parquet"))


@pytest.fixture
def filled(spark, store):
    store.table("networks").append(
        make_df(spark, "networks", [(row[0], "s") for row in EDGES])
    )
    store.table("edges").append(make_df(spark, "edges", EDGES))
    return store


def test_replace_is_idempotent(spark, filled):
    new_edges = [("n1", "x", "y", None), ("new", "a", "a", 1.0)]
    for _ in range(2):
        filled.table("edges").replace(
            names(spark, "n1", "n2", "new"), make_df(spark, "edges", new_edges)
        )
        assert collect_stored_edges(filled) == collect_sorted_rows(
            [EDGES[0], *EDGES[3:], *new_edges]
        )


def test_delete_can_empty_buckets(spark, filled):
    filled.table("edges").delete(names(spark, *[row[0] for row in EDGES[1:]]))
    assert collect_stored_edges(filled) == EDGES[:1]
    filled.table("edges").delete(names(spark, "n0"))
    assert collect_stored_edges(filled.open()) == []


def test_delete_rewrites_only_affected_bucket(spark, filled, tmp_path):
    files_before = list_edge_files(tmp_path)
    filled.table("edges").delete(names(spark, "n0"))
    assert len(files_before - list_edge_files(tmp_path)) == 1 < len(files_before)


def test_network_lookup_uses_partition_pruning(filled, capsys):
    edges_df = of_networks(filled, "edges", ["n3"])
    edges_df.explain()
    assert re.search(
        r"PartitionFilters: \[.*\(bucket#\d+ = \d+\)", capsys.readouterr().out
    )
    assert collect_sorted_rows(edges_df.drop("feed_id")) == [EDGES[3]]


def test_interrupted_network_deletion_leaves_no_orphans_and_completes_on_retry(
    spark, filled
):
    with inject_failure(
        Table, "_swap_in", lambda table: table.name.endswith("networks")
    ), pytest.raises(SimulatedCrash):
        deletions.delete_networks(filled, names(spark, "n0", "n1"))
    assert check_foreign_keys(filled).filter("child_table = 'edges'").isEmpty()
    deletions.delete_networks(filled, names(spark, "n0", "n1"))
    assert (
        collect_stored_edges(filled) == EDGES[2:]
        and filled["networks"].count() == len(EDGES) - 2
    )


def test_compaction_preserves_rows(spark, filled, tmp_path):
    filled.table("edges").append(make_df(spark, "edges", EDGES))
    filled.table("edges").compact()
    assert collect_stored_edges(filled) == collect_sorted_rows(EDGES * 2)
    assert len(list_edge_files(tmp_path)) == filled.buckets


def test_store_reopens_without_existing_catalog_entries(spark, filled):
    reopened_store = Store(
        spark, str(filled.location), database=f"{filled.database}_later", buckets=99
    ).open()
    assert (
        reopened_store.buckets == filled.buckets
        and collect_stored_edges(reopened_store) == EDGES
    )
    reopened_store.table("edges").delete(names(spark, "n0"))
    assert collect_stored_edges(reopened_store) == EDGES[1:]
    reopened_store.drop()
    assert (
        not reopened_store.table("edges").exists()
        and collect_stored_edges(reopened_store.create()) == []
    )


def test_store_requires_dedicated_directory(spark, tmp_path):
    store = Store(spark, write_files(tmp_path, {"thesis.txt": "keep me"}))
    with pytest.raises(FileExistsError):
        store.create()
    store.drop()
    assert (tmp_path / "thesis.txt").exists()


def test_crash_during_partition_swap_loses_no_rows(spark, filled):
    table = filled.table("edges")
    network_ids_df = names(spark, *[row[0] for row in EDGES])
    with inject_failure(Table, "_swap_in", lambda _: True), pytest.raises(
        SimulatedCrash
    ):
        table.replace(network_ids_df, make_df(spark, "edges", EDGES))
    for batch, bucket in collect_sorted_rows(
        spark.table(table.name).select("_batch", "bucket").distinct()
    ):
        spark.sql(
            f"ALTER TABLE {table.name} DROP PARTITION (_batch = '{batch}', bucket = {bucket})"
        )
    assert collect_stored_edges(filled.open()) == EDGES
    table.delete(names(spark, "n0"))
    assert collect_stored_edges(filled.open()) == EDGES[1:]


def test_uncommitted_write_is_ignored(spark, filled):
    filled.table("edges").append(make_df(spark, "edges", EDGES), filled.change())
    filled.open().table("edges").append(make_df(spark, "edges", EDGES[:1]))
    reopened_store = Store(
        spark, str(filled.location), database=f"{filled.database}_later"
    ).open()
    assert (
        collect_stored_edges(filled)
        == collect_stored_edges(reopened_store)
        == collect_sorted_rows(EDGES + EDGES[:1])
    )


def test_reopening_completes_interrupted_swap_without_moving_files(
    spark, filled, tmp_path
):
    old_files = list_edge_files(tmp_path)
    with inject_failure(Table, "_swap_in", lambda _: True), pytest.raises(
        SimulatedCrash
    ):
        filled.table("edges").overwrite(make_df(spark, "edges", EDGES[:3]))
    new_files = list_edge_files(tmp_path) - old_files
    reopened_store = Store(
        spark, str(filled.location), database=f"{filled.database}_later"
    ).open()
    assert (
        collect_stored_edges(reopened_store) == EDGES[:3]
        and list_edge_files(tmp_path) == new_files
    )
    reopened_store.drop()
    assert (
        not list_edge_files(tmp_path)
        and collect_stored_edges(reopened_store.create()) == []
    )


def test_rejected_rows_are_quarantined_with_reason(spark, store):
    updates.append_rows(store, {"studies": make_df(spark, "studies", [("old",)])})
    incoming_tables = {
        "counts": make_df(
            spark,
            "counts",
            [("s", "t", "x", 0.5), ("s", "unknown", "x", 1.0), ("s", None, "x", 2.0)],
        ),
        "edges": make_df(
            spark, "edges", [("lost", "a", "b", 1.0), (None, "a", None, 1.0)]
        ),
        "networks": make_df(
            spark, "networks", [("lost", "gone"), ("torn", "s"), ("torn", "old")]
        ),
        "studies": make_df(
            spark, "studies", [("s",), ("old",), ("twice",), ("twice",), (None,)]
        ),
        "samples": make_df(spark, "samples", [("x", "s")]),
        "taxonomy": make_df(
            spark, "taxon string, study_id string, kingdom string", [("t", "s", "k__K")]
        ),
    }
    updates.append_rows(store, incoming_tables)
    assert_same_rows(store["counts"], [("s", "t", "x", 0.5), ("s", None, "x", 2.0)])
    assert_same_rows(
        store["row_quarantine"].groupBy("table_name", "reason").count(),
        [
            ("counts", "(study_id, taxon) not in taxonomy", 1),
            ("edges", "(network_id) not in networks", 1),
            ("edges", "null edge end", 1),
            ("networks", "(study_id) not in studies", 1),
            ("studies", "null primary key", 1),
            ("studies", "primary key in use", 2),
            ("networks", "primary key in use", 1),
        ],
    )
    assert collect_sorted_rows(store["studies"].select("study_id")) == [
        ("old",),
        ("s",),
        ("twice",),
    ]
    assert collect_sorted_rows(store["networks"].select("network_id", "study_id")) == [
        ("torn", "old")
    ]


def test_small_append_validation_avoids_full_scan_and_shuffle(spark, tmp_path, capsys):
    store = Store(spark, str(tmp_path / "wide"), buckets=8).create()
    ids_df = spark.range(60_000).selectExpr(
        "concat('s', id % 30) AS study_id", "id AS taxon", "id AS sample_id"
    )
    initial_tables = {
        "studies": ids_df.limit(30),
        "taxonomy": ids_df,
        "samples": ids_df,
    }
    incoming_df = make_df(
        spark,
        "counts",
        [("s7", str(7 + 30 * n), str(7 + 15 * n), 1.0) for n in range(10)],
    )
    for related_df in load_related_rows(
        store.restore(initial_tables, initial_tables), "counts", incoming_df
    ).values():
        related_df.explain("formatted")
        plan = capsys.readouterr().out.partition("===== Subqueries")[0]
        assert (
            re.search(r"PartitionFilters: \[.*\(bucket#\d+ = \d+\)", plan)
            and "EqualTo(study_id,s7)" in plan
        )
        assert "Exchange" not in plan and related_df.count() < 60
    assert collect_sorted_rows(updates.append_rows(store, {"counts": incoming_df})) == [
        ("counts", 10, 5, 5)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = spark.range(300_000).filter(
        bloom_might_contain(spark.range(0, 300_000, 3), 100_000)
    )
    assert (
        filtered_df.filter("id % 3 = 0").count() == 100_000
        and filtered_df.count() < 102_000
    )


def test_foreign_key_check_scans_each_child_table_once(spark, small_dir, capsys):
    check_foreign_keys(Snapshot(spark, small_dir)).explain("formatted")
    plan = capsys.readouterr().out
    assert [
        plan.count(f"/{name}.parquet") for name in ("counts", "sample_meta", "edges")
    ] == [1, 1, 1]


def test_append_edges_is_idempotent(spark, filled):
    valid_row = (1, "n0", "z", "y", 0.5, NOON, NOON)
    invalid_row = (2, "n0", "z", "y", float("inf"), NOON, NOON)
    for _ in range(2):
        updates.append_edges(
            filled, make_df(spark, "edge_feed", [valid_row, valid_row, invalid_row])
        )
        assert collect_stored_edges(filled) == collect_sorted_rows(
            [*EDGES, ("n0", "y", "z", 0.5)]
        )
        assert collect_sorted_rows(filled["feed_quarantine"]) == [
            (*invalid_row, "bad_weight")
        ]
        assert collect_sorted_rows(
            filled["networks"].select("network_id", "node_num", "edge_num").dropna()
        ) == [("n0", 4, 2)]


def test_upsert_recovers_from_crash_and_refreshes_network_sizes(spark, filled):
    feed_df = make_df(
        spark,
        "edge_feed",
        [(1, "n0", "b", "a", None, NOON, NOON), (2, "n0", "c", "a", 2.0, NOON, NOON)],
    )
    with inject_failure(
        Table, "replace", lambda table: table.name.endswith("networks")
    ), pytest.raises(SimulatedCrash):
        updates.upsert_edges(filled, feed_df)
    updates.upsert_edges(filled, feed_df)
    assert collect_stored_edges(filled) == collect_sorted_rows(
        [("n0", "a", "b", None), ("n0", "a", "c", 2.0), *EDGES[1:]]
    )
    assert collect_sorted_rows(
        filled["networks"].select("network_id", "node_num", "edge_num").dropna()
    ) == [("n0", 3, 2)]


def test_network_copies_and_refreshed_summaries_are_persisted(spark, filled):
    copy_requests_df = make_df(
        spark, "network_id string, new_id string", [("n3", "mine"), ("n4", "n5")]
    )
    with inject_failure(
        Table, "append", lambda table: table.name.endswith("networks")
    ), pytest.raises(SimulatedCrash):
        updates.copy_networks(filled, copy_requests_df)
    updates.copy_networks(filled, copy_requests_df)
    updates.refresh_network_summary(filled)
    assert collect_stored_edges(filled) == collect_sorted_rows(
        [*EDGES, ("mine", "a", "b", 3.0)]
    )
    assert collect_sorted_rows(
        filled["networks"].groupBy("study_id", "node_num", "edge_num").count()
    ) == [("s", 2, 1, 9)]


def test_interrupted_study_deletion_adds_no_orphans_and_completes_on_retry(
    spark, store, untidy_dir, tmp_path
):
    def delete_contaminated_studies(target_store):
        deletions.delete_studies(
            target_store,
            target_store["sample_meta"].filter("text_value = 'contaminated'"),
        )

    snapshot = Snapshot(spark, untidy_dir)
    delete_contaminated_studies(store.restore(snapshot))
    interrupted_store = (
        Store(spark, str(tmp_path / "stopped")).create().restore(snapshot)
    )
    with inject_failure(
        Table, "delete", lambda table: table.name.endswith("samples")
    ), pytest.raises(SimulatedCrash):
        delete_contaminated_studies(interrupted_store)
    assert set(collect_sorted_rows(check_foreign_keys(interrupted_store))) <= set(
        collect_sorted_rows(check_foreign_keys(snapshot))
    )
    delete_contaminated_studies(interrupted_store)
    assert_same_rows(
        collect_store_tables(interrupted_store).items(),
        collect_store_tables(store).items(),
    )


def test_bound_parameters_prevent_sql_injection(spark, filled):
    # Synthetic SQL injection payload: it would match every row if interpolated into the statement.
    injection_payload = "n1' OR '1' = '1"
    assert run_sql(
        spark,
        filled,
        "SELECT * FROM edges WHERE network_id = :name",
        {"name": injection_payload},
    ).isEmpty()
    assert collect_sorted_rows(
        run_sql(spark, filled, "SELECT weight FROM edges WHERE network_id = ?", ["n1"])
    ) == [(1.0,)]
