"""Tests for SQL modification statements and curation jobs, verified against the stored tables."""

from collections import defaultdict
from hashlib import md5

import pytest

from cobiota.jobs import curation
from cobiota.jobs.statements import (
    StatementRejectedError,
    execute_modification,
    run_sql,
)
from cobiota.queries import upkeep
from cobiota.queries.edges_sql import REMOVE_EDGES
from cobiota.store import Store, Table
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    collect_store_tables,
    query_duckdb,
    inject_failure,
    make_df,
    collect_sorted_rows,
)

INITIAL_ROWS = {
    "studies": [("s",), ("u",)],
    "networks": [("g", "s"), ("h", "u")],
    "taxonomy": [
        (taxon, "s", "K", "P", "C", "O", "F", f"G{taxon}", "S") for taxon in "abcd"
    ],
    "samples": [("x", "s"), ("unused", "s")],
    "sample_meta": [("x", "s", "note", "old", None)],
    "counts": [
        ("s", "a", "x", 1.0),
        ("s", "ghost", "x", -1.0),
        (None, None, None, -2.0),
    ],
    "edges": [
        *(
            ("g", *edge)
            for edge in [("a", "c", 0.5), ("d", "b", 0.7), ("a", "b", None)]
        ),
        ("h", "p", "q", 1.0),
        ("lost", "z", "y", 1.0),
    ],
}


def seed_store(store):
    return store.restore(
        {name: make_df(store.spark, name, rows) for name, rows in INITIAL_ROWS.items()}
    )


def sizes(store):
    return collect_sorted_rows(
        store["networks"].select("network_id", "node_num", "edge_num")
    )


def collect_network_edges(store, network_id):
    return collect_sorted_rows(
        store["edges"]
        .filter(f"network_id = '{network_id}'")
        .select("source", "target", "weight")
    )


def test_insert_binds_parameters_for_multiple_rows(spark, store):
    # Synthetic SQL injection payload: it would form a separate statement if interpolated.
    injection_payload = "x'); DROP TABLE edges; --"
    statement = "insert into EDGES (target, `source`, network_id) /* (why?) */ values (?, ?, 'h');"
    assert execute_modification(
        seed_store(store), statement, [(injection_payload, "p"), ("r", "q")]
    ) == {"edges": 2}
    assert collect_network_edges(store, "h") == [
        ("p", "q", 1.0),
        ("p", injection_payload, None),
        ("q", "r", None),
    ]
    assert sizes(store) == [("g", None, None), ("h", 4, 3)]
    assert collect_sorted_rows(
        run_sql(spark, store, "INSERT INTO studies VALUES (:name)", {"name": "v"})
    ) == [("studies", 1)]
    assert collect_sorted_rows(
        run_sql(spark, store, "-- insert nothing\nSELECT study_id FROM studies")
    ) == [("s",), ("u",), ("v",)]


def test_update_uses_original_values_and_can_move_rows_between_networks(store):
    clamp_negatives_sql = (
        "UPDATE counts SET abundance = greatest(abundance, 0) WHERE abundance < 0"
    )
    assert execute_modification(seed_store(store), clamp_negatives_sql) == {"counts": 2}
    assert collect_sorted_rows(store["counts"].select("abundance")) == [
        (0.0,),
        (0.0,),
        (1.0,),
    ]
    swap_endpoints_sql = "UPDATE edges e SET e.source = target, target = source || ', where', network_id = ? WHERE e.weight = ?"
    assert execute_modification(
        store, swap_endpoints_sql, [("h", 0.5), ("h", 0.7)]
    ) == {"edges": 2}
    assert collect_network_edges(store, "h") == [
        ("b", "d, where", 0.7),
        ("c", "a, where", 0.5),
        ("p", "q", 1.0),
    ]
    assert sizes(store) == [("g", 2, 1), ("h", 6, 3)]


def test_statement_parsing_follows_spark_sql_syntax(spark, store):
    update_sql = r"""/* a /* nested 🦠 */ comment */ UPDATE sample_meta AS `it's` SET
        `it's`.`text_value` = r'C:\', num_value = size(map(1, 2)::map<int, int>) WHERE (property) IS NOT NULL"""
    assert execute_modification(seed_store(store), update_sql) == {"sample_meta": 1}
    assert collect_sorted_rows(
        run_sql(
            spark, store, "SELECT text_value AS insert , num_value FROM sample_meta"
        )
    ) == [("C:\\", 1.0)]


def test_delete_cascades_after_child_table_is_dropped(store, tmp_path):
    assert execute_modification(
        seed_store(store), "DELETE FROM samples WHERE sample_id = ?", [["unused"]]
    ) == {"samples": 1}
    assert execute_modification(store, "DROP TABLE sample_meta") == {"sample_meta": 1}
    assert (
        not (tmp_path / "store/sample_meta").exists()
        and execute_modification(store, "DROP TABLE IF EXISTS sample_meta") == {}
    )
    deleted_counts = execute_modification(
        store,
        "DELETE FROM studies WHERE study_id IN (SELECT study_id FROM samples WHERE true)",
    )
    assert deleted_counts == {
        "studies": 1,
        "networks": 1,
        "taxonomy": 4,
        "samples": 1,
        "counts": 2,
        "edges": 3,
    }
    assert collect_sorted_rows(store["edges"].select("network_id")) == [
        ("h",),
        ("lost",),
    ]
    assert collect_sorted_rows(store["counts"]) == INITIAL_ROWS["counts"][2:]


@pytest.fixture(scope="module")
def untouched(spark, tmp_path_factory):
    store = seed_store(Store(spark, str(tmp_path_factory.mktemp("untouched"))).create())
    before = collect_store_tables(store)
    yield store
    assert collect_store_tables(store) == before


@pytest.mark.parametrize(
    ("statement", "why"),
    [
        ("INSERT INTO studies VALUES ('new'), ('s')", "primary key in use"),
        (
            "INSERT INTO networks VALUES ('twice', 's'), ('twice', 's')",
            "primary key in use",
        ),
        (
            "INSERT INTO edges VALUES ('g', 'a', 'b', 1), ('g', 'a', NULL, 1)",
            "null edge end",
        ),
        (
            "INSERT INTO edges VALUES ('nowhere', 'a', 'b', 1)",
            "not in networks.*nowhere",
        ),
        ("UPDATE samples SET sample_id = 'x'", "primary key in use"),
        (
            "UPDATE networks SET study_id = 'gone' WHERE network_id = 'g'",
            "not in studies",
        ),
        (
            "UPDATE networks SET network_id = 'new' WHERE network_id = 'g'",
            "edges still refers",
        ),
        ("DELETE FROM taxonomy", "counts still refers"),
        ("DROP TABLE networks", "edges still refers"),
        ("UPDATE edges SET colour = 1", "columns of edges"),
        ("DELETE FROM file_log", "no table"),
        ("TRUNCATE TABLE edges", "expected a query"),
        ("INSERT OVERWRITE studies VALUES ('only')", "expected a query"),
        (
            "INSERT INTO networks BY NAME SELECT 's' AS study_id, 'u' AS network_id",
            "expected a query",
        ),
        ("DELETE FROM edges WHERE weight >", "PARSE_SYNTAX_ERROR"),
        ("DELETE FROM edges WHERE", "expected a query"),
        ("DELETE FROM edges; DROP TABLE edges", "PARSE_SYNTAX_ERROR"),
    ],
)
def test_invalid_statement_is_rejected_without_changes(untouched, statement, why):
    with pytest.raises(StatementRejectedError, match=why):
        execute_modification(untouched, statement)


def test_interrupted_statement_is_atomic(store):
    before = collect_store_tables(seed_store(store))
    statement = "DELETE FROM networks"
    with (
        inject_failure(Table, "_write", lambda table: table.name.endswith("networks")),
        pytest.raises(SimulatedCrash),
    ):
        execute_modification(store, statement)
    assert collect_store_tables(store.open()) == before
    with (
        inject_failure(
            Table, "_swap_in", lambda table: table.name.endswith("networks")
        ),
        pytest.raises(SimulatedCrash),
    ):
        execute_modification(store, statement)
    assert collect_store_tables(store.open()) == before | {
        "networks": [],
        "edges": [("lost", "z", "y", 1.0, None)],
    }


def test_manual_curation_updates_edges_taxonomy_and_network_sizes(spark, store):
    curation.remove_pairs(
        seed_store(store),
        make_df(spark, "edges", [("g", "b", "a"), ("lost", "y", "z")]),
    )
    assert collect_network_edges(store, "g") == [
        ("a", "c", 0.5),
        ("b", "d", 0.7),
    ] and sizes(store)[0] == ("g", 4, 2)

    edge_pair_schema = (
        "network_id string, sources array<string>, targets array<string>, weight double"
    )
    curation.merge_edges(
        store,
        make_df(spark, edge_pair_schema, [("g", ["a", "b"], ["c", "d"], 1.0)]),
        "genus",
    )
    merged_source, merged_target = (
        f"Genus:{md5(members).hexdigest()}" for members in (b"a|b", b"c|d")
    )
    assert collect_network_edges(store, "g") == [
        (*sorted([merged_source, merged_target]), 1.0)
    ]

    node_mapping_df = make_df(
        spark,
        "network_id string, node string, new_node string",
        [("g", merged_source, "m"), ("g", merged_target, "m")],
    )
    for _ in range(2):
        curation.merge_nodes(store, node_mapping_df, "class")
    assert collect_network_edges(store, "g") == [
        ("m", "m", 1.0)
    ] and collect_network_edges(store, "lost") == [("z", "y", 1.0)]
    assert sizes(store) == [("g", 1, 1), ("h", None, None)]
    merged_taxa = [
        (node, "s", "K", "P", "C", "O", "F", genus, None)
        for node, genus in [(merged_source, "Ga"), (merged_target, "Gc")]
    ]
    merged_taxa.append(("m", "s", "K", "P", "C", None, None, None, None))
    assert_same_rows(
        store["taxonomy"].drop("n_members"), INITIAL_ROWS["taxonomy"] + merged_taxa
    )


def merge_edges_and_nodes(edges, study_id, genus_by_taxon):
    """Return one network's edges after merging edges, then nodes. Adds merged nodes to ``genus_by_taxon`` in place."""
    edge_groups = defaultdict(lambda: defaultdict(list))
    for edge in edges:
        source, target, weight = edge
        if (
            None
            not in (
                labels := (
                    genus_by_taxon.get((study_id, source)),
                    genus_by_taxon.get((study_id, target)),
                )
            )
            and labels[0] != labels[1]
        ):
            sign = None if weight is None else float((weight > 0) - (weight < 0))
            edge_groups[*sorted(labels), sign][
                (source, target) if labels[0] < labels[1] else (target, source)
            ].append(edge)
    for (*labels, sign), edges_by_pair in edge_groups.items():
        if len(selected_pairs := sorted(edges_by_pair)[:2]) == 2:
            endpoints = [
                f"Genus:{md5('|'.join(sorted(members)).encode()).hexdigest()}"
                for members in zip(*selected_pairs)
            ]
            genus_by_taxon.update(
                {
                    (study_id, endpoint): label
                    for endpoint, label in zip(endpoints, labels)
                }
            )
            edges = [
                edge
                for edge in edges
                if edge
                not in edges_by_pair[selected_pairs[0]]
                + edges_by_pair[selected_pairs[1]]
            ] + [(*sorted(endpoints), sign)]

    nodes_by_genus = defaultdict(set)
    for node in {endpoint for edge in edges for endpoint in edge[:2]}:
        nodes_by_genus[genus_by_taxon.get((study_id, node))].add(node)
    node_mapping = {
        node: f"Genus:{label}"
        for label, nodes in nodes_by_genus.items()
        if label and len(nodes) > 1
        for node in nodes
    }
    for node, new_node in node_mapping.items():
        genus_by_taxon.setdefault((study_id, new_node), genus_by_taxon[study_id, node])
    remapped_edges = [
        (
            (
                *sorted(node_mapping.get(endpoint, endpoint) for endpoint in endpoints),
                weight,
            ),
            weight is not None and node_mapping.keys() & endpoints,
        )
        for *endpoints, weight in edges
    ]
    return [edge for edge, needs_dedup in remapped_edges if not needs_dedup] + list(
        {edge for edge, needs_dedup in remapped_edges if needs_dedup}
    )


@pytest.mark.parametrize("folder", ["small_dir", "untidy_dir"])
def test_curate_networks_matches_reference_implementation(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    expected = []
    genus_by_taxon = {
        row[:2]: row[2]
        for row in query_duckdb(data_dir, "SELECT study_id, taxon, genus FROM taxonomy")
    }
    remaining_edges = query_duckdb(data_dir, REMOVE_EDGES)
    for network_id, study_id in query_duckdb(data_dir, "FROM networks"):
        edges = merge_edges_and_nodes(
            [row[1:] for row in remaining_edges if row[0] == network_id],
            study_id,
            genus_by_taxon,
        )
        summary = (
            network_id,
            len({endpoint for edge in edges for endpoint in edge[:2]}),
            len(edges),
        )
        expected += [
            (
                *summary,
                source,
                target,
                weight,
                genus_by_taxon.get((study_id, source)),
                genus_by_taxon.get((study_id, target)),
            )
            for source, target, weight in edges or [[None] * 3]
        ]
    assert_same_rows(upkeep.curate_networks(spark, data_dir), expected)
