"""Tests for batched statement parameters, compared with executemany on an in-memory SQLite database."""

import random
import re
import sqlite3
import warnings
from contextlib import closing, nullcontext

import pytest

from cobiota.jobs.statements import StatementRejectedError, execute_modification
from cobiota.operators import bound_rows
from cobiota.store import Table
from tests.helpers import assert_same_rows, make_df, collect_sorted_rows

DEFINITIONS = {
    "studies": "study_id TEXT NOT NULL PRIMARY KEY",
    "networks": "network_id TEXT NOT NULL PRIMARY KEY, study_id TEXT REFERENCES studies ON DELETE CASCADE",
    "edges": "network_id TEXT REFERENCES networks ON DELETE CASCADE, source NOT NULL, target NOT NULL, weight REAL",
}
RNG = random.Random(0)
INITIAL_ROWS = {
    "studies": [("s",), ("u",)],
    "networks": [("g", "s"), ("h", "u"), ("idle", "s"), ("spare", "s")],
    "edges": [
        (
            RNG.choice("gh"),
            *RNG.choices("abcd", k=2),
            RNG.choice([None, 0.5, -1.0, 3.0]),
        )
        for _ in range(40)
    ],
}
FEED = [
    (RNG.randrange(-40, 40) / 8, RNG.choice(["g", "h", None]), RNG.choice("abcx"))
    for _ in range(30)
]
SOURCE_FILTER = "WHERE network_id = ? AND source = ?"
UNDIRECTED_EDGE_PREDICATE = "network_id = :n AND ((source = :a AND target = :b) OR (source = :b AND target = :a))"
RENAME_NETWORK_SQL = "UPDATE networks SET network_id = ? WHERE network_id = ?"

JOIN_CASES = {
    "several values": (
        "INSERT INTO edges VALUES (?, ?, 'z', ?), ('g', '?', ':x', NULL)",
        [("h", "y", None)] * 2,
    ),
    "lateral": (
        "INSERT INTO edges SELECT network_id, :node, :node, 1 FROM networks WHERE study_id = :study",
        [
            {"node": "x", "study": "s"},
            {"study": "none", "node": "y"},
            {"node": "z", "study": "u"},
        ],
    ),
    "if absent": (
        "INSERT INTO networks SELECT :id, :study WHERE NOT EXISTS (SELECT 1 FROM networks WHERE network_id = :id)",
        [{"id": name, "study": study} for name, study in zip("gkkmkh", "uussss")],
    ),
    "building on inserts": (
        "INSERT INTO networks SELECT ?, n.study_id FROM networks n WHERE n.network_id = ?",
        [("early", "h2"), ("h2", "h"), ("h3", "h2"), ("h4", "h3")],
    ),
    "last wins": (f"UPDATE edges SET weight = ? {SOURCE_FILTER}", FEED),
    "fold": (
        f"UPDATE edges AS e SET weight = coalesce(e.weight, 1) / 2 - ? * abs(weight) {SOURCE_FILTER}",
        FEED,
    ),
    "either direction": (
        f"UPDATE edges SET weight = coalesce(weight, 0) / 2 + :w WHERE {UNDIRECTED_EDGE_PREDICATE}",
        [
            {"w": w, "n": network, "a": a, "b": RNG.choice([*"abc", None])}
            for w, network, a in FEED * 2
        ],
    ),
    "moving condition": (
        "UPDATE edges SET weight = ? WHERE weight = ?",
        [(3, 0.5), (7.5, 3), (0.5, -1), (9, 8)],
    ),
    "other table": (
        "UPDATE edges SET weight = weight + ? WHERE network_id IN (SELECT network_id FROM networks WHERE study_id = ?)",
        [(1, "s"), (2, "u"), (4, "s")],
    ),
    "chain of renames": (
        "UPDATE edges SET source = ? WHERE source = ?",
        [("b", "a"), ("c", "b"), ("a", "d")],
    ),
    "swapped keys": (
        RENAME_NETWORK_SQL,
        [("aside", "idle"), ("idle", "spare"), ("spare", "aside")],
    ),
    "delete": (
        f"DELETE FROM edges {SOURCE_FILTER} AND weight IS NOT NULL",
        [row[1:] for row in FEED[:6]],
    ),
    "cascade": ("DELETE FROM studies WHERE study_id = ?", [("u",), ("u",), (None,)]),
    "key taken by a later row": (
        "INSERT INTO networks VALUES (?, 's')",
        [("new",), ("other",), ("new",)],
    ),
    "key not yet free": (RENAME_NETWORK_SQL, [("spare", "idle"), ("aside", "spare")]),
    "edges orphaned for a turn": (RENAME_NETWORK_SQL, [("aside", "g"), ("g", "aside")]),
    "end null for a turn": (
        "UPDATE edges SET target = ? WHERE source = ?",
        [(None, "a"), ("z", "a")],
    ),
}
ROW_BY_ROW_CASES = {
    "own subquery": (
        "DELETE FROM edges WHERE weight = (SELECT max(weight) FROM edges WHERE network_id = ?)",
        [("g",), ("g",)],
    ),
    "mixed types, refused late": ("INSERT INTO studies VALUES (?)", [("7",), (7,)]),
}


def execute_sequentially(statement, rows):
    """Run the statement in SQLite. Return all tables and the target table's affected row count (None if rejected)."""
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.execute("PRAGMA foreign_keys = ON")
        for name, seed_rows in INITIAL_ROWS.items():
            conn.execute(f"CREATE TABLE {name} ({DEFINITIONS[name]})")
            conn.executemany(
                f"INSERT INTO {name} VALUES ({', '.join('?' * len(seed_rows[0]))})",
                seed_rows,
            )
        try:
            n_changed = conn.executemany(statement, rows).rowcount
        except sqlite3.IntegrityError:
            return INITIAL_ROWS, None
        return {
            name: conn.execute(f"SELECT * FROM {name}").fetchall()
            for name in INITIAL_ROWS
        }, n_changed


def assert_matches_sequential(store, statement, rows, params_df=None, **options):
    store.restore(
        {
            name: make_df(store.spark, name, seed_rows)
            for name, seed_rows in INITIAL_ROWS.items()
        },
        INITIAL_ROWS,
    )
    expected, n_changed = execute_sequentially(statement, rows)
    with pytest.raises(StatementRejectedError) if n_changed is None else nullcontext():
        assert (
            next(
                iter(
                    execute_modification(
                        store, statement, params_df or rows, **options
                    ).values()
                )
            )
            == n_changed
        )
    for name, seed_rows in INITIAL_ROWS.items():
        assert_same_rows(
            [row[: len(seed_rows[0])] for row in collect_sorted_rows(store[name])],
            expected[name],
        )


@pytest.fixture(autouse=True)
def running_row_by_row_is_an_error():
    warnings.filterwarnings("error", "this statement cannot be joined")


@pytest.mark.parametrize(("statement", "rows"), JOIN_CASES.values(), ids=JOIN_CASES)
def test_join_based_execution_matches_sequential_execution(store, statement, rows):
    assert_matches_sequential(store, statement, rows)


@pytest.mark.parametrize(
    ("statement", "rows"), ROW_BY_ROW_CASES.values(), ids=ROW_BY_ROW_CASES
)
def test_row_by_row_fallback_warns_and_is_atomic(store, statement, rows):
    with pytest.warns(UserWarning, match="once for each"):
        assert_matches_sequential(store, statement, rows)


def test_hot_row_updates_are_applied_in_order_in_bounded_batches(
    spark, store, monkeypatch
):
    monkeypatch.setattr(bound_rows, "FOLD_ROWS", 25)
    rows = FEED + [(n / 64, "g", "a") for n in range(40)]
    numbered_rows = RNG.sample(
        [(*row, 10 * n) for n, row in enumerate(rows)], len(rows)
    )
    params_df = make_df(
        spark,
        "weight double, network_id string, source string, sent int",
        numbered_rows,
    ).repartition(3)
    assert_matches_sequential(
        store, JOIN_CASES["fold"][0], rows, params_df, order_by=["sent"]
    )
    with pytest.raises(ValueError, match="order"):
        execute_modification(store, JOIN_CASES["fold"][0], params_df)


def test_undirected_edge_predicate_uses_all_three_join_keys(spark, capsys):
    make_df(
        spark, "_turn bigint, n string, a string, b string", [(0, "g", "a", "b")]
    ).createOrReplaceTempView("_bound")
    edges = make_df(spark, "edges", INITIAL_ROWS["edges"])
    bound_rows.Selection.of(
        edges, "edges", UNDIRECTED_EDGE_PREDICATE.replace(":", "_bound.")
    ).versions().explain()
    assert (
        len(
            re.findall(
                r"Join \[network_id#\d+, source#\d+, target#\d+\]",
                capsys.readouterr().out,
            )
        )
        == 2
    )


def test_large_batch_rewrites_table_once(store, monkeypatch):
    written_tables, original_write = [], Table._write
    monkeypatch.setattr(
        Table,
        "_write",
        lambda table, *args: written_tables.append(table.name)
        or original_write(table, *args),
    )
    rows = [(n / 16, "gh"[n % 2], "abcde"[n % 5]) for n in range(10_000)]
    assert_matches_sequential(
        store, f"UPDATE edges SET weight = (weight + ?) / 2 {SOURCE_FILTER}", rows
    )
    assert written_tables[len(INITIAL_ROWS) :].count(store.table("edges").name) == 1


def test_deleting_parent_with_null_key_does_not_cascade(spark, store):
    networks = [(None, "s"), (None, "u"), ("g", "s")]
    edges = [(None, "a", "b", 1.0)]
    tables = {
        "networks": make_df(spark, "networks", networks),
        "edges": make_df(spark, "edges", edges),
    }
    changed = execute_modification(
        store.restore(tables, tables),
        "DELETE FROM networks WHERE network_id IS NULL AND study_id = 's'",
    )
    assert changed == {"networks": 1, "edges": 0} and store["edges"].count() == 1
    assert (
        collect_sorted_rows(store["networks"].select("network_id", "study_id"))
        == networks[1:]
    )
