"""Tests for reports on a tiny synthetic dataset with hand-computed results. Each unusual row exercises a rule."""

import math
from datetime import date, datetime, timedelta

import pytest
from cobiota.queries import edges, sets
from tests.helpers import assert_same_rows
from tests.untidy import write_snapshot

NAN, INF = float("nan"), float("inf")
EVE = datetime(2025, 1, 1, 23, 30)
DAY_1 = date(2025, 1, 1)
DAY_2 = date(2025, 1, 2)


def make_feed_row(feed_id, network_id, source, target, weight, sent=EVE, delay=0):
    return (
        feed_id,
        network_id,
        source,
        target,
        weight,
        sent,
        sent + timedelta(seconds=delay),
    )


TABLES = {
    "studies": [("s",), ("u",), ("idle",)],
    "taxonomy": [
        ("a", "s", "K", "P", "C", "O", "F", "G", None),
        ("b", "s", "K", "P", "C", "O", "F2", "G", None),
        ("c", "s", "K", "Q", None, None, "F", "H", None),
        ("d", "s", "K", None, None, None, None, None, None),
        ("a", "u", "K", "P", "C", "O", "F", "G", None),
        ("b", "u", "K", "Q", None, None, "F", "H", None),
    ],
    "samples": [("x", "s"), ("y", "s"), ("z", "s"), ("x", "u")],
    "sample_meta": [
        *(("x", "s", "habitat", text, None) for text in (" Soil ", "soil")),
        *(("y", "s", "habitat", text, None) for text in ("gut", "soil")),
        *(("x", "s", "ph", None, value) for value in (5.0, 6.0, INF)),
        ("y", "s", "ph", None, 7.0),
        ("z", "s", "pH", None, 1.0),
        ("z", "s", "ph", "4.5", None),
        ("x", "u", "habitat", "soil", None),
        ("lost", "s", "ph", None, 1.0),
    ],
    "counts": [
        *(
            ("s", taxon, "x", value)
            for taxon, value in [("a", 1.0), ("a", 1.0), ("c", 2.0), ("b", NAN)]
        ),
        *(
            ("s", taxon, "y", value)
            for taxon, value in [("a", 3.0), ("d", 1.0), ("b", 0.0)]
        ),
        *(("s", taxon, "x", 9.0) for taxon in ("ghost", None)),
        ("s", "b", "z", -1.0),
        ("u", "a", "x", 4.0),
    ],
    "networks": [("n1", "s"), ("n2", "s"), ("empty", "s"), ("m", "u"), ("stray", None)],
    "edges": [
        *(
            ("n1", *edge)
            for edge in [
                ("b", "a", 0.5),
                ("a", "b", 0.5),
                ("a", "c", -1.0),
                ("c", "b", 2.0),
            ]
        ),
        ("n1", "d", "d", None),
        ("n2", "a", "b", -0.5),
        ("n2", "d", "env", NAN),
        ("m", "a", "b", -1.0),
        ("stray", "p", "q", 0.0),
        ("unknown", "a", "b", 1.0),
        (None, "a", "b", 1.0),
    ],
    "edge_feed": [
        *[make_feed_row(1, "n1", "a", "b", 0.5)] * 2,
        make_feed_row(2, "n2", "b", "a", 0.7, delay=3600),
        make_feed_row(3, "n1", "d", "d", None, delay=3601),
        make_feed_row(4, "n1", "a", None, 1.0),
        make_feed_row(5, "unknown", "a", "b", 1.0, sent=EVE + timedelta(minutes=30)),
        make_feed_row(6, "m", "a", "x", INF),
        make_feed_row(7, "m", "b", "b", -2.0),
    ],
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("tiny"), TABLES)


def test_symmetrize_edges_emits_self_loops_once_and_preserves_duplicates(
    spark, tiny_dir
):
    symmetrized_df = (
        edges.symmetrize_edges(spark, tiny_dir)
        .filter("network_id = 'n1'")
        .select("node", "partner")
    )
    assert_same_rows(
        symmetrized_df, ["ab", "ab", "ba", "ba", "ac", "ca", "bc", "cb", "dd"]
    )
