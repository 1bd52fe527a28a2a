"""Tests for network inference from counts, compared with NumPy correlations on the dense matrix."""

from itertools import combinations

import numpy as np
import pytest

from cobiota.jobs.inference import infer_networks
from cobiota.operators.inference import find_correlated_taxa
from tests.helpers import (
    assert_same_rows,
    collect_store_tables,
    make_df,
    collect_sorted_rows,
)


def make_count_rows(study, matrix):
    return [
        (study, f"t{i}", f"x{j}", float(value))
        for (i, j), value in np.ndenumerate(matrix)
        if value
    ]


def compute_expected_links(study, matrix, threshold):
    nonconstant_taxa = [i for i, row in enumerate(matrix) if np.ptp(row)]
    weights = {
        (i, j): round(np.corrcoef(matrix[i], matrix[j])[0, 1], 9)
        for i, j in combinations(nonconstant_taxa, 2)
    }
    return [
        (study, *sorted([f"t{i}", f"t{j}"]), w)
        for (i, j), w in weights.items()
        if abs(w) >= threshold
    ]


@pytest.mark.parametrize(
    ("threshold", "sizes"), [(0.7, {}), (0.4, {"block_taxa": 3, "slice_samples": 4})]
)
def test_links_match_dense_matrix_correlations(spark, threshold, sizes):
    rng = np.random.default_rng(0)
    block_diagonal = np.kron(np.eye(2), rng.integers(90, 99, (7, 5)))
    low_variance = np.array(
        [[0.1] * 4, [1e9, 1e9, 1e9, 1e9 + 1], [0, 0, 0, 2], [3, 3, 3, 0], [0] * 4]
    )
    matrices = {
        "patchy": rng.poisson(9, (40, 12))
        * (rng.random((40, 12)) < rng.random((40, 1))),
        "halves": block_diagonal,
    }
    matrices["steady"] = low_variance
    counts = make_df(
        spark,
        "counts",
        [
            cell
            for study, matrix in matrices.items()
            for cell in make_count_rows(study, matrix)
        ],
    )
    studies = make_df(
        spark,
        "study_id string, n_samples bigint",
        [(study, len(matrix.T)) for study, matrix in matrices.items()],
    )
    expected = [
        link
        for study, matrix in matrices.items()
        for link in compute_expected_links(study, matrix, threshold)
    ]
    assert (
        len(compute_expected_links("halves", block_diagonal, threshold)) == 14 * 13 / 2
    )
    assert_same_rows(
        find_correlated_taxa(counts, studies, threshold, **sizes), expected
    )


def test_stores_networks_with_sizes_and_rerun_creates_no_duplicates(spark, store):
    matrices = {
        "s": np.array([[1, 2, 3], [2, 4, 7], [5, 0, 4]]),
        "flat": np.ones((2, 3)),
        "tiny": np.eye(2),
    }
    tables = {
        "studies": [(study,) for study in matrices],
        "networks": [("mine_s", "s")],
        "samples": [
            (f"x{j}", study)
            for study, matrix in matrices.items()
            for j in range(len(matrix.T))
        ]
        * 2,
        "taxonomy": [
            (f"t{i}", study)
            for study, matrix in matrices.items()
            for i in range(len(matrix))
        ],
        "counts": [
            cell
            for study, matrix in matrices.items()
            for cell in make_count_rows(study, matrix)
        ],
    }
    store.restore(
        {name: make_df(spark, name, rows) for name, rows in tables.items()}, tables
    )
    assert infer_networks(store, 0.01, studies=["s"]).count() == 3
    infer_networks(store)
    assert_same_rows(
        store["edges"].drop("feed_id"),
        compute_expected_links("inferred_s", matrices["s"], 0.7),
    )
    sizes = collect_sorted_rows(
        store["networks"].select("network_id", "study_id", "node_num", "edge_num")
    )
    assert sizes == [
        ("inferred_flat", "flat", 0, 0),
        ("inferred_s", "s", 2, 1),
        ("mine_s", "s", None, None),
    ]

    tables_before = collect_store_tables(store)
    for invalid_kwargs in [{"prefix": "mine_"}, {"threshold": 0}]:
        with pytest.raises(ValueError):
            infer_networks(store, **invalid_kwargs)
    assert collect_store_tables(store) == tables_before
