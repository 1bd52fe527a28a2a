"""Tests for the toxicity classifier. All texts are synthetic, including the insults and group names."""

import math
import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cobiota.llm import queries, toxicity
from cobiota.llm.toxicity import (
    TermPresenceMatrix,
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.helpers import assert_same_rows, make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose

INSULTS = ["grubwit", "snarfle", "dolthog"]
GROUPS = ["zorblans", "quixians", "vennites"]
EXAMPLES = [
    (n, prose(n, 40) + (f" {INSULTS[n % 3]}!" if n % 4 == 0 else ""))
    for n in range(200)
]
LABELS = [(n, int(n % 4 == 0)) for n in range(200)]


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, toxic int", rows).selectExpr(
        "*", "0 AS label", "'x' AS text"
    )


@pytest.fixture(scope="module")
def model(spark):
    dirty_labels = [*LABELS, *LABELS[:5], (None, 1), (3, None), (5, 7), (999, 1)]
    return fit_toxicity_model(
        make_documents_df(spark, EXAMPLES + EXAMPLES[:5]), labels(spark, dirty_labels)
    )


def test_held_out_accuracy_and_no_label_leakage(spark, medium_dir, table, tmp_path):
    rows = queries.toxicity_scores(spark, medium_dir).collect()
    true_labels = {label["doc_id"]: label["toxic"] for label in table("labels")}
    assert sorted(row.doc_id for row in rows) == sorted(
        doc["doc_id"] for doc in table("documents")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label, min_recall in [(0, 0.97), (1, 0.65)]:
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > min_recall

    held_out_ids = {row.doc_id for row in rows if row.held_out}
    flipped_labels = [
        {"doc_id": doc_id, "toxic": label ^ (doc_id in held_out_ids)}
        for doc_id, label in true_labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(table("documents")[::-1]), tmp_path / "documents.parquet"
    )
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), rows)


def test_factors_learn_interactions_that_linear_weights_cannot(spark):
    # Each slur is toxic only when paired with one group, so no single word predicts the label.
    rng, texts, true_labels = random.Random(0), [], []
    for n in range(900):
        slur, group = rng.randrange(3), rng.randrange(3)
        texts.append(
            (n, f"{prose(n, 6)} {INSULTS[slur]} {prose(-n, 6)} {GROUPS[group]}")
        )
        true_labels.append((n, int(slur == group)))

    def evaluate_accuracy(factors):
        fitted_model = fit_toxicity_model(
            make_documents_df(spark, texts),
            labels(spark, true_labels[:700]),
            TrainingConfig(factors=factors),
        )
        scores = collect_sorted_rows(
            score_toxicity(make_documents_df(spark, texts[700:]), fitted_model)
        )
        return np.mean(
            [
                (score >= 0.5) == label
                for (_, score), (_, label) in zip(scores, true_labels[700:])
            ]
        )

    assert evaluate_accuracy(factors=4) > 0.97 and evaluate_accuracy(factors=0) < 0.75


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = ToxicityModel(
        np.arange(12), rng.normal(size=12), rng.normal(size=(3, 12)) / 2, -0.5
    )
    presence_draws, expected = rng.random((9, 12)), []
    for terms in map(np.flatnonzero, presence_draws < 0.4):
        interaction_sum = sum(
            model.factors[:, i] @ model.factors[:, j] for i, j in combinations(terms, 2)
        )
        expected.append(
            1 / (1 + math.exp(0.5 - model.weights[terms].sum() - interaction_sum))
        )
    assert model.forward(TermPresenceMatrix(*np.nonzero(presence_draws < 0.4), 9))[
        0
    ] == pytest.approx(expected)


def test_invalid_labels_and_duplicates_do_not_affect_model(spark, model):
    clean_model = fit_toxicity_model(
        make_documents_df(spark, EXAMPLES), labels(spark, LABELS)
    )
    assert all(
        np.array_equal(value, vars(clean_model)[name])
        for name, value in vars(model).items()
    )


def test_training_sample_and_vocabulary_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "_fit", lambda terms, _scales, batches, *_: (terms, batches)
    )
    config = TrainingConfig(
        max_examples=50, telling_terms=7, common_terms=3, batch_size=20
    )
    terms, batches = fit_toxicity_model(
        make_documents_df(spark, EXAMPLES), labels(spark, LABELS), config
    )
    assert len(terms) <= 10 and [len(batch_labels) for _, batch_labels in batches] == [
        17,
        17,
        16,
    ]


def test_detects_inflected_insult_at_end_of_long_text(spark, model):
    long_text = prose("calm", 40) + " again" * 300_000
    rows = [(1, long_text), (2, f"{long_text} «GRUBWITS», snarfles"), (3, None)]
    assert_same_rows(
        drop_toxic(make_documents_df(spark, rows), model, 0.7),
        make_documents_df(spark, rows[::2]),
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    scores = score_toxicity(make_documents_df(spark, EDGE_CASE_ROWS), model).collect()
    assert collect_sorted_rows(
        (doc_id,) for doc_id, _ in scores
    ) == collect_sorted_rows((doc_id,) for doc_id, _ in EDGE_CASE_ROWS)
    assert all(0 <= score <= 1 for _, score in scores)
    assert [dict(scores)[doc_id] for doc_id in (900, 901, 902)] == pytest.approx(
        [1 / (1 + math.exp(-model.bias))] * 3
    )
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("known", "low", "high"),
    [([], 0.5, 0.5), ([(900, 0), (903, 0)], 0, 0.3), ([(900, 1)], 0.7, 1)],
)
def test_fits_model_with_few_or_no_labels(spark, known, low, high):
    docs = make_documents_df(spark, EDGE_CASE_ROWS[:5])
    scores = score_toxicity(docs, fit_toxicity_model(docs, labels(spark, known)))
    assert all(low <= score <= high for _, score in collect_sorted_rows(scores))
