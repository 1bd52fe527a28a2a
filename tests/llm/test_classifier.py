import zlib

import numpy as np
import pyarrow as pa
import pytest

from cobiota.llm import classifier, queries
from cobiota.llm.classifier import (
    QualityModel,
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from tests.helpers import assert_same_rows, make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose


def make_junk_text(text):
    """Return a synthetic low-quality version of the text."""
    return text.upper().replace(" ", "!! ")


EXAMPLES = [
    (doc_id, prose(doc_id, 60) if doc_id % 4 else make_junk_text(prose(doc_id, 60)))
    for doc_id in range(80)
]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(80)]


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, quality int", rows)


@pytest.fixture(scope="module")
def model(spark):
    dirty_labels = [*LABELS, *LABELS[:5], (None, 1), (3, None), (5, 7), (999, 0)]
    return fit_quality_model(
        make_documents_df(spark, EXAMPLES + EXAMPLES[:5]),
        labels(spark, dirty_labels),
        neighbours=5,
    )


def test_held_out_accuracy(spark, medium_dir, table):
    rows = queries.quality_scores(spark, medium_dir).collect()
    true_labels = {label["doc_id"]: label["quality"] for label in table("labels")}
    assert sorted(row.doc_id for row in rows) == sorted(
        doc["doc_id"] for doc in table("documents")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= 0.8
    train_ids = {
        row.doc_id for row in queries.training_labels(spark, medium_dir).collect()
    }
    assert train_ids == {row.doc_id for row in rows if not row.held_out} & set(
        true_labels
    )


def test_knn_votes_match_brute_force(monkeypatch):
    monkeypatch.setattr(classifier, "BLOCK_PRODUCTS", 700)
    rng = np.random.default_rng(0)
    train_vectors, query_vectors = (
        points / np.linalg.norm(points, axis=1)[:, None]
        for points in rng.normal(size=(2, 100, 6))
    )
    train_labels = rng.integers(2, size=100)
    expected = []
    for vector in query_vectors:
        nearest = sorted(zip(train_vectors @ vector, train_labels))[-7:]
        expected.append(
            sum(cosine * label for cosine, label in nearest)
            / sum(cosine for cosine, _ in nearest)
        )
    assert QualityModel(None, train_vectors, train_labels, 7).vote(
        query_vectors
    ) == pytest.approx(expected, abs=1e-8)


def test_knn_vote_includes_all_tied_neighbours():
    tied_model = QualityModel(
        None, np.array([[1.0, 0.0]] * 4), np.array([1.0, 0.0, 0.0, 0.0]), neighbours=1
    )
    assert tied_model.vote(np.array([[1.0, 0.0]])).tolist() == [0.25]


def test_fit_ignores_invalid_labels_and_caps_sample_size(spark, model):
    assert (len(model.labels), model.labels.mean()) == (80, 0.75)
    assert (
        len(
            fit_quality_model(
                make_documents_df(spark, EXAMPLES),
                labels(spark, LABELS),
                max_examples=16,
            ).labels
        )
        == 16
    )


def test_filters_out_low_quality_documents(spark, model):
    rows = [(100, prose("good", 50)), (101, make_junk_text(prose("bad", 50)))]
    assert_same_rows(
        filter_by_quality(make_documents_df(spark, rows), model, 0.3),
        make_documents_df(spark, rows[:1]),
    )


def test_batch_scores_match_single_row_scores_on_edge_cases(spark, model):
    expected = [
        (doc_id, model.vote(model.embed(pa.array([text or ""])))[0].item())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert [score for _, score in expected[:3]] == [0.75] * 3
    assert_same_rows(
        score_quality(make_documents_df(spark, EDGE_CASE_ROWS), model), expected
    )


def test_empty_tables(spark):
    empty_model = fit_quality_model(make_documents_df(spark, []), labels(spark, []))
    assert (
        collect_sorted_rows(score_quality(make_documents_df(spark, []), empty_model))
        == []
    )
    assert collect_sorted_rows(
        score_quality(make_documents_df(spark, EXAMPLES[:1]), empty_model)
    ) == [(0, 0.5)]
