"""Document quality classifier using similarity-weighted k-nearest neighbours in a latent semantic (LSA) space."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobiota.llm.texts import (
    to_bytes_and_offsets,
    column,
    with_document_keys,
    make_text_udf,
    sanitize_text,
)
from cobiota.llm.words import TokenizedTexts

WORD_TERMS = 512
SHAPE_TERMS = 512
N_TERMS = WORD_TERMS + SHAPE_TERMS
BLOCK_PRODUCTS = 1 << 18
TIE_TOLERANCE = 1e-9

_CHARACTER_KINDS = (
    b"0123456789",
    b".?",
    b",;:",
    b"!",
    b"\"'()[]{}-",
    b"|/\\_=+~^`",
    b"#*$%&<>@",
)
_KIND_OF_BYTE = np.array(
    [
        sum(kind for kind, chars in enumerate(_CHARACTER_KINDS, 1) if b in chars)
        for b in range(256)
    ]
)


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model holding the LSA projection and the training examples' unit embeddings (``voters``) and labels."""

    projection: np.ndarray
    voters: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _normalize_rows(term_vectors(texts) @ self.projection)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the similarity-weighted mean label of each vector's nearest neighbours.

        Exact cosine similarities are computed in blocks. Examples tied with the k-th neighbour are included.
        A vector with no similar example falls back to the mean label.
        """
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        scores = np.full(len(vectors), self.labels.mean())
        kth = max(len(self.labels) - self.neighbours, 0)
        block_size = max(BLOCK_PRODUCTS // len(self.labels), 1)
        for start in range(0, len(vectors), block_size):
            similarities = vectors[start : start + block_size] @ self.voters.T
            min_similarity = np.maximum(
                np.partition(similarities, kth)[:, [kth]] - TIE_TOLERANCE, TIE_TOLERANCE
            )
            row_indices, neighbour_indices = np.nonzero(similarities >= min_similarity)
            weights = similarities[row_indices, neighbour_indices]
            total_weights = np.bincount(row_indices, weights, len(similarities))
            weighted_sums = np.bincount(
                row_indices, weights * self.labels[neighbour_indices], len(similarities)
            )
            np.divide(
                weighted_sums,
                total_weights,
                out=scores[start : start + block_size],
                where=total_weights > 0,
            )
        return scores.round(9)

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return a column of quality scores from 0 to 1. ``text`` must not be null."""
        broadcast_state = spark.sparkContext.broadcast(vars(self))

        def score_slice(texts: pa.Array) -> np.ndarray:
            model = QualityModel(**broadcast_state.value)
            return model.vote(model.embed(texts))

        return make_text_udf(score_slice, "double")(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4096,
    dimensions: int = 48,
    neighbours: int = 15,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a model on at most ``max_examples`` labelled documents, sampled by a hash of their id and text.

    The limit bounds the amount of data collected and broadcast. ``labels`` has the id column and a label from
    0 (bad) to 1 (good). Null ids, invalid labels and labels with no matching document are ignored. Multiple labels
    for an id are averaged, and documents are deduplicated. A model with no examples scores everything 0.5.
    """
    label = column(label_column).cast("double")
    doc_labels = labels.select(
        column(id_column).alias("doc_id"), label.alias("label")
    ).filter("label BETWEEN 0 AND 1")
    doc_labels = doc_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    texts = with_document_keys(docs, id_column, text_column)
    keys = ["doc_id", "text_key"]
    sampled_keys = (
        texts.select(*keys)
        .distinct()
        .join(doc_labels, "doc_id")
        .orderBy(F.xxhash64(*keys))
        .limit(max_examples)
    )
    examples = texts.join(F.broadcast(sampled_keys), keys).dropDuplicates(keys)
    vectorise = make_text_udf(lambda batch: list(term_vectors(batch)), "array<double>")
    sample = examples.select(*keys, "label", vectorise("text").alias("terms")).toArrow()

    order = pc.sort_indices(sample, [(name, "ascending") for name in keys]).to_numpy()
    terms = pc.list_flatten(sample["terms"]).to_numpy().reshape(-1, N_TERMS)[order]
    projection = _latent_projection(terms, dimensions)
    return QualityModel(
        projection,
        _normalize_rows(terms @ projection),
        sample["label"].to_numpy()[order],
        neighbours,
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every input row, including rows with null or duplicate ids.

    The score depends only on the text. A text that is null or has no words matches no example and gets the mean
    label. Empty input produces empty output. Other columns are ignored regardless of their names.
    """
    score = model.score(docs.sparkSession, F.col("text"))
    return with_document_keys(docs, id_column, text_column).select(
        "doc_id", score.alias("score")
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float, text_column: str = "text"
) -> DataFrame:
    """Keep the rows of ``docs`` with a quality score of at least ``threshold``."""
    return docs.filter(
        model.score(docs.sparkSession, sanitize_text(text_column)) >= threshold
    )


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's term frequencies. Each word yields two terms: its hash and its shape.

    The word shape encodes case, length bucket, the class of the last character, whether the word starts with a
    letter, and whether it is in a passage repeated within the text.
    """
    words = TokenizedTexts(texts)
    data, offsets = to_bytes_and_offsets(words.vocabulary)
    is_lower = pc.utf8_is_lower(words.vocabulary).to_numpy(zero_copy_only=False)
    is_upper = pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)
    length_bucket = np.searchsorted(
        [3, 7, 15], pc.utf8_length(words.vocabulary).to_numpy()
    )
    features = (
        is_lower,
        is_upper,
        length_bucket,
        _KIND_OF_BYTE[data[offsets[1:] - 1]],
        _KIND_OF_BYTE[data[offsets[:-1]]] > 0,
    )
    shape_ids = 2 * np.ravel_multi_index(features, (2, 2, 4, 8, 2))[
        words.codes
    ] + words.repeated(4)
    word_buckets = (words.shingles(1)[1] >> 32).astype(np.int64) % WORD_TERMS

    flat_indices = np.tile(words.owner * N_TERMS, 2) + np.concatenate(
        [word_buckets, WORD_TERMS + shape_ids]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * N_TERMS).reshape(
        -1, N_TERMS
    )
    return _normalize_rows(np.sqrt(counts))


def _latent_projection(terms: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute the LSA projection: the top right singular vectors of the TF-IDF matrix, scaled by IDF."""
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    tfidf = _normalize_rows(terms * idf)
    eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    return (
        idf[:, None]
        * eigenvectors[:, -dimensions:]
        * (eigenvalues[-dimensions:] > TIE_TOLERANCE)
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
