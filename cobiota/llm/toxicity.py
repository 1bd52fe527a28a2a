"""A toxicity classifier: a factorization machine over hashed terms.

Each term has a linear weight and a low-dimensional latent vector, and each pair of terms in a text adds the dot
product of their vectors to its logit. This captures interactions: an insult combined with the mention of a group can
contribute more than the two do separately.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobiota.llm.terms import TermCounts, count_terms, hash_strings
from cobiota.llm.texts import (
    column,
    with_document_keys,
    lengths_to_offsets,
    make_text_udf,
    sanitize_text,
)
from cobiota.llm.words import TokenizedTexts
from cobiota.plans.bloom import bloom_might_contain
from cobiota.plans.combine import union_all
from cobiota.plans.scratch import stage_with_metric, stage
from cobiota.plans.skew import lookup

STEM_LENGTH = 5
# Pseudo-count that smooths each term's toxicity rate towards the overall rate.
PRIOR_TEXTS = 2
# Factors use a lower learning rate than weights because each one contributes to many pairwise interactions.
FACTOR_LEARNING_RATE_SCALE = 0.2

_PUNCTUATION = r"[^\pL\pN\pM \n]+"


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters. The sample has at most ``max_examples`` entries per model term.

    The vocabulary combines the ``telling_terms`` most discriminative terms with the ``common_terms`` most frequent
    ones, which may only matter in interactions. ``sparsity`` is an L1 penalty on the weights and ``shrinkage`` an L2
    penalty on the factors.
    """

    max_examples: int = 32_768
    telling_terms: int = 2048
    common_terms: int = 256
    factors: int = 4
    steps: int = 400
    batch_size: int = 2048
    learning_rate: float = 0.1
    sparsity: float = 0.1
    shrinkage: float = 40.0


class TermPresenceMatrix(NamedTuple):
    """A sparse binary document-term matrix in coordinate (COO) format: ``n_rows`` texts by the model's terms."""

    rows: np.ndarray
    columns: np.ndarray
    n_rows: int


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: hashed ``terms`` in ascending order, a weight and ``factors`` column each, and a ``bias``."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def forward(self, texts: TermPresenceMatrix) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each text's probability and factor sums. Squaring the sums gives all interactions in linear time."""
        factor_sums = [
            np.bincount(texts.rows, factor[texts.columns], texts.n_rows)
            for factor in self.factors
        ]
        adjusted_weights = self.weights - (self.factors**2).sum(axis=0) / 2
        logits = (
            self.bias
            + np.bincount(texts.rows, adjusted_weights[texts.columns], texts.n_rows)
            + sum(s**2 for s in factor_sums) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, factor_sums

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return a toxicity score from 0 to 1 for a non-null text column."""
        broadcast_params = spark.sparkContext.broadcast(vars(self))

        def score_batch(texts: pa.Array) -> np.ndarray:
            model = ToxicityModel(**broadcast_params.value)
            term_counts = extract_hashed_terms(texts)
            return model.forward(
                build_presence_matrix(
                    model.terms, term_counts.owner, term_counts.terms, len(texts)
                )
            )[0]

        return make_text_udf(score_batch, "double")(text)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Select terms from all labelled documents, then train on a hash-based sample of at most ``config.max_examples``.

    ``labels`` has the id column and a label from 0 (clean) to 1 (toxic). Null ids, invalid labels and labels with no
    matching document are ignored. Identical texts are deduplicated into one example with their mean label, so
    duplicates do not bias the model. Class weights are balanced. With no examples the model scores everything 0.5, and
    with a single class it is biased towards that class. Other columns are ignored, regardless of their names.
    """
    texts = with_document_keys(docs, id_column, text_column)
    doc_id = column(id_column).try_cast(texts.schema["doc_id"].dataType).alias("doc_id")
    valid_labels = labels.select(
        doc_id, column(label_column).cast("double").alias("label")
    ).filter("label BETWEEN 0 AND 1")
    valid_labels, n_labels = stage_with_metric(
        stage,
        valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label")),
        F.count("*"),
    )

    # Avoid shuffling raw text: prefilter labelled documents with a Bloom filter and shuffle only their hashed terms.
    candidates = texts.filter(
        bloom_might_contain(valid_labels.select("doc_id"), n_labels)
    )
    text_terms = candidates.select(
        "text_key", make_text_udf(_term_lists, "array<int>")("text").alias("terms")
    )
    text_labels = lookup(candidates.drop("text"), valid_labels, "doc_id").drop("doc_id")
    aggregates = [
        F.avg("label").alias("label"),
        F.first("terms", ignorenulls=True).alias("terms"),
    ]
    deduplicated = (
        union_all([text_terms, text_labels])
        .groupBy("text_key")
        .agg(*aggregates)
        .dropna(subset="label")
    )
    examples, share = stage_with_metric(
        stage, deduplicated, (F.zeroifnull(F.sum("label")) + 0.5) / (F.count("*") + 1)
    )

    terms, scales = _select_terms(examples, share, config)
    return _fit(
        terms, scales, _sample_training_batches(examples, terms, config), share, config
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the full text's ``score`` for every input row, including null and duplicate ids.

    Null texts and texts with no words are scored on the bias alone, and empty input gives empty output. Other columns
    are ignored, regardless of their names.
    """
    score = model.score(docs.sparkSession, F.col("text"))
    return with_document_keys(docs, id_column, text_column).select(
        "doc_id", score.alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text_column: str = "text"
) -> DataFrame:
    """Filter ``docs`` to the rows that score below ``threshold``, keeping all columns."""
    return docs.filter(
        model.score(docs.sparkSession, sanitize_text(text_column)) < threshold
    )


def extract_hashed_terms(texts: pa.Array) -> TermCounts:
    """Return 32-bit hashes of each text's lowercased words and their prefix stems, which group inflected forms."""
    tokens = TokenizedTexts(
        pc.replace_substring_regex(pc.utf8_lower(texts), _PUNCTUATION, " ")
    )
    stems = pc.utf8_slice_codeunits(tokens.vocabulary, 0, STEM_LENGTH)
    hashes = np.concatenate(
        [hash_strings(tokens.vocabulary), hash_strings(stems) >> 32]
    ).astype(np.int32)
    codes = np.concatenate([tokens.codes, tokens.codes + len(stems)])
    return count_terms(np.tile(tokens.owner, 2), codes, hashes, len(texts))


def build_presence_matrix(
    vocabulary: np.ndarray, row_indices: np.ndarray, terms: np.ndarray, n_rows: int
) -> TermPresenceMatrix:
    """Build a document-term matrix from ``terms`` and their ``row_indices``, dropping out-of-vocabulary terms."""
    columns = pc.index_in(terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
    return TermPresenceMatrix(row_indices[columns >= 0], columns[columns >= 0], n_rows)


def _term_lists(texts: pa.Array) -> pa.Array:
    term_counts = extract_hashed_terms(texts)
    return pa.ListArray.from_arrays(term_counts.offsets, term_counts.terms)


def _select_terms(
    examples: DataFrame, share: float, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary and a per-term scale that grows with the magnitude of the term's log odds ratio."""
    n, toxic = F.col("n"), F.col("toxic")
    counts = examples.select(F.explode("terms").alias("term"), "label").groupBy("term")
    counts = stage(
        counts.agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).filter(n > 1)
    )
    association_score = F.abs(toxic - n * share) / F.sqrt(n + PRIOR_TEXTS)
    discriminative = counts.orderBy(association_score.desc(), "term").limit(
        config.telling_terms
    )
    frequent = counts.orderBy(n.desc(), "term").limit(config.common_terms)
    log_odds_ratio = F.log(
        (toxic / share + PRIOR_TEXTS) / ((n - toxic) / (1 - share) + PRIOR_TEXTS)
    )
    selected = (
        discriminative.union(frequent)
        .distinct()
        .select("term", log_odds_ratio.alias("shift"))
        .toArrow()
        .sort_by("term")
    )
    return selected["term"].to_numpy(), 0.1 + (selected["shift"].to_numpy() / 4) ** 2


def _sample_training_batches(
    examples: DataFrame, terms: np.ndarray, config: TrainingConfig
) -> list[tuple[TermPresenceMatrix, np.ndarray]]:
    """Collect the examples with the smallest hashes and split them into mini-batches of features and labels."""

    def to_column_indices(term_lists: pa.Array) -> pa.Array:
        matrix = build_presence_matrix(
            terms,
            pc.list_parent_indices(term_lists).to_numpy(),
            term_lists.flatten().to_numpy(),
            len(term_lists),
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(matrix.rows, minlength=len(term_lists))),
            matrix.columns,
        )

    sampled_keys = (
        examples.select("text_key").orderBy("text_key").limit(config.max_examples)
    )
    (max_key,) = sampled_keys.agg(F.max("text_key")).first()
    encoded = examples.withColumn(
        "terms", F.arrow_udf(to_column_indices, "array<int>")("terms")
    )
    sample = encoded.filter(F.col("text_key") <= max_key).toArrow().sort_by("text_key")
    n_batches = -(-len(sample) // config.batch_size)
    batches = []
    for batch_index in range(n_batches):
        batch = sample.take(np.arange(batch_index, len(sample), n_batches))
        rows = pc.list_parent_indices(batch["terms"]).cast(pa.int32())
        columns = pc.list_flatten(batch["terms"])
        batches.append(
            (
                TermPresenceMatrix(rows.to_numpy(), columns.to_numpy(), len(batch)),
                batch["label"].to_numpy(),
            )
        )
    return batches


def _fit(
    terms: np.ndarray,
    scales: np.ndarray,
    batches: list[tuple[TermPresenceMatrix, np.ndarray]],
    share: float,
    config: TrainingConfig,
) -> ToxicityModel:
    """Minimize the regularized logistic loss. Each term's weight is learned in units of its scale."""
    weights = _Adam(np.zeros(len(terms)))
    bias = _Adam(np.zeros(1))
    factors = _Adam(
        np.random.default_rng(0).normal(0, 0.01, (config.factors, len(terms)))
    )

    def build_model() -> ToxicityModel:
        return ToxicityModel(
            terms, scales * weights.value, factors.value, bias.value.item()
        )

    for step, (texts, labels) in zip(range(config.steps), cycle(batches)):
        model = build_model()
        predicted, factor_sums = model.forward(texts)
        errors = (
            len(batches)
            * (
                predicted * (1 - labels) / (1 - share)
                - (1 - predicted) * labels / share
            )
            / 2
        )
        weight_grad, *raw_factor_grads = (
            np.bincount(texts.columns, (errors * s)[texts.rows], len(terms))
            for s in [1, *factor_sums]
        )
        factor_grad = (
            np.reshape(raw_factor_grads, model.factors.shape)
            - weight_grad * model.factors
        )

        learning_rate = config.learning_rate * min(1, 2 - 2 * step / config.steps)
        bias.descend(errors.sum(), learning_rate)
        weights.descend(scales * weight_grad, learning_rate, config.sparsity)
        factors.descend(
            factor_grad + config.shrinkage * factors.value,
            learning_rate * FACTOR_LEARNING_RATE_SCALE,
        )
    return build_model()


class _Adam:
    """A parameter array with Adam-style updates: averaged gradients and per-parameter adaptive step sizes."""

    def __init__(self, value: np.ndarray):
        self.value = value
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def descend(
        self, gradient: np.ndarray, learning_rate: float, l1_penalty: float = 0.0
    ) -> None:
        self._steps += 1
        self._mean += (gradient - self._mean) / min(self._steps, 10)
        self._square += (gradient**2 - self._square) / min(self._steps, 100)
        step_size = learning_rate / (np.sqrt(self._square) + 0.3)
        updated = self.value - step_size * self._mean
        self.value = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * l1_penalty, 0
        )
