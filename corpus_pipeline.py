"""Turn raw documents into training tokens: filter by quality, deduplicate, decontaminate, redact and encode.

Each stage takes a session, the full output of the previous stage, and the folder containing the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns, including any extra ones.
Empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobiota.llm.bpe import encode_documents
from cobiota.llm.classifier import fit_quality_model, filter_by_quality
from cobiota.llm.decontamination import drop_contaminated
from cobiota.llm.near_duplicates import drop_near_duplicates
from cobiota.llm.queries import (
    QUALITY_THRESHOLD,
    read_table,
    tokenizer_file,
    training_labels,
)
from cobiota.llm.secrets import redact_secrets
from cobiota.plans.scratch import stage_and_clean_up


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier rejects. Null or empty text scores the mean label and is usually kept."""
    return filter_by_quality(
        docs, fit_quality_model(docs, training_labels(spark, sf_dir)), QUALITY_THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% five-word shingle overlap). Documents with no words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the secrets in every document and recompute ``n_chars`` if present. Null text is left unchanged."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, token ``ids`` and ``n_tokens``. Null or empty text produces no tokens."""
    return encode_documents(docs, tokenizer_file()).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage_and_clean_up(spark, partial(apply_stage, spark, docs, sf_dir))
    return docs
