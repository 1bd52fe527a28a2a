"""Quality filters: strip lines repeated across a host's documents, and reject short or repetitive documents."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobiota.llm.texts import join_document_results, column, map_slices, sanitize_text
from cobiota.llm.words import TokenizedTexts
from cobiota.plans.scratch import stage
from cobiota.plans.skew import lookup, repartition_if_needed

REPEAT_WINDOW = 5
METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")
_IGNORED_CHARS = (string.punctuation + string.whitespace.replace("\n", "")).encode()


@dataclass(frozen=True)
class LineLimits:
    """Thresholds for boilerplate removal and document filtering.

    A line is boilerplate if it appears in more than ``max_documents`` of its host's documents, regardless of host size.
    Lines shorter than ``short_bytes`` after normalisation, such as a lone "and", can recur by chance, so they must also
    appear in more than ``max_share`` of the host's documents, or in more than ``max_short_documents`` of them.

    A document must have at least ``min_words`` words before and after stripping, retain at least ``min_kept_percent``
    of its words, and have at most ``max_repeat_percent`` of its words in passages repeated within the document.
    """

    max_documents: int = 3
    max_share: float = 0.005
    min_words: int = 10
    min_kept_percent: int = 30
    max_repeat_percent: int = 20
    short_bytes: int = 10
    max_short_documents: int = 20


def evaluate_documents(
    docs: DataFrame,
    limits: LineLimits = LineLimits(),
    host_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return quality metrics and a pass/fail result for each input row. Only hashes and counts are shuffled.

    Besides ``doc_id``, ``text_key`` and ``host_key``, the output columns are ``n_words``, ``word_chars``, ``n_symbols``
    (count of ``#*$%&|<>``), ``n_dup_lines`` (duplicates of an earlier line), ``n_repeat_words`` (words in repeated
    5-grams), ``base_failed`` (too short or too repetitive before stripping), ``removed_lines`` (zero-based line
    numbers), ``n_kept_words`` and ``kept``.

    Lines are normalised for comparison by lowercasing, removing ASCII punctuation and whitespace, and mapping all
    digits to zero. Lines that are empty after normalisation are never removed. Identical texts within a host, including
    duplicate rows, count as one document, so duplicates do not cause each other's lines to be flagged as boilerplate.

    Null hosts are grouped as one separate host, and ids do not affect the result. Null or empty texts have all-zero
    metrics and fail. Empty input produces empty output. Other columns are ignored, regardless of their names.
    """
    host = column(host_column)
    texts_df = docs.select(
        column(id_column).alias("doc_id"),
        F.xxhash64(host.isNull(), host).alias("host_key"),
        sanitize_text(text_column).alias("text"),
    )
    keyed_df = repartition_if_needed(texts_df).withColumn(
        "text_key", F.xxhash64("text")
    )
    metric_fields = ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    schema = f"{metric_fields}, lines array<struct<line: bigint, number: int, words: int, bytes: int>>"
    metrics_df = stage(
        map_slices(
            keyed_df, _compute_metrics, schema, keep=["doc_id", "text_key", "host_key"]
        )
    )

    joined_df = lookup(
        metrics_df.drop("lines"),
        _find_boilerplate_lines(metrics_df, limits),
        ["host_key", "text_key"],
        "left",
    )
    n_words = F.col("n_words")
    n_kept_words = n_words - F.coalesce("n_removed_words", F.lit(0))
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    too_few_remaining = (n_kept_words < limits.min_words) | (
        100 * n_kept_words < limits.min_kept_percent * n_words
    )
    return joined_df.select(
        "doc_id",
        "text_key",
        "host_key",
        *METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_remaining).alias("kept"),
        F.coalesce("removed_lines", F.array()).alias("removed_lines"),
        n_kept_words.alias("n_kept_words"),
    )


def strip_boilerplate(
    docs: DataFrame,
    limits: LineLimits = LineLimits(),
    host_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_documents`, with their boilerplate lines removed."""
    passed_df = evaluate_documents(
        docs, limits, host_column, id_column, text_column
    ).filter("kept")
    # The result depends only on host and text, so the host key replaces the document id in the join key.
    passed_df = passed_df.select(
        F.col("host_key").alias("doc_id"), "text_key", "removed_lines"
    ).distinct()
    host = column(host_column)
    joined_df, result_column = join_document_results(
        docs, passed_df, F.xxhash64(host.isNull(), host), text_column
    )
    remove_lines_udf = F.arrow_udf(_remove_lines, "string")
    stripped_text = remove_lines_udf(
        sanitize_text(text_column), F.col(result_column)["removed_lines"]
    )
    return (
        joined_df.filter(F.col(result_column).isNotNull())
        .withColumn(text_column, stripped_text)
        .drop(result_column)
    )


def _find_boilerplate_lines(metrics_df: DataFrame, limits: LineLimits) -> DataFrame:
    """Return ``removed_lines`` and ``n_removed_words`` for each (host, text) pair that contains boilerplate."""
    doc_keys = ["host_key", "text_key"]
    deduped_df = stage(metrics_df.select(*doc_keys, "lines").dropDuplicates(doc_keys))
    host_counts_df = deduped_df.groupBy("host_key").agg(
        F.count("*").alias("host_documents")
    )
    line_keys = ["host_key", "line"]
    line_hashes_df = deduped_df.select(
        "host_key", F.explode(F.array_distinct("lines.line")).alias("line")
    )
    doc_freq_df = line_hashes_df.groupBy(*line_keys).count()
    frequent_df = lookup(
        doc_freq_df.filter(F.col("count") > limits.max_documents),
        host_counts_df,
        "host_key",
    )
    short_line_threshold = F.least(
        limits.max_share * F.col("host_documents"), F.lit(limits.max_short_documents)
    )
    frequent_df = stage(
        frequent_df.select(
            *line_keys, (F.col("count") > short_line_threshold).alias("beyond_chance")
        )
    )
    lines_df = deduped_df.select(*doc_keys, F.inline("lines"))
    is_long = F.col("bytes") >= limits.short_bytes
    boilerplate_df = lookup(lines_df, frequent_df, line_keys).filter(
        is_long | F.col("beyond_chance")
    )
    return boilerplate_df.groupBy(*doc_keys).agg(
        F.sort_array(F.collect_list("number")).alias("removed_lines"),
        F.sum("words").alias("n_removed_words"),
    )


def _compute_metrics(batch: pa.RecordBatch) -> dict:
    words = TokenizedTexts(batch["text"])
    lines, n_dup_lines = zip(*map(_compute_line_stats, batch["text"].to_pylist()))
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.total(
            pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]")
        ),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": np.bincount(
            words.owner[words.repeated(REPEAT_WINDOW)], minlength=len(batch)
        ),
        "lines": lines,
    }


def _compute_line_stats(text: str) -> tuple[list[tuple[int, int, int, int]], int]:
    """Return (hash, line number, words, bytes) for each non-empty normalised line, and the duplicate line count."""
    raw_lines = text.encode().split(b"\n")
    normalised_lines = (
        text.lower().encode().translate(_DIGITS_AS_ZERO, _IGNORED_CHARS).split(b"\n")
    )
    line_stats = [
        (
            xxhash.xxh3_64_intdigest(line) >> 1,
            line_number,
            len(raw_lines[line_number].split()),
            len(line),
        )
        for line_number, line in enumerate(normalised_lines)
        if line
    ]
    non_blank_lines = [line for line in raw_lines if line.strip()]
    return line_stats, len(non_blank_lines) - len(set(non_blank_lines))


def _remove_lines(texts: pa.Array, removed: pa.Array) -> pa.Array:
    stripped_texts = [
        "\n".join(
            line
            for line_number, line in enumerate(text.split("\n"))
            if line_number not in removed_lines
        )
        for text, removed_lines in zip(texts.to_pylist(), map(set, removed.to_pylist()))
    ]
    return pa.array(stripped_texts, pa.string())
