"""Queries that run each operator with production settings on a folder of ``<name>.parquet`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobiota.llm import (
    bpe,
    classifier,
    decontamination,
    licenses,
    line_rules,
    near_duplicates,
    page_templates,
    search,
    sharding,
    toxicity,
)
from cobiota.llm.minhash import MinHash
from cobiota.llm.texts import sanitize_text

SHARDS = 16
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training labels, excluding the 20% of documents held out to evaluate the classifier."""
    return read_table(spark, folder, "labels").filter(~_is_held_out())


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the vocabulary file path in ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle documents by text hash and assign each a position in one of 16 shards of roughly equal byte size."""
    text = sanitize_text("text")
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    )
    sharded = sharding.assign_shards(
        records, SHARDS, key=F.col("key"), tie=F.col("doc_id"), size=F.col("size")
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and an 80% similarity threshold."""
    return near_duplicates.near_duplicate_classes(
        read_table(spark, folder, "documents"), MinHash(shingle_words=4)
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules after per-source boilerplate removal."""
    evaluated = line_rules.evaluate_documents(read_table(spark, folder, "documents"))
    n_removed = F.size("removed_lines").cast("long").alias("n_removed_lines")
    return evaluated.select(
        "doc_id",
        *line_rules.METRIC_COLUMNS,
        "base_failed",
        "kept",
        n_removed,
        "n_kept_words",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    docs = read_table(spark, folder, "documents")
    scores = classifier.score_quality(
        docs, classifier.fit_quality_model(docs, training_labels(spark, folder))
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's declared licenses, plus its notices and their wording differences as JSON."""
    return licenses.find_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.size("notices").cast("long").alias("n_notices"),
        F.array_join(F.sort_array(F.array_distinct("notices.license")), ",").alias(
            "licenses"
        ),
        F.to_json("notices").alias("notices"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark text and list the matching items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    flags = decontamination.flag_contamination(docs, benchmark)
    n_items = F.size("item_ids").cast("long")
    item_ids = F.array_join(F.col("item_ids").cast("array<string>"), ",")
    return flags.select(
        "doc_id",
        "contaminated",
        n_items.alias("n_items"),
        item_ids.alias("items"),
        "similarity",
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode_documents(
        read_table(spark, folder, "documents"),
        tokenizer_file(tokenizer_dir),
        decode=True,
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = page_templates.extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by BM25."""
    index = search.build_index(read_table(spark, folder, "documents"))
    return search.search(
        index, read_table(spark, folder, "benchmark"), k=20
    ).withColumnRenamed("query_id", "item_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and predicted label, holding out a third of the labels from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_held_out(folds=3, fold=1)
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    scores = toxicity.score_toxicity(docs, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _is_held_out(folds: int = 5, fold: int = 0) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold
