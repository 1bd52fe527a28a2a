"""Detect documents contaminated with benchmark items. No Python runs on the executors.

Documents are scanned with sliding windows at a four-word stride, one window per item size in steps of eight words.
Each item is indexed by all of its full-size and half-size windows. When a document window's SimHash is within a
Hamming radius of an indexed window, the surrounding passage becomes a candidate and is compared with the item exactly.

An item shorter than one shingle cannot be edited and still reach the threshold, so it requires an exact match
against windows of its own length at a one-word stride.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobiota.functions.hashing import hash_bucket
from cobiota.llm import simhash
from cobiota.llm.texts import (
    join_document_results,
    column,
    with_document_keys,
    sanitize_text,
)
from cobiota.plans.bloom import bloom_might_contain
from cobiota.plans.combine import union_all
from cobiota.plans.scratch import stage_with_metric, stage
from cobiota.plans.skew import lookup

STRIDE = 4
SIZE_STEP = 8
MARGIN = 8

_LETTER = r"\p{L}\p{M}\p{N}"
# Scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana and the Han ideographs.
_UNSPACED_SCRIPTS = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3000-\u30FF\u3400-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for benchmark contamination detection.

    A passage matches an item if it contains at least a ``threshold`` fraction, by weight, of the item's
    ``shingle_words``-word shingles. ``radius`` is the maximum Hamming distance between 64-bit fingerprints. Items
    longer than ``max_window`` words are found through their sub-windows. At most about ``index_entries`` keys are
    broadcast at once; a larger benchmark requires multiple scans.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 7
    max_window: int = 64
    index_entries: int = 4_000_000

    def __post_init__(self):
        if (
            self.shingle_words <= STRIDE
            or not STRIDE <= self.max_window <= simhash.MAX_WINDOW
        ):
            raise ValueError(
                f"shingles need over {STRIDE} words, and windows {STRIDE} to {simhash.MAX_WINDOW}"
            )

    def window_for(self, n_words: Column) -> Column:
        """Return a window size that fits within ``n_words`` words regardless of their alignment to the stride."""
        limit = F.least(n_words - STRIDE, F.lit(self.max_window))
        return (
            F.when(limit < SIZE_STEP, F.least(limit, F.lit(STRIDE)))
            .otherwise(limit - limit % SIZE_STEP)
            .cast("int")
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per matching document and item: ``doc_id``, ``text_key``, ``item_id`` and ``similarity``.

    ``benchmark`` has ``item_id`` and ``text``. Text is tokenized into lowercase runs of letters and digits, so case,
    punctuation and line breaks are ignored; in scripts without spaces each letter is a word. Exact matches are always
    found, even for an item that is a single common word, so exclude such items from the benchmark. An edited or
    truncated copy is found if it, or half of it, stays within the Hamming radius. Shingles are IDF-weighted across
    items, which discounts boilerplate that a benchmark repeats in all its questions.

    Null texts, texts with no words and empty tables produce no matches. Items with the same words are reported under
    their smallest id, and duplicate rows are reported once. Other columns are ignored regardless of their names.
    """
    items = _weighted_items(benchmark, config.shingle_words)
    texts = with_document_keys(docs, id_column, text_column).select(
        "doc_id", "text_key", _words(F.col("text")).alias("words")
    )
    is_short = F.size("words") < config.shingle_words
    candidates = _candidate_passages(texts, items.filter(~is_short), config)
    if not items.filter(is_short).isEmpty():
        candidates = candidates.unionByName(
            _short_passages(texts, items.filter(is_short))
        )

    # Duplicate documents produce identical passages, so deduplicate before scoring.
    passages = candidates.select("item", "passage_key", "passage").dropDuplicates(
        ["item", "passage_key"]
    )
    overlap = F.array_intersect(
        F.map_keys("weights"), _shingles(F.col("passage"), config.shingle_words)
    )
    similarity = F.round(
        _sum_weights(F.transform(overlap, lambda shingle: F.col("weights")[shingle]))
        / F.col("weight"),
        9,
    )
    scored = lookup(passages, items, "item").select(
        "item", "passage_key", "item_id", similarity.alias("similarity")
    )
    verified = scored.filter(F.col("similarity") >= config.threshold)
    matches = lookup(candidates.drop("passage"), verified, ["item", "passage_key"])
    return stage(
        matches.groupBy("doc_id", "text_key", "item_id").agg(
            F.max("similarity").alias("similarity")
        )
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, sorted ``item_ids`` and the maximum ``similarity`` (or 0) per input row."""
    leaks = find_leaks(docs, benchmark, config, id_column, text_column).groupBy(
        "doc_id", "text_key"
    )
    leaks = leaks.agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        F.max("similarity").alias("best"),
    )
    joined, result_column = join_document_results(
        docs, leaks, column(id_column), text_column
    )
    leak = F.col(result_column)
    return joined.select(
        column(id_column).alias("doc_id"),
        leak.isNotNull().alias("contaminated"),
        F.coalesce(leak["item_ids"], F.array()).alias("item_ids"),
        F.coalesce(leak["best"], F.lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop rows that match a benchmark item. Rows with null or duplicate ids are each checked on their own text."""
    leaks = (
        find_leaks(docs, benchmark, config, id_column, text_column)
        .select("doc_id", "text_key")
        .distinct()
    )
    joined, result_column = join_document_results(
        docs, stage(leaks), column(id_column), text_column
    )
    return joined.filter(F.col(result_column).isNull()).drop(result_column)


def _weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``item_id``, ``words``, the shingle IDF ``weights`` and their sum for each distinct ``item``."""
    items = benchmark.select(
        "item_id", _words(sanitize_text("text")).alias("words")
    ).filter(F.size("words") > 0)
    items = (
        items.groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", F.xxhash64("words"))
    )
    items, n_items = stage_with_metric(stage, items, F.count("*"))
    shingles = items.select(
        "item", F.explode(_shingles(F.col("words"), shingle_words)).alias("shingle")
    )
    idf_weights = shingles.groupBy("shingle").agg(
        F.log1p(n_items / F.count("*")).alias("weight")
    )
    item_weights = lookup(shingles, idf_weights, "shingle").groupBy("item")
    entries = F.sort_array(F.collect_list(F.struct("shingle", "weight")))
    item_weights = item_weights.agg(F.map_from_entries(entries).alias("weights"))
    return stage(
        items.join(item_weights, "item").withColumn(
            "weight", _sum_weights(F.map_values("weights"))
        )
    )


def _candidate_passages(
    texts: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Find each ``passage`` that may match an ``item``, spanning the item's length plus a margin on both sides."""
    n_words = F.size("words")
    half_size = config.window_for(F.ceil(n_words / 2))
    item_sizes = F.array_distinct(
        F.array_compact(
            F.array(config.window_for(n_words), F.when(half_size >= STRIDE, half_size))
        )
    )
    items = items.select("item", "words", item_sizes.alias("sizes"))
    sizes = sorted(
        items.select(F.explode("sizes").alias("size"))
        .agg(F.collect_set("size"))
        .first()[0]
    ) or [STRIDE]

    fingerprint_by_size = F.create_map(
        *(part for size in sizes for part in (F.lit(size), F.col(f"print_{size}")))
    )
    item_windows = simhash.with_fingerprints(items, sizes, stride=1).withColumn(
        "size", F.explode("sizes")
    )
    item_windows = item_windows.filter(
        F.col("start") + F.col("size") <= n_words
    ).select(
        "item",
        "size",
        fingerprint_by_size[F.col("size")].alias("fingerprint"),
        F.col("start").alias("offset"),
        n_words.alias("n_words"),
    )
    item_windows, n_item_windows = stage_with_metric(stage, item_windows, F.count("*"))
    n_scans = (
        n_item_windows
        * simhash.BLOCKS
        * len(simhash.bit_flip_masks(config.radius))
        // config.index_entries
        + 1
    )

    doc_windows = simhash.with_fingerprints(texts, sizes, STRIDE)
    passage_start = F.greatest(F.col("start") - F.col("offset") - MARGIN, F.lit(0))
    passage = F.slice("words", passage_start + 1, F.col("n_words") + 2 * MARGIN)
    scan_results = []
    for scan in range(n_scans):
        index = simhash.build_hamming_index(
            item_windows.filter(hash_bucket(n_scans, "item", "offset") == scan),
            config.radius,
        )
        matches = simhash.join_within_radius(doc_windows, sizes, index, config.radius)
        passages = matches.select(
            "doc_id", "text_key", "item", passage.alias("passage")
        )
        scan_results.append(
            stage(passages.withColumn("passage_key", F.xxhash64("passage")))
        )
    return union_all(scan_results)


def _short_passages(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Find windows whose hash matches a short ``item``. A Bloom filter prunes nearly all others before the join."""
    n_items, sizes = items.agg(F.count("*"), F.collect_set(F.size("words"))).first()
    starts = texts.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1))))
    )
    passage = F.explode(
        F.array(*(F.slice("words", "start", size) for size in sizes))
    ).alias("passage")
    windows = starts.select("doc_id", "text_key", passage).withColumn(
        "item", F.xxhash64("passage")
    )
    matches = lookup(
        windows.filter(bloom_might_contain(items.select("item"), n_items)),
        items.select("item"),
        "item",
        "semi",
    )
    return stage(matches.distinct().withColumn("passage_key", F.col("item")))


def _words(text: Column) -> Column:
    # The first alternative is only a fast path that lets ASCII skip the Unicode class checks.
    word_pattern = rf"(?:[a-z0-9]++|[[^\x00-\x7F]&&[{_LETTER}]&&[^{_UNSPACED_SCRIPTS}]]++)++|[[^\x00-\x7F]&&[{_LETTER}]]"
    return F.regexp_extract_all(F.lower(text), F.lit(word_pattern), 0)


def _shingles(words: Column, shingle_words: int) -> Column:
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0)))
    shingles = F.transform(
        starts,
        lambda start: F.concat_ws(
            " ", *(F.get(words, start + k) for k in range(shingle_words))
        ),
    )
    return F.array_distinct(shingles)


def _sum_weights(weights: Column) -> Column:
    return F.aggregate(weights, F.lit(0.0), lambda total, weight: total + weight)
