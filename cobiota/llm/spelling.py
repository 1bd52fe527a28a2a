"""Group spelling variants by mapping each word to a much more frequent word at edit distance 1.

Words are arranged in a trie keyed by their count of each letter group, most frequent group first. The top levels are
partitioned by a Spark shuffle: a word is sent to its own subtrie and replicated to those reached by removing one
letter counted at those levels. Tasks search the subtries depth first (see :mod:`cobiota.llm.letter_trie`), and Spark
verifies the candidate pairs.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobiota.functions.hashing import explode_buckets, hash_bucket, bucket_count
from cobiota.llm.letter_trie import LETTER_GROUPS, LetterTrie
from cobiota.llm.texts import column, with_document_keys
from cobiota.plans.scratch import stage_with_metric, stage
from cobiota.plans.skew import force_repartition, lookup

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"
TRIE_PARTITION_LEVELS = 8
TILE_WORDS = 25_000


def extract_words(
    docs: DataFrame,
    min_length: int = 1,
    letter_pattern: str = LATIN_LETTER,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, with A-Z lowercased.

    Every row is processed, including duplicates and rows with a null id. Null and empty texts yield no words. Other
    columns are ignored, regardless of name.
    """
    matches = F.explode(
        F.regexp_extract_all("text", F.lit(f"{letter_pattern}{{{min_length},}}"), 0)
    ).alias("word")
    word = F.col("word")
    lowercased = F.when(
        word.rlike("[A-Z]"),
        F.translate(word, string.ascii_uppercase, string.ascii_lowercase),
    )
    return (
        with_document_keys(docs, id_column, text_column)
        .select("doc_id", matches)
        .withColumn("word", lowercased.otherwise(word))
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: float = 5,
    word_column: str = "word",
    words_per_tile: int = TILE_WORDS,
) -> DataFrame:
    """Map each ``word`` with at least ``min_length`` code points and ``min_count`` occurrences to its canonical form.

    ``n`` is the word's count, and ``n_near`` is the number of words one code point insertion, deletion or substitution
    away. ``form`` is the most frequent of these neighbours, with ties broken by code point order, provided its count
    ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null. ``root`` is the last word in the chain of
    forms. Null and empty words are dropped, and empty input yields an empty result. Other columns are ignored,
    regardless of name.
    """
    if dominance <= 1:
        raise ValueError(
            "a form must be more frequent than its variant, so dominance must be above 1"
        )
    word_counts = occurrences.groupBy(
        F.make_valid_utf8(column(word_column)).alias("word")
    ).agg(F.count("*").alias("n"))
    eligible_words = word_counts.filter(
        (F.length("word") >= max(min_length, 1)) & (F.col("n") >= min_count)
    )
    words, max_count_ratio = stage_with_metric(
        stage, eligible_words, F.max("n") / F.min("n")
    )

    directed_edges = [
        F.struct(F.col(src)["word"].alias("word"), F.col(dst).alias("near"))
        for src, dst in ("ab", "ba")
    ]
    top_neighbour = F.min(F.struct((-F.col("near.n")).alias("negated"), "near.word"))
    neighbours = (
        find_one_edit_pairs(words, words_per_tile)
        .select(F.inline(F.array(*directed_edges)))
        .groupBy("word")
    )
    word_stats = words.join(
        neighbours.agg(F.count("*").alias("n_near"), top_neighbour.alias("first")),
        "word",
        "left",
    )
    has_dominant_form = -F.col("first.negated") >= dominance * F.col("n")
    forms = word_stats.select(
        "word",
        F.when(has_dominant_form, F.col("first.word")).alias("form"),
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        F.when(has_dominant_form, -F.col("first.negated")).alias("form_n"),
    )
    with_roots = _resolve_roots(
        stage(forms), longest_chain=math.ceil(math.log(max_count_ratio or 1, dominance))
    )
    return with_roots.select("word", "form", "root", "n", "n_near", "form_n")


def find_one_edit_pairs(
    words: DataFrame, words_per_tile: int = TILE_WORDS
) -> DataFrame:
    """Return each pair of rows whose distinct ``word`` values are at edit distance 1 once, as structs ``a`` and ``b``.

    Subtries with more than ``words_per_tile`` words are split into tiles, and each tile pair is searched separately.
    """
    groups = _groups_by_frequency(words)
    entries = words.select(F.struct("*").alias("entry"))
    partitioned = force_repartition(
        _assign_comparison_groups(entries, groups, words_per_tile), "meeting"
    ).sortWithinPartitions("meeting")
    candidates = partitioned.mapInArrow(
        partial(_search, groups), entries.selectExpr("entry AS a", "entry AS b").schema
    )
    return candidates.filter(F.levenshtein("a.word", "b.word", 1) == 1)


def _letter_groups(word_column: str) -> Column:
    return F.transform(
        F.split(word_column, ""), lambda letter: F.ascii(letter) % LETTER_GROUPS
    )


def _groups_by_frequency(words: DataFrame) -> list[int]:
    counts = dict(
        words.select(F.explode(_letter_groups("word")).alias("group"))
        .groupBy("group")
        .count()
        .collect()
    )
    return sorted(range(LETTER_GROUPS), key=lambda group: -counts.get(group, 0))


def _assign_comparison_groups(
    entries: DataFrame, groups: Sequence[int], words_per_tile: int
) -> DataFrame:
    """Replicate each ``entry`` to its comparison groups, keyed by ``meeting``.

    Within a comparison group, two words are paired only if their ``side`` values sum to 0. A subtrie id has one
    hexadecimal digit per partitioning level. A count that overflows its digit only merges subtries.
    """
    digit_by_group = {
        group: 16**level for level, group in enumerate(groups[:TRIE_PARTITION_LEVELS])
    }
    digits = F.lit([digit_by_group.get(group, 0) for group in range(LETTER_GROUPS)])
    with_digits = entries.withColumn(
        "digits", F.transform(_letter_groups("entry.word"), lambda group: digits[group])
    )
    own_subtrie = F.aggregate(
        "digits", F.lit(0).cast("long"), lambda acc, digit: acc + digit
    )
    removed_digit = F.explode(F.array_distinct(F.array_append("digits", 0)))
    routed = with_digits.withColumn("home", own_subtrie).withColumn(
        "surplus", removed_digit
    )
    routed = stage(
        routed.selectExpr(
            "entry", "home - surplus AS subtrie", "surplus > 0 AS is_visitor"
        )
    )

    skewed_subtries = (
        routed.groupBy("subtrie").count().filter(F.col("count") > words_per_tile)
    )
    n_tiles = bucket_count(F.col("count"), words_per_tile)
    own_tile = F.col("own")
    other_tile = F.col("other")
    tiled = lookup(routed, skewed_subtries, "subtrie", "left").select(
        "*",
        hash_bucket(n_tiles, "entry.word").alias("own"),
        explode_buckets(n_tiles).alias("other"),
    )
    comparison_key = F.xxhash64(
        "subtrie", F.least(own_tile, other_tile), F.greatest(own_tile, other_tile)
    )
    return tiled.select(
        "entry",
        "is_visitor",
        comparison_key.alias("meeting"),
        (own_tile - other_tile).alias("side"),
    )


def _search(
    groups: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_group(batches):
        entries = batch["entry"]
        side = batch["side"].to_numpy()
        trie = LetterTrie(entries.field("word"), batch["meeting"].to_numpy(), groups)
        for a, b in trie.candidates(
            batch["is_visitor"].to_numpy(zero_copy_only=False), TRIE_PARTITION_LEVELS
        ):
            if (pair_mask := side[a] + side[b] == 0).any():
                yield pa.record_batch(
                    {"a": entries.take(a[pair_mask]), "b": entries.take(b[pair_mask])}
                )


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield sorted rows in batches of about ``TILE_WORDS`` without splitting a comparison group."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= TILE_WORDS:
            combined = pa.concat_batches(buffer)
            comparison_keys = combined["meeting"].to_numpy()
            if last_group_start := int(
                np.searchsorted(comparison_keys, comparison_keys[-1])
            ):
                yield combined[:last_group_start]
            buffer = [combined[last_group_start:]]
    if sum(map(len, buffer)):
        yield pa.concat_batches(buffer)


def _resolve_roots(forms: DataFrame, longest_chain: int) -> DataFrame:
    """Resolve each word's root by pointer jumping. Counts grow geometrically along a chain, so chains are short."""
    pointers = forms.dropna(subset="form").select("word", F.col("form").alias("root"))
    for _ in range(max(longest_chain - 1, 0).bit_length()):
        next_hops = lookup(pointers, pointers.toDF("root", "further"), "root", "left")
        pointers = stage(
            next_hops.select("word", F.coalesce("further", "root").alias("root"))
        )
    return forms.join(pointers, "word", "left").withColumn(
        "root", F.coalesce("root", "word")
    )
