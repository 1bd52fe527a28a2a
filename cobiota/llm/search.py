"""Ranked lexical search with BM25 in integer arithmetic, using hashed max-sketches for pruning.

The index has one row per document: its terms, their impacts, and a sketch in which each cell stores the maximum impact
of the terms hashed to it. The minimum over a term's cells is never below its impact, so probing the sketches with a
block of queries gives an upper bound on every score. Each task computes exact scores in descending order of upper
bound and stops once a bound falls below its k-th best score. The result is identical to exhaustive scoring.

Posting lists are never materialized, so a term that occurs in every document costs no more than a rare one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobiota.functions.hashing import hash_bucket
from cobiota.llm.terms import TermCounts, count_terms, hash_strings, iter_range_chunks
from cobiota.llm.texts import (
    to_binary_array,
    to_bytes_and_offsets,
    with_document_keys,
    map_slices,
    lengths_to_offsets,
    make_text_udf,
)
from cobiota.llm.words import TokenizedTexts
from cobiota.plans.scratch import AppendOnlyCheckpoint, stage, stage_with_row_ids
from cobiota.plans.skew import lookup, top_per_group

CELLS_PER_TERM = 6
BLOCK_TERMS = 1 << 15
LOOKUP_BATCH_SIZE = 1 << 20

# Impacts are below one million. They are quantized to this step, rounding up, to fit in a one-byte sketch cell.
_IMPACT_STEP = -(-1_000_000 // 255)
# Odd multipliers, one for each sketch cell that a term is hashed to.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
# Byte translation table that lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_TERM_BYTES = np.frombuffer(
    re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower()), np.uint8
)


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters: ``k1`` in tenths and ``b`` in hundredths."""

    k1_tenths: int = 12
    b_percent: int = 25

    def impacts(
        self, term_counts: TermCounts, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return the saturated term frequency, in millionths, of each term in each text."""
        doc_lengths = (
            np.bincount(term_counts.owner, term_counts.counts).astype(np.int64).tolist()
        )
        # Use Python integers because this product overflows 64 bits on a very large corpus.
        scaled_lengths = np.array(
            [
                self.b_percent * length * n_documents // n_terms
                for length in doc_lengths
            ],
            np.int64,
        )
        length_norms = self.k1_tenths * (100 - self.b_percent + scaled_lengths)
        return (
            1_000_000_000
            * term_counts.counts
            // (1000 * term_counts.counts + length_norms[term_counts.owner])
        )


@dataclass(frozen=True)
class SketchIndex:
    """Index of the ``n_documents`` documents with terms, as ``doc_id``, ``terms``, ``impacts`` and ``sketch``."""

    rows: DataFrame
    n_documents: int


def build_index(
    docs: DataFrame,
    bm25_params: BM25Params = BM25Params(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SketchIndex:
    """Index the full text of each document without shuffling the corpus.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, identified by a 64-bit
    hash. Every row is a document, including duplicates and rows with a null id. Texts that are null or have no terms
    are excluded from the index and its statistics. Empty input yields an empty index. Other columns are ignored,
    regardless of name.
    """
    texts = with_document_keys(docs, id_column, text_column).drop("text_key")
    doc_lengths = texts.select(make_text_udf(_count_terms, "bigint")("text").alias("n"))
    n_documents, n_terms = doc_lengths.agg(
        F.count_if(F.col("n") > 0), F.sum("n")
    ).first()

    def index_slice(batch: pa.RecordBatch) -> dict:
        term_counts = _build_term_bags(batch["text"])
        impacts = bm25_params.impacts(term_counts, n_documents, n_terms)
        return {
            "terms": to_binary_array(term_counts.terms, term_counts.offsets),
            "impacts": to_binary_array(impacts.astype(np.int32), term_counts.offsets),
            "sketch": to_binary_array(
                build_sketches(term_counts, impacts),
                CELLS_PER_TERM * term_counts.offsets,
            ),
        }

    index_rows = map_slices(
        texts,
        index_slice,
        "terms binary, impacts binary, sketch binary",
        keep=["doc_id"],
    )
    return SketchIndex(stage(index_rows.filter(F.length("terms") > 0)), n_documents)


def search(
    index: SketchIndex,
    queries: DataFrame,
    k: int = 20,
    id_column: str = "item_id",
    text_column: str = "text",
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return each query's top ``k`` documents that score above 0, as ``query_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are weighted by their frequency in the query. Ties are broken by ascending ``doc_id``, nulls last. Query rows
    are deduplicated; different texts that share an id, including null, are ranked separately. A null query, a query
    with no terms or an empty index yields no results. Other columns are ignored, regardless of name.

    Queries are broadcast in blocks of at most twice ``block_terms`` terms plus one additional query. Each block scans
    the index twice: once for its terms' document frequencies and once for scoring.
    """
    numbered_queries = _assign_query_numbers(
        with_document_keys(queries, id_column, text_column)
    )
    template = index.rows.select(
        F.lit(0).cast("long").alias("query"),
        "doc_id",
        F.lit(0).cast("long").alias("score"),
    )
    results = AppendOnlyCheckpoint(template.withColumn("rank", F.lit(0)).limit(0))
    for query_rows in _iter_query_blocks(numbered_queries, block_terms):
        block_broadcast = queries.sparkSession.sparkContext.broadcast(
            vars(_build_query_block(index, query_rows))
        )
        hits = index.rows.mapInArrow(
            partial(_search_partition, block_broadcast, k), template.schema
        )
        results.add(
            top_per_group(
                hits, ["query"], [F.desc("score"), F.asc_nulls_last("doc_id")], k
            )
        )
        block_broadcast.unpersist()
    query_ids = numbered_queries.select("query", F.col("doc_id").alias("query_id"))
    return lookup(results.together(), query_ids, "query").select(
        "query_id", "rank", "doc_id", "score"
    )


def build_sketches(term_counts: TermCounts, impacts: np.ndarray) -> np.ndarray:
    """Return the concatenated sketches of all texts, each with ``CELLS_PER_TERM`` cells per distinct term."""
    sketches = np.zeros(CELLS_PER_TERM * len(term_counts.terms), np.uint8)
    quantized_impacts = (-(-impacts // _IMPACT_STEP)).astype(np.uint8)
    for cells in _sketch_cell_indices(
        term_counts.terms,
        term_counts.offsets[term_counts.owner],
        term_counts.offsets[term_counts.owner + 1],
    ):
        np.maximum.at(sketches, cells, quantized_impacts)
    return sketches


class IndexRows:
    """A batch of index rows as flat arrays. The terms of document ``i`` start at ``offsets[i]``."""

    def __init__(self, batch: pa.RecordBatch):
        term_bytes, byte_offsets = to_bytes_and_offsets(batch["terms"])
        self.terms = term_bytes.view(np.int64)
        self.offsets = byte_offsets // 8
        self.impacts = to_bytes_and_offsets(batch["impacts"])[0].view(np.int32)
        self.sketches = to_bytes_and_offsets(batch["sketch"])[0]

    def ceilings(self, terms: np.ndarray) -> np.ndarray:
        """Return a term-by-document matrix of upper bounds on the quantized impacts, read from the sketches."""
        cells_per_hash = _sketch_cell_indices(
            terms[:, None], self.offsets[:-1], self.offsets[1:]
        )
        return np.minimum.reduce([self.sketches[cells] for cells in cells_per_hash])

    def impacts_of(self, doc_indices: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Look up each term's impact in its document, or 0 if absent, using a vectorized binary search."""
        low = self.offsets[doc_indices]
        width = np.diff(self.offsets)[doc_indices]
        while (half := width // 2).any():
            low = low + half * (self.terms[low + half] <= terms)
            width = width - half
        return self.impacts[low] * (self.terms[low] == terms)


@dataclass(frozen=True)
class QueryBlock:
    """A block of queries in CSR layout.

    Query ``i`` has the number ``queries[i]``. Its ``places`` (indices into ``vocabulary``) and their ``weights``
    start at ``offsets[i]``.
    """

    queries: np.ndarray
    offsets: np.ndarray
    vocabulary: np.ndarray
    places: np.ndarray
    weights: np.ndarray

    def bounds(self, index_rows: IndexRows) -> np.ndarray:
        """Return a query-by-document matrix of upper bounds on the scores."""
        term_bounds = (
            index_rows.ceilings(self.vocabulary)[self.places] * self.weights[:, None]
        )
        return _IMPACT_STEP * np.add.reduceat(term_bounds, self.offsets[:-1])

    def scores(
        self, index_rows: IndexRows, query_indices: np.ndarray, doc_indices: np.ndarray
    ) -> np.ndarray:
        """Compute the exact score of each (query, document) pair."""
        scores = np.zeros(len(query_indices), np.int64)
        for pair_indices, positions in iter_range_chunks(
            self.offsets[query_indices], self.offsets[query_indices + 1]
        ):
            impacts = index_rows.impacts_of(
                doc_indices[pair_indices], self.vocabulary[self.places[positions]]
            )
            np.add.at(scores, pair_indices, self.weights[positions] * impacts)
        return scores

    def contenders(self, index_rows: IndexRows, top_scores: np.ndarray) -> np.ndarray:
        """Return a query-by-document score matrix, with 0 for scores below the query's current k-th best.

        Updates ``top_scores``, the running top-k scores of each query, in place.
        """
        upper_bounds = self.bounds(index_rows)
        k = top_scores.shape[1]
        order = np.argsort(-upper_bounds)
        scores = np.zeros_like(upper_bounds)
        for start in range(0, order.shape[1], k):
            candidates = order[:, start : start + k]
            query_indices, positions = np.nonzero(
                np.take_along_axis(upper_bounds, candidates, 1) >= top_scores[:, :1]
            )
            if not len(query_indices):
                break
            doc_indices = candidates[query_indices, positions]
            scores[query_indices, doc_indices] = self.scores(
                index_rows, query_indices, doc_indices
            )
            top_scores[:] = np.sort(
                np.hstack([top_scores, np.take_along_axis(scores, candidates, 1)])
            )[:, -k:]
        return scores * (scores >= top_scores[:, :1])


def _search_partition(
    shared: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top-k candidates, including ties with the k-th score, which Spark later breaks by id."""
    block = QueryBlock(**shared.value)
    top_scores = np.ones((len(block.queries), k), np.int64)
    chunk_size = max(LOOKUP_BATCH_SIZE // len(block.places), 1)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch[start : start + chunk_size]
            scores = block.contenders(IndexRows(chunk), top_scores)
            query_indices, doc_indices = np.nonzero(scores)
            doc_ids = chunk["doc_id"].take(doc_indices)
            yield pa.record_batch(
                {
                    "query": block.queries[query_indices],
                    "doc_id": doc_ids,
                    "score": scores[query_indices, doc_indices],
                }
            )


def _assign_query_numbers(texts: DataFrame) -> DataFrame:
    def count_query_terms(batch: pa.RecordBatch) -> dict:
        term_counts = _build_term_bags(batch["text"])
        return {
            name: pa.ListArray.from_arrays(
                term_counts.offsets, getattr(term_counts, name)
            )
            for name in ("terms", "counts")
        }

    key_columns = ["doc_id", "text_key"]
    query_terms = map_slices(
        texts.distinct(),
        count_query_terms,
        "terms array<bigint>, counts array<bigint>",
        keep=key_columns,
    )
    return stage_with_row_ids(
        query_terms.filter(F.size("terms") > 0), key_columns, "query"
    )


def _iter_query_blocks(queries: DataFrame, block_terms: int) -> Iterator[pa.Table]:
    """Yield queries in hash buckets of about ``block_terms`` terms, splitting buckets that exceed twice that size."""
    n_terms = F.size("terms").cast("long")
    n_buckets = (queries.agg(F.sum(n_terms)).first()[0] or 0) // block_terms + 1
    term_offset = (
        F.sum(n_terms).over(Window.partitionBy("lane").orderBy("query")) - n_terms
    )
    bucketed = queries.withColumn("lane", hash_bucket(n_buckets, "query"))
    bucketed = stage(
        bucketed.withColumn(
            "block",
            F.col("lane") + n_buckets * F.floor(term_offset / (2 * block_terms)),
        )
    )
    for (block_id,) in bucketed.select("block").distinct().collect():
        yield bucketed.filter(F.col("block") == block_id).select(
            "query", "terms", "counts"
        ).toArrow()


def _build_query_block(index: SketchIndex, query_rows: pa.Table) -> QueryBlock:
    terms, counts = (query_rows[name].combine_chunks() for name in ("terms", "counts"))
    vocabulary, term_indices = np.unique(
        terms.flatten().to_numpy(), return_inverse=True
    )
    idf = np.log(
        (2 * index.n_documents + 2) / (2 * _document_frequencies(index, vocabulary) + 1)
    )
    weights = (
        np.floor(1000 * idf).astype(np.int64)[term_indices]
        * counts.flatten().to_numpy()
    )
    offsets = lengths_to_offsets(terms.value_lengths().to_numpy())
    return QueryBlock(
        query_rows["query"].to_numpy(), offsets, vocabulary, term_indices, weights
    )


def _document_frequencies(index: SketchIndex, vocabulary: np.ndarray) -> np.ndarray:
    vocabulary_broadcast = index.rows.sparkSession.sparkContext.broadcast(vocabulary)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_terms = vocabulary_broadcast.value
        doc_counts = np.zeros(len(query_terms), np.int64)
        for batch in batches:
            terms = to_bytes_and_offsets(batch["terms"])[0].view(np.int64)
            term_indices = np.searchsorted(query_terms[:-1], terms)
            doc_counts += np.bincount(
                term_indices[query_terms[term_indices] == terms],
                minlength=len(query_terms),
            )
        yield pa.record_batch(
            {"place": np.flatnonzero(doc_counts), "n": doc_counts[doc_counts > 0]}
        )

    partial_counts = index.rows.select("terms").mapInArrow(
        count_partition, "place bigint, n bigint"
    )
    total_counts = partial_counts.groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    vocabulary_broadcast.unpersist()
    return np.bincount(
        total_counts["place"].to_numpy(), total_counts["n"].to_numpy(), len(vocabulary)
    )


def _sketch_cell_indices(
    terms: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the sketch cell indices of ``terms`` for each hash function, given each text's range of term offsets."""
    for multiplier in _HASH_MULTIPLIERS:
        hashes = ((terms.view(np.uint64) * multiplier) >> np.uint64(33)).astype(
            np.int64
        )
        yield CELLS_PER_TERM * starts + (
            (hashes * (CELLS_PER_TERM * (stops - starts))) >> 31
        )


def _build_term_bags(texts: pa.Array) -> TermCounts:
    data, offsets = to_bytes_and_offsets(texts)
    tokens = TokenizedTexts(
        to_binary_array(_TERM_BYTES[data], offsets).view(pa.large_string())
    )
    return count_terms(
        tokens.owner, tokens.codes, hash_strings(tokens.vocabulary), len(texts)
    )


def _count_terms(texts: pa.Array) -> np.ndarray:
    data, offsets = to_bytes_and_offsets(texts)
    is_term_byte = _TERM_BYTES[data] != ord(" ")
    follows_term_byte = np.concatenate([[False], is_term_byte])
    follows_term_byte[offsets] = False
    return np.diff(
        np.searchsorted(np.flatnonzero(is_term_byte & ~follows_term_byte[:-1]), offsets)
    )
