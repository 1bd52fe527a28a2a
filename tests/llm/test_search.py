import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from cobiota.llm import queries, search
from cobiota.llm.search import IndexRows, QueryBlock, BM25Params, build_index
from cobiota.llm.search_sql import BEST_DOCUMENTS_PER_ITEM
from cobiota.llm.texts import with_document_keys
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, make_documents_df, prose


def extract_terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(docs, items, k, k1=12, b=25):
    doc_term_freqs = [
        (doc_id, tf) for doc_id, text in docs if (tf := Counter(extract_terms(text)))
    ]
    total_terms = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)
    idf = {
        term: math.floor(
            1000 * math.log((2 * len(doc_term_freqs) + 2) / (2 * doc_freq + 1))
        )
        for term, doc_freq in doc_freqs.items()
    }
    expected = []
    for item_id, text in set(items):
        query_tf, scored = Counter(extract_terms(text)), []
        for doc_id, tf in doc_term_freqs:
            length_norm = 100 - b + b * tf.total() * len(doc_term_freqs) // total_terms
            shared_terms = query_tf.keys() & tf.keys()
            score = sum(
                query_tf[t]
                * idf[t]
                * (10**9 * tf[t] // (1000 * tf[t] + k1 * length_norm))
                for t in shared_terms
            )
            scored += [(-score, doc_id is None, doc_id)] * (score > 0)
        expected += [
            (item_id, rank, doc_id, -score)
            for rank, (score, _, doc_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return collect_sorted_rows(expected)


def make_items_df(spark, rows):
    items = make_df(spark, "item_id bigint, text string", rows)
    return items.selectExpr("*", "0 AS query", "'x' AS doc_id", "1 AS terms")


def test_benchmark_ranking_matches_exhaustive_scoring(spark, medium_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(BEST_DOCUMENTS_PER_ITEM).fetchall()
    ranked = queries.ranked_search(spark, medium_dir)
    assert ranked.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_rows(ranked) == collect_sorted_rows(expected)


def test_handles_edge_case_rows_and_ties_across_query_blocks(spark):
    duplicates = [(n, prose("copied", 40)) for n in [*range(140, 100, -1), None]]
    docs = (
        [(n, prose(n, 5 + 3 * n)) for n in range(60)]
        + duplicates
        + EDGE_CASE_ROWS
        + [(990, "É é ONE-one_2")]
    )
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, prose("copied", 40)),
        (21, "ba ba BA, ko"),
        (21, "ba ba BA, ko"),
        (21, "É 2"),
    ]
    items += [
        (None, prose("nameless", 30)),
        (22, "unheard-of"),
        (23, prose("twice", 30)),
    ]
    actual = search.search(
        build_index(make_documents_df(spark, docs)),
        make_items_df(spark, items),
        k=7,
        block_terms=6000,
    )
    assert collect_sorted_rows(actual) == brute_force_search(docs, items, 7)


def test_supports_custom_bm25_params_and_column_names(spark):
    docs = [(f"d{n}", prose(n, 10 + n)) for n in range(30)]
    items = [(n, prose(-n, 9)) for n in range(5)]
    index = build_index(
        make_df(spark, "`the.id` string, body string", docs),
        BM25Params(20, 75),
        "the.id",
        "body",
    )
    assert collect_sorted_rows(
        search.search(index, make_items_df(spark, items), k=3)
    ) == brute_force_search(docs, items, 3, k1=20, b=75)


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, "a")]), ([(1, None), (2, "?!")], [(1, "a")]), ([(1, "a")], [])],
)
def test_empty_index_or_queries_return_no_results(spark, docs, items):
    assert (
        collect_sorted_rows(
            search.search(
                build_index(make_documents_df(spark, docs)), make_items_df(spark, items)
            )
        )
        == []
    )


def test_query_block_size_is_bounded(spark):
    items = make_items_df(spark, [(n, prose(n, 10)) for n in range(30)])
    blocks = list(
        search._iter_query_blocks(
            search._assign_query_numbers(with_document_keys(items, "item_id", "text")),
            25,
        )
    )
    assert sum(map(len, blocks)) == 30
    assert all(
        sum(map(len, block["terms"].to_pylist())) <= 2 * 25 + 10 for block in blocks
    )


def test_upper_bounds_hold_and_prune_most_exact_scoring(spark, monkeypatch):
    rng = random.Random(0)
    index = build_index(
        make_documents_df(
            spark, [(n, prose(n, rng.randint(1, 400))) for n in range(2000)]
        )
    )
    items = with_document_keys(
        make_items_df(spark, [(n, prose(-n, 25)) for n in range(1, 21)]),
        "item_id",
        "text",
    )
    block = search._build_query_block(
        index, search._assign_query_numbers(items).toArrow()
    )
    rows = IndexRows(pa.concat_batches(index.rows.toArrow().to_batches()))
    exact_scores = block.scores(rows, *np.indices((20, 2000)).reshape(2, -1)).reshape(
        20, 2000
    )
    assert (block.bounds(rows) >= exact_scores).all()

    scored_counts, score_fn = [], QueryBlock.scores
    monkeypatch.setattr(
        QueryBlock,
        "scores",
        lambda *args: scored_counts.append(len(args[-1])) or score_fn(*args),
    )
    block.contenders(rows, top_scores := np.ones((20, 5), np.int64))
    assert (top_scores == np.sort(exact_scores)[:, -5:]).all() and sum(
        scored_counts
    ) < exact_scores.size / 10
