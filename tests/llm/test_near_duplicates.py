import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cobiota.llm import near_duplicates, queries
from cobiota.llm.minhash import MinHash
from cobiota.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from cobiota.llm.stars import star_components
from tests.helpers import assert_same_rows, make_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    prose,
    split_words,
)


def get_shingles(text, shingle_size):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size, 0) + 1)
        }
        if words
        else set()
    )


def find_component_roots(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_duplicates(rows, shingle_size):
    """Cluster near-duplicates by exact Jaccard similarity, comparing all document pairs that share a shingle."""
    shingle_sets, inverted_index, edges = (
        {doc_id: get_shingles(text, shingle_size) for doc_id, text in rows},
        defaultdict(list),
        [],
    )
    for doc_id, shingles in shingle_sets.items():
        overlaps = Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        )
        edges += [
            (doc_id, other_id)
            for other_id, overlap in overlaps.items()
            if 100 * overlap
            >= 80 * (len(shingles) + len(shingle_sets[other_id]) - overlap)
        ]
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in find_component_roots(shingle_sets, edges).items()
    ]


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs in each round."""
    pair_counts = []
    original_confirm = near_duplicates._confirmed

    def count_and_confirm(bucket_members_df, *args):
        bucket_pairs_df = bucket_members_df.groupBy("bucket").agg(
            F.count_if("pivot") * (F.count("*") - 1)
        )
        pair_counts.append(sum(n_pairs for _, n_pairs in bucket_pairs_df.collect()))
        return original_confirm(bucket_members_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    return pair_counts


def test_near_duplicate_components_match_brute_force(spark, medium_dir, table):
    rows = [(doc["doc_id"], doc["text"]) for doc in table("documents")]
    assert_same_rows(
        queries.near_duplicate_components(spark, medium_dir),
        brute_force_duplicates(rows, 4),
    )


def test_chains_clusters_and_borderline_pairs_match_brute_force(
    spark, compared, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "FIRST_PIVOTS", 3)
    monkeypatch.setattr(near_duplicates, "TILE_SETS", 8)
    rng = random.Random(1)
    chain_words = prose("chain", 400).split()
    base_text = prose("cloud", 120)
    borderline_words = [f"w{n}" for n in range(53)]
    texts = [
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)),
        *(
            replace_words(base_text, *rng.sample(range(0, 120, 8), rng.randint(3, 5)))
            for _ in range(60)
        ),
        " ".join(borderline_words),
        " ".join(borderline_words[:43]).upper(),
        " ".join(borderline_words[11:]),
        "ÉÉ b",
        "éé  B",
        "éé\tb\n",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert_same_rows(
        near_duplicate_classes(
            make_documents_df(spark, rows), MinHash(shingle_words=4)
        ),
        brute_force_duplicates(rows, 4),
    )
    assert len(compared) > 2


def test_skewed_buckets_avoid_all_pairs_comparison(spark, compared):
    base_text = prose("hot", 200)
    passage = prose("passage", 120)
    texts = [
        *[base_text] * 300,
        *(f"{base_text} tail{n}" for n in range(300)),
        *(f"{passage} {prose(n, 25)}" for n in range(300)),
    ]
    components_df = near_duplicate_classes(
        make_documents_df(spark, list(enumerate(texts)))
    )
    assert [row[2] for row in collect_sorted_rows(components_df)] == [0] * 600 + list(
        range(600, 900)
    )
    assert sum(compared) < len(texts)


def make_form_letters(n):
    """Generate ``n`` texts from a 400-word template with 16 placeholders, each filled with one of 30 values."""
    rng = random.Random(n)
    template = list(enumerate(prose("form", 400).split()))
    return [
        " ".join(
            f"{i}v{rng.randrange(30)}" if i % 25 == 12 else word for i, word in template
        )
        for _ in range(n)
    ]


def test_prunes_form_letter_candidates_without_missing_duplicates(spark, compared):
    rows = list(enumerate(make_form_letters(600)))
    shingle_sets = [
        {hash(shingle) for shingle in get_shingles(text, 4)} for _, text in rows
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(600), 2)
        if 9 * len(shingle_sets[a] & shingle_sets[b]) >= 8 * len(shingle_sets[a])
    ]
    components_df = near_duplicate_classes(
        make_documents_df(spark, rows), MinHash(shingle_words=4)
    )
    assert edges and dict(
        collect_sorted_rows(components_df.select("doc_id", "component_id"))
    ) == find_component_roots(range(600), edges)
    assert sum(compared) < 0.5 * 600 * 599


def test_few_form_letter_pairs_need_exact_comparison(monkeypatch):
    minhash = MinHash(shingle_words=4)
    verified_pairs = []
    original_similar = MinHash._similar
    monkeypatch.setattr(
        MinHash,
        "_similar",
        lambda *args: verified_pairs.append(args) or original_similar(*args),
    )
    features = minhash.evidence(pa.record_batch({"text": make_form_letters(400)}))
    edges = minhash.links(
        pa.table(features | {"root": range(400), "pivot": [True] * 400})
    )
    assert 0 < len(edges) <= len(verified_pairs) < 0.01 * 400 * 399 / 2


def test_deduplication_with_five_word_shingles_matches_brute_force(
    spark, medium_dir, table
):
    expected = brute_force_duplicates(
        [(doc["doc_id"], doc["text"]) for doc in table("documents")], 5
    )
    deduplicated_df = drop_near_duplicates(
        queries.read_table(spark, medium_dir, "documents")
    ).select("doc_id")
    assert_same_rows(
        deduplicated_df,
        [
            (doc_id,)
            for doc_id, _, _, is_representative in expected
            if is_representative
        ],
    )


def test_edge_case_rows(spark):
    docs_df = make_documents_df(spark, [*EDGE_CASE_ROWS, (None, "ONE"), (None, None)])
    expected = [
        (doc_id, len(get_shingles(text, 5)), doc_id, True)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        near_duplicate_classes(docs_df),
        [*expected, (None, 1, 903, False), (None, 0, None, True)],
    )
    assert_same_rows(
        drop_near_duplicates(docs_df),
        make_documents_df(spark, [*dict.fromkeys(EDGE_CASE_ROWS), (None, None)]),
    )


def test_empty_table(spark):
    assert (
        collect_sorted_rows(near_duplicate_classes(make_documents_df(spark, []))) == []
    )


def test_minhash_signatures_estimate_jaccard_similarity():
    words = [f"w{n}" for n in range(1004)]
    minhash = MinHash(bands=200)
    batch = pa.record_batch({"text": [" ".join(words), " ".join(words[:804])]})
    first, second = minhash.evidence(batch)["signature"].to_pylist()
    assert np.mean(np.equal(first, second)) == pytest.approx(0.8, abs=0.04)
    assert 0.55 * 160 < MinHash().min_agreement < 0.7 * 160


def test_star_components_match_union_find_on_paths_hubs_and_random_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(700, 900)),
        *(rng.sample(range(300, 600), 2) for _ in range(160)),
    ]
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    components_df = star_components(
        make_df(spark, "a bigint, b bigint", [*edges, *edges[:5], (5000, 5000)])
    )
    assert_same_rows(components_df, expected.items())
