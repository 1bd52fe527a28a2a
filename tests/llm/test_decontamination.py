import math
import random
import re

import pytest
from pyspark.sql import functions as F

from cobiota.llm import queries, simhash
from cobiota.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from cobiota.plans import scratch
from tests.helpers import assert_same_rows, make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, replace_words, prose

ITEMS = {
    1: prose("short", 5),
    2: prose("middle", 17),
    3: prose("usual", 40),
    4: prose("essay", 150),
}
SEARCH = LeakSearchConfig(max_window=32)


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id bigint, text string", list(items))


def normalize_text(text):
    return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])


def test_contamination_matches_reference_without_python_udfs_or_cross_joins(
    spark, medium_dir, table, monkeypatch, capsys
):
    original_write = scratch.write_and_reread
    monkeypatch.setattr(
        scratch,
        "write_and_reread",
        lambda df, directory: df.explain() or original_write(df, directory),
    )
    result_df = queries.benchmark_contamination(spark, medium_dir)
    result_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )

    items = sorted(
        (item["item_id"], normalize_text(item["text"])) for item in table("benchmark")
    )
    expected = []
    for doc in table("documents"):
        text = normalize_text(doc["text"])
        matched_ids = [str(item_id) for item_id, item in items if item in text]
        expected.append(
            (
                doc["doc_id"],
                bool(matched_ids),
                len(matched_ids),
                ",".join(matched_ids),
                float(bool(matched_ids)),
            )
        )
    assert any(row[1] for row in expected)
    assert_same_rows(result_df, expected)


def test_finds_leaks_at_every_offset_across_multiple_scans(spark):
    contaminated = [
        (item_id, f"{prose(item_id, offset)} {text.upper()}")
        for item_id, text in ITEMS.items()
        for offset in range(1, 6)
    ]
    contaminated += [
        (item_id, text.replace(" ", ",\n")) for item_id, text in ITEMS.items()
    ]
    contaminated += [
        (3, f"{prose(0, 9)} {replace_words(ITEMS[3], position)} {prose(1, 9)}")
        for position in range(40)
    ]
    contaminated += [
        (3, " ".join(ITEMS[3].split()[6:])),
        (4, replace_words(ITEMS[4], 20, 50, 80, 110)),
    ]
    clean = [
        replace_words(ITEMS[3], 10, 20, 30),
        " ".join(ITEMS[3].split()[:24]),
        " ".join(reversed(ITEMS[2].split())),
    ]
    docs_df = make_documents_df(
        spark, list(enumerate([text for _, text in contaminated] + clean))
    )
    leaks_df = find_leaks(
        docs_df,
        make_benchmark_df(spark, ITEMS.items()),
        LeakSearchConfig(max_window=32, index_entries=7000),
    )
    assert_same_rows(
        leaks_df.select("doc_id", "item_id"),
        [(doc_id, item_id) for doc_id, (item_id, _) in enumerate(contaminated)],
    )


def test_text_shared_by_all_items_is_downweighted(spark):
    instruction = prose("instruction", 44)
    items = [
        (item_id, f"{instruction} {' '.join(f'q{item_id}w{k}' for k in range(6))}")
        for item_id in range(20)
    ]
    docs_df = make_documents_df(spark, [(1, instruction), (2, items[7][1])])
    leaks_df = find_leaks(
        docs_df,
        make_benchmark_df(spark, items),
        LeakSearchConfig(threshold=0.5, max_window=16),
    ).where("item_id = 7")
    shared_weight = 40 * math.log(2)
    unique_weight = 6 * math.log(21)
    assert_same_rows(
        leaks_df.select("doc_id", "similarity"),
        [(1, shared_weight / (shared_weight + unique_weight)), (2, 1.0)],
    )


def test_edge_case_documents_and_benchmark_items(spark):
    benchmark_df = make_benchmark_df(
        spark,
        [(9, ITEMS[2]), (2, ITEMS[2]), (None, ITEMS[3]), (5, None), (6, ""), (7, "?!")],
    )
    contaminated = [
        (None, ITEMS[2]),
        (950, ITEMS[3]),
        *[(1, f"{prose('late', 100_000)} {ITEMS[2]}")] * 2,
    ]
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS + contaminated)
    flagged = [(None, True, [2], 1.0), (950, True, [], 1.0), *[(1, True, [2], 1.0)] * 2]
    assert_same_rows(
        flag_contamination(docs_df, benchmark_df, SEARCH),
        [(doc_id, False, [], 0.0) for doc_id, _ in EDGE_CASE_ROWS] + flagged,
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df, SEARCH),
        make_documents_df(spark, EDGE_CASE_ROWS),
    )


def test_finds_short_items_and_items_without_whitespace(spark):
    # Synthetic benchmark questions.
    items = {
        1: "Who wrote Moby Dick?",
        2: "中国历史上第一个统一的封建王朝是哪个？",
        3: "one",
        4: "東京タワー",
        5: "ใครเขียน",
    }
    contaminated = {
        1: "I ask: WHO wrote\nmoby-dick",
        2: "请问abc中国历史上第一个统一的封建王朝是哪个呢",
        4: "x東京タワーへ",
        5: "แล้วใครเขียนนะ",
    }
    clean = [
        (10, "Who wrote Moby Dickens, someone?"),
        (11, "中国历史上第一个皇帝"),
        (12, "Who wrote Moby"),
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, [*contaminated.items(), *clean, *EDGE_CASE_ROWS]),
        make_benchmark_df(spark, items.items()),
        SEARCH,
    )
    assert_same_rows(
        leaks_df.drop("text_key"), [(903, 3, 1.0), *((n, n, 1.0) for n in contaminated)]
    )


def test_fuzzy_match_precision_and_recall_against_brute_force(spark):
    def get_shingles(text):
        words = text.split()
        return set(zip(*(words[k:] for k in range(5))))

    rng = random.Random(0)
    items = [prose(f"item{item_id}", rng.randint(20, 120)) for item_id in range(30)]
    docs = []
    for doc_id in range(600):
        words = rng.choice(items).split()
        for _ in range(rng.randint(1, 4)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 2)] = ["edit"] * rng.randint(
                0, 2
            )
        docs.append(
            (
                doc_id,
                " ".join(
                    [prose(doc_id, rng.randint(1, 30)), *words, prose(-doc_id, 20)]
                ),
            )
        )
    item_shingles = list(enumerate(map(get_shingles, items)))
    expected = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, shingles in item_shingles
        if 5 * len(shingles & get_shingles(text)) >= 4 * len(shingles)
    }
    leaks_df = find_leaks(
        make_documents_df(spark, docs), make_benchmark_df(spark, enumerate(items))
    )
    actual = set(collect_sorted_rows(leaks_df.select("doc_id", "item_id")))
    assert (
        len(expected) > 300
        and actual <= expected
        and len(actual) >= 0.98 * len(expected)
    )


def test_empty_tables(spark):
    docs_df = make_documents_df(spark, [(1, ITEMS[2])])
    assert_same_rows(drop_contaminated(docs_df, make_benchmark_df(spark, [])), docs_df)
    assert (
        collect_sorted_rows(
            flag_contamination(
                make_documents_df(spark, []), make_benchmark_df(spark, [(2, ITEMS[2])])
            )
        )
        == []
    )


def test_simhash_is_bitwise_majority_of_feature_hashes(spark):
    words_df = make_df(spark, "words array<string>", [(prose(0, 40).split(),)])
    hashes = words_df.select(
        F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1)))
    ).first()[0]
    for row in simhash.with_fingerprints(words_df, [3, 8, 20], stride=4).collect():
        for size in (3, 8, 20):
            window = hashes[row.start : row.start + size]
            majority = sum(
                1 << bit
                for bit in range(64)
                if 2 * sum(h >> bit & 1 for h in window) > size
            )
            assert row[f"print_{size}"] % 2**64 == majority


@pytest.mark.parametrize("radius", [3, 7, 9])
def test_hamming_radius_search_matches_brute_force(spark, radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    probes = [
        fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), distance))
        for fingerprint in fingerprints
        for distance in range(radius + 3)
    ]

    def to_signed_rows(values):
        return [(i, value - (value >> 63 << 64)) for i, value in enumerate(values)]

    fingerprints_df = make_df(
        spark, "item int, fingerprint bigint", to_signed_rows(fingerprints)
    ).withColumn("size", F.lit(8))
    windows_df = make_df(spark, "window int, print_8 bigint", to_signed_rows(probes))
    matches_df = simhash.join_within_radius(
        windows_df, [8], simhash.build_hamming_index(fingerprints_df, radius), radius
    )
    expected = [
        (window_id, item_id)
        for window_id, a in enumerate(probes)
        for item_id, b in enumerate(fingerprints)
        if (a ^ b).bit_count() <= radius
    ]
    assert_same_rows(matches_df.select("window", "item").distinct(), expected)
