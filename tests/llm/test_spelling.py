import random
from itertools import combinations, permutations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cobiota.llm import spelling, terms
from cobiota.llm.letter_trie import LETTER_GROUPS, LetterTrie
from cobiota.llm.spelling import group_spellings, extract_words, find_one_edit_pairs
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import make_documents_df


def is_one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    prefix_len = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return (
        a != b
        and len(b) - len(a) <= 1
        and a[prefix_len + (len(a) == len(b)) :] == b[prefix_len + 1 :]
    )


def brute_force_corrections(counts, min_length=6, min_count=5):
    vocab = {
        word: n
        for word, n in counts.items()
        if len(word or "") >= min_length and n >= min_count
    }
    neighbors = {word: [] for word in vocab}
    for a, b in combinations(vocab, 2):
        if abs(len(a) - len(b)) <= 1 and is_one_edit_apart(a, b):
            neighbors[a].append(b)
            neighbors[b].append(a)
    top_neighbor = {
        word: min(others, key=lambda other: (-vocab[other], other))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: other
        for word, other in top_neighbor.items()
        if vocab[other] >= 5 * vocab[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return collect_sorted_rows(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            vocab.get(corrections.get(w)),
        )
        for w, n in vocab.items()
    )


def make_occurrences_df(spark, counts):
    df = make_df(
        spark, "word string", [(word,) for word, n in counts.items() for _ in range(n)]
    )
    return df.selectExpr("*", "0 AS n", "'x' AS form", "'x' AS root", "0 AS count")


def candidates(words):
    trie = LetterTrie(
        pa.array(words), np.zeros(len(words), np.int64), range(LETTER_GROUPS)
    )
    pair_batches = trie.candidates(np.zeros(len(words), bool), 0)
    return [
        tuple(sorted((words[a], words[b])))
        for pairs in pair_batches
        for a, b in zip(*pairs)
    ]


@settings(max_examples=150, deadline=None)
@given(st.sets(st.text("abA!é🦠", min_size=1, max_size=5), min_size=1, max_size=60))
def test_trie_yields_each_one_edit_pair_once(words):
    actual = [pair for pair in candidates(list(words)) if is_one_edit_apart(*pair)]
    assert sorted(actual) == [
        pair for pair in combinations(sorted(words), 2) if is_one_edit_apart(*pair)
    ]


def test_anagram_leaf_avoids_all_pairs_comparison(monkeypatch):
    monkeypatch.setattr(terms, "RANGE_CHUNK", 1000)
    words = ["".join(letters) for letters in permutations("abcdefg")]
    assert len(candidates(words)) < 15 * len(words)


@pytest.mark.parametrize("tile_words", [spelling.TILE_WORDS, 6])
def test_partitioning_and_tiling_do_not_drop_or_duplicate_pairs(spark, tile_words):
    rng = random.Random(0)
    words = {
        "".join(letters)
        for length in (1, 2, 3, 4)
        for letters in product("abé", repeat=length)
    }
    words |= {
        "".join(rng.choices("abcdefghijklÀà🦠", k=rng.randint(1, 4)))
        for _ in range(900)
    }
    words |= {
        "a" * length + suffix for length in (15, 16, 17) for suffix in ("", "b", "é")
    }
    pairs = find_one_edit_pairs(
        make_df(spark, "word string", [(word,) for word in words]), tile_words
    ).collect()
    expected = [
        pair for pair in combinations(sorted(words), 2) if is_one_edit_apart(*pair)
    ]
    assert sorted(tuple(sorted((a.word, b.word))) for a, b in pairs) == expected


def test_corrections_handle_ties_chains_and_edge_case_words(spark):
    # Synthetic misspellings. Each word in the chain is exactly five times as frequent as the previous one.
    chain = {"bbbbbb"[:step] + "aaaaaa"[step:]: 5 * 5**step for step in range(6)}
    tied = {
        "colour": 5,
        "colours": 30,
        "Colour": 30,
        "çolour": 30,
        "color": 900,
        "collour": 4,
    }
    tied |= {"nearly": 5, "yearly": 24}
    counts = (
        chain
        | tied
        | {None: 9, "": 9, "x" * 70_000: 5, "x" * 69_999: 25, "🦠" * 6: 5, "🦠" * 7: 50}
    )
    expected = brute_force_corrections(counts)
    assert ("aaaaaa", "baaaaa", "bbbbba", 5, 1, 25) in expected and (
        "colour",
        "Colour",
        "Colour",
        5,
        3,
        30,
    ) in expected
    assert (
        collect_sorted_rows(group_spellings(make_occurrences_df(spark, counts)))
        == expected
    )


@pytest.mark.parametrize("counts", [{}, {"lonely": 5}])
def test_handles_input_with_no_pairs(spark, counts):
    assert collect_sorted_rows(
        group_spellings(make_occurrences_df(spark, counts))
    ) == brute_force_corrections(counts)


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    rows = [
        (1, "ÉCOLE d'été×2 naïveté"),
        (1, "ÉCOLE"),
        (None, "Œuvres"),
        (2, None),
        (3, ""),
        (4, "y" * 200_000),
    ]
    expected = [
        (None, "uvres"),
        (1, "naïveté"),
        (1, "École"),
        (1, "École"),
        (1, "été×"),
        (4, "y" * 200_000),
    ]
    assert (
        collect_sorted_rows(
            extract_words(
                make_documents_df(spark, rows).selectExpr("*", "0 AS word"),
                min_length=2,
            )
        )
        == expected
    )


def test_rebatching_never_splits_a_group(monkeypatch):
    monkeypatch.setattr(spelling, "TILE_WORDS", 3)
    batches = (
        pa.record_batch({"meeting": group_keys})
        for group_keys in ([1, 1], [1, 1], [1, 2], [2, 3], [3])
    )
    assert [
        batch["meeting"].to_pylist() for batch in spelling._rebatch_by_group(batches)
    ] == [[1] * 5, [2, 2], [3, 3]]
