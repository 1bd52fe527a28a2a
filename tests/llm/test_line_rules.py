import re
import string
from collections import Counter, defaultdict

from cobiota.llm import queries
from cobiota.llm.line_rules import (
    METRIC_COLUMNS,
    LineLimits,
    evaluate_documents,
    strip_boilerplate,
)
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose, split_words


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def normalize_line(line):
    return re.sub(
        r"[0-9]",
        "0",
        re.sub(
            f"[{re.escape(string.punctuation + string.whitespace)}]", "", line.lower()
        ),
    )


def test_quality_rules_match_reference(spark, medium_dir, table):
    docs = table("documents")
    texts_by_source_line = defaultdict(set)
    for doc in docs:
        for line in filter(None, map(normalize_line, doc["text"].split("\n"))):
            texts_by_source_line[doc["source"], line].add(doc["text"])
    expected = []
    for doc in docs:
        removed_lines = [
            line
            for line in doc["text"].split("\n")
            if len(texts_by_source_line[doc["source"], normalize_line(line)]) > 3
        ]
        n_words, *_, failed = metrics = compute_expected_metrics(doc["text"])
        n_remaining_words = n_words - sum(
            len(split_words(line)) for line in removed_lines
        )
        expected.append(
            (
                doc["doc_id"],
                *metrics,
                not failed and n_remaining_words >= max(10, 0.3 * n_words),
                len(removed_lines),
                n_remaining_words,
            )
        )
    assert any(row[-2] for row in expected)
    assert_same_rows(queries.quality_rules(spark, medium_dir), expected)


def test_strips_boilerplate_per_host_and_drops_documents_left_too_short(spark):
    footer = "Visit our shop today and save {}% on every order that you place with us!"
    rows = [
        *(
            (doc_id, f"{prose(doc_id, 20)}\n\n{footer.format(10 + doc_id)}", "shop")
            for doc_id in range(4)
        ),
        (4, f"{footer.format(99).upper()}\nthin", "shop"),
        (5, f"{prose(5, 20)}\n{footer.format(10)}", "blog"),
        *((doc_id, prose("copied", 20), "blog") for doc_id in range(6, 12)),
    ]
    expected = [
        *((doc_id, prose(doc_id, 20) + "\n", "shop") for doc_id in range(4)),
        *rows[5:],
    ]
    assert_same_rows(
        strip_boilerplate(make_documents_df(spark, rows)),
        make_documents_df(spark, expected),
    )


def test_removes_only_lines_exceeding_both_thresholds(spark):
    rows = [
        (
            doc_id,
            prose(doc_id, 12)
            + "\nrare line" * (doc_id < 5)
            + "\ncommon line" * (doc_id < 6),
            None,
        )
        for doc_id in range(20)
    ]
    evaluated_df = evaluate_documents(
        make_documents_df(spark, rows), LineLimits(max_share=0.25)
    )
    assert [
        row[1]
        for row in collect_sorted_rows(evaluated_df.select("doc_id", "removed_lines"))
    ] == [[2]] * 5 + [[1]] + [[]] * 14


def test_thresholds_apply_to_large_host(spark):
    passage = prose("shared", 60)
    suffixes = (
        [f"\n{passage}"] * 4
        + ["\nRead more"] * 21
        + ["\nand"] * 20
        + ["\nsaid in three documents only"] * 3
    )
    suffixes += [""] * (6000 - len(suffixes))
    evaluated_df = evaluate_documents(
        make_documents_df(
            spark,
            [
                (doc_id, prose(doc_id, 12) + suffix, "large")
                for doc_id, suffix in enumerate(suffixes)
            ],
        )
    )
    affected_df = evaluated_df.filter("size(removed_lines) > 0 OR NOT kept").select(
        "doc_id", "removed_lines", "kept"
    )
    assert_same_rows(affected_df, [(doc_id, [1], doc_id >= 4) for doc_id in range(25)])


def test_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (1, "a b c d e f a b c d e\n \n \nx <&>\nx <&>\r\nx <&>")]
    evaluated_df = evaluate_documents(make_documents_df(spark, rows)).select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept"
    )
    assert_same_rows(
        evaluated_df,
        [
            (doc_id, *(metrics := compute_expected_metrics(text)), not metrics[-1])
            for doc_id, text in rows
        ],
    )


def test_empty_table(spark):
    assert collect_sorted_rows(strip_boilerplate(make_documents_df(spark, []))) == []
