import random
import re
import textwrap

import pytest

from cobiota.llm import queries
from cobiota.llm.license_texts import CUES, NOTICES, TEMPLATES
from cobiota.llm.licenses import LicenseCatalogue, LicenseScanner, find_licenses
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose

LICENSE_SEARCH_PHRASES = {
    "Apache-2.0": "under the Apache License, Version 2.0",
    "CC-BY-NC-4.0": "under CC BY-NC 4.0",
    "GPL-3.0": "under the GNU General Public License, version 3",
    "LicenseRef-All-Rights-Reserved": "All rights reserved",
    "MIT": "under the MIT License",
}


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner()


def get_declared_licenses(scanner, text):
    return [notice.license for notice in scanner.notices(text)]


def test_license_notices_match_phrase_search(spark, medium_dir, table):
    expected = [
        (
            doc["doc_id"],
            ",".join(
                name
                for name, phrase in LICENSE_SEARCH_PHRASES.items()
                if phrase in doc["text"]
            ),
        )
        for doc in table("documents")
    ]
    assert len({names for _, names in expected}) > 3
    assert_same_rows(
        queries.license_notices(spark, medium_dir).select("doc_id", "licenses"),
        expected,
    )


@pytest.mark.parametrize(("name", "wording"), TEMPLATES, ids=range(len(TEMPLATES)))
def test_each_template_is_best_match_for_its_own_text(scanner, name, wording):
    assert re.search(CUES, wording, re.IGNORECASE)
    comment = textwrap.indent(textwrap.fill(wording.upper(), 60), " * ")
    text = f"🦠 {prose(1, 200)}\n{comment}\n{prose(2, 200)}"
    (notice,) = scanner.notices(text)
    assert (notice.license, notice.similarity, notice.missing, notice.added) == (
        name,
        1.0,
        [],
        [],
    )
    assert text[notice.start : notice.end] == comment.strip(" *.")


def test_reports_added_and_missing_words(scanner):
    # The license text is modified for this test.
    (notice,) = scanner.notices(
        NOTICES["MIT"]
        .replace("free of charge", "for one coffee")
        .replace("merge, ", "")
    )
    assert (notice.license, notice.added) == ("MIT", ["for", "one", "coffee"])
    assert (
        notice.missing == ["free", "of", "charge", "merge"]
        and 0.9 < notice.similarity < 1
    )


@pytest.mark.parametrize(
    "text",
    [
        "under the GNU General Public License, version 1",
        "Licensed under CC BY-NC 2.5.",
        "He lost his license under the old bridge, and the rights were reserved for others.",
        NOTICES["ISC"].replace("is hereby granted", "is not hereby granted"),
    ],
)
def test_rejects_version_mismatches_negations_and_incidental_keywords(scanner, text):
    assert get_declared_licenses(scanner, text) == []


# These license declarations are synthetic or modified for this test.
@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("This work is not licensed under the MIT License.", []),
        (
            "It isn't available under CC BY 4.0 but under CC BY-SA 4.0.",
            ["CC-BY-SA-4.0"],
        ),
        ("Do not edit. Released under the terms of the MIT license", ["MIT"]),
        ("You may not use it except under the ISC License.", ["ISC"]),
        (
            NOTICES["MIT"].replace(
                "charge,", "charge, for non-commercial purposes only,"
            ),
            ["LicenseRef-Restricted-MIT"],
        ),
        (
            NOTICES["MIT"].replace("so.", "so, for research use only."),
            ["LicenseRef-Restricted-MIT"],
        ),
        ("Under the MIT License. A non-commercial project.", ["MIT"]),
        ("For non-commercial use, under CC BY-NC 4.0", ["CC-BY-NC-4.0"]),
        ("// SPDX-License-Identifier: MIT-0", ["MIT-0"]),
        ("// SPDX-License-Identifier: MIT-CMU", []),
        (
            "SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-3.0-or-later WITH x",
            ["MIT", "Apache-2.0", "GPL-3.0"],
        ),
        (
            'License: MIT.\n"license": "BSD-3-Clause"\nDriving licence: none',
            ["MIT", "BSD-3-Clause"],
        ),
    ],
)
def test_reports_only_granted_licenses(scanner, text, names):
    assert get_declared_licenses(scanner, text) == names


def test_ranked_search_matches_exhaustive_search(scanner, monkeypatch):
    rng = random.Random(0)
    exhaustive_scanner = LicenseScanner()
    monkeypatch.setattr(
        exhaustive_scanner,
        "ranked",
        lambda _block: [(1.0, index) for index in range(len(TEMPLATES))],
    )
    for seed, (_, template_text) in enumerate(TEMPLATES):
        words = template_text.split()
        words.insert(rng.randrange(len(words)), "hereby")
        text = f"{prose(seed, 30)}. {' '.join(words)} {prose(-seed, 30)}. {rng.choice(TEMPLATES)[1]}"
        assert get_declared_licenses(scanner, text) == get_declared_licenses(
            exhaustive_scanner, text
        )


def test_ties_resolve_to_first_template():
    for names in (["A", "B"], ["B", "A"]):
        catalogue = LicenseCatalogue(
            tuple((name, "For use inside the house") for name in names), cues="house"
        )
        assert (
            get_declared_licenses(LicenseScanner(catalogue), "for use inside the house")
            == names[:1]
        )


def test_finds_multiple_notices_in_one_document(scanner):
    names = [
        "BSD-3-Clause",
        "MIT",
        "LGPL-3.0",
        "GPL-3.0",
        "LicenseRef-All-Rights-Reserved",
        "BSD-2-Clause",
        "ISC",
    ] * 6
    assert (
        get_declared_licenses(scanner, "\n".join(NOTICES[name] for name in names))
        == names
    )


def test_supports_custom_catalogue():
    catalogue = LicenseCatalogue(
        templates=(("House", "For use inside the house only"),), cues="house"
    )
    assert get_declared_licenses(
        LicenseScanner(catalogue), "Note: for use inside the HOUSE only!"
    ) == ["House"]


def test_edge_case_rows_and_empty_table(spark):
    text_with_trailing_notice = (
        prose("late", 200_000) + " Released under the MIT licence."
    )
    licenses_df = find_licenses(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (1, text_with_trailing_notice)])
    ).select("doc_id", "notices.license")
    assert_same_rows(
        licenses_df, [*((doc_id, []) for doc_id, _ in EDGE_CASE_ROWS), (1, ["MIT"])]
    )
    assert collect_sorted_rows(find_licenses(make_documents_df(spark, []))) == []
