"""Tests that splitting into sections preserves content and parse errors, using corrupted synthetic documents."""

import json
import random

import pytest

from cobiota.sources.cutting import SplitSizes
from cobiota.sources.nesting import (
    CONTINUATION_PREFIX,
    GmlSyntax,
    GraphmlSyntax,
    JsonSyntax,
)
from cobiota.sources.splits import split_text
from tests import sample_files

SNIPPETS = [
    *"[]{}<>,\"'#\\/\n:",
    "<!--",
    "-->",
    "<![CDATA[",
    "]]>",
    "<?p ",
    "?>",
    "</graph>",
    "<graph>",
    " x [ ",
    "µ",
]


def split_into_sections(text, syntax, block_size):
    return list(split_text(text.encode(), syntax, SplitSizes(block=block_size)))


def parse_json_members(sections):
    members = {}
    for section in sections:
        for key, value in json.loads(section["content"], object_pairs_hook=tuple):
            if key.startswith(CONTINUATION_PREFIX):
                if (name := key.removeprefix(CONTINUATION_PREFIX)) in (
                    "rows",
                    "columns",
                    "data",
                ):
                    assert len(members[name]) == section["before"]
                    members[name] += value[1:]
            else:
                members[key] = value
    return [members.get(key) for key in ("rows", "columns", "data", "matrix_type")]


def corrupt_text(text, rng):
    for _ in range(rng.randrange(3)):
        offset = rng.randrange(1, len(text) + 1)
        text = (
            text[:offset]
            + rng.choice(["", *SNIPPETS])
            + text[offset + rng.choice([0, 0, 1, 9]) :]
        )
    return text


def samples(predicate):
    files = sample_files.MATRICES | sample_files.NETWORKS
    return [
        text
        for name, text in files.items()
        if 0 < len(text) < 5000 and predicate(name, text)
    ]


GROUPED_EDGES = (
    '<edge source="a" target="b"><data key="b">1</data></edge><!-- <x> -->' * 2000
)


@pytest.mark.parametrize(
    ("syntax", "text"),
    [
        (
            JsonSyntax(),
            sample_files.make_biom(
                {f"t,{i}": ["k", "p"] for i in range(999)},
                {"s": None},
                [[0, 0, 1]] * 9000,
            ),
        ),
        (
            GraphmlSyntax(),
            sample_files.graphml(
                f'<node id="group"><graph>{GROUPED_EDGES}</graph></node>'
            ),
        ),
        (
            GmlSyntax(),
            "graph [" + 'edge [ line [ x 1 ] source 0 target 0 note "]" ]' * 2000 + "]",
        ),
    ],
    ids=["json", "graphml", "gml"],
)
def test_sections_stay_near_block_size_for_single_line_document(syntax, text):
    assert (
        max(
            len(section["content"])
            for section in split_into_sections(text, syntax, 1000)
        )
        < 1300
    )
