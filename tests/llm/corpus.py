"""Small test corpora. All texts are synthetic."""

import random
import re

from tests.helpers import make_df

SYLLABLES = "ba ko mi tu ren sol vad é qui zan ör pel".split()
# Column names the operators use internally, added to the input to test for name collisions.
CONFLICTING_COLUMNS = "text_key finding host_key key size row node root words hashes score spans ids shard_ host kept".split()


def prose(seed, n_words, per_line=None):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    step = per_line or n_words
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, n_words, step)
    )


def replace_words(text, *positions):
    """Return the text with the word at each of the given positions replaced."""
    return " ".join(
        f"edit{i}x{len(text)}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "\x00     İ ß ΑΣ é 🦠🦠 漢字",
    "x" * 70_000,
    "again " * 3000,
    prose("long", 220_000, per_line=500),
]
# The edge-case texts, followed by a duplicate row, a duplicate ID with different text, and a null ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 900),
    (950, prose("twice", 30)),
    (950, prose("twice", 30)),
    (950, prose("namesake", 30)),
    (None, prose("nameless", 30)),
]


def make_documents_df(spark, rows, add_conflicting_columns=True):
    """Create a DataFrame from (doc_id, text[, source]) rows, adding ``CONFLICTING_COLUMNS`` by default."""
    docs_df = make_df(spark, "doc_id bigint, text string, source string", rows)
    return docs_df.selectExpr(
        "*",
        *(
            f"'{name}' AS {name}"
            for name in CONFLICTING_COLUMNS
            if add_conflicting_columns
        ),
    )
