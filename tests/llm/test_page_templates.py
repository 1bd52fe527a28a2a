"""Tests for template inference and main text extraction. All pages defined in this file are synthetic."""

import html
import re
import time
from collections import Counter, defaultdict
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cobiota.llm import queries
from cobiota.llm.markup import tokenize
from cobiota.llm.page_templates import (
    Template,
    TemplateRules,
    infer_templates,
    equivalence_classes,
    extract_main_text,
    nest_classes,
)
from tests.helpers import assert_same_rows, make_df, collect_sorted_rows
from tests.llm.corpus import prose

FRAGMENTS = '<p>|</p>|<div>|</div>|<li>|<td>|<tr>|<nav>|<a|</a>|<!--|-->|<script>|</script>|<|>|"|=|&|x| '.split(
    "|"
)


def make_pages_df(spark, rows):
    df = make_df(spark, "page_id bigint, url string, html string", rows)
    return df.selectExpr("*", "1 AS host", "2 AS text", "3 AS classes", "4 AS page")


def extract_without_template(page):
    return Template().main_text(tokenize(page), 0.6)


def make_unlabelled_page(n, paragraphs, aside_words=15):
    """Build a page with no semantic tags or class names, so boilerplate is detectable only by repetition."""
    links = "".join(
        f'<li><a href="/{k}">{prose(100 * n + k, 2)}</a></li>' for k in range(3 + n % 3)
    )
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<html><body><div><ul>{links}</ul></div><div>Welcome to our site</div>"
        f"<div><div><h1>Title {n}</h1><h6>Filed by the editors</h6>{body}<h5>Tell your friends</h5></div>"
        f"<div>{prose(-n - 1, aside_words)}</div></div><div>Page {n} of many</div></body></html>"
    )


def test_extracts_article_text_from_stored_pages(spark, medium_dir, table):
    expected = []
    for page in table("pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = " ".join(" ".join(map(html.unescape, blocks)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, medium_dir), expected)


def test_template_removes_unlabelled_boilerplate(spark):
    articles = {
        n: [prose(f"{n}.{k}", 60) for k in range(1 + n % 4)]
        + ["Often said."] * (n % 3 > 0)
        for n in range(12)
    }
    rows = [
        (n, f"https://User@News.example:80/{n}", make_unlabelled_page(n, article))
        for n, article in articles.items()
    ]
    articles[12] = ["A brief note."]
    rows.append(
        (
            12,
            "http://news.example",
            make_unlabelled_page(12, articles[12], aside_words=90),
        )
    )
    assert "editors" in extract_without_template(
        rows[0][2]
    ) and "brief" not in extract_without_template(rows[12][2])

    templates = infer_templates(make_pages_df(spark, rows))
    actual = extract_main_text(make_pages_df(spark, rows), templates).select(
        "page_id", "text"
    )
    assert_same_rows(
        actual,
        [(n, " ".join([f"Title {n}", *article])) for n, article in articles.items()],
    )

    (template,) = templates.collect()
    (root_class,) = [
        eq_class for eq_class in template.classes if eq_class.parent is None
    ]
    child_classes = [
        eq_class
        for eq_class in template.classes
        if eq_class.parent in root_class.tokens
    ]
    assert template.host == "news.example" and [
        len(eq_class.tokens) for eq_class in child_classes
    ] == [2, 2]


@pytest.mark.parametrize(
    "layout",
    [
        "<main><h1>{}</h1><section>{}</section><section>{}</section><section>{}</section></main>",
        "<main><div><h1>{}</h1>{}<br>{}</div><div>{}</div></main>",
        '<div><h1>{}</h1><div>{}</div><div>{}</div><div class="ad"><p>Buy now</p></div><div>{}</div></div>',
        "<div><section><h1>{}</h1><p>{}</p><div>{}</div></section><section>{}</section></div>",
        "<div><div><h1>{}</h1></div><div><p>{}</p><div><div>{}</div></div>{}</div></div>",
        '<div class="text"><h1>{}</h1><p>{}<p>{}</div><div class="text"><p>{}</div><div class="right"><p>Rain</div>',
    ],
)
def test_extracts_all_uneven_sections_without_article_tag(layout):
    parts = ["Title", prose(1, 10), prose(2, 150), prose(3, 40)]
    assert extract_without_template(
        f"<body><div>Welcome</div>{layout.format(*parts)}<div>Page 1</div></body>"
    ) == " ".join(parts)


def test_extracts_all_uneven_sections_with_template(spark):
    layout = "<nav>Home</nav><div><h1>{}</h1><section><p>{}</section><section><p>{}</section></div><p>Come again"
    articles = {n: [f"Title {n}", prose(n, 70), prose(f"{n}.2", 30)] for n in range(8)}
    rows = [
        (n, f"http://news.example/{n}", layout.format(*parts))
        for n, parts in articles.items()
    ]
    actual = extract_main_text(make_pages_df(spark, rows)).select("page_id", "text")
    assert_same_rows(actual, [(n, " ".join(parts)) for n, parts in articles.items()])


COMMENTS = "".join(f"<div><p>{{2}} {prose(k, 60)}</p></div>" for k in range(50))
# Maps each layout to its expected text. The format fields are the title, the article body and additional text.
LAYOUTS = {
    '<article class="post category-social"><h1>{0}</h1><p>{1}</article>': "{0} {1}",
    '<main class="has-sidebar"><h1>{0}</h1><p>{1}</main><div class="right-sidebar"><p>{2}</div>': "{0} {1}",
    '<div class="sidebar-right"><div><h1>{0}</h1><p>{1}</div><aside>{2}</aside></div>': "{0} {1}",
    '<article><h1>{0}</h1><p>{1}<section id="related-work"><p>{2}</section></article>': "{0} {1} {2}",
    "<main><header><h1>{0}</h1></header><p>{1}</main>": "{0} {1}",
    "<article><h1>{0}</h1><h2>Ingredients</h2><p>{1}<h2>Method</h2><p>{2}<p>Enjoy!</article>": (
        "{0} Ingredients {1} Method {2} Enjoy!"
    ),
    "<div><h2>Ingredients</h2><p>{1}<h2>Method</h2><p>Heat the oven.<p>{2}</div>": (
        "Ingredients {1} Method Heat the oven. {2}"
    ),
    f'<article><h1>{{0}}</h1><p>{{1}}</article><div id="comments"><div>{COMMENTS}</div></div>': "{0} {1}",
    "<div><h1>{0}</h1><p>{1}</div><div>"
    + COMMENTS.replace("<div>", '<div class="comment even">'): "{0} {1}",
}


def test_extracts_common_layouts_regardless_of_pages_per_host(spark):
    rows, expected = [], []
    for (layout_id, (layout, expected_text)), page_count in product(
        enumerate(LAYOUTS.items()), (1, 4, 20)
    ):
        for n in range(page_count):
            fields = f"Title {n}", prose(n, 60), prose(f"{n}.2", 40)
            page = f"<header><h2>Our site</h2><nav>Home</nav></header>{layout.format(*fields)}<footer>Bye</footer>"
            rows.append((n, f"http://{layout_id}.of{page_count}.example/{n}", page))
            expected.append((*rows[-1][:2], expected_text.format(*fields)))
    assert_same_rows(extract_main_text(make_pages_df(spark, rows)), expected)


def test_equivalence_classes_match_grouping_by_full_occurrence_vector(spark):
    tokenized = [
        tokenize(make_unlabelled_page(n, [prose(n % 5, 9)] * (n % 4)))
        for n in range(12)
    ]
    counts = [Counter(token.key for token in tokens) for tokens in tokenized]
    keys_by_vector = defaultdict(list)
    for key in sorted(set().union(*counts)):
        keys_by_vector[tuple(page_counts[key] for page_counts in counts)].append(key)
    rows = [
        ("h", n, [token.key for token in tokens], [0] * len(tokens))
        for n, tokens in enumerate(tokenized)
    ]
    outlines = make_df(
        spark, "host string, page bigint, keys array<bigint>, prose array<int>", rows
    )
    actual = equivalence_classes(
        outlines, TemplateRules(text_pages=1, text_share=0)
    ).collect()
    assert sorted(sorted(row["keys"]) for row in actual) == sorted(
        keys_by_vector.values()
    )


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    text = prose("copied", 40)
    rows = [
        (
            n,
            "http://mirror.example/",
            f"<!-- {n % 7} --><article><p>{text}</p></article>",
        )
        for n in range(14)
    ]
    assert {
        row.text for row in extract_main_text(make_pages_df(spark, rows)).collect()
    } == {text}


def test_classes_must_be_ordered_and_nested():
    rank_by_token = {
        "(": 0,
        "|": 0,
        ")": 0,
        "<": 1,
        ">": 1,
        "[": 2,
        "]": 2,
        "a": 3,
        "b": 3,
    }
    assert nest_classes(list("([|<><>]abba)"), rank_by_token) == [
        (0, list("(|)"), None),
        (1, list("<>"), "|"),
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain &amp; simple &#x1F9A0; 1 < 2", "plain & simple 🦠 1 < 2"),
        (
            "<P>un<B>bro</B>ken<!-- <p>no</p> -->\n  line<BR>next<p title='a>b'>&lt;p&gt;",
            "unbroken line next <p>",
        ),
        (
            '<title>t</title><style>p{}</style><script>s="</p>"</script><p>kept</p><script>cut off',
            "kept",
        ),
        (
            "<header>h</header><nav>n</nav><p>kept</p><aside>a</aside><form>f</form><footer>f</footer>",
            "kept",
        ),
        (
            '<article><header><h1>T</h1></header><p>kept<div class="ad">a</div><ol id="comments"><li>c</ol>',
            "T kept",
        ),
        (
            f'<form><div class="with-sidebar"><div>{"kept " * 20}</div><div>x</div></div></form>',
            "kept " * 19 + "kept",
        ),
        (f'<article></article><div class="ad">{"buy " * 30}</div>', ""),
        (
            "<article><ul><li>a<li><a href=x>b</a></ul><table><tr><td>c<td>d</table><svg/>e</article>",
            "a b c d e",
        ),
    ],
)
def test_extracts_text_from_markup(page, text):
    assert extract_without_template(page) == text


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_tokens_are_balanced_for_any_string(page):
    assert sum(token.kind for token in tokenize(page)) == 0
    assert (text := extract_without_template(page)) == " ".join(text.split())


@pytest.mark.parametrize(
    "unit", ["<div>", "<a ", '<a b="', "<!--", "<script ", "</div>", "<"]
)
def test_pathological_markup_takes_linear_time(unit):
    start = time.process_time()
    extract_without_template(unit * 50_000)
    assert time.process_time() - start < 5


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = prose("long", 200_000)
    rows = [
        (1, None, "<p>no address</p>", "no address"),
        (2, "::not a url", None, ""),
        (None, "http://a.example", "", ""),
        *[(3, "http://a.example", f"<p>{long_text}", long_text)] * 2,
    ]
    actual = extract_main_text(make_pages_df(spark, [row[:3] for row in rows]))
    assert_same_rows(actual, [(n, url, text) for n, url, _, text in rows])
    assert collect_sorted_rows(extract_main_text(make_pages_df(spark, []))) == []
