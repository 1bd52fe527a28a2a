"""Tokenize an HTML page into block-level tags and the text blocks between them."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import xxhash

OPEN, TEXT, CLOSE = 1, 0, -1
DISTINCT_SIBLINGS = 8

# HTML elements that can contain a whole article, boilerplate elements, and the other elements that end a text block.
CONTAINERS = frozenset("html body main article section div center td".split())
BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form dialog button select noscript template iframe svg object".split()
)
BLOCKS = (
    CONTAINERS
    | BOILERPLATE_TAGS
    | frozenset(
        "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd table caption thead tbody tfoot tr th blockquote pre figure "
        "figcaption address details summary fieldset".split()
    )
)
BREAKS = frozenset({"br", "hr"})
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# A class, id or role marks boilerplate if it contains any BOILERPLATE_WORDS and all its other words are QUALIFIERS.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment commentlist comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu nav navbar navigation newsletter notice popup promo "
    "related share sidebar social sponsor sponsored subscribe".split()
)
QUALIFIERS = frozenset(
    "area article articles author bar block body bottom box button buttons container content entry form global icons "
    "inner item items left link links list main media meta mobile outer page panel post posts primary reader right "
    "secondary section signup site slot stories text thread title top unit user widget wrap wrapper".split()
)
COMMENT_WORDS = frozenset({"comment", "commentlist", "comments"})
HEADER_WORDS = frozenset({"header", "masthead", "banner"})

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?[a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_LABELS = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)


class Token(NamedTuple):
    """A start tag, end tag or text block.

    ``key`` hashes the tag or text with its DOM path, so identical markup in different contexts gets different keys.
    ``value`` is the tag name or the text. ``prose`` counts the characters outside links and boilerplate, and
    ``chrome`` flags the tags of boilerplate elements. ``label`` is the first word of a start tag's class, id or role.
    """

    key: int
    kind: int
    value: str
    prose: int = 0
    chrome: bool = False
    label: str = ""


def tokenize(html: str) -> list[Token]:
    """Parse any string into balanced tokens in linear time, ignoring unmatched end tags and inserting missing ones."""
    state = _TokenizerState()
    parts = _MARKUP.split(html + " ")
    in_link = False
    for text, tag, attributes in zip(
        parts[::4], [*parts[2::4], None], [*parts[3::4], None]
    ):
        if text:
            state.texts.append(text)
            state.prose += 0 if in_link else len(text.strip())
        if tag is None:
            continue
        tag = tag.lower()
        if tag in BLOCKS:
            state.open(tag, attributes)
        elif tag in ("a", "/a"):
            in_link = tag == "a" and "href" in attributes.lower()
        elif tag in BREAKS:
            state.end_block()
        elif tag[0] == "/" and tag[1:] in BLOCKS:
            state.close(tag[1:])
            in_link = False
    state.close("")
    return _clear_boilerplate_prose(state.tokens)


def _clear_boilerplate_prose(tokens: list[Token]) -> list[Token]:
    """Set ``prose`` to 0 for text inside boilerplate elements, regardless of its length.

    Some sites wrap the whole page in a form, so if no prose remains, retry without treating forms as boilerplate.
    """
    cleared, depth = [], 0
    for token in tokens:
        depth += token.chrome * token.kind
        cleared.append(token._replace(prose=0) if depth and token.prose else token)
    if any(token.prose for token in cleared) or not any(
        token.chrome and token.value == "form" for token in tokens
    ):
        return cleared
    return _clear_boilerplate_prose(
        [
            token._replace(chrome=token.chrome and token.value != "form")
            for token in tokens
        ]
    )


def _extract_boilerplate_words(labels: str) -> set[str]:
    """Return the keywords of labels that mark boilerplate as a whole, e.g. ``site-footer`` but not ``has-sidebar``."""
    word_sets = (
        set(re.findall("[a-z]+", label)) - QUALIFIERS for label in labels.split()
    )
    return set().union(*(words for words in word_sets if words <= BOILERPLATE_WORDS))


class _TokenizerState:
    """Tracks the emitted tokens, the stack of open elements and the text of the current block."""

    def __init__(self):
        root = Token(0, OPEN, "")
        self.tokens = [root]
        self.texts = []
        self.prose = 0
        self._open = [root]
        self._open_by_name = {"": 1}
        self._siblings = {}
        # Start tag counts by name, and a (token index, counts snapshot) for each open element that may wrap the page.
        self._started, self._doubtful = Counter(), [None]

    def open(self, tag: str, attributes: str) -> None:
        self.end_block()
        while self._open[-1].value == "p" or self._open[
            -1
        ].value in IMPLIED_END_TAGS.get(tag, ()):
            self._pop()
        labels = (
            " ".join(_LABELS.findall(attributes)).lower()
            if attributes and tag not in ("html", "body")
            else ""
        )
        words, markers = (
            (re.findall("[a-z]+", labels), _extract_boilerplate_words(labels))
            if labels
            else ([], set())
        )
        path = f"{self._open[-1].key}<{tag} {words[:2]}"
        if tag in CONTAINERS:
            self._siblings[path] = ordinal = min(
                self._siblings.get(path, 0) + 1, DISTINCT_SIBLINGS
            )
            path += str(ordinal)
        if tag in BOILERPLATE_TAGS:
            markers.add(tag)
        if self._open_by_name.get("article") or self._open_by_name.get("main"):
            markers.discard("header")
        token = Token(
            xxhash.xxh3_64_intdigest(path.encode()) >> 1,
            OPEN,
            tag,
            0,
            bool(markers),
            *words[:1],
        )
        may_wrap = (
            markers
            and (tag in CONTAINERS or tag == "form")
            and markers.isdisjoint(COMMENT_WORDS | HEADER_WORDS)
        )
        self._doubtful.append(
            (len(self.tokens), self._started.copy()) if may_wrap else None
        )
        self._started[tag] += 1
        self.tokens.append(token)
        self._open.append(token)
        self._open_by_name[tag] = self._open_by_name.get(tag, 0) + 1
        if tag == "svg" and attributes.endswith("/"):
            self._pop()

    def close(self, tag: str) -> None:
        self.end_block()
        if self._open_by_name.get(tag):
            while self._pop() != tag:
                pass

    def end_block(self) -> None:
        if not self.texts:
            return
        if text := " ".join("".join(map(unescape, self.texts)).split()):
            key = xxhash.xxh3_64_intdigest(text.encode(), seed=self._open[-1].key) >> 1
            self.tokens.append(Token(key, TEXT, text, self.prose))
        self.texts, self.prose = [], 0

    def _pop(self) -> str:
        key, _, tag, _, is_boilerplate, _ = self._open.pop()
        if wrapper_candidate := self._doubtful.pop():
            token_idx, counts_before = wrapper_candidate
            counts_inside = self._started - counts_before
            # An element containing <main>, or the page's first <h1> and a <p>, is a page wrapper regardless of its name.
            if counts_inside["main"] or (
                counts_inside["h1"] and counts_inside["p"] and not counts_before["h1"]
            ):
                is_boilerplate, self.tokens[token_idx] = False, self.tokens[
                    token_idx
                ]._replace(chrome=False)
        self.tokens.append(Token(~key, CLOSE, tag, 0, is_boilerplate))
        self._open_by_name[tag] -= 1
        return tag
