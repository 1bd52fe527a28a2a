"""Extract the main text of web pages by inferring each host's template (based on Arasu and Garcia-Molina, 2003).

Tokens that occur equally often on every page of a host have the same occurrence vector and form an equivalence
class. A frequent class is valid if its tokens appear in a consistent order and it lies within one gap of another
class. The nested valid classes make up the template, and its gaps are the slots that hold page content. The article
is the element whose slots contain most of the host's prose, plus any siblings that continue it. An ``article`` or
``main`` element is extracted in full; for other elements, the template text around those slots is removed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobiota.llm.markup import CLOSE, CONTAINERS, OPEN, TEXT, Token, tokenize
from cobiota.llm.texts import column, map_slices, sanitize_text
from cobiota.plans.scratch import stage, stage_and_clean_up
from cobiota.plans.skew import lookup, repartition_if_needed

HEADINGS = frozenset("h1 h2 h3 h4 dt th caption summary".split())
FINE_PRINT_TAGS = frozenset({"h5", "h6", "address"})


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for template inference and article detection.

    The ``tag_*`` and ``text_*`` fields set the minimum count and fraction of a host's distinct pages on which a tag
    or text token must appear to be part of the template. A class must have the same order and parent on at least
    ``valid_share`` of its pages. Article detection starts from the innermost container with at least
    ``article_share`` of the prose, which should be greater than 0.5.
    """

    tag_pages: int = 2
    tag_share: float = 0.05
    text_pages: int = 5
    text_share: float = 0.5
    valid_share: float = 0.9
    article_share: float = 0.6


def infer_templates(
    pages: DataFrame,
    rules: TemplateRules = TemplateRules(),
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return one row per ``host`` that has a template, with its ``classes`` and ``slots``.

    Each class has its ordered ``tokens`` and its enclosing slot as ``parent``. Each slot is identified by the
    preceding token and has the mean ``prose`` length over the pages that fill it. All counts use map-side partial
    aggregation, so a host can have any number of pages. Identical pages are counted once.
    """

    def compute() -> DataFrame:
        sources = pages.select(
            _extract_host(url_column).alias("host"),
            sanitize_text(html_column).alias("text"),
        )
        sources = repartition_if_needed(
            sources.filter("host != '' AND text != ''")
        ).withColumn("page", F.xxhash64("text"))
        outlines = map_slices(
            sources,
            _extract_outlines,
            "keys array<bigint>, prose array<int>",
            keep=["host", "page"],
        )
        outlines = stage(outlines.dropDuplicates(["host", "page"]))
        classes = _valid_classes(
            outlines, _frequent_classes(outlines, rules), rules.valid_share
        )
        return classes.join(_compute_slot_weights(outlines, classes), "host", "left")

    return stage_and_clean_up(pages.sparkSession, compute)


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    rules: TemplateRules = TemplateRules(),
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` (the article's text blocks joined by spaces) for each input row.

    ``templates`` are inferred from ``pages`` if not provided. Elements marked up as boilerplate are removed even
    inside the article. A page is weighted by its own prose lengths if it has no template (e.g. a null URL or a
    single-page host) or if its template would remove everything. Null or empty HTML returns an empty string, and
    empty input returns an empty DataFrame. Other columns are ignored, regardless of their names.
    """
    if templates is None:
        templates = infer_templates(pages, rules, url_column, html_column)
    sources = pages.select(
        column(id_column).alias("page_id"),
        column(url_column).alias("url"),
        _extract_host(url_column).alias("host"),
        sanitize_text(html_column).alias("html"),
    )

    def extract_batch(batch: pa.RecordBatch) -> dict:
        host_templates = _build_per_host(batch, Template, "classes", "slots")
        pages = zip(host_templates, map(tokenize, batch["html"].to_pylist()))
        return {
            "text": [
                template.main_text(tokens, rules.article_share)
                for template, tokens in pages
            ]
        }

    with_templates = lookup(repartition_if_needed(sources), templates, "host", "left")
    return map_slices(
        with_templates, extract_batch, "text string", ["page_id", "url"], by="html"
    )


class Template:
    """A host's page template, built from its nested equivalence classes."""

    def __init__(
        self, classes: list[dict] | None = None, slots: list[dict] | None = None
    ):
        orders = [entry["tokens"] for entry in classes or ()]
        self._ends = {
            key: (key == tokens[0], key == tokens[-1])
            for tokens in orders
            for key in tokens
        }
        self._usual_prose = {entry["slot"]: entry["prose"] for entry in slots or ()}

    def slots(self, keys: Iterable[int]) -> Iterator[int | None]:
        """Yield the innermost slot containing each token of a page, or None for template tokens."""
        slot_stack = []
        for key in keys:
            if key not in self._ends:
                yield slot_stack[-1] if slot_stack else 0
                continue
            is_first, is_last = self._ends[key]
            if slot_stack and not is_first:
                slot_stack.pop()
            if not is_last:
                slot_stack.append(key)
            yield None

    def main_text(self, tokens: list[Token], article_share: float) -> str:
        slots = list(self.slots(token.key for token in tokens))
        page_prose = _prose_by_slot(slots, (token.prose for token in tokens))
        if self._ends and not page_prose:
            return Template().main_text(tokens, article_share)
        # Weight each slot by its mean prose length, so a short article is still detected next to a long sidebar.
        scale = {
            slot: self._usual_prose.get(slot, prose) / prose
            for slot, prose in page_prose.items()
        }
        weights = [
            token.prose * scale.get(slot, 0) for token, slot in zip(tokens, slots)
        ]
        start, end = _find_article_span(tokens, weights, article_share)
        blocks, tag_stack, boilerplate_depth = [], [], 0
        for position, token in enumerate(tokens[: end + 1]):
            boilerplate_depth += token.chrome * token.kind
            if token.kind == OPEN:
                tag_stack.append(token.value)
            elif token.kind == CLOSE:
                tag_stack.pop()
            elif position >= start and not boilerplate_depth:
                blocks.append((token.value, tag_stack[-1], slots[position] is not None))
        has_semantic_tag = tokens[start].kind == OPEN and tokens[start].value in (
            "article",
            "main",
        )
        return " ".join(
            (text for text, *_ in blocks)
            if has_semantic_tag
            else _filter_template_text(blocks)
        )


def _filter_template_text(blocks: list[tuple[str, str, bool]]) -> Iterator[str]:
    """Yield the text of each ``(text, tag, in_slot)`` block, skipping the surrounding template boilerplate.

    Template text is kept if it is a heading before a filled slot, or lies between filled slots and is not fine print.
    """
    slot_positions = [
        position for position, (_, _, in_slot) in enumerate(blocks) if in_slot
    ]
    for position, (text, tag, in_slot) in enumerate(
        blocks[: max(slot_positions, default=-1) + 1]
    ):
        if (
            in_slot
            or tag in HEADINGS
            or (position > slot_positions[0] and tag not in FINE_PRINT_TAGS)
        ):
            yield text


def equivalence_classes(outlines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Group frequent tokens by ``host`` and occurrence ``vector``, with each class's ``keys`` and ``pages`` count."""
    schema = "seen array<struct<key: bigint, times: int, is_tag: boolean>>"
    occurrences = map_slices(
        outlines, _count_occurrences, schema, ["host", "page"], by="host"
    )
    # An occurrence vector has one entry per page. Fingerprint it by XORing their hashes, which is order-independent.
    tokens = occurrences.select("host", "page", F.inline("seen")).groupBy(
        "host", "key", "is_tag"
    )
    tokens = tokens.agg(
        F.bit_xor(F.xxhash64("page", "times")).alias("vector"),
        F.count("*").alias("pages"),
    )
    tokens = tokens.filter(
        F.col("pages")
        >= F.when(F.col("is_tag"), rules.tag_pages).otherwise(rules.text_pages)
    )
    share = F.when(F.col("is_tag"), rules.tag_share).otherwise(rules.text_share)
    frequent = lookup(tokens, outlines.groupBy("host").count(), "host").filter(
        F.col("pages") >= share * F.col("count")
    )
    classes = frequent.groupBy("host", "vector", "pages")
    return classes.agg(
        F.collect_list("key").alias("keys"), F.max("is_tag").alias("has_tags")
    )


def _frequent_classes(outlines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Collect each host's frequent classes that contain tags into ``frequent``, sorted by ``pages`` descending."""
    classes = equivalence_classes(outlines, rules)
    sorted_classes = F.sort_array(
        F.collect_list(F.struct("pages", F.size("keys"), "vector", "keys")), asc=False
    )
    return stage(
        classes.filter("has_tags").groupBy("host").agg(sorted_classes.alias("frequent"))
    )


def _valid_classes(
    outlines: DataFrame, frequent_classes: DataFrame, valid_share: float
) -> DataFrame:
    """Return each host's ``classes`` that have the same order and parent on at least ``valid_share`` of their pages."""

    def index_classes(classes: list[dict]) -> tuple[dict[int, int], list[dict]]:
        return {
            key: rank for rank, entry in enumerate(classes) for key in entry["keys"]
        }, classes

    def validate_batch(batch: pa.RecordBatch) -> dict:
        pages = zip(
            _build_per_host(batch, index_classes, "frequent"),
            _iter_lists(batch["keys"]),
        )
        return {
            "valid": [
                [
                    (order, parent, classes[rank]["pages"])
                    for rank, order, parent in nest_classes(keys, rank_by_key)
                ]
                for (rank_by_key, classes), keys in pages
            ]
        }

    schema = "valid array<struct<tokens: array<bigint>, parent: bigint, pages: bigint>>"
    with_classes = lookup(outlines.select("host", "keys"), frequent_classes, "host")
    page_classes = map_slices(with_classes, validate_batch, schema, ["host"], by="host")
    class_counts = (
        page_classes.select("host", F.inline("valid"))
        .groupBy("host", "tokens", "parent", "pages")
        .count()
    )
    valid = class_counts.filter(F.col("count") >= valid_share * F.col("pages")).groupBy(
        "host"
    )
    return stage(
        valid.agg(
            F.sort_array(F.collect_list(F.struct("tokens", "parent"))).alias("classes")
        )
    )


def nest_classes(
    keys: list[int], rank_by_key: dict[int, int]
) -> list[tuple[int, list[int], int | None]]:
    """Return the rank, ordered tokens and parent slot of each class that is consistently ordered and nested on a page.

    If two classes overlap without nesting, the one with the lower rank is kept.
    """
    occurrences = defaultdict(list)
    keys = [key for key in keys if key in rank_by_key]
    for key in keys:
        occurrences[rank_by_key[key]].append(key)
    orders = {
        rank: list(dict.fromkeys(class_keys))
        for rank, class_keys in occurrences.items()
    }
    orders = {
        rank: order
        for rank, order in orders.items()
        if order * (len(occurrences[rank]) // len(order)) == occurrences[rank]
    }

    while True:
        slot_stack, parents = [], {}
        for key in keys:
            if (order := orders.get(rank := rank_by_key[key])) is None:
                continue
            if key == order[0]:
                parents.setdefault(rank, slot_stack[-1] if slot_stack else None)
            elif (inner_rank := rank_by_key[slot_stack.pop()]) != rank:
                del orders[max(inner_rank, rank)]
                break
            if key != order[-1]:
                slot_stack.append(key)
        else:
            return [(rank, order, parents[rank]) for rank, order in orders.items()]


def _compute_slot_weights(outlines: DataFrame, classes: DataFrame) -> DataFrame:
    def measure_slots(batch: pa.RecordBatch) -> dict:
        pages = zip(
            _build_per_host(batch, Template, "classes"),
            _iter_lists(batch["keys"]),
            _iter_lists(batch["prose"]),
        )
        slot_lengths = (
            _prose_by_slot(template.slots(keys), prose)
            for template, keys, prose in pages
        )
        return {"filled": [list(slots.items()) for slots in slot_lengths]}

    schema = "filled array<struct<slot: bigint, prose: bigint>>"
    slot_lengths = map_slices(
        lookup(outlines, classes, "host"), measure_slots, schema, ["host"], by="host"
    )
    slots = (
        slot_lengths.select("host", F.inline("filled"))
        .groupBy("host", "slot")
        .agg(F.avg("prose").alias("prose"))
    )
    return slots.groupBy("host").agg(
        F.sort_array(F.collect_list(F.struct("slot", "prose"))).alias("slots")
    )


def _find_article_span(
    tokens: list[Token], weights: list[float], min_share: float
) -> tuple[int, int]:
    """Return the first and last token positions of the ``article`` with at least ``min_share`` of the total weight.

    If there is none, expand the span of the innermost container that meets the threshold.
    """
    min_weight = min_share * sum(weights)
    running_weight = 0.0
    open_elements = []
    candidates = []
    for position, token in enumerate(tokens):
        running_weight += weights[position]
        if token.kind == OPEN:
            open_elements.append((position, running_weight))
        elif token.kind == CLOSE:
            start, start_weight = open_elements.pop()
            if (
                running_weight - start_weight >= min_weight > 0
                and token.value in CONTAINERS
                and not token.chrome
            ):
                candidates.append((token.value != "article", position, start))
    needs_expansion, end, start = min(candidates, default=(True, len(tokens) - 1, 0))
    return (
        _expand_article_span(tokens, weights, start, end)
        if needs_expansion
        else (start, end)
    )


def _expand_article_span(
    tokens: list[Token], weights: list[float], start: int, end: int
) -> tuple[int, int]:
    """Expand a container's span to the enclosing ``main``, or else to the furthest siblings that continue the article.

    Sections and blocks without a container continue an article, as does everything after a standalone headline.
    Other containers continue it if they contain paragraphs or headings, and either no headline has been found yet or
    their tag and label match the article's. Once the article has a headline, any other sibling with prose is treated
    as page layout and stops the expansion. A container with only plain text is not merged with one that has its own
    headline and paragraphs, regardless of which has more weight.
    """
    first, last, is_complete = start, end, False
    tags = {token.value for token in tokens[start:end] if token.kind == OPEN}
    has_title = "h1" in tags
    is_plain_text = tags <= CONTAINERS - {"section"}
    while start and not tokens[start].chrome:
        current = tokens[start]
        if current.value == "main":
            return start, end
        start, before = _scan_siblings(tokens, weights, start, -1)
        end, after = _scan_siblings(tokens, weights, end, 1)
        if is_complete:
            continue
        follows_title = not has_title and any(
            tokens[open_pos].value == "h1" for open_pos, _, _ in before
        )
        for open_pos, close_pos, prose_tags in before + after:
            sibling = tokens[open_pos]
            is_content = (
                sibling.kind == TEXT
                or sibling.value == "section"
                or sibling.value not in CONTAINERS
            )
            is_similar = (sibling.value, sibling.label) == (
                current.value,
                current.label,
            )
            is_separate = is_plain_text and {"h1", "p"} <= prose_tags
            if (
                is_content
                or (follows_title and open_pos > last)
                or (
                    prose_tags - CONTAINERS
                    and (is_similar or not has_title)
                    and not is_separate
                )
            ):
                first, last = min(first, open_pos), max(last, close_pos)
        has_title = has_title or any("h1" in prose_tags for _, _, prose_tags in before)
        is_complete = has_title and any(
            not first <= open_pos <= last for open_pos, _, _ in before + after
        )
    return first, last


def _scan_siblings(
    tokens: list[Token], weights: list[float], position: int, step: int
) -> tuple[int, list[tuple[int, int, set[str]]]]:
    """Scan from an element's tag to its parent's tag, returning that position and the siblings that contain prose.

    Each sibling is a tuple of its first and last token positions and the names of the tags that contain its prose.
    Text in boilerplate elements is ignored.
    """
    siblings = []
    tag_stack = []
    prose_tags = set()
    boilerplate_depth = 0
    while True:
        position += step
        token = tokens[position]
        if not tag_stack:
            if token.kind == -step:
                return position, siblings
            boundary, prose_tags = position, set()
        boilerplate_depth += token.chrome * token.kind * step
        if token.kind == step:
            tag_stack.append(token.value)
        elif token.kind == -step:
            tag_stack.pop()
        elif weights[position] and not boilerplate_depth:
            prose_tags.add(tag_stack[-1] if tag_stack else "")
        if prose_tags and not tag_stack:
            siblings.append(
                (min(boundary, position), max(boundary, position), prose_tags)
            )


def _prose_by_slot(
    slots: Iterable[int | None], prose_lengths: Iterable[int]
) -> dict[int, int]:
    totals = defaultdict(int)
    for slot, n_chars in zip(slots, prose_lengths):
        if n_chars > 0 and slot is not None:
            totals[slot] += n_chars
    return totals


def _extract_outlines(batch: pa.RecordBatch) -> dict:
    """Reduce each page to its token keys and prose lengths, using a length of -1 for tags."""
    pages = [tokenize(html) for html in batch["text"].to_pylist()]
    return {
        "keys": [[token.key for token in tokens] for tokens in pages],
        "prose": [
            [token.prose if token.kind == TEXT else -1 for token in tokens]
            for tokens in pages
        ],
    }


def _count_occurrences(batch: pa.RecordBatch) -> dict:
    def count_tokens(
        keys: list[int], prose_lengths: list[int]
    ) -> list[tuple[int, int, bool]]:
        length_by_key = dict(zip(keys, prose_lengths))
        return [
            (key, count, length_by_key[key] < 0) for key, count in Counter(keys).items()
        ]

    return {
        "seen": list(
            map(count_tokens, _iter_lists(batch["keys"]), _iter_lists(batch["prose"]))
        )
    }


def _iter_lists(values: pa.ListArray) -> Iterator[list[int]]:
    return (row.tolist() for row in values.to_numpy(zero_copy_only=False))


def _build_per_host(batch: pa.RecordBatch, factory: Callable, *columns: str) -> list:
    """Return ``factory`` applied to ``columns`` for each row, caching the result per host within the batch."""
    hosts, cache = batch["host"].to_pylist(), {}
    for row, host in enumerate(hosts):
        if host not in cache:
            cache[host] = factory(*(batch[name][row].as_py() for name in columns))
    return [cache[host] for host in hosts]


def _extract_host(url_column: str) -> Column:
    return F.lower(
        F.regexp_extract(
            sanitize_text(url_column),
            r"^\s*(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:\s]*)",
            1,
        )
    )
