"""Detect license notices using conditional compression.

A block of text that contains a notice compresses much better when zstandard uses that notice as its dictionary.
Templates are ranked by compression savings, and the top candidates are verified by word-level alignment.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from cobiota.llm.license_texts import (
    CUES,
    DECISIVE_WORDS,
    DENIAL,
    RESTRICTION,
    SPDX_TAG,
    TEMPLATES,
)
from cobiota.llm.texts import with_document_keys, make_text_udf

NOTICE_SCHEMA = (
    "struct<license: string, start: int, end: int, reduction: double, similarity: double, "
    "missing: array<string>, added: array<string>>"
)

# At this level and above, zstandard parses short inputs optimally. Faster levels miss some dictionary matches.
COMPRESSION_LEVEL = 12
# License ID prefix for a grant that is restricted by its surrounding sentence.
RESTRICTED_PREFIX = "LicenseRef-Restricted-"

_WORD = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_SENTENCE_END = re.compile(r"[.!?](?!\w)|\n\W*?\n")
_OPERAND = r"\(*+[\w+-]++(?:\.[\w+-]++)*+\)*+"
_LICENSE_TAG = re.compile(
    rf"""\b(?:{SPDX_TAG}|licen[cs]e)["']?[ \t]*[:=][ \t]*["']?({_OPERAND}(?: +(?:OR|AND|WITH) +{_OPERAND})*)""",
    re.IGNORECASE,
)
_VERSION_RANGE = re.compile(r"(?:-only|-or-later|\+)\Z", re.IGNORECASE)


@dataclass(frozen=True)
class LicenseCatalogue:
    """License templates as (license ID, text) pairs, and a case-insensitive cue pattern found in every template.

    A template's reduction is the number of bytes it saves when compressing a block, relative to the savings on an
    exact copy of the template. The top ``winners`` candidates are compared word by word and must reach
    ``min_similarity`` to match. The rest of the block is then re-ranked, so a block may contain any number of notices.
    """

    templates: tuple[tuple[str, str], ...] = TEMPLATES
    cues: str = CUES
    winners: int = 8
    min_similarity: float = 0.8


class Notice(NamedTuple):
    """A verified license notice, with its span and the words ``missing`` or ``added`` relative to the template."""

    license: str
    start: int
    end: int
    reduction: float
    similarity: float
    missing: list[str]
    added: list[str]


def find_licenses(
    docs: DataFrame,
    catalogue: LicenseCatalogue = LicenseCatalogue(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per input row, with ``doc_id`` and its license ``notices`` in text order.

    Offsets are in code points, end exclusive. Matching ignores case, punctuation, line breaks and comment markers.
    Text that omits a template's version number, or differs in one of the ``DECISIVE_WORDS``, does not match that
    license. Negated grants are dropped, and grants restricted to certain uses are reported as
    ``LicenseRef-Restricted-<license>``. Each license in an SPDX expression is a separate notice. Ties go to the first
    template.

    Null and empty texts have no notices. Rows are scanned independently, so null and duplicate ids pass through, and
    empty input produces empty output. Other columns are ignored.
    """

    def scan(texts: pa.Array) -> list[list[Notice]]:
        cue_mask = pc.match_substring_regex(
            texts, catalogue.cues, ignore_case=True
        ).to_pylist()
        scanner = LicenseScanner(catalogue) if any(cue_mask) else None
        return [
            scanner.notices(text.as_py()) if has_cue else []
            for text, has_cue in zip(texts, cue_mask)
        ]

    notices = make_text_udf(scan, f"array<{NOTICE_SCHEMA}>")("text")
    return with_document_keys(docs, id_column, text_column).select(
        "doc_id", notices.alias("notices")
    )


class LicenseScanner:
    """Scans text for license notices, using one dictionary compressor per catalogue template."""

    def __init__(self, catalogue: LicenseCatalogue = LicenseCatalogue()):
        self._catalogue = catalogue
        self._words = [
            _normalize_words(_WORD.findall(template))
            for _, template in catalogue.templates
        ]
        self._vocabulary = {word for words in self._words for word in words}
        self._cues = re.compile(catalogue.cues, re.IGNORECASE)
        self._reach = 2 * max(
            len(gap)
            for _, template in catalogue.templates
            for gap in self._cues.split(template)
        )
        self._block_words = 3 * max(map(len, self._words))
        self._plain = _build_compressor(b"")
        texts = [f" {' '.join(words)} ".encode() for words in self._words]
        self._primed = [_build_compressor(text) for text in texts]
        self._best_saving = [
            max(
                _compressed_size(self._plain, text)
                - _compressed_size(compressor, text),
                1,
            )
            for compressor, text in zip(self._primed, texts)
        ]

    def notices(self, text: str) -> list[Notice]:
        tags = list(_LICENSE_TAG.finditer(text))
        matches = [notice for tag in tags for notice in self._operands(tag)]
        tag_ends = dict(tag.span() for tag in tags)
        for start, end in self._regions(text):
            tokens = list(_WORD.finditer(text, start, end))
            for notice in self._search(
                _normalize_words([token[0] for token in tokens])
            ):
                notice = notice._replace(
                    start=tokens[notice.start].start(), end=tokens[notice.end - 1].end()
                )
                if notice.end > tag_ends.get(notice.start, 0):
                    matches.append(notice)
        return sorted(
            filter(None, (self._as_granted(notice, text) for notice in matches)),
            key=lambda n: n.start,
        )

    def ranked(self, block: list[str]) -> list[tuple[float, int]]:
        """Return (reduction, template index) pairs for the top candidate templates, best first.

        Out-of-vocabulary words are dropped from the block, since they would only add noise to the compressed sizes.
        """
        text = (
            f" {' '.join(word for word in block if word in self._vocabulary)} ".encode()
        )
        baseline_size = _compressed_size(self._plain, text)
        reductions = [
            (baseline_size - _compressed_size(compressor, text)) / max_saving
            for compressor, max_saving in zip(self._primed, self._best_saving)
        ]
        top_indices = sorted(range(len(reductions)), key=lambda idx: -reductions[idx])[
            : self._catalogue.winners
        ]
        return [(reductions[idx], idx) for idx in top_indices if reductions[idx] > 0]

    def _operands(self, tag: re.Match) -> Iterator[Notice]:
        """Match each identifier in an SPDX expression as a standalone tag, yielding only exact, full matches."""
        for idx, operand in enumerate(re.finditer(r"[^ ()]+", tag[1])):
            block = _normalize_words(
                _WORD.findall(f"{SPDX_TAG} {_VERSION_RANGE.sub('', operand[0])}")
            )
            notice = self._best(block)
            if (
                notice
                and notice.similarity == 1
                and notice.end - notice.start == len(block)
            ):
                start = tag.start(1) + operand.start() if idx else tag.start()
                yield notice._replace(start=start, end=tag.start(1) + operand.end())

    def _as_granted(self, notice: Notice, text: str) -> Notice | None:
        """Return the notice with any restriction in its sentence applied, or None if the grant is negated."""
        before = _SENTENCE_END.split(
            text[max(notice.start - self._reach, 0) : notice.start]
        )[-1]
        after = _SENTENCE_END.split(text[notice.end : notice.end + self._reach])[0]
        if text[notice.start : notice.end].lower().startswith("under") and re.search(
            DENIAL, before, re.IGNORECASE
        ):
            return None
        already_restricted = "-NC" in notice.license or notice.license.startswith(
            "LicenseRef-"
        )
        if not already_restricted and re.search(
            RESTRICTION, " ".join([before, *notice.added, after]), re.IGNORECASE
        ):
            return notice._replace(license=RESTRICTED_PREFIX + notice.license)
        return notice

    def _regions(self, text: str) -> list[list[int]]:
        """Return merged spans around cue matches, padded to cover the longest gap between cues in any template."""
        regions = []
        for cue in self._cues.finditer(text):
            if not regions or cue.start() - self._reach > regions[-1][1]:
                regions.append([max(cue.start() - self._reach, 0), 0])
            regions[-1][1] = cue.end() + self._reach
        return regions

    def _search(self, words: list[str]) -> Iterator[Notice]:
        """Scan a region in blocks with 50% overlap, so that every notice is fully contained in at least one block."""
        pending = [(0, len(words))]
        stride = self._block_words // 2
        while pending:
            start, end = pending.pop()
            block_end = min(start + self._block_words, end)
            notice = self._best(words[start:block_end])
            if notice and (block_end == end or notice.start < stride):
                yield notice._replace(
                    start=start + notice.start, end=start + notice.end
                )
                pending += [(start, start + notice.start), (start + notice.end, end)]
            elif notice:
                # The notice may extend past the end of the block, so rescan from where it starts.
                pending += [(start, start + notice.start), (start + notice.start, end)]
            elif block_end < end:
                pending.append((start + stride, end))

    def _best(self, block: list[str]) -> Notice | None:
        """Return the verified candidate that covers the most words, penalising added and missing words."""
        if not self._cues.search(" ".join(block) + " "):
            return None
        verified = filter(
            None,
            (
                self._confirm(block, idx, reduction)
                for reduction, idx in self.ranked(block)
            ),
        )
        return max(
            verified,
            key=lambda n: n.end - n.start - 2 * len(n.added) - len(n.missing),
            default=None,
        )

    def _confirm(
        self, block: list[str], template_idx: int, reduction: float
    ) -> Notice | None:
        """Align a template with the block around their longest common run, and return a notice if they match."""
        template_words = self._words[template_idx]
        anchor = SequenceMatcher(
            None, block, template_words, autojunk=False
        ).find_longest_match()
        margin = round(len(template_words) * (1 - self._catalogue.min_similarity))
        offset = max(anchor.a - anchor.b - margin, 0)
        window = block[offset : anchor.a - anchor.b + len(template_words) + margin]
        runs = SequenceMatcher(
            None, window, template_words, autojunk=False
        ).get_matching_blocks()[:-1]
        if not runs:
            return None
        start, end = runs[0].a, runs[-1].a + runs[-1].size
        matched_in_text = {
            idx for run in runs for idx in range(run.a, run.a + run.size)
        }
        matched_in_template = {
            idx for run in runs for idx in range(run.b, run.b + run.size)
        }
        added = [window[idx] for idx in range(start, end) if idx not in matched_in_text]
        missing = [
            word
            for idx, word in enumerate(template_words)
            if idx not in matched_in_template
        ]
        similarity = len(matched_in_text) / max(len(template_words), end - start)
        terms_differ = any(
            word[0].isdigit() for word in missing
        ) or not DECISIVE_WORDS.isdisjoint(missing + added)
        if terms_differ or similarity < self._catalogue.min_similarity:
            return None
        license_id = self._catalogue.templates[template_idx][0]
        return Notice(
            license_id,
            offset + start,
            offset + end,
            round(reduction, 3),
            round(similarity, 3),
            missing,
            added,
        )


def _normalize_words(words: list[str]) -> list[str]:
    return [
        word.lower().replace("licenc", "licens").removesuffix(".0") for word in words
    ]


def _build_compressor(template: bytes) -> zstandard.ZstdCompressor:
    # zstandard cannot match the last few bytes of a dictionary or of its input, so both are padded.
    dictionary = zstandard.ZstdCompressionDict(
        template + bytes(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=COMPRESSION_LEVEL, dict_data=dictionary)


def _compressed_size(compressor: zstandard.ZstdCompressor, text: bytes) -> int:
    return len(compressor.compress(text + b"\n" * 16))
