"""Split a text file of any size into independently parseable sections, without any task reading the whole file.

A block of bytes cannot be interpreted in isolation: it may start inside a string or comment, at any nesting depth.
Each block is therefore summarized first, recording its end state and unmatched brackets for every lexer state it
could start in. A prefix scan over these small summaries then resolves the actual state and nesting at the end of each
block, which determines the split points. A short suffix closes each section and a prefix reopens the next, so all
sections are well-formed if and only if the whole file is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

NOT_TEXT_ERROR = (
    "unknown_format",
    "the file is binary, or text in another encoding than UTF-8",
)
TOO_LARGE_ERROR = (
    "too_large",
    "a single line or element is too long, or too deeply nested, for one task",
)

MAX_NESTING_DEPTH = 10_000
_SEARCH_BYTES = 1 << 16


class InvalidFileError(ValueError):
    """Raised for an invalid file, with the error's reason and detail as arguments."""


@dataclass(frozen=True)
class SplitSizes:
    """Size limits for splitting. Files larger than ``block`` bytes are read in sections of roughly that size.

    A section ends only between lines or elements, such as edges or matrix rows, and may not exceed ``section`` bytes.
    """

    block: int = 4 << 20
    section: int = 128 << 20


class BlockTokens(NamedTuple):
    """A block's structural tokens and its final lexer ``state``.

    A token can open (step 1) or close (step -1) a nesting level. ``is_mark`` flags candidate split points.
    """

    positions: Sequence[int]
    steps: Sequence[int]
    is_mark: Sequence[bool]
    state: str


class NestingLevel(NamedTuple):
    """An unclosed bracket or element that starts at offset ``opened``.

    ``marks`` counts the candidate split points directly inside it, and ``last_mark`` is the offset of the last one.
    """

    opened: int = 0
    label: str = ""
    marks: int = 0
    last_mark: int = -1


class SplitPoint(NamedTuple):
    """A section boundary, with the suffix that closes the section and the prefix that opens the next.

    ``before`` is the number of entries that precede the boundary in the list being split.
    """

    offset: int
    closing: str = ""
    opening: str = ""
    before: int = 0


class Syntax:
    """The nesting rules of a file format. This base class handles line-delimited text, which has no nesting.

    Blocks start at a ``delimiter``, which outside strings and comments only occurs as a token's first character.
    The lexer state is empty outside strings and comments.
    """

    delimiter = b"\n"
    likely_states: tuple[str, ...] = ("",)

    def tokens(self, data: bytes, state: str) -> BlockTokens:
        return BlockTokens([], [], [], state)

    def label(self, data: bytes, position: int) -> str:
        """Return the label of the token that opens a nesting level, for use by :meth:`cut`."""
        return ""

    def cut(
        self, levels: list[NestingLevel], end: int, text_file: LargeTextFile
    ) -> SplitPoint | None:
        """Return the last split point up to ``end``, given the ``levels`` open there, document root first."""
        return SplitPoint(end)


class LargeTextFile:
    """A text file that is read by byte range."""

    def __init__(self, file: pa.NativeFile, syntax: Syntax, sizes: SplitSizes):
        self._file = file
        self._syntax = syntax
        self._sizes = sizes
        self._length = file.size()
        self._last_excerpt = 0, 0, b""

    def read(self, start: int, stop: int) -> bytes:
        self._check_fits(start, stop)
        return self._file.read_at(stop - start, start)

    def excerpt(self, start: int, stop: int) -> bytes:
        """Like :meth:`read`, but cache the most recent range for repeated reads."""
        if self._last_excerpt[:2] != (start, stop):
            self._last_excerpt = start, stop, self.read(start, stop)
        return self._last_excerpt[2]

    def outline(self, offset: int) -> dict:
        """Summarize the block that starts within one block size of ``offset``, if there is one.

        The summary holds its byte range and state transitions (``effects``), or its error (``fault``).
        """
        limit = min(offset + self._sizes.block, self._length)
        start = self._next_delimiter(offset, limit) if offset else 0
        if start == limit:
            return {}
        stop = self._next_delimiter(
            limit, min(start + self._sizes.section + 1, self._length)
        )
        try:
            data = self.read(start, stop)
            data.decode()
            transitions = {
                state: self._effect(data, start, state)
                for state in self._syntax.likely_states
            }
        except UnicodeDecodeError:
            return {"fault": NOT_TEXT_ERROR}
        except InvalidFileError as error:
            return {"fault": error.args}
        return {"start": start, "stop": stop, "effects": transitions}

    def sections(self, summaries: Iterable[dict]) -> Iterator[dict]:
        """Yield the sections in order, given all block summaries in order. On error, yield a ``fault`` and stop."""
        try:
            previous = SplitPoint(0)
            for split_point in self._cuts(summaries):
                if split_point and split_point.offset > previous.offset:
                    self._check_fits(previous.offset, split_point.offset)
                    wrapper = {
                        "opening": previous.opening,
                        "closing": split_point.closing,
                    }
                    yield {
                        "start": previous.offset,
                        "stop": split_point.offset,
                        "before": previous.before,
                        **wrapper,
                    }
                    previous = split_point
        except InvalidFileError as error:
            yield {"fault": error.args}

    def content(self, section: dict) -> str:
        return (
            section["opening"]
            + self.read(section["start"], section["stop"]).decode()
            + section["closing"]
        )

    def _cuts(self, summaries: Iterable[dict]) -> Iterator[SplitPoint | None]:
        levels, state = [NestingLevel()], ""
        for summary in filter(None, summaries):
            if "fault" in summary:
                raise InvalidFileError(*summary["fault"])
            start, stop = summary["start"], summary["stop"]
            if stop == self._length:
                break
            transition = summary["effects"].get(state) or self._effect(
                self.read(start, stop), start, state
            )
            state, n_closed, (inherited, *new_levels) = (
                transition[0],
                transition[1],
                [NestingLevel(*level) for level in transition[2]],
            )
            *levels, top = levels[: max(len(levels) - n_closed, 1)]
            top = top._replace(
                marks=top.marks + inherited.marks,
                last_mark=max(top.last_mark, inherited.last_mark),
            )
            levels += [top, *new_levels]
            if len(levels) > MAX_NESTING_DEPTH:
                raise InvalidFileError(*TOO_LARGE_ERROR)
            yield self._syntax.cut(levels, stop, self)
        yield SplitPoint(self._length)

    def _effect(
        self, data: bytes, start: int, state: str
    ) -> tuple[str, int, list[NestingLevel]]:
        """Return a block's end state, the number of levels it closes, and the open levels from its minimum depth on."""
        tokens = self._syntax.tokens(data, state)
        positions = np.append(0, tokens.positions).astype(int)
        is_mark = np.append(False, tokens.is_mark).astype(bool)
        depths = np.cumsum(np.append(0, tokens.steps), dtype=int)
        # A token's level is still open at the end of the block if no later token has a smaller depth.
        in_open_level = depths == np.minimum.accumulate(depths[::-1])[::-1]
        level_starts = (
            np.flatnonzero(np.diff(depths[in_open_level]))[:MAX_NESTING_DEPTH] + 1
        )
        levels = []
        for level_positions, mark_mask in zip(
            np.split(positions[in_open_level], level_starts),
            np.split(is_mark[in_open_level], level_starts),
        ):
            label = self._syntax.label(data, int(level_positions[0])) if levels else ""
            mark_offsets = start + level_positions[mark_mask]
            levels.append(
                NestingLevel(
                    start + int(level_positions[0]),
                    label,
                    len(mark_offsets),
                    int(mark_offsets.max(initial=-1)),
                )
            )
        return tokens.state, -int(depths.min()), levels

    def _next_delimiter(self, start: int, limit: int) -> int:
        for offset in range(start, limit, _SEARCH_BYTES):
            index = self._file.read_at(min(_SEARCH_BYTES, limit - offset), offset).find(
                self._syntax.delimiter
            )
            if index >= 0:
                return offset + index
        return limit

    def _check_fits(self, start: int, stop: int) -> None:
        if stop - start > self._sizes.section:
            raise InvalidFileError(*TOO_LARGE_ERROR)
