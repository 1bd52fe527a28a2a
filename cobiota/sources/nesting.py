"""Find split points in JSON, GraphML and GML by tracking nesting only, without parsing or validating."""

from __future__ import annotations

import re
from itertools import takewhile

import numpy as np

from cobiota.sources.cutting import (
    SplitPoint,
    LargeTextFile,
    NestingLevel,
    Syntax,
    BlockTokens,
)

# If a section starts inside an array of the root object, the remaining entries go under its key with this prefix.
CONTINUATION_PREFIX = "__rest_of_"


class JsonSyntax(Syntax):
    """Split at a comma directly inside the root object or one of its values.

    The comma goes into the next section after a placeholder entry, so a stray comma is still a syntax error.
    """

    delimiter = b","
    likely_states = ("", '"')

    _STEPS = np.array(
        [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
    )
    _KEY = re.compile(rb'"([^"]*)"\s*:\s*\[\Z')

    def tokens(self, data: bytes, state: str) -> BlockTokens:
        characters = np.frombuffer(
            data.replace(b"\\\\", b"  ").replace(b'\\"', b"  "), np.uint8
        )
        in_string = np.logical_xor.accumulate(characters == ord('"')) ^ bool(state)
        steps = self._STEPS[characters]
        positions = np.flatnonzero(
            ((steps != 0) | (characters == ord(","))) & ~in_string
        )
        return BlockTokens(
            positions,
            steps[positions],
            steps[positions] == 0,
            '"' if in_string[-1] else "",
        )

    def cut(
        self, levels: list[NestingLevel], end: int, text_file: LargeTextFile
    ) -> SplitPoint | None:
        root, value = [*levels, NestingLevel(), NestingLevel()][1:3]
        # Never split at the first comma, since the placeholder would hide a missing first entry.
        if value.marks > 1:
            prefix = text_file.excerpt(
                max(root.opened, root.last_mark) + 1, value.opened + 1
            )
            if prefix.endswith(b"{"):
                return SplitPoint(value.last_mark, "}}", '{"":{"":null')
            key_match = self._KEY.match(prefix.lstrip())
            return SplitPoint(
                value.last_mark,
                "]}",
                f'{{"{CONTINUATION_PREFIX}{key_match[1].decode() if key_match else ""}":[null',
                value.marks,
            )
        return SplitPoint(root.last_mark, "}", '{"":null') if root.marks > 1 else None


class GraphmlSyntax(Syntax):
    """Split before any tag outside ``edge`` and ``data`` elements. The next section repeats the unclosed start tags.

    The lexer state is the terminator of the comment, CDATA section, processing instruction or declaration literal
    that a block starts in. Each of these counts as an unlabelled nesting level.
    """

    delimiter = b"<"
    likely_states = ("", "-->", "]]>", "?>")

    _ENDS = {b"<!--": "-->", b"<![CDATA[": "]]>", b"<?": "?>"}
    _INSIDE_TAG = rb"""(?: [^<>"']++ | "[^"]*+" | '[^']*+' )*+"""
    _TOKEN = re.compile(
        rb"""  (?P<start> <[^!?/] %s (?<!/) > ) | (?P<end> </ )
             | <!-- .*? --> | <!\[CDATA\[ .*? \]\]> | <\? .*? \?>
             | (?P<unfinished> <!-- | <!\[CDATA\[ | <\? | <! %s ["'] ) | <! %s """
        % ((_INSIDE_TAG,) * 3),
        re.VERBOSE | re.DOTALL,
    )
    _NAME = re.compile(r"<([^\s>]*)", re.ASCII)

    def tokens(self, data: bytes, state: str) -> BlockTokens:
        terminator_offset = data.find(state.encode())
        if terminator_offset < 0:
            return BlockTokens([], [], [], state)
        positions = [terminator_offset] * bool(state)
        steps = [-1] * bool(state)
        end_state = ""
        for token in self._TOKEN.finditer(data, terminator_offset + len(state)):
            if kind := token.lastgroup:
                positions.append(token.start())
                steps.append(-1 if kind == "end" else 1)
                if kind == "unfinished":
                    end_state = self._ENDS.get(token[0]) or chr(token[0][-1])
                    break
        return BlockTokens(positions, steps, [False] * len(steps), end_state)

    def label(self, data: bytes, position: int) -> str:
        return (self._TOKEN.match(data, position)["start"] or b"").decode()

    def cut(
        self, levels: list[NestingLevel], end: int, text_file: LargeTextFile
    ) -> SplitPoint | None:
        ancestors = list(
            takewhile(
                lambda level: self._name(level).split(":")[-1]
                not in ("edge", "data", ""),
                levels[1:],
            )
        )
        if not ancestors:
            return None
        # Entity declarations in the prolog apply to every section.
        prolog = text_file.excerpt(0, ancestors[0].opened)
        opening = (
            prolog.decode("utf-8-sig") if b"<!DOCTYPE" in prolog else ""
        ) + "".join(level.label for level in ancestors)
        closing = "".join(f"</{self._name(level)}>" for level in reversed(ancestors))
        return SplitPoint(
            [*levels, NestingLevel(end)][len(ancestors) + 1].opened, closing, opening
        )

    def _name(self, level: NestingLevel) -> str:
        return level.label and self._NAME.match(level.label)[1]


class GmlSyntax(Syntax):
    """Split after a top-level GML block or one of its direct children.

    The lexer state is the terminator of the current string or comment.
    """

    delimiter = b"]"
    likely_states = ("", '"', "\n")

    _NEXT_BRACKET = re.compile(rb'(?:[^"#\[\]]++|"[^"]*+"|#[^\n]*+\n)*+(.?)', re.DOTALL)
    _ENDS = {b"": "", b'"': '"', b"#": "\n"}
    _OPENS_GRAPH = re.compile(r"(?<!\w)graph\s*\Z")

    def tokens(self, data: bytes, state: str) -> BlockTokens:
        positions, steps = [], []
        if (terminator_offset := data.find(state.encode())) >= 0:
            for token in self._NEXT_BRACKET.finditer(
                data, terminator_offset + len(state)
            ):
                if token[1] in self._ENDS:
                    state = self._ENDS[token[1]]
                    break
                positions.append(token.start(1))
                steps.append(1 if token[1] == b"[" else -1)
        return BlockTokens(positions, steps, [step < 0 for step in steps], state)

    def cut(
        self, levels: list[NestingLevel], end: int, text_file: LargeTextFile
    ) -> SplitPoint | None:
        root, block = [*levels, NestingLevel()][:2]
        if not block.marks:
            return SplitPoint(root.last_mark + 1)
        prefix = re.sub(
            r'"[^"]*"|#.*',
            " ",
            text_file.excerpt(root.last_mark + 1, block.opened).decode(),
        )
        in_graph = self._OPENS_GRAPH.search(prefix) is not None
        return SplitPoint(
            block.last_mark + 1,
            "]",
            "graph [" if in_graph else "other [",
            int(in_graph),
        )
