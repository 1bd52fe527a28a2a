"""A tokenizer with a per-word cache and boundary repair for independently encoded chunks.

Texts are UTF-8 ``bytes``. Token ids are also packed into ``bytes``, which are cheap to slice and compare.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cobiota.llm.memo import MemoCache
from cobiota.llm.texts import to_binary_array, to_bytes_and_offsets, lengths_to_offsets

WORD_CACHE_SIZE = 1 << 20
INITIAL_CONTEXT_BYTES = 24

_PROBE_TEXT = (
    "The cat's  of the 1024 a b,\n\nin the\nÉté (it is) é ́x \t y  z.\n1 2 ".encode()
)


class Chunk(NamedTuple):
    text: bytes
    ids: bytes


class BoundaryPatch(NamedTuple):
    """Replacement ids for the last ``left`` bytes of a chunk's ids and the first ``right`` bytes of the next's."""

    left: int
    ids: bytes
    right: int


class Codec:
    """Encode and decode like the ``tokenizers`` tokenizer in ``definition``, without adding special tokens."""

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )
        self._id_type = np.min_scalar_type(max(id_to_token))
        self._memo = MemoCache(buckets=WORD_CACHE_SIZE // 2)

        # A word starts at a space or line feed followed by a byte that cannot begin whitespace or an added token.
        # Most tokenizers never merge across this boundary; the probe texts check whether this one does.
        added_tokens = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        first_bytes = re.escape(bytes({token[0] for token in added_tokens}))
        self._word_start = re.compile(
            rb"[ \n](?=[^\x00-\x20\xc2\xe1-\xe3" + first_bytes + b"])"
        )
        self._starts_word = np.array(
            [bool(self._word_start.match(bytes([0x20, byte]))) for byte in range(256)]
        )
        probes = [_PROBE_TEXT, *(b"a\n\n" + token + b" b" for token in added_tokens)]
        has_pre_tokenizer = self._tokenizer.pre_tokenizer is not None
        self._words_are_independent = has_pre_tokenizer and self._by_word(
            probes
        ) == self._whole(probes)

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each text as packed token ids."""
        return (
            self._by_word(texts) if self._words_are_independent else self._whole(texts)
        )

    def unpack(self, packed: Sequence[bytes]) -> pa.ListArray:
        """Convert packed token ids to lists of integers."""
        offsets = (
            lengths_to_offsets([len(ids) for ids in packed]) // self._id_type.itemsize
        )
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), self._id_type).astype(np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, keeping special tokens."""
        if self._tokenizer.decoder is not None:
            return pa.array(
                self._tokenizer.decode_batch(
                    ids.to_pylist(), skip_special_tokens=False
                ),
                pa.string(),
            )
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._tokens.take(ids.flatten())), " "
        )

    def stitch(self, documents: Sequence[Sequence[Chunk]]) -> list[bytes]:
        """Merge each document's chunks into packed ids, re-encoding it in full if a boundary cannot be repaired."""
        patches = iter(
            self._repair(
                [boundary for chunks in documents for boundary in pairwise(chunks)]
            )
        )
        stitched = []
        empty_patch = BoundaryPatch(0, b"", 0)
        for chunks in documents:
            doc_patches = [
                empty_patch,
                *islice(patches, max(len(chunks) - 1, 0)),
                empty_patch,
            ]
            if None in doc_patches:
                stitched += self.encode([b"".join(chunk.text for chunk in chunks)])
                continue
            parts = (
                chunk.ids[before.right : len(chunk.ids) - after.left] + after.ids
                for chunk, (before, after) in zip(chunks, pairwise(doc_patches))
            )
            stitched.append(b"".join(parts))
        return stitched

    def _repair(
        self, boundaries: Sequence[tuple[Chunk, Chunk]]
    ) -> list[BoundaryPatch | None]:
        """Re-encode a window around each boundary, doubling it until the tokens at both ends match the chunks'."""
        patches: list[BoundaryPatch | None] = [None] * len(boundaries)
        pending, width, id_size = (
            range(len(boundaries)),
            INITIAL_CONTEXT_BYTES,
            self._id_type.itemsize,
        )
        while pending := [
            i
            for i in pending
            if not patches[i] and 2 * width <= min(len(c.text) for c in boundaries[i])
        ]:
            contexts = {
                i: context
                for i in pending
                if (context := self._context(*boundaries[i], width))
            }
            texts = [
                text
                for tail, head in contexts.values()
                for text in (tail, head, tail + head)
            ]
            encoded = iter(self.encode(texts))
            for i, tail, head, combined in zip(contexts, encoded, encoded, encoded):
                left, right = boundaries[i]
                is_aligned = (
                    tail
                    and head
                    and left.ids.endswith(tail)
                    and right.ids.startswith(head)
                )
                if (
                    is_aligned
                    and combined[:id_size] == tail[:id_size]
                    and combined[-id_size:] == head[-id_size:]
                ):
                    patches[i] = BoundaryPatch(len(tail), combined, len(head))
            width *= 2
        return patches

    def _context(
        self, left: Chunk, right: Chunk, width: int
    ) -> tuple[bytes, bytes] | None:
        """Return up to ``width`` bytes on each side of a chunk boundary, trimmed to word boundaries."""
        start_match = self._word_start.search(left.text, len(left.text) - width)
        end_match = self._word_start.search(right.text, width // 4, width)
        return (
            (left.text[start_match.start() :], right.text[: end_match.start()])
            if start_match and end_match
            else None
        )

    def _whole(self, texts: Sequence[bytes]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        return [
            np.array(encoding.ids, self._id_type).tobytes() for encoding in encodings
        ]

    def _by_word(self, texts: Sequence[bytes]) -> list[bytes]:
        data, offsets = to_bytes_and_offsets(pa.array(texts, pa.large_binary()))
        is_start = np.zeros(len(data) + 1, bool)
        is_start[: len(data[1:])] = (
            (data[:-1] == 0x20) | (data[:-1] == 0x0A)
        ) & self._starts_word[data[1:]]
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        words = to_binary_array(data, starts).dictionary_encode()
        ids, id_offsets = to_bytes_and_offsets(
            self._memo.results(words.dictionary, self._whole).take(words.indices)
        )
        return [
            ids[start:end].tobytes()
            for start, end in pairwise(
                id_offsets[np.searchsorted(starts, offsets)].tolist()
            )
        ]
