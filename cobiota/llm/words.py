"""Tokenize a batch of texts into NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """Texts split on ASCII whitespace into one flat token sequence. ``owner`` holds each token's text index."""

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_nonempty = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_nonempty).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.owner = pc.list_parent_indices(token_lists).filter(is_nonempty).to_numpy()
        self.counts = np.bincount(self.owner, minlength=len(texts))

    def total(self, vocabulary_values: pa.Array) -> np.ndarray:
        """Sum the values of each text's tokens, given one value per vocabulary entry."""
        token_values = vocabulary_values.to_numpy()[self.codes]
        return np.bincount(self.owner, token_values, len(self.counts)).astype(np.int64)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and 64-bit hash of each ``width``-token shingle. A shorter text is one shingle."""
        vocabulary_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocabulary_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary_bytes),
            np.uint64,
            len(vocabulary_bytes),
        )

        # Zero-pad each text so that shingles do not cross text boundaries.
        positions = np.arange(len(self.codes)) + self.owner * width
        padded = np.zeros(len(self.codes) + (len(self.counts) + 1) * width, np.uint64)
        padded[positions] = vocabulary_hashes[self.codes]
        hashes = np.zeros(len(padded) - width, np.uint64)
        for offset in range(width):
            hashes += padded[offset : offset + len(hashes)]
            hashes *= _MULTIPLIER

        last_start = np.cumsum(self.counts) - np.minimum(self.counts, width)
        starts = np.flatnonzero(np.arange(len(self.codes)) <= last_start[self.owner])
        return starts, hashes[positions[starts]]

    def repeated(self, width: int) -> np.ndarray:
        """Return a mask of the tokens covered by a ``width``-token shingle that repeats within the same text."""
        starts, hashes = self.shingles(width)
        codes = (
            pa.array(hashes + self.owner[starts].astype(np.uint64))
            .dictionary_encode()
            .indices.to_numpy()
        )
        starts = starts[np.bincount(codes)[codes] > 1]
        covered = np.zeros(len(self.codes), bool)
        for offset in range(width):
            covered[starts + offset] = True
        return covered
