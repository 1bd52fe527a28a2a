"""Executor-side MinHash operations: shingling, signatures, LSH band keys and similarity checks."""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cobiota.llm.texts import lengths_to_offsets
from cobiota.llm.words import TokenizedTexts

SKETCH_COLUMNS = "digest binary, n_shingles bigint, buckets array<bigint>"
EVIDENCE_COLUMNS = "signature array<tinyint>, shingles array<bigint>"
VERIFICATION_MISS_RATE = 1e-8


@dataclass(frozen=True)
class MinHash:
    """Detects near duplicates: texts whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms a
    single shingle. With the default bands, a pair at exactly 80% similarity shares no band with probability 3e-6.
    Its signatures agree in fewer than ``min_agreement`` positions with probability at most ``VERIFICATION_MISS_RATE``.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 5
    seed: int = 0
    min_agreement: int = field(init=False)

    def __post_init__(self):
        n, p = self.bands * self.rows, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        object.__setattr__(
            self,
            "min_agreement",
            sum(prob <= VERIFICATION_MISS_RATE for prob in binomial_cdf),
        )

    def sketch(self, batch: pa.RecordBatch) -> dict:
        """Compute ``SKETCH_COLUMNS``: the digest and size of each text's shingle set, and one LSH key per band."""
        shingles, offsets = self._sets(batch["text"])
        weights = self._random_words(stream=2).reshape(self.bands, self.rows) | 1
        buckets = (
            self._minima(shingles, offsets).reshape(-1, self.bands, self.rows) * weights
        ).sum(axis=2)
        return {
            "digest": [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets)
            ],
            "n_shingles": np.diff(offsets),
            "buckets": _rows_as_lists(buckets.astype(np.int64)),
        }

    def evidence(self, batch: pa.RecordBatch) -> dict:
        """Compute ``EVIDENCE_COLUMNS``: the lowest byte of each MinHash value, and the full shingle set."""
        shingles, offsets = self._sets(batch["text"])
        return {
            "signature": _rows_as_lists(
                self._minima(shingles, offsets).astype(np.int8)
            ),
            "shingles": pa.ListArray.from_arrays(offsets, shingles.view(np.int64)),
        }

    def links(self, tile: pa.Table) -> pa.Table:
        """Return enough edges between ``root`` ids to connect each ``pivot`` to all its near duplicates in the tile."""
        signatures = (
            pc.list_flatten(tile["signature"]).to_numpy().reshape(len(tile), -1)
        )
        shingle_sets = [
            shingles.view(np.uint64) for shingles in tile["shingles"].to_numpy()
        ]
        roots, edges = tile["root"].to_numpy().copy(), []
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        parities = _parity_bitmaps(shingle_sets)
        for pivot in np.flatnonzero(tile["pivot"].to_numpy()):
            agreement = (signatures == signatures[pivot]).sum(axis=1)
            candidates = np.flatnonzero(
                (agreement >= self.min_agreement) & (roots != roots[pivot])
            )
            # The Hamming distance between parity bitmaps is a lower bound on the size of the symmetric difference.
            distances = np.bitwise_count(parities[candidates] ^ parities[pivot]).sum(
                axis=1, dtype=np.int64
            )
            candidates = candidates[
                (100 + self.percent) * distances
                <= (100 - self.percent) * (sizes[candidates] + sizes[pivot])
            ]
            for candidate in candidates[np.argsort(-agreement[candidates])]:
                if roots[candidate] != roots[pivot] and self._similar(
                    shingle_sets[pivot], shingle_sets[candidate]
                ):
                    edges.append((roots[pivot], roots[candidate]))
                    roots[roots == max(edges[-1])] = min(edges[-1])
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )

    def _similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = np.count_nonzero(
            left.take(np.searchsorted(left, right), mode="clip") == right
        )
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, deduplicated shingle hashes in one flat array, along with per-text offsets."""
        words = TokenizedTexts(pc.ascii_lower(texts))
        starts, hashes = words.shingles(self.shingle_words)
        text_indices = words.owner[starts]
        for start, end in pairwise(
            np.searchsorted(text_indices, np.arange(len(texts) + 1))
        ):
            hashes[start:end].sort()
        is_new = np.ones(len(hashes), bool)
        is_new[1:] = (hashes[1:] != hashes[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return hashes[is_new], lengths_to_offsets(
            np.bincount(text_indices[is_new], minlength=len(texts))
        )

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature using the universal hash family ``(a * x + b mod 2**64) >> 32``."""
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        signatures = np.zeros((len(offsets) - 1, self.bands * self.rows), np.uint64)
        hashed = np.empty_like(shingles)
        for hash_idx, (a, b) in enumerate(
            zip(self._random_words(stream=0) | 1, self._random_words(stream=1))
        ):
            np.multiply(shingles, a, out=hashed)
            hashed += b
            signatures[non_empty, hash_idx] = np.minimum.reduceat(hashed, starts)
        return signatures >> 32

    def _random_words(self, stream: int) -> np.ndarray:
        return np.random.PCG64([self.seed, stream]).random_raw(self.bands * self.rows)


def _parity_bitmaps(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Build one bitmap per shingle set, where a bit is 1 if an odd number of shingles map to it.

    Bitmaps have at least eight bits per shingle for a set of average size.
    """
    n_bits = max((8 * sum(map(len, shingle_sets)) // len(shingle_sets)).bit_length(), 6)
    counts = (
        np.bincount(
            (shingles >> np.uint64(64 - n_bits)).astype(np.int64), minlength=1 << n_bits
        )
        for shingles in shingle_sets
    )
    return np.array([np.packbits(count.astype(np.uint8) & 1) for count in counts]).view(
        np.uint64
    )


def _rows_as_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
