"""Hashed terms and ragged ranges as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from cobiota.llm.texts import lengths_to_offsets

RANGE_CHUNK = 1 << 17


def hash_strings(terms: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each string."""
    values = terms.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values)
    ).view(np.int64)


class TermCounts(NamedTuple):
    """Each text's sorted distinct ``terms`` in CSR layout, with their ``counts`` and text indices (``owner``)."""

    owner: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


def count_terms(
    text_indices: np.ndarray, codes: np.ndarray, hashes: np.ndarray, n_texts: int
) -> TermCounts:
    """Count term frequencies per text. Occurrence ``i`` is term ``hashes[codes[i]]`` in text ``text_indices[i]``."""
    vocabulary, inverse = np.unique(hashes, return_inverse=True)
    pair_keys, counts = np.unique(
        text_indices * len(vocabulary) + inverse[codes], return_counts=True
    )
    text_ids, term_ids = np.divmod(pair_keys, max(len(vocabulary), 1))
    return TermCounts(
        text_ids,
        vocabulary[term_ids],
        counts,
        lengths_to_offsets(np.bincount(text_ids, minlength=n_texts)),
    )


def iter_range_chunks(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand each ``[starts[i], stops[i])``, yielding (range indices, positions) in chunks of up to ``RANGE_CHUNK``."""
    ends = np.cumsum(stops - starts)
    total = ends[-1] if len(ends) else 0
    for chunk_start in range(0, total, RANGE_CHUNK):
        flat_indices = np.arange(chunk_start, min(chunk_start + RANGE_CHUNK, total))
        range_indices = np.searchsorted(ends, flat_indices, "right")
        yield range_indices, stops[range_indices] - (ends[range_indices] - flat_indices)
