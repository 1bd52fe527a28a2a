"""A size-bounded Bloom filter for dropping texts with no join match before the shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BIT_FIELDS = (0, 6, 12)
_WORD_FIELD = 18


class HashBloomFilter:
    """Bloom filter built from a staged, single-column DataFrame of 64-bit hashes.

    Uses four bytes per hash, up to ``max_bytes``. Beyond that the false positive rate rises, which only affects
    performance. There are no false negatives.
    """

    def __init__(self, hashes: DataFrame, max_bytes: int = 64 << 20):
        n_words = min(hashes.count() // 2 + 1, max_bytes // 8)
        word_index = F.shiftrightunsigned("hash", _WORD_FIELD) % n_words
        mask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
                for shift in _BIT_FIELDS
            )
        )
        word_masks = (
            hashes.toDF("hash")
            .groupBy(word_index.alias("word"))
            .agg(F.bit_or(mask).alias("bits"))
            .toArrow()
        )
        words = np.zeros(n_words, np.int64)
        words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
        self._words = hashes.sparkSession.sparkContext.broadcast(words.view(np.uint64))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the ``hashes`` that may be in the filter. For use inside tasks."""
        words, hashes = self._words.value, hashes.view(np.uint64)
        masks = np.bitwise_or.reduce(
            [np.uint64(1) << (hashes >> shift & 63) for shift in _BIT_FIELDS]
        )
        return words[(hashes >> _WORD_FIELD) % len(words)] & masks == masks

    def passes(self, hash_value: Column) -> Column:
        """Return a boolean column that is true where ``hash_value`` may be in the filter."""

        def might_contain(hashes: pa.Array) -> pa.Array:
            return pa.array(self.passing(hashes.to_numpy()))

        return F.arrow_udf(might_contain, "boolean")(hash_value)
