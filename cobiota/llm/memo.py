"""A fixed-size memoization cache with vectorized lookups, for functions that take and return short byte strings."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cobiota.llm.texts import to_binary_array, to_bytes_and_offsets, lengths_to_offsets

CELL_BYTES = 24

_BYTE_POSITIONS = np.arange(CELL_BYTES, dtype=np.uint8)
_MULTIPLIERS = np.random.PCG64(0).random_raw(CELL_BYTES // 4)


class MemoCache:
    """A two-way set-associative cache of one function's results, with ``buckets`` buckets.

    A new entry in an occupied bucket takes the second slot and is promoted on its next hit, so keys seen only once
    just evict each other. Cells store the full string, so hash collisions never cause false hits. Keys or values
    too long for a cell are not cached, so those results are recomputed every time.
    """

    def __init__(self, buckets: int):
        self._buckets = buckets
        self._keys, self._values = np.zeros((2, 2 * buckets, CELL_BYTES), np.uint8)

    def results(
        self, inputs: pa.Array, compute: Callable[[list[bytes]], list[bytes]]
    ) -> pa.Array:
        """Return the result for each of the non-null binary ``inputs``, calling ``compute`` on the cache misses."""
        keys = _encode_cells(inputs)
        first_slots = (
            (keys.view(np.uint32) @ _MULTIPLIERS >> 32).astype(np.int64)
            % self._buckets
            * 2
        )
        in_first = self._holds(first_slots, keys)
        in_second = self._holds(first_slots + 1, keys)
        is_hit = in_first | in_second
        cached = _decode_cells(
            self._values.take((first_slots + in_second)[is_hit], axis=0)
        )
        computed = pa.array(
            compute(inputs.filter(~is_hit).to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        self._promote(first_slots[in_second])
        self._admit(first_slots[~is_hit], keys[~is_hit], _encode_cells(computed))
        result_indices = (
            np.where(is_hit, np.cumsum(is_hit), len(cached) + np.cumsum(~is_hit)) - 1
        )
        return pa.concat_arrays([cached, computed]).take(result_indices)

    def _holds(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return (_as_scalars(self._keys.take(slots, axis=0)) == _as_scalars(keys)) & (
            keys[:, -1] > 0
        )

    def _promote(self, first_slots: np.ndarray) -> None:
        for cells in (self._keys, self._values):
            cells[first_slots], cells[first_slots + 1] = (
                cells[first_slots + 1],
                cells[first_slots],
            )

    def _admit(
        self, first_slots: np.ndarray, keys: np.ndarray, values: np.ndarray
    ) -> None:
        cacheable = np.flatnonzero((keys[:, -1] > 0) & (values[:, -1] > 0))
        first_slots, unique_indices = np.unique(
            first_slots[cacheable], return_index=True
        )
        slots = first_slots + (self._keys[first_slots, -1] > 0)
        self._keys[slots], self._values[slots] = (
            keys[cacheable[unique_indices]],
            values[cacheable[unique_indices]],
        )


def _encode_cells(strings: pa.Array) -> np.ndarray:
    """Encode each string as a zero-padded cell. The last byte is the length plus one, or 0 if it does not fit."""
    lengths = pc.binary_length(strings).to_numpy()
    fits = lengths < CELL_BYTES
    cells = np.zeros((len(strings), CELL_BYTES), np.uint8)
    cells[_BYTE_POSITIONS < (lengths * fits).astype(np.uint8)[:, None]] = (
        to_bytes_and_offsets(strings.filter(fits))[0]
    )
    cells[:, -1] = (lengths + 1) * fits
    return cells


def _decode_cells(cells: np.ndarray) -> pa.Array:
    lengths = cells[:, -1] - 1
    return to_binary_array(
        cells[_BYTE_POSITIONS < lengths[:, None]], lengths_to_offsets(lengths)
    )


def _as_scalars(cells: np.ndarray) -> np.ndarray:
    return cells.view(f"S{CELL_BYTES}").ravel()
