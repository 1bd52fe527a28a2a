"""A trie of words keyed by letter group counts, self-joined to find candidate pairs at edit distance one.

A single edit adds at most one letter and removes at most one. Along the paths of two such words, one count may
therefore be higher by one and another lower by one, while all other counts are equal.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cobiota.llm.terms import iter_range_chunks
from cobiota.llm.texts import lengths_to_offsets

# A letter's group is its code point modulo this value, so a to z all map to distinct groups.
LETTER_GROUPS = 32

_UNSPENT, _SURPLUS_SPENT = 0, 1

Pairs = tuple[np.ndarray, np.ndarray]


class LetterTrie:
    """A trie that branches on ``roots`` at level 0 and on the count of group ``groups[i - 1]`` at level ``i``.

    Words with different roots are never compared. Words are sorted by path, so each node is a contiguous range of
    words and its children are a contiguous range of nodes.
    """

    def __init__(self, words: pa.Array, roots: np.ndarray, groups: Sequence[int]):
        self._lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self._offsets = lengths_to_offsets(self._lengths)
        code_points = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
        )
        word_indices = np.repeat(np.arange(len(words)), self._lengths)
        flat_indices = code_points % LETTER_GROUPS * np.int64(len(words)) + word_indices
        counts = np.bincount(flat_indices, minlength=LETTER_GROUPS * len(words))
        paths = np.vstack([roots, counts.reshape(LETTER_GROUPS, -1)[list(groups)]])

        self._words = np.lexsort(paths[::-1])
        is_node_start = np.arange(len(words)) == 0
        self._first_word = []
        self._count = []
        for level in paths:
            values = level[self._words]
            is_node_start[1:] |= values[1:] != values[:-1]
            self._first_word.append(
                np.append(np.flatnonzero(is_node_start), len(words))
            )
            self._count.append(values[is_node_start])
        self._first_child = list(
            map(np.searchsorted, self._first_word[1:], self._first_word)
        )

        # Cumulative sums give the hash of any word's prefix or suffix with a single subtraction.
        salts = np.random.default_rng(0).integers(1 << 63, size=self._lengths.max() + 1)
        char_positions = np.arange(len(code_points)) - self._offsets[word_indices]
        self._heads = lengths_to_offsets(code_points * salts[char_positions + 1])
        self._tails = lengths_to_offsets(
            code_points * salts[self._lengths[word_indices] - char_positions]
        )
        self._leaf_salt = salts[0]

    def candidates(self, is_replica: np.ndarray, routed_levels: int) -> Iterator[Pairs]:
        """Yield distinct pairs of word indices, covering all same-root pairs at edit distance one.

        Replicated words whose paths match on the first ``routed_levels`` counts are not paired here, because they
        are compared in their primary partition.
        """
        leaf_offsets = self._first_word[-1]
        word_leaves = np.repeat(np.arange(len(leaf_offsets) - 1), np.diff(leaf_offsets))
        half_hashes = self._halves(self._words, word_leaves)
        hash_indexes = [
            (order := np.argsort(keys), keys[order]) for keys in half_hashes
        ]
        is_replica_node = is_replica[self._words[self._first_word[routed_levels][:-1]]]

        roots = np.arange(len(self._count[0]))
        for larger, smaller in self._descend(
            0,
            roots,
            roots,
            np.zeros(len(roots), np.int8),
            {routed_levels: is_replica_node},
        ):
            for pair, probes in iter_range_chunks(
                leaf_offsets[larger], leaf_offsets[larger + 1]
            ):
                prefix_hashes, suffix_hashes = self._halves(
                    self._words[probes], smaller[pair]
                )
                for keys, (order, sorted_keys) in zip(
                    (prefix_hashes, suffix_hashes), hash_indexes
                ):
                    for probe, hits in iter_range_chunks(
                        np.searchsorted(sorted_keys, keys),
                        np.searchsorted(sorted_keys, keys, "right"),
                    ):
                        a, b = probes[probe], order[hits]
                        is_new = (a > b) & (
                            (keys is prefix_hashes)
                            | (prefix_hashes[probe] != half_hashes[0][b])
                        )
                        yield self._words[a[is_new]], self._words[b[is_new]]

    def _descend(
        self,
        level: int,
        a: np.ndarray,
        b: np.ndarray,
        edit_states: np.ndarray,
        prune_masks: dict[int, np.ndarray],
    ) -> Iterator[Pairs]:
        """Traverse the node pairs depth first, yielding leaf pairs within the edit budget in bounded batches.

        ``a`` must take its +1 count difference before its -1, so each unordered pair of leaves is visited once.
        """
        if level in prune_masks:
            keep_mask = (edit_states != _UNSPENT) | ~prune_masks[level][a]
            a = a[keep_mask]
            b = b[keep_mask]
            edit_states = edit_states[keep_mask]
        if level == len(self._first_child):
            yield a, b
            return
        child_offsets = self._first_child[level]
        counts = self._count[level + 1]
        for pair, children_a in iter_range_chunks(
            child_offsets[a], child_offsets[a + 1]
        ):
            for child, next_b in iter_range_chunks(
                child_offsets[b[pair]], child_offsets[b[pair] + 1]
            ):
                next_a = children_a[child]
                state = edit_states[pair[child]]
                count_diff = counts[next_a] - counts[next_b]
                uses_budget = ((count_diff == 1) & (state == _UNSPENT)) | (
                    (count_diff == -1) & (state == _SURPLUS_SPENT)
                )
                valid = np.flatnonzero(uses_budget | (count_diff == 0))
                yield from self._descend(
                    level + 1,
                    next_a[valid],
                    next_b[valid],
                    (state + uses_budget)[valid],
                    prune_masks,
                )

    def _halves(self, word_indices: np.ndarray, leaves: np.ndarray) -> Pairs:
        """Return leaf-salted hashes of each word's prefix and suffix, sized to the two halves of the leaf's words.

        An edit changes at most one half. Looking up by half avoids an all-pairs comparison in a leaf of many anagrams.
        """
        length = self._lengths[self._words[self._first_word[-1][leaves]]]
        start = self._offsets[word_indices]
        stop = self._offsets[word_indices + 1]
        salt = leaves * self._leaf_salt
        prefix_hash = self._heads[start + length // 2] - self._heads[start]
        suffix_hash = self._tails[stop] - self._tails[stop - (length - length // 2)]
        return prefix_hash + salt, suffix_hash + salt
