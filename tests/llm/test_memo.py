import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cobiota.llm.memo import CELL_BYTES, MemoCache

SIMILAR_KEYS = [
    b"",
    b"\0",
    b"\0\0",
    b"a",
    b"a\0",
    *(b"x" * (CELL_BYTES + delta) for delta in (-2, -1, 0, 1, 256)),
]
BATCHES = st.lists(
    st.lists(st.sampled_from(SIMILAR_KEYS) | st.binary(max_size=2 * CELL_BYTES)),
    max_size=6,
)


def mirror_strings(strings):
    """Reverse each string and repeat it 0, 1 or 2 times to vary the result length."""
    return [string[::-1] * (len(string) % 3) for string in strings]


@settings(deadline=None, database=None)
@given(BATCHES, st.sampled_from([1, 3, 1000]))
def test_cached_results_match_uncached_for_any_cache_size(batches, n_buckets):
    cache = MemoCache(n_buckets)
    for batch in batches * 2:
        assert cache.results(
            pa.array(batch, pa.large_binary()), mirror_strings
        ).to_pylist() == mirror_strings(batch)


def test_only_oversized_keys_are_recomputed():
    calls = []
    cacheable_key = b"x" * (CELL_BYTES - 1)
    oversized_key = b"x" * CELL_BYTES

    def record_call(strings):
        calls.append(strings)
        return strings

    cache = MemoCache(1 << 16)
    for _ in range(2):
        cache.results(
            pa.array([b"", cacheable_key, oversized_key], pa.large_binary()),
            record_call,
        )
    assert calls == [[b"", cacheable_key, oversized_key], [oversized_key]]
