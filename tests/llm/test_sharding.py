import zlib
from bisect import bisect_right
from collections import defaultdict
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cobiota.llm import queries
from cobiota.llm.sharding import (
    _nulls_first_sort_key,
    _range_index,
    assign_shards,
    write_shards,
)
from tests.helpers import assert_same_rows, make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df


def shard_records(records, num_shards, **options):
    return assign_shards(
        records, num_shards, F.col("key"), F.col("id"), F.col("size"), **options
    )


def group_by_shard(rows):
    """Group rows by shard in slot order, asserting that slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_stored_documents_are_balanced_across_shards(spark, medium_dir, table):
    rows = queries.shard_documents(spark, medium_dir).collect()
    texts = [(doc["doc_id"], doc["text"].encode()) for doc in table("documents")]
    assert_same_rows(
        [row[:4] for row in rows],
        [(doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in texts],
    )
    sizes = [sum(row.size for row in shard) for shard in group_by_shard(rows).values()]
    mean = sum(sizes) / 16
    assert len(sizes) == 16 and max(
        abs(size - mean) for size in sizes
    ) <= mean / 64 + max(row.size for row in rows)


def test_splits_hot_key_and_preserves_sort_order(spark):
    rows = [
        (n, "hot" if n % 3 else f"k{n * 7919 % 1000}", 1 + n % 9) for n in range(6000)
    ]
    records = make_df(spark, "id bigint, key string, size bigint", rows)
    actual = shard_records(records, 8, ranges_per_shard=32).collect()
    shards = group_by_shard(actual)
    assert [(row.key, row.id) for shard in shards.values() for row in shard] == sorted(
        (k, n) for n, k, _ in rows
    )
    mean = sum(size for _, _, size in rows) / 8
    assert [
        sum(row.size for row in shard) for shard in shards.values()
    ] == pytest.approx([mean] * 8, rel=0.07)
    assert_same_rows(
        shard_records(records.repartition(5), 8, ranges_per_shard=32), actual
    )


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS).withColumns(
        {"range_start": F.lit("mine"), "shard": F.lit("stale")}
    )
    actual = assign_shards(
        docs, 3, F.left("text", F.lit(8)), F.col("doc_id"), F.length("text")
    )
    assert_same_rows(actual.drop("shard", "slot"), docs.drop("shard"))
    assert set(group_by_shard(actual.collect())) <= {0, 1, 2}


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    records = make_df(spark, "id bigint, key string, size bigint", [])
    assert collect_sorted_rows(shard_records(records, 4)) == []
    with pytest.raises(ValueError):
        shard_records(records, 0)


def test_written_files_are_in_slot_order(spark, tmp_path):
    records = make_df(
        spark, "id bigint, key bigint, size bigint", [(n, -n, 1) for n in range(300)]
    )
    write_shards(shard_records(records, 3), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    assert [n for file in files for n in pq.read_table(file)["id"].to_pylist()] == list(
        range(299, -1, -1)
    )


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("bigint", [-(2**63), -1, 0, 2**63 - 2, 2**63 - 1]),
        ("string", ["", "a", "a\0", "Ａ", "\U0001f9a0"]),
    ],
)
def test_vectorized_range_index_matches_row_wise_bisect(spark, kind, values):
    rows = list(product([None, *values], repeat=2))
    records = make_df(spark, f"key {kind}, tie {kind}", rows)
    key_splitters = [_nulls_first_sort_key(key, None)[:2] for key in (None, values[2])]
    for splitters in (
        [],
        key_splitters,
        sorted([*key_splitters, *(_nulls_first_sort_key(*row) for row in rows[2::13])]),
    ):
        actual = records.select(
            "*", _range_index(records, splitters, F.col("key"), F.col("tie"))
        )
        assert_same_rows(
            actual,
            [
                (*row, bisect_right(splitters, _nulls_first_sort_key(*row)))
                for row in rows
            ],
        )
