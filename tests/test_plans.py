"""Tests for physical plans: scan pruning, shuffle counts, absence of Python UDFs and skew handling."""

import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from cobiota.plans.scratch import (
    RollingCheckpoint,
    checkpoint_folder,
    scratch_scope,
    stage,
)
from cobiota.plans.skew import lookup, repeat_rows, tiled_pairs, top_per_group
from cobiota.queries import edges, sets, upkeep
from tests.helpers import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    override_settings,
)

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        sets.intersection_signed,
        sets.intersection_unsigned,
        sets.difference_signed,
        sets.difference_unsigned,
        sets.network_union,
    ],
)
def test_set_operation_shuffles_once(spark, small_dir, plan_of, query):
    assert plan_of(query(spark, small_dir)).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "query",
    [
        edges.match_edges,
        sets.intersection_fraction,
        sets.network_overlap,
        upkeep.check_foreign_keys,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    spark, small_dir, plan_of, query
):
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            "EvalPython|InArrow|InPandas|Cartesian|NestedLoop|Broadcast",
            plan_of(query(spark, small_dir)),
        )


def test_skew_join_splits_hot_key_between_aggregations(spark, plan_of):
    df = spark.range(60_000, numPartitions=8).select(
        F.least(F.col("id"), F.lit(40_000)).alias("key"), "id"
    )
    with override_settings(spark, LARGE_DATA_SETTINGS):
        result = (
            lookup(df, df.groupBy("key").count(), "key")
            .groupBy("key", "id")
            .agg(F.sum("count"))
        )
        assert len(result.collect()) == 60_000
        assert "skew=true" in plan_of(result)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_handles_null_keys_like_standard_join(spark, how):
    df = make_df(
        spark,
        "a string, b string",
        [("x", "y"), ("x", None), (None, None), ("", ""), ("z", "z")],
    )
    lookup_df = make_df(
        spark,
        "a string, b string, c int",
        [("x", "y", 1), ("x", None, 2), (None, None, 3)],
    )
    assert_same_rows(
        lookup(df, lookup_df, ["a", "b"], how), df.join(lookup_df, ["a", "b"], how)
    )


def test_top_per_group_applies_limit_before_shuffle(spark, plan_of):
    ranked = top_per_group(
        spark.range(100).withColumn("group", F.col("id") > 2), ["group"], ["id"], 2
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(ranked))


def test_tiled_pairs_generates_each_pair_once(spark):
    members = make_df(
        spark,
        "group string, item int",
        [("big", i) for i in range(30)] + [("single", 0)],
    )
    pairs = tiled_pairs(members, ["group"], "item", tile=4).select("a.item", "b.item")
    assert collect_sorted_rows(pairs) == list(combinations(range(30), 2))


def test_repeat_rows_generates_all_copies_across_batches(spark):
    df = make_df(
        spark, "name string, copies bigint", [("few", 3), ("even", 20), ("many", 25)]
    )
    assert_same_rows(repeat_rows(df, "copies", at_once=10).groupBy("name").count(), df)


def test_scratch_scope_shares_checkpoint_folder_and_cleans_up(spark):
    initial_count = len(checkpoint_folder(spark).children())
    with scratch_scope():
        assert all(
            checkpoint_folder(spark).name in path
            for path in stage(spark.range(3)).inputFiles()
        )
        checkpoint = RollingCheckpoint()
        for _ in range(3):
            checkpoint.stage(spark.range(3))
        assert len(checkpoint_folder(spark).children()) == initial_count + 2
    assert len(checkpoint_folder(spark).children()) == initial_count
