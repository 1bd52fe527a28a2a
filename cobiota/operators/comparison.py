"""Cross-network comparison reports. The input is canonical edges with ``study_id``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobiota.functions.numbers import sign_of
from cobiota.operators.edges import ENDS, map_edges_to_rank, drop_self_loops
from cobiota.operators.sets import edge_support
from cobiota.plans.scratch import stage
from cobiota.plans.skew import lookup
from cobiota.schema import Rank

# HyperLogLog with 2^14 registers: a standard error of 0.8% using at most 16 KB per sketch.
SKETCH_PRECISION = 14


def support_spectrum(edges: DataFrame) -> DataFrame:
    """Count the signed pairs with exactly and at least each support value, per study."""
    pair_support = edge_support(
        edges.filter(F.col("study_id").isNotNull()),
        within=["study_id"],
        provenance=False,
    )
    spectrum = pair_support.groupBy("study_id", "support").agg(
        F.count("*").alias("n_exactly")
    )
    # A study with n rows has fewer than sqrt(2n) + 1 distinct support values, which bounds the window partition size.
    study_window = Window.partitionBy("study_id")
    cumulative_count = F.sum("n_exactly").over(study_window.orderBy(F.desc("support")))
    return spectrum.withColumns(
        {
            "n_at_least": cumulative_count,
            "share": cumulative_count / F.sum("n_exactly").over(study_window),
        }
    )


def sign_conflicts(edges: DataFrame) -> DataFrame:
    """Return the pairs reported with both positive and negative weights, with their network and study counts."""
    per_network = (
        edges.filter(F.col("weight") != 0)
        .groupBy(*ENDS, "study_id", "network_id")
        .agg(F.min("weight").alias("low"), F.max("weight").alias("high"))
    )
    has_positive = F.col("high") > 0
    has_negative = F.col("low") < 0
    pairs = per_network.groupBy(*ENDS).agg(
        F.count_if(has_positive).alias("n_positive"),
        F.count_if(has_negative).alias("n_negative"),
        F.count_if(has_positive & has_negative).alias("n_both"),
        F.count_distinct("study_id").alias("n_studies"),
        F.min("low").alias("min_weight"),
        F.max("high").alias("max_weight"),
    )
    return pairs.filter((F.col("min_weight") < 0) & (F.col("max_weight") > 0))


def habitat_specific_links(
    edges: DataFrame, study_habitats: DataFrame, min_studies: int = 2
) -> DataFrame:
    """Return the pairs linked in at least ``min_studies`` studies of one habitat and in no other habitat."""
    links = lookup(drop_self_loops(edges), study_habitats, "study_id")
    pairs = (
        links.select(*ENDS, "study_id", "habitat")
        .distinct()
        .groupBy(*ENDS)
        .agg(
            F.min("habitat").alias("habitat"),
            F.max("habitat").alias("last"),
            F.count("*").alias("n_studies"),
        )
    )
    return pairs.filter(
        (F.col("habitat") == F.col("last")) & (F.col("n_studies") >= min_studies)
    ).drop("last")


def label_consensus(
    edges: DataFrame, taxonomy: DataFrame, rank: Rank | str, min_studies: int = 2
) -> DataFrame:
    """Return the signed links between labels that recur across studies, regardless of each study's taxon ids."""
    link_key = ["label_a", "label_b", "sign"]
    labelled_edges = map_edges_to_rank(edges, taxonomy, rank).withColumn(
        "sign", sign_of("weight")
    )
    per_network = labelled_edges.groupBy(*link_key, "study_id", "network_id").count()
    links = per_network.groupBy(*link_key).agg(
        F.count_distinct("study_id").alias("n_studies"),
        F.count("*").alias("n_networks"),
        F.sum("count").alias("n_edges"),
    )
    return links.filter(F.col("n_studies") >= min_studies)


def frequent_label_links(
    edges: DataFrame, taxonomy: DataFrame, rank: Rank | str, min_share: float
) -> DataFrame:
    """Return the label pairs that account for at least ``min_share`` of all labelled edges.

    The counts are exact: partial aggregation shuffles one row per task and label pair, as cheap as merging sketches.
    """
    pair_counts = stage(
        map_edges_to_rank(edges, taxonomy, rank)
        .groupBy("label_a", "label_b")
        .agg(F.count("*").alias("n_edges"))
    )
    with_total = pair_counts.withColumn(
        "n_total", pair_counts.agg(F.sum("n_edges")).scalar()
    )
    return with_total.filter(F.col("n_edges") / F.col("n_total") >= min_share)


def approx_union_size(edges: DataFrame) -> DataFrame:
    """Estimate the distinct pair and node counts of the union network, per study and overall, in a single scan.

    Only fixed-size sketches are shuffled, and the overall estimate comes from merging the per-study sketches.
    """

    def build_sketch(*columns: str) -> Column:
        return F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_PRECISION)

    per_study = stage(
        edges.groupBy("study_id").agg(
            F.count("*").alias("n_rows"),
            build_sketch(*ENDS).alias("pairs"),
            F.hll_union(build_sketch("source"), build_sketch("target")).alias("nodes"),
        )
    )
    overall = per_study.agg(
        F.lit(None).cast("string").alias("study_id"),
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        F.hll_union_agg("pairs").alias("pairs"),
        F.hll_union_agg("nodes").alias("nodes"),
    )
    return (
        per_study.filter(F.col("study_id").isNotNull())
        .union(overall)
        .select(
            F.when(F.col("study_id").isNull(), "all").otherwise("study").alias("scope"),
            "study_id",
            "n_rows",
            F.hll_sketch_estimate("pairs").alias("n_pairs"),
            F.hll_sketch_estimate("nodes").alias("n_nodes"),
        )
    )


def approx_weight_quantiles(
    edges: DataFrame, quantiles: Mapping[str, float], accuracy: int = 1000
) -> DataFrame:
    """Estimate quantiles of each network's absolute weights, with a relative rank error of at most ``1 / accuracy``."""
    summaries = (
        edges.filter(F.col("weight").isNotNull())
        .groupBy("network_id")
        .agg(
            F.count("*").alias("n_weights"),
            F.percentile_approx(
                F.abs("weight"), list(quantiles.values()), accuracy
            ).alias("found"),
        )
    )
    return summaries.withColumns(
        {name: F.col("found")[i] for i, name in enumerate(quantiles)}
    ).drop("found")
