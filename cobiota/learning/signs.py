"""Edge sign prediction: infer from their lineages whether two linked taxa co-occur or exclude each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobiota.functions.hashing import assign_train_test_split
from cobiota.functions.numbers import sign_of
from cobiota.operators.edges import ENDS, drop_self_loops
from cobiota.plans.scratch import stage
from cobiota.plans.skew import repartition_by_row_count, lookup, shuffled_lookup
from cobiota.schema import Rank

SIGN_RANKS = (Rank.Phylum, Rank.Class, Rank.Order, Rank.Family, Rank.Genus)
# Smoothing pseudocount: a label pair needs this many training links to weigh as much as its parent rank's estimate.
PRIOR_WEIGHT = 10


def predict_edge_signs(edges: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return the majority ``sign``, the ``split`` and the sign ``predicted`` from lineage per study and linked pair.

    The model is the mean training sign of each label pair at every rank, shrunk towards the parent rank's
    estimate, and is fitted in a single aggregation. A pair is predicted positive if its estimate is at least the
    global training mean, which treats both signs equally regardless of class imbalance.
    """
    majority_sign = F.nullif(sign_of(F.sum(sign_of("weight"))), F.lit(0)).alias("sign")
    links = drop_self_loops(edges).filter(F.col("study_id").isNotNull())
    pairs = (
        repartition_by_row_count(links, edges.count(), "study_id", *ENDS)
        .groupBy("study_id", *ENDS)
        .agg(majority_sign)
    )
    for end in ENDS:
        lineage = F.array(*[F.xxhash64(rank.column) for rank in SIGN_RANKS]).alias(
            f"{end}_lineage"
        )
        lineages = taxonomy.select("study_id", F.col("taxon").alias(end), lineage)
        pairs = shuffled_lookup(pairs, lineages, ["study_id", end], "left")

    def build_context_key(depth: int) -> Column:
        prefix_hashes = [
            F.xxhash64(F.slice(f"{end}_lineage", 1, depth + 1)) for end in ENDS
        ]
        return F.xxhash64(
            F.lit(depth), F.least(*prefix_hashes), F.greatest(*prefix_hashes)
        )

    contexts = {
        f"context_{depth}": build_context_key(depth) for depth in range(len(SIGN_RANKS))
    }
    split = assign_train_test_split(F.col("sign"), F.concat_ws("|", *ENDS))
    pairs = stage(
        pairs.withColumns({**contexts, "split": split}).drop(
            "source_lineage", "target_lineage"
        )
    )

    training = pairs.filter(F.col("split") == "train")
    global_mean = training.agg(F.zeroifnull(F.avg("sign"))).first()[0]
    context_signs = training.select(
        F.posexplode(F.array(*contexts)).alias("depth", "context"), "sign"
    )
    context_stats = stage(
        context_signs.groupBy("depth", "context").agg(F.sum("sign"), F.count("*"))
    )
    # The finest context determines the others, so score each distinct lineage pair once and join back on that key.
    lineage_pairs = pairs.select(*contexts).distinct()
    finest_key = list(contexts)[-1]
    estimate = F.lit(global_mean)
    for depth, name in enumerate(contexts):
        depth_stats = context_stats.filter(F.col("depth") == depth).drop("depth")
        lineage_pairs = shuffled_lookup(
            lineage_pairs,
            depth_stats.toDF(name, f"{name}_sum", f"{name}_count"),
            name,
            "left",
        )
        estimate = (F.zeroifnull(f"{name}_sum") + PRIOR_WEIGHT * estimate) / (
            F.zeroifnull(f"{name}_count") + PRIOR_WEIGHT
        )
    predictions = lineage_pairs.select(
        finest_key, F.when(estimate >= global_mean, 1).otherwise(-1).alias("predicted")
    )
    return shuffled_lookup(pairs, predictions, finest_key).select(
        "study_id", *ENDS, "sign", "split", "predicted"
    )
