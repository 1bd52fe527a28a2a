"""Label embeddings that place labels with similar positive and negative associations close together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobiota.functions.numbers import sign_of
from cobiota.functions.pairs import explode_both_directions
from cobiota.operators.edges import with_label, drop_self_loops
from cobiota.plans.scratch import stage
from cobiota.plans.skew import shuffled_lookup
from cobiota.schema import Rank

# Neighbours are described at coarse ranks, which recur across studies far more often than genera do.
CONTEXT_RANKS = (Rank.Phylum, Rank.Class, Rank.Family)
# One dimension per bit of the context hash.
EMBEDDING_DIM = 64


def embed_labels(edges: DataFrame, taxonomy: DataFrame, rank: Rank | str) -> DataFrame:
    """Return ``n_links`` and a unit-length ``vector`` for each ``label`` linked to a known taxon.

    A context is a neighbour's label combined with the edge sign. A label's profile holds the square root of each
    context's relative frequency. The profile is centred by subtracting the global profile, then reduced to
    64 dimensions by a random projection, which approximately preserves angles (Johnson-Lindenstrauss). The
    projection is hash-based, so no vocabulary or model has to fit on one machine. A label whose profile equals
    the global profile gets a zero vector.
    """
    directed_edges = drop_self_loops(edges).select(
        "study_id", sign_of("weight").alias("sign"), explode_both_directions()
    )
    rank_hashes = F.array(
        *[F.xxhash64(F.lit(r.name), r.column) for r in CONTEXT_RANKS]
    ).alias("kinds")
    neighbours = taxonomy.select(
        "study_id", F.col("taxon").alias("partner"), rank_hashes
    )
    labelled = with_label(
        directed_edges, taxonomy.hint("shuffle_hash"), rank, "node", "label"
    )
    counts = stage(
        shuffled_lookup(labelled, neighbours, ["study_id", "partner"])
        .select("label", "sign", F.explode("kinds").alias("kind"))
        .groupBy("label", F.xxhash64("kind", "sign").alias("context"))
        .count()
    )

    global_profile = (
        counts.groupBy("context")
        .agg(F.sum("count").alias("count"))
        .agg(_projected_profile())
        .first()[0]
    )
    labels = counts.groupBy("label").agg(
        F.expr(f"sum(count) div {len(CONTEXT_RANKS)}").alias("n_links"),
        F.zip_with(
            _projected_profile(), F.lit(global_profile), lambda x, y: F.round(x - y, 9)
        ).alias("offset"),
    )
    l2_norm = F.sqrt(F.aggregate("offset", F.lit(0.0), lambda acc, x: acc + x * x))
    vector = F.transform("offset", lambda x: F.zeroifnull(F.try_divide(x, "length")))
    return labels.withColumn("length", l2_norm).select(
        "label", "n_links", vector.alias("vector")
    )


def _projected_profile() -> Column:
    exprs = [
        f"sum(sqrt(count) * (2 * bit_get(context, {dim}) - 1)) / sqrt(sum(count))"
        for dim in range(EMBEDDING_DIM)
    ]
    return F.expr(f"array({', '.join(exprs)})")
