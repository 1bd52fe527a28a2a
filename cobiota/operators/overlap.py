"""Measure the overlap between networks, treating each as a set of distinct node pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobiota.functions.bits import bitmap_word_agg, explode_bitmap, bitmap_word_index
from cobiota.functions.hashing import explode_buckets, hash_bucket, bucket_count
from cobiota.functions.pairs import explode_endpoints, ordered_pair
from cobiota.operators.edges import EDGE_KEY, ENDS
from cobiota.plans.scratch import stage
from cobiota.plans.skew import force_repartition, lookup, tiled_pairs

_NETWORK_PAIR_KEY = ["network_a", "network_b"]
_COPIES_PER_SLOT = 100


def network_overlap(edges: DataFrame, networks: DataFrame) -> DataFrame:
    """Return shared and exclusive node pair counts and the Jaccard index for every pair of networks in a study.

    The output has one row per network pair, but the edges are never self-joined. Each study's networks are
    numbered, and the networks containing each node pair are encoded as a bitmap of 64-bit words.
    Node pairs with the same words are counted together, so only distinct bit patterns are decoded.
    """
    study_networks = networks.select("network_id", "study_id").dropna()
    # Each window partition holds only one study's network IDs, roughly the square root of its output row count.
    network_index = (
        F.row_number().over(Window.partitionBy("study_id").orderBy("network_id")) - 1
    )
    indexed_networks = stage(study_networks.withColumn("number", network_index))

    indexed_edges = lookup(
        edges.select(*EDGE_KEY).withColumns(ordered_pair()),
        indexed_networks,
        "network_id",
    )
    words = stage(
        indexed_edges.groupBy("study_id", *ENDS, bitmap_word_index("number")).agg(
            bitmap_word_agg("number")
        )
    )
    word = F.struct("word", "bits")
    same_word_pairs = words.select("study_id", word.alias("a"), word.alias("b"))
    cross_word_pairs = tiled_pairs(words, ["study_id", *ENDS], "word").drop(*ENDS)
    pattern_counts = (
        same_word_pairs.union(cross_word_pairs).groupBy("study_id", "a", "b").count()
    )
    shared_counts = stage(
        force_repartition(pattern_counts, "study_id", "a", "b")
        .withColumn("number_a", explode_bitmap("a.word", "a.bits"))
        .withColumn("number_b", explode_bitmap("b.word", "b.bits"))
        .filter(F.col("number_a") <= F.col("number_b"))
        .groupBy("study_id", "number_a", "number_b")
        .agg(F.sum("count").alias("n_shared"))
    )

    sizes = shared_counts.filter("number_a = number_b").selectExpr(
        "study_id", "number_a AS number", "n_shared AS size"
    )
    networks_with_size = indexed_networks.join(
        sizes, ["study_id", "number"], "left"
    ).fillna(0, ["size"])
    network_pairs = tiled_pairs(networks_with_size, ["study_id"], "number").withColumns(
        {f"number_{side}": F.col(f"{side}.number") for side in "ab"}
    )
    n_shared = F.zeroifnull("n_shared")
    size_a = F.col("a.size")
    size_b = F.col("b.size")
    return network_pairs.join(
        shared_counts, ["study_id", "number_a", "number_b"], "left"
    ).select(
        "study_id",
        F.col("a.network_id").alias("network_a"),
        F.col("b.network_id").alias("network_b"),
        n_shared.alias("n_shared"),
        (size_a - n_shared).alias("n_only_a"),
        (size_b - n_shared).alias("n_only_b"),
        _jaccard(n_shared, size_a, size_b),
    )


def _jaccard(n_shared: Column, size_a: Column, size_b: Column) -> Column:
    return F.try_divide(n_shared, size_a + size_b - n_shared).alias("jaccard")


def similar_networks(
    edges: DataFrame, min_jaccard: float = 0.8, bands: int = 18, band_width: int = 5
) -> DataFrame:
    """Find near-duplicate networks across all the given canonical edges and return their exact overlap.

    Candidates are generated with MinHash LSH banding and then verified exactly. A pair of networks with
    Jaccard index J is missed with probability ``(1 - J ** band_width) ** bands``, which is under 0.1%
    at the defaults. Networks with identical edge sets are never missed, and only one representative is compared.
    """
    pairs = stage(edges.select(*EDGE_KEY).distinct())
    sketches = stage(_minhash_sketches(pairs, bands, band_width))
    representatives = stage(
        sketches.groupBy("fingerprint", "size", "bands").agg(
            F.min("network_id").alias("network_id"),
            bucket_count(F.count("*"), _COPIES_PER_SLOT).alias("slots"),
        )
    )

    size_a, size_b = F.col("a.size"), F.col("b.size")
    id_columns = {f"network_{side}": F.col(f"{side}.network_id") for side in "ab"}
    banded = representatives.withColumn("bands", F.explode("bands"))
    collisions = tiled_pairs(banded, ["bands"], "network_id").drop("bands")
    passes_size_filter = (
        F.least(size_a, size_b) / F.greatest(size_a, size_b) >= min_jaccard
    )
    candidates = stage(
        collisions.filter(passes_size_filter).distinct().withColumns(id_columns)
    )

    overlaps = candidates.join(
        _count_shared_pairs(candidates.select(*_NETWORK_PAIR_KEY), pairs),
        _NETWORK_PAIR_KEY,
    )
    matches = overlaps.select(
        "a", "b", "n_shared", _jaccard(F.col("n_shared"), size_a, size_b)
    )
    matches = _expand_to_duplicates(
        matches.filter(F.col("jaccard") >= min_jaccard), sketches, representatives
    )
    identical = tiled_pairs(sketches.drop("bands"), ["fingerprint"], "network_id")
    identical = identical.withColumns(
        {**id_columns, "n_shared": size_a, "jaccard": F.lit(1.0)}
    )
    columns = [*_NETWORK_PAIR_KEY, "n_shared", "jaccard"]
    return matches.select(*columns).union(identical.select(*columns))


def _minhash_sketches(pairs: DataFrame, bands: int, band_width: int) -> DataFrame:
    """Compute each network's ``size``, its LSH keys (``bands``) and a ``fingerprint`` of its full edge set."""
    min_hashes = [
        f"min(xxhash64(element, {seed}))" for seed in range(bands * band_width)
    ]
    band_keys = [
        F.expr(f"xxhash64({band}, {', '.join(min_hashes[band::bands])})")
        for band in range(bands)
    ]
    # Two independent 64-bit XOR checksums plus the size identify a set of distinct pairs.
    fingerprint = F.struct(
        F.bit_xor("element"),
        F.bit_xor(F.xxhash64(F.lit(1), "target", "source")),
        F.count("*"),
    )
    elements = pairs.withColumn("element", F.xxhash64(*ENDS)).groupBy("network_id")
    return elements.agg(
        F.count("*").alias("size"),
        F.array(*band_keys).alias("bands"),
        fingerprint.alias("fingerprint"),
    )


def _expand_to_duplicates(
    matches: DataFrame, sketches: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Expand each match to the exact duplicates of both networks, salting large duplicate groups to avoid skew."""
    duplicates = lookup(
        sketches, representatives.select("fingerprint", "slots"), "fingerprint"
    )
    duplicates = duplicates.select(
        "fingerprint",
        hash_bucket(F.col("slots"), "network_id").alias("slot"),
        "network_id",
    )
    for side in "ab":
        matches = matches.withColumn("fingerprint", F.col(side).fingerprint)
        salted = matches.withColumn("slot", explode_buckets(F.col(side).slots))
        matches = force_repartition(salted, "fingerprint", "slot").join(
            duplicates, ["fingerprint", "slot"]
        )
        matches = matches.withColumnRenamed("network_id", f"network_{side}")
    return matches.withColumns(ordered_pair(*_NETWORK_PAIR_KEY))


def _count_shared_pairs(candidates: DataFrame, pairs: DataFrame) -> DataFrame:
    network_ids = candidates.select(
        explode_endpoints(*_NETWORK_PAIR_KEY).alias("network_id")
    ).distinct()
    candidate_edges = lookup(pairs, network_ids, "network_id", "left_semi")
    edges_a = lookup(
        candidate_edges.withColumnRenamed("network_id", "network_a"),
        candidates,
        "network_a",
    )
    shared_edges = lookup(
        edges_a,
        candidate_edges.withColumnRenamed("network_id", "network_b"),
        ["network_b", *ENDS],
        "left_semi",
    )
    return shared_edges.groupBy(*_NETWORK_PAIR_KEY).agg(F.count("*").alias("n_shared"))
