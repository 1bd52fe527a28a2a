"""Cluster near-duplicate documents with MinHash locality-sensitive hashing (LSH).

Identical shingle sets are deduplicated into one node, and nodes that share a band go into the same bucket. To avoid
all-pairs comparison, each node is first compared with a single pivot, which resolves a group of near-identical
documents of any size in linear time. For buckets that still span several connected components, an exact overlap
bound prunes most members. The rest are rebucketed by component or, if those buckets are too large, by their rarest
shingles. Nodes outside a bucket's largest component are then used as pivots and removed, in batches of increasing
size, until the bucket spans one component. This gives the same components as comparing all pairs in every bucket.

Members are compared with pivots in tiles of bounded size. A pair must pass a signature check and an exact bound
before it is verified against the full shingle sets. Each tile emits only edges that connect two components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cobiota.functions.hashing import hash_bucket, bucket_count
from cobiota.llm.minhash import EVIDENCE_COLUMNS, SKETCH_COLUMNS, MinHash
from cobiota.llm.sieve import HashBloomFilter
from cobiota.llm.stars import star_components
from cobiota.llm.texts import (
    column,
    with_document_keys,
    map_slices,
    unique_column_name,
    sanitize_text,
)
from cobiota.plans.scratch import stage_with_metric, stage, stage_and_clean_up
from cobiota.plans.skew import force_repartition, lookup

FIRST_PIVOTS = 256
PIVOT_GROWTH = 16
TILE_SETS = 128
TILE_SHINGLES = 1 << 20
# Finding the rarest shingles of a set shuffles about as much data as replicating it to this many tiles.
REBUCKET_COST_FACTOR = 8


def near_duplicate_classes(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign each input row to a cluster, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the cluster, and ``kept`` is true when it equals ``doc_id``. Text that is
    null or has no words produces no shingles and matches nothing. Rows with duplicate ids are clustered by their
    own text, and ``component_id`` is null only if every id in the cluster is null. Empty input returns an empty
    DataFrame. Other columns are ignored, regardless of their names.
    """
    clusters = _cluster_documents(
        with_document_keys(docs, id_column, text_column), minhash
    )
    labeled = lookup(
        clusters,
        clusters.groupBy("root").agg(F.min("doc_id").alias("component_id")),
        "root",
    )
    return labeled.select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.expr("doc_id <=> component_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate ``docs`` to one row per cluster, keeping the smallest id. Exact duplicate rows are dropped too."""
    clusters = _cluster_documents(
        with_document_keys(docs, id_column, text_column), minhash
    )
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias(
        "first"
    )
    key_col = unique_column_name(docs, "identity")
    keys_to_keep = (
        clusters.groupBy("root")
        .agg(first)
        .select(F.struct("first.doc_id", "first.text_key").alias(key_col))
    )
    doc_key = F.struct(
        column(id_column).alias("doc_id"),
        F.xxhash64(sanitize_text(text_column)).alias("text_key"),
    )
    # Deduplicate and join on the same key so the text is shuffled only once.
    return (
        docs.withColumn(key_col, doc_key)
        .dropDuplicates([key_col])
        .join(keys_to_keep, key_col, "semi")
        .drop(key_col)
    )


def _cluster_documents(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key`` and ``n_shingles``, with its numeric cluster id as ``root``."""

    def compute() -> DataFrame:
        sketches = map_slices(
            texts, minhash.sketch, SKETCH_COLUMNS, keep=["doc_id", "text_key"]
        )
        sketches = stage(sketches.withColumn("row", F.monotonically_increasing_id()))
        node_ids = stage(
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("row").alias("node"))
        )
        unique_sketches = sketches.withColumnRenamed("row", "node").join(
            node_ids.select("node"), "node", "semi"
        )
        roots = _link_candidates(texts, unique_sketches, minhash).select("node", "root")
        with_nodes = lookup(sketches, node_ids, "digest", "left").withColumn(
            "node", F.coalesce("node", "row")
        )
        with_roots = lookup(with_nodes, roots, "node", "left")
        return with_roots.select(
            "doc_id", "text_key", "n_shingles", F.coalesce("root", "node").alias("root")
        )

    return stage_and_clean_up(texts.sparkSession, compute)


def _link_candidates(
    texts: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the nodes that share a bucket with another node, each with the ``root`` of its connected component."""
    banded = sketches.select("node", F.explode("buckets").alias("bucket"))
    members = stage(
        lookup(banded, banded.groupBy("bucket").count().filter("count > 1"), "bucket")
    )
    centrality = members.groupBy("node").agg(F.sum("count").alias("centrality"))
    candidates = stage(
        sketches.select("node", "doc_id", "text_key", "n_shingles").join(
            centrality, "node"
        )
    )
    evidence = _build_verification_data(texts, candidates, minhash)

    nodes = candidates.select(
        "node", F.col("node").alias("root"), "n_shingles", "centrality"
    )
    nodes = _merge_components(
        nodes, _confirmed(_assign_central_pivots(members, nodes), evidence, minhash)
    )
    members, n_unresolved = stage_with_metric(
        stage, _unresolved_bucket_members(members, nodes), F.count("*")
    )
    if not n_unresolved:
        return nodes

    size_bounds = _reach(
        members.select("node", "root", "n_shingles").distinct(),
        evidence,
        minhash.percent,
    )
    eligible = stage(
        _unresolved_bucket_members(members, nodes.join(size_bounds, "node")).filter(
            "reach >= smallest"
        )
    )
    # Buckets with the same anchor mostly overlap. Merging them shuffles each node once instead of once per band.
    members, cost = _stage_and_estimate_cost(
        eligible.select(F.col("anchor").alias("bucket"), "node").distinct(), nodes
    )
    if cost.seats > REBUCKET_COST_FACTOR * cost.nodes:
        rebucketed = _stage_and_estimate_cost(
            _rebucket_by_rarest_shingles(eligible, evidence, minhash.percent), nodes
        )
        members, cost = min(
            (members, cost), rebucketed, key=lambda layout: layout[1].seats
        )

    n_pivots = FIRST_PIVOTS
    while cost.waiting:
        is_sampled = hash_bucket(F.col("outsiders"), "node", F.lit(n_pivots)) < n_pivots
        assignments = members.withColumn(
            "pivot", (F.col("root") != F.col("anchor")) & is_sampled
        )
        nodes = _merge_components(nodes, _confirmed(assignments, evidence, minhash))
        if cost.waiting <= n_pivots:
            break
        members, cost = _stage_and_estimate_cost(assignments.filter("NOT pivot"), nodes)
        n_pivots *= PIVOT_GROWTH
    return nodes


def _stage_and_estimate_cost(
    members: DataFrame, nodes: DataFrame
) -> tuple[DataFrame, Row]:
    """Stage the members of unresolved buckets and return them with an estimate of the comparison cost.

    The estimate holds the worst-case number of tile assignments (``seats``), the approximate distinct node count
    (``nodes``) and the maximum number of pending pivots in any bucket (``waiting``).
    """
    cost = F.struct(
        F.zeroifnull(F.sum(1 + F.col("outsiders") / TILE_SETS)).alias("seats"),
        F.approx_count_distinct("node").alias("nodes"),
        F.max("outsiders").alias("waiting"),
    )
    return stage_with_metric(stage, _unresolved_bucket_members(members, nodes), cost)


def _rebucket_by_rarest_shingles(
    members: DataFrame, evidence: DataFrame, percent: int
) -> DataFrame:
    """Rebucket members by each of their rarest shingles (prefix filtering) without losing any matching pairs.

    Two sets with ``k`` shingles in common still share one after the last ``k - 1`` of each are dropped. Templated
    documents are therefore bucketed by their variable content rather than their boilerplate. Shingles that occur
    in the same set of nodes map to one bucket.
    """
    min_size = f"greatest(min(smallest), n_shingles * {percent} DIV 100)"
    max_unmatched = F.expr(
        f"int(n_shingles - (n_shingles + {min_size}) * {percent} DIV {100 + percent})"
    ).alias("spare")
    nodes = members.groupBy("node", "root", "n_shingles").agg(max_unmatched)
    shingles = evidence.join(nodes, "node").select(
        "node", "root", "spare", F.explode("shingles").alias("shingle")
    )
    frequency = (
        F.when(F.min("root") < F.max("root"), F.count("*"))
        .otherwise(0)
        .alias("holders")
    )
    bucket = F.bit_xor(F.xxhash64("node")).alias("bucket")
    with_counts = lookup(
        shingles, shingles.groupBy("shingle").agg(frequency, bucket), "shingle"
    )
    per_node = with_counts.groupBy("node", "spare").agg(
        F.collect_list(F.struct("holders", "bucket")).alias("all")
    )
    rarest = per_node.select(
        "node",
        F.inline(F.array_distinct(F.slice(F.sort_array("all"), 1, F.col("spare") + 1))),
    )
    return stage(rarest.filter("holders > 0"))


def _build_verification_data(
    texts: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compute each candidate's signature and full shingle set, prefiltering to avoid shuffling non-candidate text."""
    filtered = texts.filter(
        HashBloomFilter(candidates.select("text_key")).passes(F.col("text_key"))
    )
    doc_keys = candidates.select(
        "node", F.struct("doc_id", "text_key").alias("identity")
    )
    joined = lookup(
        filtered.select("text", F.struct("doc_id", "text_key").alias("identity")),
        doc_keys,
        "identity",
    )
    return stage(
        map_slices(
            joined.select("node", "text").distinct(),
            minhash.evidence,
            EVIDENCE_COLUMNS,
            keep=["node"],
        )
    )


def _assign_central_pivots(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign each node one ``pivot``: the member of its buckets with the highest centrality (total bucket size)."""
    pivots = (
        lookup(members, nodes, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("centrality", "node")).alias("best"))
    )
    pairs = (
        lookup(members, pivots, "bucket")
        .groupBy("node")
        .agg(F.max("best")["node"].alias("bucket"))
    )
    assignments = pairs.filter("node != bucket").select(
        "bucket", F.explode(F.array("node", "bucket")).alias("node")
    )
    return stage(
        assignments.distinct()
        .join(nodes, "node")
        .withColumn("pivot", F.col("node") == F.col("bucket"))
    )


def _unresolved_bucket_members(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the members of buckets that span more than one component.

    Each row includes its bucket's largest component (``anchor``), the number of members outside that component
    (``outsiders``) and the minimum shingle set size (``smallest``).
    """
    joined = lookup(members.select("bucket", "node"), nodes, "node")
    sizes = joined.groupBy("bucket", "root").agg(
        F.count("*").alias("size"), F.min("n_shingles").alias("smallest")
    )
    bucket_stats = sizes.groupBy("bucket").agg(
        F.min_by("root", F.struct(-F.col("size"), "root")).alias("anchor"),
        (F.sum("size") - F.max("size")).alias("outsiders"),
        F.min("smallest").alias("smallest"),
    )
    return lookup(joined, bucket_stats.filter("outsiders > 0"), "bucket")


def _reach(nodes: DataFrame, evidence: DataFrame, percent: int) -> DataFrame:
    """Return the nodes that could still match another component, with the maximum size of a matching set as ``reach``.

    A node's overlap is bounded by the number of its shingles that also occur in another component. This exact bound
    prunes the very large buckets of documents that share only a common passage.
    """
    shingles = evidence.join(nodes, "node").select(
        "node", "root", "n_shingles", F.explode("shingles").alias("shingle")
    )
    common = (
        shingles.groupBy("shingle")
        .agg((F.min("root") < F.max("root")).alias("common"))
        .filter("common")
    )
    overlap_counts = (
        lookup(shingles, common, "shingle", "semi")
        .groupBy("node", "n_shingles")
        .count()
    )
    max_match_size = F.expr(
        f"count * {100 + percent} DIV {percent} - n_shingles"
    ).alias("reach")
    return stage(
        overlap_counts.filter(f"100 * count >= {percent} * n_shingles").select(
            "node", max_match_size
        )
    )


def _confirmed(seats: DataFrame, evidence: DataFrame, minhash: MinHash) -> DataFrame:
    """Compare each ``pivot`` with every member of its ``bucket`` and return the verified edges between components."""
    weight = F.greatest("n_shingles", F.lit(TILE_SHINGLES // TILE_SETS))
    grids = seats.groupBy("bucket").agg(
        bucket_count(F.sum(weight), TILE_SHINGLES).alias("height"),
        bucket_count(F.sum(F.when(F.col("pivot"), weight)), TILE_SHINGLES).alias(
            "width"
        ),
    )
    # Replicate each node across one row of its bucket's tile grid, and each pivot across one column as well.
    height = F.col("height").cast("long")
    width = F.col("width").cast("long")
    row = hash_bucket(height, "node")
    col = hash_bucket(width, "node")
    row_tiles = F.sequence(row * width, (row + 1) * width - 1)
    col_tiles = F.sequence(col, height * width - 1, width)
    tiles = F.when(F.col("pivot"), F.array_union(row_tiles, col_tiles)).otherwise(
        row_tiles
    )
    tiled = lookup(lookup(seats, grids, "bucket"), evidence, "node").withColumn(
        "tile", F.explode(tiles)
    )
    tiled = force_repartition(
        tiled.select("bucket", "tile", "root", "pivot", "signature", "shingles"),
        "bucket",
        "tile",
    )
    return tiled.groupBy("bucket", "tile").applyInArrow(
        lambda tile: minhash.links(tile), "a bigint, b bigint"
    )


def _merge_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges`` and return ``nodes`` with updated roots."""
    edges, n_edges = stage_with_metric(stage, edges, F.count("*"))
    if not n_edges:
        return nodes
    root_updates = star_components(edges).selectExpr("node AS root", "root AS new_root")
    with_new_roots = lookup(nodes, root_updates, "root", "left")
    return stage(
        with_new_roots.withColumn("root", F.coalesce("new_root", "root")).drop(
            "new_root"
        )
    )
