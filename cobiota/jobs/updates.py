"""Append rows to the store and update stored networks."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobiota.jobs.constraints import load_related_rows
from cobiota.operators.edges import EDGE_KEY, ENDS, canonicalize_edges, recount_networks
from cobiota.operators.integrity import validate_feed, validate_rows
from cobiota.plans.combine import run_concurrently, union_all
from cobiota.plans.scratch import stage
from cobiota.plans.skew import lookup, shuffled_lookup
from cobiota.schema import DEPENDENCY_LEVELS, TABLE_SCHEMAS
from cobiota.store import Store


def append_rows(store: Store, incoming: Mapping[str, DataFrame]) -> DataFrame:
    """Append rows to any of the seven tables, parents first, and return input, accepted and quarantined counts.

    Rows with a primary key violation, a missing edge endpoint or no accepted parent are written to
    ``row_quarantine`` as JSON with the reason, as are their child rows. Networks that gain edges are recounted.
    Validation reads only the stored rows near the incoming keys, so small appends stay cheap.
    """
    if unknown := set(incoming) - set(TABLE_SCHEMAS):
        raise ValueError(f"unknown tables: {', '.join(sorted(unknown))}")
    quarantine = store.open().table("row_quarantine").create()

    def append_valid(name: str) -> DataFrame:
        validated = stage(
            validate_rows(
                name, incoming[name], load_related_rows(store, name, incoming[name])
            )
        )
        store.table(name).append(validated.filter(F.col("reason").isNull()))
        if name == "edges":
            refresh_network_counts(store, validated.filter(F.col("reason").isNull()))
        content = F.to_json(F.struct(*incoming[name].columns))
        return validated.select(
            F.lit(name).alias("table_name"), "reason", content.alias("content")
        )

    results = union_all(
        result
        for level in DEPENDENCY_LEVELS
        for result in run_concurrently(
            store.spark,
            *[partial(append_valid, name) for name in level if name in incoming],
        )
    )
    quarantine.append(results.filter(F.col("reason").isNotNull()))

    counts = results.groupBy("table_name").agg(
        F.count("*").alias("offered"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count("reason").alias("quarantined"),
    )
    table_names = store.spark.range(1).select(
        F.explode(F.lit(list(incoming))).alias("table_name")
    )
    return table_names.join(counts, "table_name", "left").fillna(0)


def append_edges(store: Store, feed: DataFrame) -> DataFrame:
    """Append valid edge feed rows with sorted endpoints, and write invalid rows to ``feed_quarantine`` unchanged.

    Stored and quarantined rows keep their ``feed_id``, which makes replays and reruns idempotent.
    Affected networks are recounted. Returns each feed row's ``status`` and, if that is ``appended``, the edge.
    """
    validated = stage(
        validate_feed(
            feed.distinct(), load_related_rows(store.open(), "edges", feed)["networks"]
        )
    )
    is_valid = F.col("reason").isNull()
    run_concurrently(
        store.spark,
        partial(
            store.table("edges").append_new,
            canonicalize_edges(validated.filter(is_valid)),
            "feed_id",
        ),
        partial(
            store.table("feed_quarantine").create().append_new,
            validated.filter(~is_valid),
            "feed_id",
        ),
    )
    refresh_network_counts(store, validated.filter(is_valid))
    return canonicalize_edges(validated).select(
        "feed_id",
        "network_id",
        F.coalesce("reason", F.lit("appended")).alias("status"),
        *[F.when(is_valid, F.col(name)).alias(name) for name in (*ENDS, "weight")],
    )


def upsert_edges(store: Store, feed: DataFrame) -> DataFrame:
    """Upsert re-estimated edge weights into the stored networks and recount the affected networks.

    For each network and pair, the latest valid feed row by ``sent_at`` is used, with ties broken by highest
    ``feed_id``. It replaces all stored rows for the pair, or is inserted if there are none. Returns the edges of
    the affected networks with their ``origin``: ``updated``, ``inserted`` or ``kept``.
    """
    valid_rows = validate_feed(feed, store.open()["networks"]).filter(
        F.col("reason").isNull()
    )
    latest = F.max_by(
        F.struct("weight", "feed_id"), F.struct("sent_at", "feed_id")
    ).alias("latest")
    latest_edges = stage(
        canonicalize_edges(valid_rows)
        .groupBy(*EDGE_KEY)
        .agg(latest)
        .select(*EDGE_KEY, "latest.*")
    )

    network_ids = stage(latest_edges.select("network_id").distinct())
    existing = canonicalize_edges(store.table("edges").matching(network_ids))
    incoming_keys = latest_edges.select(*EDGE_KEY, F.lit("updated").alias("origin"))
    existing = stage(
        shuffled_lookup(existing, incoming_keys, EDGE_KEY, "left").fillna(
            "kept", ["origin"]
        )
    )
    matched_keys = (
        existing.filter("origin = 'updated'")
        .select(*EDGE_KEY, "origin")
        .dropDuplicates(EDGE_KEY)
    )
    upserts = latest_edges.join(
        matched_keys.hint("shuffle_hash"), EDGE_KEY, "left"
    ).fillna("inserted", ["origin"])
    unchanged = existing.filter("origin = 'kept'")
    merged = unchanged.unionByName(stage(upserts))

    networks = store.table("networks")
    with store.change() as change:
        run_concurrently(
            store.spark,
            partial(store.table("edges").replace, network_ids, merged, change),
            partial(
                networks.replace,
                network_ids,
                recount_networks(networks.matching(network_ids), merged),
                change,
            ),
        )
    return merged.drop("feed_id")


def refresh_network_counts(store: Store, affected: DataFrame) -> None:
    """Recompute ``node_num`` and ``edge_num`` for the stored networks listed in the ``network_id`` column."""
    ids = stage(affected.select("network_id").distinct())
    networks = store.table("networks")
    networks.replace(
        ids,
        recount_networks(networks.matching(ids), store.table("edges").matching(ids)),
    )


def refresh_network_summary(store: Store) -> DataFrame:
    """Recompute ``node_num`` and ``edge_num`` for every stored network. Isolated nodes are not counted."""
    recounted = stage(recount_networks(store.open()["networks"], store["edges"]))
    store.table("networks").replace(recounted.select("network_id"), recounted)
    return recounted.select("network_id", "study_id", "node_num", "edge_num")


def copy_networks(store: Store, id_mapping: DataFrame) -> DataFrame:
    """Copy networks, preserving their study, node and edge counts and exact weights, and return the edges written.

    ``id_mapping`` has ``network_id`` and ``new_id``. A ``new_id`` that already exists is skipped. If several
    networks map to the same ``new_id``, the one with the smallest ``network_id`` is copied.
    """
    networks = store.open()["networks"].select(
        "network_id", "study_id", "node_num", "edge_num"
    )
    requested = (
        id_mapping.groupBy("new_id")
        .agg(F.min("network_id").alias("network_id"))
        .dropna()
    )
    available = requested.join(
        networks.select(F.col("network_id").alias("new_id")), "new_id", "left_anti"
    )
    copies = stage(lookup(available, networks, "network_id"))

    original_edges = canonicalize_edges(
        store.table("edges").matching(copies.select("network_id"))
    )
    new_network_id = F.col("new_id").alias("network_id")
    edges = stage(
        lookup(original_edges, copies, "network_id").select(
            new_network_id, "study_id", *ENDS, "weight"
        )
    )
    store.table("edges").replace(copies.select(new_network_id), edges)
    store.table("networks").append(
        copies.select(new_network_id, "study_id", "node_num", "edge_num")
    )
    return edges
