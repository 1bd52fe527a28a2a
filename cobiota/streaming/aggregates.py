"""Result tables maintained incrementally from the edge feed and the counts stream.

Each job is a streaming aggregation whose state is a few numbers per key, and each batch writes only the keys
that changed. Feed rows are deduplicated by ``feed_id`` without a watermark, so the result does not depend on
arrival order or batch boundaries.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cobiota.functions.numbers import sign_of
from cobiota.operators.abundance import valid_reads
from cobiota.operators.edges import (
    ENDS,
    canonicalize_edges,
    map_edges_to_rank,
    select_networks,
)
from cobiota.operators.integrity import validate_feed
from cobiota.operators.metadata import SAMPLE_KEY
from cobiota.plans.combine import run_concurrently, union_all
from cobiota.schema import Rank, Tables
from cobiota.store import Store
from cobiota.streaming.changelog import Changelog
from cobiota.streaming.runner import stage_batch, start

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"


class LiveTable(NamedTuple):
    """A result ``table`` and the running ``query`` that maintains it."""

    table: Changelog
    query: StreamingQuery

    def final(self) -> DataFrame:
        """Wait for the query to terminate and read the table."""
        self.query.awaitTermination()
        return self.table.read()


def _start_totals_query(
    store: Store, name: str, totals: DataFrame, key: list[str], interval: str | None
) -> LiveTable:
    table = Changelog(store, name, totals.schema, key)
    query = start(
        store,
        name,
        totals,
        lambda df, batch_id: table.write(stage_batch(store, df), batch_id),
        interval,
    )
    return LiveTable(table, query)


def _get_valid_edges(feed: DataFrame, tables: Tables) -> DataFrame:
    """Return valid feed rows as canonical edges, including duplicates. Rejected rows never reach the state store."""
    valid_df = validate_feed(feed, tables["networks"]).filter(F.col("reason").isNull())
    return canonicalize_edges(valid_df).select(
        "feed_id", "network_id", "study_id", *ENDS, sign_of("weight").alias("sign")
    )


def stream_intersection(
    store: Store,
    feed: DataFrame,
    tables: Tables,
    at_least: int = 2,
    interval: str | None = None,
) -> LiveTable:
    """Maintain ``live_intersection``: signed pairs with a ``support`` of ``at_least`` feed rows, and ``n_networks``.

    Streaming does not support distinct counts, so a second branch deduplicates by network and signed pair.
    """
    key = [*ENDS, "sign"]
    edges = _get_valid_edges(feed, tables)
    occurrences = union_all(
        [
            edges.select(*key, "feed_id").dropDuplicates(["feed_id"]),
            edges.select(*key, "network_id").dropDuplicates(),
        ]
    )
    totals = occurrences.groupBy(*key).agg(
        F.count("feed_id").alias("support"), F.count("network_id").alias("n_networks")
    )
    return _start_totals_query(
        store,
        "live_intersection",
        totals.filter(F.col("support") >= at_least),
        key,
        interval,
    )


def stream_difference(
    store: Store, feed: DataFrame, tables: Tables, interval: str | None = None
) -> LiveTable:
    """Maintain ``live_difference``: pairs that occur exactly once in a study, across the stored edges and the feed.

    The first run aggregates the stored edges into a baseline that the stream reads once, alongside the feed. A pair
    is inserted on its first occurrence and deleted on its second.
    """
    key = ["study_id", *ENDS]

    def count_pairs(df: DataFrame) -> DataFrame:
        grouped = df.dropna(subset="study_id").groupBy(*key)
        return grouped.agg(
            F.sum("n").alias("n"),
            *[F.min(name).alias(name) for name in ("network_id", "origin")],
        )

    def to_occurrences(edges: DataFrame, origin: str) -> DataFrame:
        return edges.select(
            *key, F.lit(1).alias("n"), "network_id", F.lit(origin).alias("origin")
        )

    baseline = count_pairs(
        to_occurrences(select_networks(tables["edges"], tables["networks"]), "stored")
    )
    feed_occurrences = to_occurrences(
        _get_valid_edges(feed, tables).dropDuplicates(["feed_id"]), "feed"
    )
    totals = count_pairs(
        _stream_initial_snapshot(
            store, "live_difference_baseline", baseline
        ).unionByName(feed_occurrences)
    )
    changes = totals.withColumn("deleted", F.col("n") > 1).drop("n")
    return _start_totals_query(store, "live_difference", changes, key, interval)


def _stream_initial_snapshot(store: Store, name: str, df: DataFrame) -> DataFrame:
    """Return a stream over the first successfully written snapshot of ``df``, writing one if none exists."""
    snapshot_root = store.location / f"_streams/{name}"
    folder = next(
        (
            attempt
            for attempt in snapshot_root.children()
            if (attempt / "_SUCCESS").exists()
        ),
        None,
    )
    if folder is None:
        folder = snapshot_root / uuid.uuid4().hex
        df.write.parquet(str(folder))
    return store.spark.readStream.schema(df.schema).parquet(str(folder))


def stream_label_links(
    store: Store,
    feed: DataFrame,
    tables: Tables,
    rank: Rank | str,
    interval: str | None = None,
) -> LiveTable:
    """Maintain ``live_<rank>_links``: feed row counts by network, label pair and sign."""
    rank = Rank.of(rank)
    key = ["network_id", "label_a", "label_b", "sign"]
    label_edges = map_edges_to_rank(
        _get_valid_edges(feed, tables), tables["taxonomy"], rank
    ).select("feed_id", *key)
    totals = (
        label_edges.dropDuplicates(["feed_id"])
        .groupBy(*key)
        .agg(F.count("*").alias("n_edges"))
    )
    return _start_totals_query(
        store, f"live_{rank.name.lower()}_links", totals, key, interval
    )


def stream_sample_totals(
    store: Store,
    counts: DataFrame,
    tables: Tables,
    rank: Rank | str,
    interval: str | None = None,
) -> LiveTable:
    """Maintain ``live_<rank>_totals``: total reads and row count by sample and label. Duplicate rows are summed."""
    rank = Rank.of(rank)
    key = [*SAMPLE_KEY, rank.column]
    reads = valid_reads(counts, tables["samples"], tables["taxonomy"])
    totals = reads.groupBy(*key).agg(
        F.sum("abundance").alias("total"), F.count("*").alias("n_rows")
    )
    return _start_totals_query(
        store, f"live_{rank.name.lower()}_totals", totals, key, interval
    )


def stream_upload_days(
    store: Store, feed: DataFrame, tables: Tables, interval: str | None = None
) -> LiveTable:
    """Maintain ``live_uploads``: counts of received, rejected and late rows by UTC send date and study.

    Rejected rows are also written to ``feed_quarantine``. The same query emits them as a second row type, so the
    two tables share one checkpoint and stay consistent.
    """
    key = ["sent_on", "study_id"]
    validated_df = validate_feed(feed, tables["networks"])
    flagged_df = validated_df.select(
        "feed_id",
        F.col("sent_at").cast("date").alias("sent_on"),
        "study_id",
        F.col("reason").isNotNull().alias("refused"),
        (F.col("received_at") - F.col("sent_at") > F.expr(LATENESS_THRESHOLD)).alias(
            "late"
        ),
    )
    totals = (
        flagged_df.dropDuplicates(["feed_id"])
        .groupBy(*key)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("refused").alias("n_refused"),
            F.count_if("late").alias("n_late"),
        )
    )
    rejected_df = validated_df.filter(F.col("reason").isNotNull()).select(
        F.struct(*feed.columns, "reason").alias("refused")
    )

    table = Changelog(store, "live_uploads", totals.schema, key)
    quarantine = store.table("feed_quarantine").create()

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df = stage_batch(store, df)
        run_concurrently(
            store.spark,
            lambda: table.write(df.filter(F.col("refused").isNull()), batch_id),
            lambda: quarantine.append_new(
                df.dropna(subset="refused").select("refused.*").distinct(), "feed_id"
            ),
        )

    return LiveTable(
        table,
        start(
            store,
            "live_uploads",
            union_all([totals, rejected_df]),
            write_batch,
            interval,
        ),
    )
