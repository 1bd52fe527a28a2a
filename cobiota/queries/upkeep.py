"""Maintenance queries that audit the snapshot's tables or modify a copy of them in a trial store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobiota.functions.numbers import finite_or_null
from cobiota.functions.pairs import ordered_pair
from cobiota.jobs import curation, deletions, updates
from cobiota.jobs.statements import (
    StatementRejectedError,
    execute_modification,
    run_sql,
)
from cobiota.operators import integrity, merging
from cobiota.operators.edges import annotate_edges
from cobiota.plans.combine import union_all
from cobiota.plans.scratch import stage
from cobiota.plans.skew import lookup
from cobiota.queries.inputs import stored_edges, weak_pairs
from cobiota.schema import TABLE_SCHEMAS, Rank, Tables
from cobiota.sources.snapshot import Snapshot
from cobiota.store import Store

MIN_SAMPLES = 20

READS_PER_PHYLUM_IN_RANGE = """
    SELECT study_id, phylum, count(DISTINCT sample_id) AS n_samples, sum(abundance) AS total
    FROM counts
    LEFT SEMI JOIN (
        SELECT study_id, sample_id FROM sample_meta
        WHERE property = :property AND num_value BETWEEN :low AND :high
    ) USING (study_id, sample_id)
    JOIN taxonomy USING (study_id, taxon)
    WHERE abundance > 0 AND abundance < double('infinity')
    GROUP BY study_id, phylum
"""

CLEANUP_STATEMENTS = [
    """INSERT INTO studies
       SELECT DISTINCT study_id FROM networks LEFT ANTI JOIN studies USING (study_id) WHERE study_id IS NOT NULL""",
    "INSERT INTO edges SELECT network_id, source, target, weight FROM (SELECT DISTINCT * FROM edge_feed)",
    """INSERT INTO edges SELECT network_id, source, target, weight FROM (SELECT DISTINCT * FROM edge_feed)
       WHERE source IS NOT NULL AND target IS NOT NULL AND network_id IN (SELECT network_id FROM networks)""",
    "UPDATE counts SET abundance = 0 WHERE abundance IS NULL OR abundance < 0",
    "DELETE FROM counts WHERE abundance = 0",
    "DELETE FROM networks WHERE study_id IS NULL",
    "DROP TABLE sample_meta",
]

_SAME_PAIR_PREDICATE = """network_id = :network_id AND :source IS NOT NULL AND :target IS NOT NULL
    AND least(source, target) = least(:source, :target) AND greatest(source, target) = greatest(:source, :target)"""

APPLY_FEED_STATEMENTS = [
    """INSERT INTO edges (network_id, source, target) SELECT :network_id, :source, :target
       WHERE :source IS NOT NULL AND :target IS NOT NULL AND :network_id IN (SELECT network_id FROM networks)""",
    f"""UPDATE edges SET weight = coalesce((weight + :weight) / 2, :weight)
        WHERE {_SAME_PAIR_PREDICATE} AND abs(:weight) < double('infinity')""",
    f"DELETE FROM edges WHERE {_SAME_PAIR_PREDICATE} AND abs(:weight) >= double('infinity')",
]


def _row_counts(tables: Tables, count_column: str) -> DataFrame:
    row_count = F.count("*").alias(count_column)
    return union_all(
        tables[name].agg(F.lit(name).alias("table_name"), row_count)
        for name in TABLE_SCHEMAS
    )


def manage_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the store lifecycle and report table existence and row counts after each phase."""
    store = Store.trial(spark)
    phases = {
        "created": store.create,
        "loaded": lambda: store.restore(Snapshot(spark, data_dir)),
        "created_again": store.create,
        "dropped": store.drop,
        "recreated": store.create,
    }
    reports = []
    for phase, action in phases.items():
        action()
        reports.append(
            stage(store.inventory().select(F.lit(phase).alias("phase"), "*"))
        )
    return union_all(reports)


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all seven tables to an empty store and return the accepted and quarantined row counts."""
    snapshot = Snapshot(spark, data_dir)
    return updates.append_rows(
        Store.trial(spark), {name: snapshot[name] for name in TABLE_SCHEMAS}
    )


def append_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the edge feed, append the valid rows and return each row's status."""
    snapshot = Snapshot(spark, data_dir)
    return updates.append_edges(
        Store.trial(spark).restore(snapshot, ["networks"]), snapshot["edge_feed"]
    )


def upsert_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's latest weights into the networks and return all edges with their origin."""
    snapshot = Snapshot(spark, data_dir)
    store = Store.trial(spark).restore(snapshot, ["networks", "edges"])
    merged_edges = updates.upsert_edges(store, snapshot["edge_feed"])
    changed_network_ids = stage(merged_edges.select("network_id").distinct())
    unchanged_edges = lookup(
        stored_edges(store), changed_network_ids, "network_id", "left_anti"
    )
    return merged_edges.unionByName(
        unchanged_edges.drop("study_id").withColumn("origin", F.lit("kept"))
    )


def copy_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a working copy ``copy_<name>`` of every network and return the copied edges."""
    store = Store.trial(spark).restore(Snapshot(spark, data_dir), ["networks", "edges"])
    return updates.copy_networks(
        store,
        store["networks"].withColumn("new_id", F.concat(F.lit("copy_"), "network_id")),
    )


def refresh_network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and store the node and edge counts of every network."""
    return updates.refresh_network_summary(
        Store.trial(spark).restore(Snapshot(spark, data_dir), ["networks", "edges"])
    )


def _count_deleted_rows(snapshot: Tables, store: Store) -> DataFrame:
    counts = _row_counts(snapshot, "rows_before").join(
        _row_counts(store, "rows_after"), "table_name"
    )
    return counts.selectExpr(
        "table_name",
        "rows_before",
        "rows_before - rows_after AS rows_deleted",
        "rows_after",
    )


def delete_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete studies with a contaminated sample and count the deleted rows per table."""
    snapshot = Snapshot(spark, data_dir)
    store = Store.trial(spark).restore(snapshot)
    is_contaminated = (F.col("property") == "qc_status") & (
        F.col("text_value") == "contaminated"
    )
    deletions.delete_studies(store, store["sample_meta"].filter(is_contaminated))
    return _count_deleted_rows(snapshot, store)


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete studies with too few samples for network inference and count the deleted rows per table."""
    snapshot = Snapshot(spark, data_dir)
    store = Store.trial(spark).restore(snapshot)
    deletions.delete_studies(
        store, integrity.study_summary(store).filter(F.col("sample_num") < MIN_SAMPLES)
    )
    return _count_deleted_rows(snapshot, store)


def delete_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete networks with no finite, non-zero weight and report each network's deletion status and edge counts."""
    snapshot = Snapshot(spark, data_dir)
    store = Store.trial(spark).restore(snapshot, ["networks", "edges"])
    weighted_network_ids = (
        store["edges"]
        .filter(finite_or_null("weight") != 0)
        .select("network_id")
        .distinct()
    )
    deletions.delete_networks(
        store, store["networks"].join(weighted_network_ids, "network_id", "left_anti")
    )

    remaining_networks = store["networks"].select(
        "network_id", F.lit(False).alias("deleted")
    )
    report = (
        snapshot["networks"]
        .select("network_id")
        .join(remaining_networks, "network_id", "left")
    )
    for tables, count_column in [(snapshot, "edges_before"), (store, "edges_after")]:
        edge_counts = (
            tables["edges"].groupBy("network_id").agg(F.count("*").alias(count_column))
        )
        report = report.join(edge_counts, "network_id", "left")
    return report.fillna({"deleted": True, "edges_before": 0, "edges_after": 0})


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterised user query for reads per phylum in samples with a pH from 5.5 to 6.5."""
    params = {"property": "ph", "low": 5.5, "high": 6.5}
    return run_sql(spark, Snapshot(spark, data_dir), READS_PER_PHYLUM_IN_RANGE, params)


def sql_modify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``CLEANUP_STATEMENTS``, reporting rejection status and per-table affected and total rows after each."""
    snapshot = Snapshot(spark, data_dir)
    store = Store.trial(spark).restore(snapshot)
    snapshot["edge_feed"].createOrReplaceTempView("edge_feed")
    reports = []
    for step, statement in enumerate(CLEANUP_STATEMENTS, 1):
        try:
            rows_affected, is_rejected = execute_modification(store, statement), False
        except StatementRejectedError:
            rows_affected, is_rejected = {}, True
        counts = [rows_affected.get(name, 0) for name in TABLE_SCHEMAS]
        count_map = F.map_from_arrays(F.lit(list(TABLE_SCHEMAS)), F.lit(counts))
        columns = [
            F.lit(step),
            "table_name",
            F.lit(is_rejected),
            count_map[F.col("table_name")].cast("long"),
            "n_rows",
        ]
        step_report = stage(store.inventory()).select(*columns)
        reports.append(
            step_report.toDF("step", "table_name", "refused", "n_changed", "n_rows")
        )
    return union_all(reports)


def sql_bulk_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``APPLY_FEED_STATEMENTS`` with the deduplicated feed rows as bind parameters and return the stored edges."""
    snapshot = Snapshot(spark, data_dir)
    tables = {
        "networks": snapshot["networks"],
        "edges": snapshot["edges"].withColumn("weight", finite_or_null("weight")),
    }
    store = Store.trial(spark).restore(tables, tables)
    feed = stage(snapshot["edge_feed"].distinct())
    for statement in APPLY_FEED_STATEMENTS:
        execute_modification(store, statement, feed, order_by=["feed_id"])
    return store["edges"].drop("feed_id").withColumns(ordered_pair())


def curate_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove weak pairs, merge edges between genera, then merge nodes by genus and return the stored networks."""
    snapshot = Snapshot(spark, data_dir)
    store = Store.trial(spark).restore(snapshot, ["networks", "edges", "taxonomy"])
    curation.remove_pairs(store, weak_pairs(snapshot))
    pairs = merging.first_edge_pairs(stored_edges(store), store["taxonomy"], Rank.Genus)
    curation.merge_edges(store, pairs, Rank.Genus)
    curation.merge_nodes(
        store,
        merging.label_groups(stored_edges(store), store["taxonomy"], Rank.Genus),
        Rank.Genus,
    )

    updates.refresh_network_counts(
        store, store["networks"].filter(F.col("edge_num").isNull())
    )
    networks = stage(store["networks"].select("network_id", "node_num", "edge_num"))
    edges = annotate_edges(
        stored_edges(store), store["taxonomy"], Rank.Genus, "left"
    ).drop("study_id")
    edges = edges.withColumnsRenamed(
        {"source_label": "source_genus", "target_label": "target_genus"}
    )
    return union_all(
        [networks.filter(F.col("edge_num") == 0), lookup(edges, networks, "network_id")]
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing parent rows for the nine foreign keys."""
    return integrity.check_foreign_keys(Snapshot(spark, data_dir))


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate keys in each table."""
    return integrity.check_keys(Snapshot(spark, data_dir))


def study_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the taxa, samples and networks of each study."""
    return integrity.study_summary(Snapshot(spark, data_dir))
