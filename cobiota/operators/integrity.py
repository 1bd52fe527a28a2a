"""Integrity checks for the seven tables. Parquet does not enforce key constraints, so these jobs find violations."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobiota.functions.numbers import is_finite
from cobiota.functions.pairs import ordered_pair
from cobiota.plans.combine import union_all
from cobiota.plans.skew import lookup, repeat_rows
from cobiota.schema import NATURAL_KEYS, PARENT_TABLES, PRIMARY_KEYS, Tables

KEY_CONFLICT_REASON = "primary key in use"


def _key_is_not_null(key: list[str]) -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in key))


def check_foreign_keys(tables: Tables) -> DataFrame:
    """Return each missing parent key with its number of orphaned child rows. Keys containing a null are skipped.

    The key is reported as ``study_id`` and ``item_id`` (a network, sample or taxon), null where not applicable.
    Each child table is aggregated by all its foreign keys in one scan, so the join runs on distinct keys, not rows.
    """
    null_string = F.lit(None).cast("string")

    def build_parent_key(parent: str) -> Column:
        key = PRIMARY_KEYS[parent]
        return F.struct(
            F.lit(parent).alias("parent_table"),
            (F.col("study_id") if "study_id" in key else null_string).alias("study_id"),
            (null_string if parent == "studies" else F.col(key[-1])).alias("item_id"),
        )

    def count_references(child: str) -> DataFrame:
        foreign_keys = {parent: PRIMARY_KEYS[parent] for parent in PARENT_TABLES[child]}
        columns = sorted(set().union(*foreign_keys.values()))
        grouped_by = F.array_compact(
            F.array(*[F.when(F.grouping(name) == 0, name) for name in columns])
        )
        groups = tables[child].groupingSets(list(foreign_keys.values()), *columns)
        counts = groups.agg(grouped_by.alias("by"), F.count("*").alias("n"))
        grouping_set = F.col("by")
        references = [
            F.when(
                (grouping_set == F.lit(sorted(key))) & _key_is_not_null(key),
                build_parent_key(parent),
            )
            for parent, key in foreign_keys.items()
        ]
        return counts.select(
            F.lit(child).alias("child_table"), F.coalesce(*references).alias("key"), "n"
        ).dropna()

    child_keys = union_all(
        count_references(child) for child, parents in PARENT_TABLES.items() if parents
    )
    parent_keys = union_all(
        tables[parent].select(build_parent_key(parent).alias("key"))
        for parent in PRIMARY_KEYS
    )
    return child_keys.join(parent_keys, "key", "left_anti").select(
        "child_table", "key.*", F.col("n").alias("n_rows")
    )


def check_keys(tables: Tables) -> DataFrame:
    """Count each table's total rows, rows with a null key column, duplicate keys and surplus duplicate rows."""

    def audit_table(table_name: str, key: list[str]) -> DataFrame:
        rows = (
            tables[table_name].withColumns(ordered_pair())
            if table_name == "edges"
            else tables[table_name]
        )
        count = F.col("count")
        key_not_null = _key_is_not_null(key)
        return (
            rows.groupBy(*key)
            .count()
            .agg(
                F.lit(table_name).alias("table_name"),
                F.zeroifnull(F.sum(count)).alias("n_rows"),
                F.zeroifnull(F.sum(F.when(~key_not_null, count))).alias(
                    "null_key_rows"
                ),
                F.count_if(key_not_null & (count > 1)).alias("repeated_keys"),
                F.zeroifnull(F.sum(F.when(key_not_null, count - 1))).alias(
                    "surplus_rows"
                ),
            )
        )

    return union_all(
        audit_table(table_name, key)
        for table_name, key in (PRIMARY_KEYS | NATURAL_KEYS).items()
    )


def validate_rows(
    table_name: str,
    incoming: DataFrame,
    stored: Tables,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Return the incoming rows with their first constraint violation as ``reason``, or null for valid rows.

    Among otherwise valid rows that share a primary key, including exact duplicates, only the smallest is accepted.
    If ``columns`` is given, only constraints involving at least one of those columns are checked.
    """

    def should_check(key: list[str]) -> bool:
        return columns is None or not set(key).isdisjoint(columns)

    rows = incoming
    reasons = [F.lit(None).cast("string")]
    if table_name == "edges" and should_check(["source", "target"]):
        reasons.append(F.when(~_key_is_not_null(["source", "target"]), "null edge end"))
    if check_primary_key := table_name in PRIMARY_KEYS and should_check(
        primary_key := PRIMARY_KEYS[table_name]
    ):
        rows = lookup(
            rows,
            stored[table_name]
            .select(*primary_key, F.lit(True).alias("_stored"))
            .distinct(),
            primary_key,
            "left",
        )
        reasons += [
            F.when(~_key_is_not_null(primary_key), "null primary key"),
            F.when(F.col("_stored"), KEY_CONFLICT_REASON),
        ]
    for parent in PARENT_TABLES[table_name]:
        if should_check(key := PRIMARY_KEYS[parent]):
            rows = lookup(
                rows,
                stored[parent]
                .select(*key, F.lit(True).alias(f"_in_{parent}"))
                .distinct(),
                key,
                "left",
            )
            is_orphan = _key_is_not_null(key) & F.col(f"_in_{parent}").isNull()
            reasons.append(F.when(is_orphan, f"({', '.join(key)}) not in {parent}"))
    validated = rows.select(*incoming.columns, F.coalesce(*reasons).alias("reason"))
    return (
        _reject_duplicate_keys(validated, primary_key)
        if check_primary_key
        else validated
    )


def _reject_duplicate_keys(validated: DataFrame, key: list[str]) -> DataFrame:
    """Reject all but the smallest valid row per key. Aggregating instead of ranking avoids sorting a hot key."""
    row = F.struct(*validated.columns)
    is_valid = F.col("reason").isNull()
    row_counts = validated.groupBy(*validated.columns).agg(
        F.count("*").alias("_copies")
    )
    accepted = (
        row_counts.filter(is_valid).groupBy(*key).agg(F.min(row).alias("_winner"))
    )
    n_accepted = (is_valid & (row == F.col("_winner"))).cast("long")
    rejected = lookup(row_counts, accepted, key, "left").withColumns(
        {
            "_copies": F.col("_copies") - n_accepted,
            "reason": F.coalesce("reason", F.lit(KEY_CONFLICT_REASON)),
        }
    )
    return accepted.select("_winner.*").unionByName(
        repeat_rows(rejected.filter("_copies > 0").drop("_winner"), "_copies")
    )


def validate_feed(feed: DataFrame, networks: DataFrame) -> DataFrame:
    """Add the network's ``study_id`` and a rejection ``reason`` to incoming edge rows, leaving them otherwise as is.

    The reason is the first of ``null_end``, ``unknown_network`` and ``bad_weight`` (NaN or infinite) that
    applies, or null for a valid row. Also supports streaming DataFrames.
    """
    known_networks = networks.select(
        "network_id", "study_id", F.lit(True).alias("listed")
    )
    reason = (
        F.when(~_key_is_not_null(["source", "target"]), "null_end")
        .when(F.col("listed").isNull(), "unknown_network")
        .when(~is_finite("weight"), "bad_weight")
    )
    return (
        lookup(feed, known_networks, "network_id", "left")
        .withColumn("reason", reason)
        .drop("listed")
    )


def study_summary(tables: Tables) -> DataFrame:
    """Return the taxon count, sample count and network IDs for every study."""
    summary = tables["studies"].select("study_id")
    for table_name, aggregate in [
        ("taxonomy", F.count("*").alias("tax_num")),
        ("samples", F.count("*").alias("sample_num")),
        ("networks", F.sort_array(F.collect_list("network_id")).alias("network_ids")),
    ]:
        summary = summary.join(
            tables[table_name].groupBy("study_id").agg(aggregate), "study_id", "left"
        )
    return summary.fillna(0).withColumn(
        "network_ids", F.coalesce("network_ids", F.array())
    )
