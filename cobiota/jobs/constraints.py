"""Validate changes against primary and foreign key constraints, reading only the relevant stored rows."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobiota.operators.edges import ENDS
from cobiota.operators.integrity import KEY_CONFLICT_REASON, validate_rows
from cobiota.plans.combine import run_concurrently, union_all
from cobiota.plans.scratch import stage
from cobiota.plans.skew import lookup
from cobiota.schema import PARENT_TABLES, PRIMARY_KEYS
from cobiota.store import Store


class StatementRejectedError(ValueError):
    """Raised when a statement is rejected without changing any data. The message gives the reason."""


def constrained_columns(table_name: str) -> set[str]:
    """Return a table's primary key, foreign key and edge endpoint columns."""
    keys = [
        PRIMARY_KEYS.get(table, [])
        for table in (table_name, *PARENT_TABLES[table_name])
    ]
    return set(ENDS if table_name == "edges" else []).union(*keys)


def load_related_rows(
    store: Store, table_name: str, incoming_df: DataFrame
) -> dict[str, DataFrame]:
    """Load the rows of a table and its parents whose keys ``incoming_df`` may conflict with or reference."""

    def load_candidate_rows(table: str) -> DataFrame:
        if not store.table(table).exists():
            return store.read_or_empty(table)
        return store.table(table).near(incoming_df.select(*PRIMARY_KEYS[table]))

    tables = [
        table
        for table in (table_name, *PARENT_TABLES[table_name])
        if table in PRIMARY_KEYS
    ]
    return dict(
        zip(
            tables,
            run_concurrently(
                store.spark, *[partial(load_candidate_rows, table) for table in tables]
            ),
        )
    )


def raise_on_violations(validated_df: DataFrame) -> None:
    """Raise :class:`StatementRejectedError` if any row has a non-null ``reason``."""
    if violation := validated_df.dropna(subset="reason").head():
        row = {
            column: value
            for column, value in violation.asDict().items()
            if value is not None and column != "reason"
        }
        raise StatementRejectedError(f"{violation.reason}: {row}")


def validate_no_orphans(
    store: Store,
    table_name: str,
    removed_df: DataFrame,
    remaining_df: DataFrame | None = None,
) -> None:
    """Raise if a stored child row references a key that is in ``removed_df`` but not in ``remaining_df``."""
    key_cols = PRIMARY_KEYS.get(table_name)
    for child in (
        child for child, parents in PARENT_TABLES.items() if table_name in parents
    ):
        removed_keys = (
            removed_df.select(*key_cols)
            if remaining_df is None
            else removed_df.select(*key_cols).join(remaining_df, key_cols, "left_anti")
        )
        if orphan := lookup(
            store.read_or_empty(child).select(*key_cols),
            removed_keys,
            key_cols,
            "left_semi",
        ).head():
            raise StatementRejectedError(f"{child} still refers to {orphan.asDict()}")


def validate_update_steps(
    store: Store, table_name: str, steps: DataFrame, updated_cols: Collection[str]
) -> None:
    """Raise if any step in a sequence of updates violates a constraint, even if a later step resolves it.

    Each row of ``steps`` holds the constrained columns after step ``_after``, with the previous values in ``_from``.
    """
    updated_df = steps.select(*sorted(constrained_columns(table_name))).distinct()
    # Key conflicts depend on the order of the steps, so they are checked with a running count below.
    validated_df = validate_rows(
        table_name,
        updated_df,
        load_related_rows(store, table_name, updated_df)
        | {table_name: updated_df.limit(0)},
        updated_cols,
    )
    raise_on_violations(validated_df.filter(F.col("reason") != KEY_CONFLICT_REASON))
    if set(updated_cols).isdisjoint(key_cols := PRIMARY_KEYS.get(table_name, [])):
        return

    existing_keys = store[table_name].select(
        *key_cols, F.lit(-1).alias("_after"), F.lit(1).alias("gain")
    )
    new_keys = steps.select(*key_cols, "_after", F.lit(1).alias("gain"))
    old_keys = steps.select(
        *[f"_from.{column}" for column in key_cols], "_after", F.lit(-1).alias("gain")
    )
    key_deltas = union_all(
        [
            lookup(
                existing_keys,
                new_keys.union(old_keys).select(*key_cols),
                key_cols,
                "left_semi",
            ),
            new_keys,
            old_keys,
        ]
    )
    running_count = F.sum(F.sum("gain")).over(
        Window.partitionBy(*key_cols).orderBy("_after")
    )
    key_counts = stage(
        key_deltas.groupBy(*key_cols, "_after")
        .agg(running_count.alias("holders"))
        .filter("_after >= 0")
    )
    raise_on_violations(
        key_counts.select(
            *key_cols, F.when(F.col("holders") > 1, KEY_CONFLICT_REASON).alias("reason")
        )
    )
    validate_no_orphans(store, table_name, key_counts.filter("holders = 0"))
