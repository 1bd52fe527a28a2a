"""Cascading deletes for studies and networks.

All tables are committed together, child tables before their parents, so an interruption never leaves orphan rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from cobiota.plans.combine import run_concurrently
from cobiota.plans.scratch import stage
from cobiota.plans.skew import lookup
from cobiota.schema import TABLE_SCHEMAS
from cobiota.store import Store


def delete_networks(store: Store, to_delete: DataFrame) -> None:
    """Delete the stored networks listed in the ``network_id`` column, along with their edges."""
    ids = to_delete.select("network_id").distinct()
    delete_from_tables(
        store,
        get_cascade_keys(
            store, ids.join(store.open()["networks"], "network_id", "left_semi")
        ),
    )


def delete_studies(store: Store, to_delete: DataFrame) -> None:
    """Delete the stored studies listed in the ``study_id`` column, along with their rows in all seven tables."""
    ids = to_delete.select("study_id").distinct()
    delete_from_tables(
        store,
        get_cascade_keys(
            store, ids.join(store.open()["studies"], "study_id", "left_semi")
        ),
    )


def get_cascade_keys(store: Store, parent_keys: DataFrame) -> dict[str, DataFrame]:
    """Return the keys to delete per table, given ``parent_keys`` with one column: ``study_id`` or ``network_id``."""
    staged_keys, keys_by_table = stage(parent_keys), {}
    if parent_keys.columns == ["study_id"]:
        keys_by_table = dict.fromkeys(TABLE_SCHEMAS, staged_keys)
        study_networks = lookup(
            store.read_or_empty("networks"),
            keys_by_table["studies"],
            "study_id",
            "left_semi",
        )
        staged_keys = stage(study_networks.select("network_id"))
    keys_by_table |= {"networks": staged_keys, "edges": staged_keys}
    return {
        name: keys for name, keys in keys_by_table.items() if store.table(name).exists()
    }


def delete_from_tables(store: Store, keys: dict[str, DataFrame]) -> None:
    """Delete the rows matching each table's keys in a single commit."""
    with store.change() as change:
        run_concurrently(
            store.spark,
            *[
                partial(store.table(name).delete, ids, change)
                for name, ids in keys.items()
            ],
        )
