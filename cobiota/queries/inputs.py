"""Input DataFrames shared by multiple queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobiota.operators.abundance import valid_reads
from cobiota.operators.edges import select_networks
from cobiota.plans.scratch import stage
from cobiota.schema import Tables
from cobiota.store import Store

WEAK_WEIGHT = 0.1


def listed_edges(tables: Tables) -> DataFrame:
    """Return the canonical edges of all networks in the ``networks`` table."""
    return select_networks(tables["edges"], tables["networks"])


def stored_edges(store: Store) -> DataFrame:
    """Return the :func:`listed_edges` of a store.

    Networks are staged first because Spark has no size statistics for store tables
    and would otherwise shuffle all edges for the join.
    """
    return select_networks(
        store["edges"], stage(store["networks"].select("network_id", "study_id"))
    )


def study_networks(tables: Tables) -> DataFrame:
    """Return the networks with a non-null ``study_id``."""
    return tables["networks"].dropna(subset=["study_id"])


def study_edges(tables: Tables) -> DataFrame:
    """Return the canonical edges of networks with a non-null ``study_id``."""
    return select_networks(tables["edges"], study_networks(tables))


def weak_pairs(tables: Tables) -> DataFrame:
    """Return the edge feed rows whose re-estimated weight is below ``WEAK_WEIGHT`` in absolute value."""
    return tables["edge_feed"].filter(F.abs("weight") < WEAK_WEIGHT)


def count_tables(tables: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return ``counts`` and the ``samples`` and ``taxonomy`` tables used to validate study membership."""
    return tables["counts"], tables["samples"], tables["taxonomy"]


def valid_counts(tables: Tables) -> DataFrame:
    """Return the positive counts of known taxa in known samples."""
    return valid_reads(*count_tables(tables))
