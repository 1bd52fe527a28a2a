"""Intersection, difference and union of any number of networks.

All three count the edge rows for each node pair across the networks (its *support*) and filter on that count.
Parallel edges in a network count separately. Signed operations treat the signs -1, 0, 1 and null as distinct.

The input is canonical edges. ``within`` lists grouping columns, such as ``study_id``; networks are only compared
within a group. Each operation costs one shuffle, on the node pair, after a map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobiota.functions.numbers import sign_of
from cobiota.operators.edges import ENDS
from cobiota.plans.skew import lookup, top_per_group


def _pair_key(within: Sequence[str], signed: bool) -> list[Column | str]:
    return [*within, *ENDS, *([sign_of("weight").alias("sign")] if signed else [])]


def edge_support(
    edges: DataFrame,
    signed: bool = True,
    within: Sequence[str] = (),
    provenance: bool = True,
) -> DataFrame:
    """Count the rows per node pair, and per ``sign`` if ``signed``, as ``support``.

    With ``provenance``, ``networks`` lists each row's network in ascending order, and an unsigned
    result also has the aligned ``weights``. These arrays grow with the support; without them a pair takes
    constant space regardless of how many networks contain it.
    """
    grouped = edges.groupBy(*_pair_key(within, signed))
    support = F.count("*").alias("support")
    if not provenance:
        return grouped.agg(support)
    if signed:
        return grouped.agg(
            support, F.sort_array(F.collect_list("network_id")).alias("networks")
        )
    network_weights = F.sort_array(
        F.collect_list(F.struct("network_id", "weight"))
    ).alias("held")
    provenance_columns = {
        "networks": F.col("held.network_id"),
        "weights": F.col("held.weight"),
    }
    return (
        grouped.agg(support, network_weights)
        .withColumns(provenance_columns)
        .drop("held")
    )


def intersection(
    edges: DataFrame,
    at_least: int,
    signed: bool = True,
    within: Sequence[str] = (),
    provenance: bool = True,
) -> DataFrame:
    """Return the node pairs with a support of ``at_least`` or more."""
    return edge_support(edges, signed, within, provenance).filter(
        F.col("support") >= at_least
    )


def consensus_edges(
    edges: DataFrame,
    networks: DataFrame,
    size: float | None = None,
    signed: bool = True,
    within: Sequence[str] = (),
    provenance: bool = True,
) -> DataFrame:
    """Return the node pairs whose support reaches a fraction ``size`` of the networks; None or 0 means all of them.

    ``threshold`` is the number of ``networks``, including those without edges, times ``size``, rounded down.
    """
    if size is not None and not 0 <= size <= 1:
        raise ValueError(
            f"size is a share of the networks and must lie between 0 and 1, not {size}"
        )
    threshold = F.floor(F.count("*") * float(size or 1)).alias("threshold")
    thresholds = networks.groupBy(*within).agg(threshold)
    support = edge_support(edges, signed, within, provenance)
    if within:
        support = lookup(support, thresholds, within)
    else:
        support = support.withColumn("threshold", thresholds.scalar())
    return support.filter(F.col("support") >= F.col("threshold"))


def difference(
    edges: DataFrame, signed: bool = True, within: Sequence[str] = ()
) -> DataFrame:
    """Return the node pairs with a support of exactly one, along with that row's ``network_id`` and ``weight``.

    The operation is symmetric across networks: it means "occurs only once", not "A minus B".
    """
    pair_counts = edges.groupBy(*_pair_key(within, signed)).agg(
        F.count("*").alias("support"),
        F.min("network_id").alias("network_id"),
        F.min("weight").alias("weight"),
    )
    return pair_counts.filter(F.col("support") == 1).drop("support")


def union(
    edges: DataFrame, within: Sequence[str] = (), provenance: bool = True
) -> DataFrame:
    """Return every node pair that has an edge in any network, regardless of sign."""
    return edge_support(edges, False, within, provenance)


def deduplicate_by_highest_sign(
    pairs: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Reduce a signed result (up to four rows per pair) to a simple graph, keeping the row with the highest sign."""
    return top_per_group(
        pairs, [*within, *ENDS], [F.col("sign").desc_nulls_last()], 1
    ).drop("rank")
