"""Agglomerate stored networks and write the results back to the store.

The ``base_id``, ``tax_rank`` and ``method`` columns of ``networks`` record the provenance of each result. A result
whose name already exists is reported but not stored, unless ``replace`` first deletes the earlier results of that name.
Only derived networks can be replaced.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobiota.functions.lineage import (
    parse_base_network_id,
    derived_network_id,
    parse_derived_rank,
)
from cobiota.jobs.deletions import delete_networks
from cobiota.operators.agglomerate import Agglomeration, agglomerate, resume_cascade
from cobiota.operators.edges import (
    ENDS,
    canonicalize_edges,
    filter_networks_by_name,
    select_networks,
)
from cobiota.plans.combine import consume_in_background, run_concurrently, union_all
from cobiota.plans.placement import (
    ZSTD_COMPRESSION_CONF,
    BUCKETED_JOIN_CONF,
    SMALL_PARTITIONS_CONF,
)
from cobiota.plans.scratch import stage_with_metric, stage
from cobiota.plans.skew import lookup
from cobiota.schema import Rank
from cobiota.session import use_default_settings
from cobiota.store import Store, of_networks

# Number of ranks a cascade writes per batch. On failure, it flushes the ranks already computed.
RANKS_PER_WRITE = 4

_SETTINGS = BUCKETED_JOIN_CONF | SMALL_PARTITIONS_CONF | ZSTD_COMPRESSION_CONF


class AgglomerationResult(NamedTuple):
    """Agglomerated ``networks`` and their ``edges``, both with ``base_id`` and ``status`` columns.

    The status is ``stored``, ``stored_earlier`` for a rank completed by a previous run, or ``name_taken``.
    """

    networks: DataFrame
    edges: DataFrame


def agglomerate_networks(
    store: Store,
    rank: Rank | str,
    signed: bool = True,
    networks: Sequence[str] | None = None,
    replace: bool = False,
) -> AgglomerationResult:
    """Agglomerate the named networks (by default all non-derived ones) directly to a rank and store the result."""
    run = _AgglomerationRun(
        store, networks, [Rank.of(rank)], _format_method_name(signed, "step"), replace
    )
    edges = select_networks(of_networks(store, "edges", networks), run.bases)
    with use_default_settings(store.spark, _SETTINGS):
        run.keep([agglomerate(edges, _original_taxa(store), rank, signed)])
    return run.outcome(resumed=False)


def agglomerate_cascade(
    store: Store,
    top: Rank | str,
    signed: bool = True,
    networks: Sequence[str] | None = None,
    replace: bool = False,
) -> AgglomerationResult:
    """Agglomerate networks rank by rank from species up to ``top``, storing every intermediate network.

    Each network resumes after the highest rank stored by a previous cascade with the same method, so a
    restart neither recomputes nor duplicates completed ranks.
    """
    ranks = Rank.of(top).from_species()
    run = _AgglomerationRun(
        store, networks, ranks, _format_method_name(signed, "cascade"), replace
    )
    latest_versions, resume_indices = stage_with_metric(
        stage,
        _latest_versions(store["networks"], run.bases, run.method),
        F.collect_set("turn"),
    )
    candidate_ids = [
        f"{prefix}{name}"
        for name in networks or []
        for prefix in ("", *[f"{r.name}_" for r in Rank])
    ]

    def load_resume_edges(rank_index: int) -> DataFrame:
        edges = lookup(
            of_networks(store, "edges", candidate_ids),
            latest_versions.filter(F.col("turn") == rank_index),
            "network_id",
        )
        return canonicalize_edges(
            edges.select(
                F.col("base_id").alias("network_id"), "study_id", *ENDS, "weight"
            )
        )

    edges_by_start_rank = {
        ranks[rank_index]: load_resume_edges(rank_index)
        for rank_index in resume_indices
        if rank_index < len(ranks)
    }
    # Completed ranks are written while the next ones are computed. All input has been staged by then.
    steps = resume_cascade(edges_by_start_rank, _original_taxa(store), top, signed)
    with use_default_settings(store.spark, _SETTINGS):
        consume_in_background(store.spark, steps, run.keep, RANKS_PER_WRITE)
    return run.outcome(resumed=True)


class _AgglomerationRun:
    """Tracks the network ids that one job may derive and the results it has written under them."""

    def __init__(
        self,
        store: Store,
        networks: Sequence[str] | None,
        ranks: list[Rank],
        method: str,
        replace: bool,
    ):
        self._store = store.open()
        self.method = method
        self._steps = []
        self._changes = []
        stored_networks = of_networks(store, "networks", networks)
        base_networks = (
            filter_networks_by_name(stored_networks, networks)
            if networks
            else stored_networks.filter(F.col("base_id").isNull())
        )
        self.bases = stage(base_networks.select("network_id", "study_id"))
        derived_ids = F.array(
            *[derived_network_id(rank, "network_id") for rank in ranks]
        )
        target_ids = self.bases.select(F.explode(derived_ids).alias("network_id"))
        if replace:
            delete_networks(
                store,
                store["networks"]
                .dropna(subset="base_id")
                .join(target_ids, "network_id", "left_semi"),
            )
        existing_ids = store["networks"].select(
            "network_id", F.lit(True).alias("taken")
        )
        target_ids = target_ids.join(existing_ids, "network_id", "left").fillna(False)
        self._names, self._n_taken = stage_with_metric(
            stage, target_ids, F.count_if("taken")
        )
        # An interrupted run may have left orphaned edges under ids that it never added to the networks table.
        store.table("edges").delete(self._free)

    @property
    def _free(self) -> DataFrame:
        return self._names.filter("NOT taken").select("network_id")

    def keep(self, steps: list[Agglomeration]) -> None:
        """Write the taxa, edges and ``networks`` rows of completed ranks in a single store change."""
        store = self._store
        batch = Agglomeration.together(steps)
        provenance_cols = {
            "tax_rank": parse_derived_rank("network_id"),
            "method": F.lit(self.method),
        }
        table_dfs = {
            "edges": batch.edges,
            "networks": batch.networks.withColumns(provenance_cols),
        }
        if self._n_taken:
            table_dfs = {
                name: lookup(df, self._free, "network_id", "left_semi")
                for name, df in table_dfs.items()
            }
        table_dfs["taxonomy"] = batch.taxa.join(
            store["taxonomy"], ["study_id", "taxon"], "left_anti"
        )
        writers = {name: store.table(name).append for name in table_dfs} | {
            "edges": store.table("edges").append_in_place
        }
        with store.change() as change:
            run_concurrently(
                store.spark,
                *[
                    partial(writers[name], table_dfs[name], change)
                    for name in table_dfs
                ],
            )
        self._steps += steps
        self._changes.append(change)

    def outcome(self, resumed: bool) -> AgglomerationResult:
        columns = ["base_id", "network_id", "study_id", "node_num", "edge_num"]
        derived_networks = (
            self._store["networks"]
            .filter(F.col("method") == self.method)
            .join(self._names, "network_id")
        )
        status = (
            F.when(F.col("taken"), "stored_earlier").otherwise("stored").alias("status")
        )
        networks = [
            stage(
                (
                    derived_networks
                    if resumed
                    else derived_networks.filter("NOT taken")
                ).select(*columns, status)
            )
        ]
        added_edges = self._store.table("edges").added_by(self._changes)
        stored_edges = [
            added_edges.withColumns(
                {
                    "base_id": parse_base_network_id("network_id"),
                    "status": F.lit("stored"),
                }
            )
        ]
        if resumed and self._n_taken:
            stored_edges.append(
                lookup(
                    self._store["edges"],
                    networks[0].filter("status != 'stored'"),
                    "network_id",
                )
            )
        edges = [
            df.select("base_id", "network_id", *ENDS, "weight", "status")
            for df in stored_edges
        ]
        conflicting_ids = self._names.filter("taken").select(
            "network_id", F.lit("name_taken").alias("status")
        )
        for step in self._steps if self._n_taken else []:
            networks.append(step.networks.join(conflicting_ids, "network_id"))
            edges.append(lookup(step.edges, conflicting_ids, "network_id"))
        return AgglomerationResult(union_all(networks), union_all(edges))


def _format_method_name(signed: bool, kind: str) -> str:
    return f"{'signed' if signed else 'unsigned'} {kind}"


def _original_taxa(store: Store) -> DataFrame:
    return store["taxonomy"].filter(F.col("n_members").isNull())


def _latest_versions(
    networks: DataFrame, base_networks: DataFrame, method: str
) -> DataFrame:
    """Return the ``network_id`` to resume from and its number of completed ranks (``turn``) for each ``base_id``."""
    rank_position = F.array_position(
        F.lit([rank.name for rank in reversed(Rank)]), F.col("tax_rank")
    )
    previous_results = networks.filter(F.col("method") == method)
    highest_ranks = previous_results.groupBy("base_id").agg(
        F.max_by("network_id", rank_position).alias("highest"),
        F.max(rank_position).alias("turn"),
    )
    return (
        base_networks.select(F.col("network_id").alias("base_id"), "study_id")
        .join(highest_ranks, "base_id", "left")
        .selectExpr(
            "base_id",
            "study_id",
            "coalesce(highest, base_id) AS network_id",
            "zeroifnull(turn) AS turn",
        )
    )
