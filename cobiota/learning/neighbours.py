"""Approximate nearest neighbour search for similar samples across studies, without an all-pairs comparison.

The index is a hierarchy of pivots: each level keeps one in 32 samples of the level below, until only a few hundred
remain. A pivot's cell holds the samples one level down that are nearest to it. Each sample queries the index from
the top down, probing only the cells of its nearest pivots so far, so the cost per query is logarithmic in the number
of samples. Dissimilarities are exact, but the search may miss a true neighbour and return a slightly more distant
one. Queries with too few neighbours from other studies are retried with more probes until they have ``k``, or all
that are available.

A level whose pivots have at most ``SHARED_ENTRIES`` entries is broadcast to avoid a shuffle. For larger levels, and
for the final search over all samples, queries are shuffled to the cells that they probe.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobiota.functions.hashing import explode_buckets, hash_bucket, bucket_count
from cobiota.operators.abundance import cells
from cobiota.operators.metadata import SAMPLE_KEY
from cobiota.plans.combine import union_all
from cobiota.plans.scratch import stage_with_metric, stage, stage_with_row_ids
from cobiota.plans.skew import (
    repartition_by_row_count,
    lookup,
    shuffled_lookup,
    top_per_group,
)
from cobiota.schema import Rank

BRANCHING_FACTOR = 32
WIDENING_FACTOR = 8
# Broadcast threshold in (label, abundance) entries, which take 16 bytes each.
SHARED_ENTRIES = 1 << 23
# Approximate number of (query, nearest pivot) pairs that a task holds in memory at a time.
_MAX_IN_MEMORY_PIVOTS = 1 << 20
_ROOT = -1
_TILE_KEY = ["cell", "seeker_tile", "member_tile"]


def nearest_samples(
    reads: DataFrame, rank: Rank | str, k: int = 5, probes: int = 12, tile: int = 512
) -> DataFrame:
    """Return each sample's ``k`` nearest neighbours in other studies by Bray-Curtis ``dissimilarity`` at ``rank``.

    ``probes`` is the number of pivots followed per level; raising it improves recall at a proportional cost.
    A task compares about ``tile`` samples with ``tile`` others at a time.
    """
    profiles = stage_with_row_ids(
        _build_abundance_profiles(reads, Rank.of(rank)), SAMPLE_KEY, "id"
    )
    top_level, n_samples = 0, profiles.count()
    while n_samples > tile * BRANCHING_FACTOR**top_level:
        top_level += 1
    root_queries = profiles.drop("sample_id").withColumn(
        "cells", F.array(F.lit(_ROOT).cast("long"))
    )
    assignments = {top_level: root_queries}

    def search_index(
        queries: DataFrame, other_study_probes: int, same_study_probes: int
    ) -> DataFrame:
        """Search top-down. The first call covers all samples and also records their cell assignments per level."""
        for level in range(top_level, 0, -1):
            pivots = _assign_to_nearest_cell(
                assignments[level].filter(F.pmod("lot", BRANCHING_FACTOR**level) == 0)
            )
            queries = _moved(
                queries, pivots, other_study_probes, same_study_probes, tile
            )
            assignments.setdefault(level - 1, queries)
        return stage(
            _search(queries, _assign_to_nearest_cell(assignments[0]), k, 0, tile).drop(
                "foreign", "tie"
            )
        )

    max_ranks = profiles.groupBy("study_id").agg(
        F.least(n_samples - F.count("*"), F.lit(k)).alias("rank")
    )
    expected = lookup(
        profiles.select("id", "study_id"),
        max_ranks.filter(F.col("rank") > 0),
        "study_id",
    )
    neighbours = search_index(root_queries, probes, 1)
    while True:
        incomplete, n_incomplete = stage_with_metric(
            stage, expected.join(neighbours, ["id", "rank"], "left_anti"), F.count("*")
        )
        if not n_incomplete:
            break
        probes = min(probes * WIDENING_FACTOR, n_samples)
        retried = search_index(
            root_queries.join(incomplete, "id", "left_semi"), probes, probes
        )
        neighbours = neighbours.join(incomplete, "id", "left_anti").unionByName(retried)

    sample_keys = profiles.select("id", *SAMPLE_KEY)
    with_keys = shuffled_lookup(neighbours, sample_keys, "id")
    with_keys = shuffled_lookup(
        with_keys, sample_keys.toDF("near", "near_study_id", "near_sample_id"), "near"
    )
    near_rank = F.col("rank").alias("near_rank")
    return with_keys.select(
        *SAMPLE_KEY, near_rank, "near_study_id", "near_sample_id", "dissimilarity"
    )


def _build_abundance_profiles(reads: DataFrame, rank: Rank) -> DataFrame:
    """Collect each sample's label abundances at ``rank`` into arrays, whose size is bounded by the label count.

    Normalization by ``depth`` is deferred to comparison time, because read counts compress better than proportions.
    """
    totals = cells(
        reads.filter(F.col(rank.column).isNotNull()).withColumn(
            "label", F.xxhash64(rank.column)
        ),
        ["label"],
    )
    samples = totals.groupBy(*SAMPLE_KEY).agg(
        F.sort_array(F.collect_list(F.struct("label", "abundance"))).alias("entries"),
        F.sum("abundance").alias("depth"),
    )
    return samples.select(
        *SAMPLE_KEY,
        F.xxhash64(*SAMPLE_KEY).alias("lot"),
        F.col("entries.label").alias("labels"),
        F.col("entries.abundance").alias("abundances"),
        "depth",
    )


def _assign_to_nearest_cell(samples: DataFrame) -> DataFrame:
    """Set each sample's ``cell`` to the nearest of the cells that it probes."""
    return samples.withColumn("cell", F.col("cells")[0]).drop("cells")


def _moved(
    queries: DataFrame, pivots: DataFrame, k: int, k_same_study: int, tile: int
) -> DataFrame:
    """Stage the queries with ``cells`` updated to their nearest pivots on this level, nearest first.

    Queries whose cells contain no pivot on this level keep their current cells.
    """
    pivots, n_entries = stage_with_metric(
        stage, pivots, F.zeroifnull(F.sum(F.size("labels")))
    )
    next_cells = F.when(F.size("found") > 0, F.col("found")).otherwise(F.col("cells"))
    if n_entries > SHARED_ENTRIES:
        sorted_ids = F.sort_array(
            F.collect_list(F.struct("dissimilarity", "tie", "near"))
        )["near"]
        nearest = (
            _search(queries, pivots, k, k_same_study, tile)
            .groupBy("id")
            .agg(sorted_ids.alias("found"))
        )
        return stage(
            shuffled_lookup(queries, nearest, "id", "left")
            .withColumn("cells", next_cells)
            .drop("found")
        )

    pivots_bc = queries.sparkSession.sparkContext.broadcast(
        pivots.toArrow().sort_by("cell")
    )

    def add_nearest_pivots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch(batches, _MAX_IN_MEMORY_PIVOTS // (k + k_same_study) + 1):
            yield from rows.append_column(
                "found", _nearest_pivots(rows, pivots_bc.value, k, k_same_study, tile)
            ).to_batches()

    with_pivots = queries.mapInArrow(
        add_nearest_pivots,
        queries.withColumn("found", F.lit(None).cast("array<long>")).schema,
    )
    routed = stage(with_pivots.withColumn("cells", next_cells).drop("found"))
    pivots_bc.unpersist()
    return routed


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while len(buffer) >= size:
            yield buffer[:size].combine_chunks()
            buffer = buffer[size:]
    if buffer:
        yield buffer.combine_chunks()


def _nearest_pivots(
    queries: pa.Table, pivots: pa.Table, k: int, k_same_study: int, tile: int
) -> pa.ListArray:
    """Return the ids that :func:`_search` would find per query, nearest first. ``pivots`` must be sorted by cell."""
    probed_cells, query_indices = (
        func(queries["cells"]).to_numpy()
        for func in (pc.list_flatten, pc.list_parent_indices)
    )
    cell_order = np.argsort(probed_cells)
    pivot_cells = pivots["cell"].to_numpy()
    probed_cells, starts = np.unique(probed_cells[cell_order], return_index=True)
    top_distances = np.full((len(queries), k + k_same_study), np.inf)
    top_ids = np.zeros((len(queries), k + k_same_study), np.int64)

    def update_top_k(indices: np.ndarray, members: pa.Table) -> None:
        distance, tiebreaker, is_other_study = _pairwise_dissimilarity(
            queries.take(indices), members
        )
        for mask, slots in [
            (is_other_study, slice(0, k)),
            (~is_other_study, slice(k, k + k_same_study)),
        ]:
            merged = np.hstack(
                [
                    top_distances[indices, slots],
                    np.where(mask, distance + tiebreaker * 1e-9, np.inf).T,
                ]
            )
            ids = np.hstack(
                [
                    top_ids[indices, slots],
                    np.broadcast_to(members["id"].to_numpy(), mask.T.shape),
                ]
            )
            best = np.argsort(merged, axis=1)[:, : slots.stop - slots.start]
            top_distances[indices, slots], top_ids[indices, slots] = (
                np.take_along_axis(arr, best, 1) for arr in (merged, ids)
            )

    for cell, cell_queries in zip(
        probed_cells, np.split(query_indices[cell_order], starts[1:])
    ):
        cell_start, cell_end = np.searchsorted(pivot_cells, [cell, cell + 1])
        for i, j in product(
            range(0, len(cell_queries), tile), range(cell_start, cell_end, tile)
        ):
            update_top_k(
                cell_queries[i : i + tile], pivots[j : min(j + tile, cell_end)]
            )

    order = np.argsort(top_distances, axis=1)
    is_valid = np.isfinite(np.take_along_axis(top_distances, order, 1))
    return pa.ListArray.from_arrays(
        np.r_[0, is_valid.sum(axis=1).cumsum()],
        np.take_along_axis(top_ids, order, 1)[is_valid],
    )


def _search(
    queries: DataFrame, members: DataFrame, k: int, k_same_study: int, tile: int
) -> DataFrame:
    """Find the nearest members of each query's cells: ``k`` from other studies and ``k_same_study`` from its own.

    Large cells are tiled on both the query and member sides, so task size stays bounded under skew.
    """
    cell_queries = queries.withColumn("cell", F.explode("cells")).drop("cells")
    combined = union_all(
        [
            cell_queries.withColumn("seeks", F.lit(True)),
            members.withColumn("seeks", F.lit(False)),
        ]
    )
    sides = {"seeker": F.col("seeks"), "member": ~F.col("seeks")}
    tile_counts = [
        bucket_count(F.count_if(on_side), tile).alias(f"{side}_tiles")
        for side, on_side in sides.items()
    ]
    grid = combined.groupBy("cell").agg(*tile_counts, F.count("*").alias("rows"))
    grid, n_rows = stage_with_metric(stage, grid, F.zeroifnull(F.sum("rows")))

    tiled = lookup(
        combined,
        grid.drop("rows").filter("seeker_tiles > 1 OR member_tiles > 1"),
        "cell",
        "left",
    )
    for side, on_side in sides.items():
        n_tiles = F.coalesce(f"{side}_tiles", F.lit(1))
        tiled = tiled.withColumn(
            "slot", explode_buckets(F.when(on_side, 1).otherwise(n_tiles))
        )
        tiled = tiled.withColumn(
            f"{side}_tile",
            F.when(on_side, hash_bucket(n_tiles, "lot")).otherwise(F.col("slot")),
        )
    tiled = repartition_by_row_count(
        tiled.drop("seeker_tiles", "member_tiles", "slot"), n_rows, *_TILE_KEY
    )
    candidates = tiled.groupBy(*_TILE_KEY).applyInArrow(
        lambda rows: _compare_tile(rows, k, k_same_study),
        "id long, near long, foreign boolean, dissimilarity double, tie double",
    )
    ranked = top_per_group(
        candidates, ["id", "foreign"], ["dissimilarity", "tie"], max(k, k_same_study)
    )
    return ranked.filter(
        F.col("rank") <= F.when(F.col("foreign"), k).otherwise(k_same_study)
    )


def _pairwise_dissimilarity(
    queries: pa.Table, members: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return member-by-query matrices of Bray-Curtis dissimilarities, tiebreakers and whether the studies differ."""
    columns = ["study_id", "lot", "labels", "abundances", "depth"]
    rows = pa.concat_tables([queries.select(columns), members.select(columns)])
    n_queries = len(queries)
    hashes = rows["lot"].to_numpy()
    studies = pc.rank(rows["study_id"], tiebreaker="dense").to_numpy()
    labels, label_idx = np.unique(
        pc.list_flatten(rows["labels"]).to_numpy(), return_inverse=True
    )
    proportions = np.zeros((len(labels), len(rows)))
    sample_idx = pc.list_parent_indices(rows["labels"]).to_numpy()
    proportions[label_idx, sample_idx] = (
        pc.list_flatten(rows["abundances"]).to_numpy()
        / rows["depth"].to_numpy()[sample_idx]
    )

    query_proportions = proportions[:, :n_queries]
    distance = np.empty((len(members), n_queries))
    for member_idx, row in enumerate(distance, n_queries):
        present = np.flatnonzero(proportions[:, member_idx])
        row[:] = 1 - np.minimum(
            query_proportions[present], proportions[present, member_idx, None]
        ).sum(axis=0)

    # Break ties differently for each query, so that identical samples are not all assigned to the same cell.
    tiebreaker = ((hashes[n_queries:, None] ^ hashes[:n_queries]) & 0xFFFFFFFF) / 2**32
    return (
        distance.round(9).clip(0, 1),
        tiebreaker,
        studies[n_queries:, None] != studies[:n_queries],
    )


def _compare_tile(rows: pa.Table, k: int, k_same_study: int) -> pa.Table:
    queries = rows.filter(rows["seeks"])
    members = rows.filter(pc.invert(rows["seeks"]))
    distance, tiebreaker, is_other_study = _pairwise_dissimilarity(queries, members)
    order = np.argsort(distance + tiebreaker * 1e-9, axis=0)
    is_other_sorted = np.take_along_axis(is_other_study, order, axis=0)
    in_top_k = np.where(
        is_other_sorted,
        is_other_sorted.cumsum(axis=0) <= k,
        (~is_other_sorted).cumsum(axis=0) <= k_same_study,
    )
    position, query_idx = np.nonzero(in_top_k)
    selected = order[position, query_idx], query_idx
    return pa.table(
        {
            "id": queries["id"].to_numpy()[query_idx],
            "near": members["id"].to_numpy()[selected[0]],
            "foreign": is_other_study[selected],
            "dissimilarity": distance[selected],
            "tie": tiebreaker[selected],
        }
    )
