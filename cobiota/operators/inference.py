"""Infer network edges from count data by finding strongly correlated pairs of taxa within each study.

Once each taxon's abundances are scaled to a unit centered norm, the Pearson correlation of two taxa is their dot
product minus the product of their scaled means (``level``). Taxa are partitioned into blocks. Each task multiplies a
pair of blocks (a tile) over their shared samples and emits only the strongly correlated pairs. Blocks with no shared
samples are skipped, unless one contains a taxon prevalent enough to reach the threshold without any co-occurrence.
A study of many separate sequencing runs therefore costs the same as processing each run on its own, and the dense
taxon-by-sample matrix is never materialized.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobiota.functions.hashing import hash_bucket, bucket_count
from cobiota.functions.numbers import is_finite
from cobiota.functions.pairs import ordered_pair
from cobiota.operators.abundance import TAXON_KEY
from cobiota.operators.metadata import SAMPLE_KEY
from cobiota.plans.combine import union_all
from cobiota.plans.numbering import number_rows
from cobiota.plans.placement import PartitionStrategy
from cobiota.plans.scratch import stage_with_metric
from cobiota.plans.skew import repartition_by_row_count

BLOCK_TAXA = 256
SLICE_SAMPLES = 8192
WEIGHT_DECIMALS = 9

_TILE = ["study_id", "block_a", "block_b"]
# Number of array entries (cells or taxa) that take roughly the same space as one flat row.
_ENTRIES_PER_ROW = 4
_ROUNDING_TOLERANCE = 10.0**-WEIGHT_DECIMALS


def find_correlated_taxa(
    cells: DataFrame,
    studies: DataFrame,
    threshold: float,
    block_taxa: int = BLOCK_TAXA,
    slice_samples: int = SLICE_SAMPLES,
    placement: PartitionStrategy = PartitionStrategy(),
) -> DataFrame:
    """Return ``study_id``, ``source < target`` and ``weight`` for pairs with absolute correlation >= ``threshold``.

    ``cells`` has one positive ``abundance`` per study, sample and taxon; missing cells count as 0. ``studies`` has
    each study's ``n_samples``. Weights are rounded to nine decimals. Taxa with zero variance produce no edges.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"a threshold lies above 0 and is at most 1, not {threshold}")
    min_correlation = threshold - _ROUNDING_TOLERANCE
    stage = placement.stage
    lookup = placement.lookup
    cells = stage(lookup(cells, studies, ["study_id"]))
    taxa = stage(_assign_taxon_blocks(cells, min_correlation, block_taxa))
    scaled_cell = F.struct(
        "slot", ((F.col("abundance") - F.col("floor")) / F.col("spread")).alias("value")
    )
    cells_by_block = lookup(cells, taxa, TAXON_KEY).groupBy(*SAMPLE_KEY, "block")
    vectors = stage(
        cells_by_block.agg(
            F.collect_list(scaled_cell).alias("cells"), F.count("*").alias("n")
        )
    )
    vector_pairs = lookup(
        _with_side_suffix(vectors, "a"), _with_side_suffix(vectors, "b"), SAMPLE_KEY
    ).filter("block_a <= block_b")
    n_cells = F.sum(F.col("n_a") + F.col("n_b")).alias("n_cells")
    tile_sizes = vector_pairs.groupBy(*_TILE).agg(
        bucket_count(F.count("*"), slice_samples).alias("slices"), n_cells
    )
    metrics = F.struct(
        F.count_if(F.col("slices") > 1),
        F.zeroifnull(F.sum(F.col("n_cells") + 2 * block_taxa)),
    )
    tile_sizes, (n_skewed_tiles, n_entries) = stage_with_metric(
        stage, tile_sizes, metrics
    )

    def multiply_slice(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        products = sum(_block_dot_products(batch, block_taxa) for batch in batches)
        yield pa.record_batch(
            [*([part] for part in key[:-1]), [products.tobytes()]], [*_TILE, "products"]
        )

    def correlate_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _find_correlated_pairs(batches, block_taxa, min_correlation)

    vector_pairs = vector_pairs.drop("n_a", "n_b")
    tile_inputs = [vector_pairs.drop("sample_id")]
    if n_skewed_tiles:
        # Split tiles with many shared samples into slices, so the final task only sums their partial products.
        skewed_tiles = tile_sizes.filter("slices > 1").drop("n_cells")
        sliced = lookup(vector_pairs, skewed_tiles, _TILE).withColumn(
            "slice", hash_bucket(F.col("slices"), "sample_id")
        )
        schema = "study_id string, block_a bigint, block_b bigint, products binary"
        tile_inputs = [
            sliced.groupBy(*_TILE, "slice").applyInArrow(multiply_slice, schema),
            lookup(vector_pairs, skewed_tiles, _TILE, "left_anti").drop("sample_id"),
        ]
    rows = union_all(
        [
            *tile_inputs,
            _build_block_pairs(taxa, tile_sizes, placement).withColumn(
                "products", F.lit(None).cast("binary")
            ),
        ]
    )
    tiles = repartition_by_row_count(
        rows, n_entries // _ENTRIES_PER_ROW, *_TILE
    ).groupBy(*_TILE)
    edges = tiles.applyInArrow(
        correlate_tile, "study_id string, source string, target string, weight double"
    )
    rounded = edges.withColumns(
        {**ordered_pair(), "weight": F.round("weight", WEIGHT_DECIMALS)}
    )
    return rounded.filter(F.abs("weight") >= threshold)


def _assign_taxon_blocks(
    cells: DataFrame, min_correlation: float, block_taxa: int
) -> DataFrame:
    """Return each non-constant taxon's ``block``, ``slot``, ``level`` and scaling terms ``floor`` and ``spread``.

    Subtracting the minimum of a taxon present in every sample preserves correlations and reduces rounding error.
    Prevalent taxa sort first, and the rest by rarity and first sample, so that each sample's taxa span few blocks.
    """
    moments = cells.groupBy(*TAXON_KEY, "n_samples").agg(
        F.count("*").alias("n"),
        F.avg("abundance").alias("mean"),
        F.var_pop("abundance").alias("variance"),
        F.min("abundance").alias("lowest"),
        F.max("abundance").alias("highest"),
        F.min("sample_id").alias("first_sample"),
    )
    scaled = moments.filter("n < n_samples OR lowest < highest").selectExpr(
        *TAXON_KEY,
        "if(n = n_samples, lowest, 0) AS floor",
        "sqrt(n * variance + n * mean * mean * (n_samples - n) / n_samples) AS spread",
        "try_divide(n * (mean - floor), spread * sqrt(n_samples)) AS level",
        "-int(log(8, n)) AS rarity",
        "first_sample",
    )
    scaled = scaled.filter(is_finite("level")).withColumn(
        "is_patchy", F.pow("level", 2) < min_correlation
    )
    numbered = number_rows(
        scaled,
        ["is_patchy", "rarity", "first_sample", "taxon"],
        "number",
        within=["study_id"],
    )
    position_columns = {
        "block": F.expr(f"number div {block_taxa}"),
        "slot": (F.col("number") % block_taxa).cast("int"),
    }
    return numbered.withColumns(position_columns).drop(
        "rarity", "first_sample", "number"
    )


def _with_side_suffix(blocks: DataFrame, side: str) -> DataFrame:
    return blocks.withColumnsRenamed(
        {name: f"{name}_{side}" for name in ("block", "cells", "n", "taxa")}
    )


def _build_block_pairs(
    taxa: DataFrame, cooccurring_blocks: DataFrame, placement: PartitionStrategy
) -> DataFrame:
    """Return the block pairs to compare, with their taxa: pairs that share a sample or contain a prevalent taxon."""
    members = F.sort_array(F.collect_list(F.struct("slot", "taxon", "level"))).alias(
        "taxa"
    )
    blocks = taxa.groupBy("study_id", "block").agg(members)
    prevalent_blocks = (
        taxa.filter("NOT is_patchy").select("study_id", "block").distinct()
    )
    last_blocks = taxa.groupBy("study_id").agg(F.max("block").alias("last"))
    prevalent_blocks = placement.lookup(prevalent_blocks, last_blocks, ["study_id"])
    prevalent_tiles = prevalent_blocks.select(
        "study_id", "block", F.explode(F.sequence("block", "last"))
    )
    tiles = cooccurring_blocks.select(*_TILE).union(prevalent_tiles).distinct()
    for side in "ab":
        tiles = placement.lookup(
            tiles, _with_side_suffix(blocks, side), ["study_id", f"block_{side}"]
        )
    return tiles


def _block_dot_products(samples: pa.RecordBatch, block_taxa: int) -> np.ndarray:
    """Compute the dot products between two blocks over the given samples, as a matrix indexed by slot."""
    a, b = np.zeros((2, len(samples), block_taxa))
    for matrix, cells in [(a, samples["cells_a"]), (b, samples["cells_b"])]:
        slots, values = cells.flatten().flatten()
        matrix[pc.list_parent_indices(cells).to_numpy(), slots.to_numpy()] = (
            values.to_numpy()
        )
    return a.T @ b


def _find_correlated_pairs(
    batches: Iterator[pa.RecordBatch], block_taxa: int, min_correlation: float
) -> pa.RecordBatch:
    """Find a tile's correlated pairs from its sample rows or partial products, plus one row listing its taxa."""
    products = np.zeros((block_taxa, block_taxa))
    metadata_rows = []
    for batch in batches:
        products += _block_dot_products(
            batch.filter(batch["cells_a"].is_valid()), block_taxa
        )
        for partial_products in batch["products"].drop_null():
            products += np.frombuffer(partial_products.as_buffer()).reshape(
                products.shape
            )
        metadata_rows += batch.filter(batch["taxa_a"].is_valid()).to_pylist()
    (tile,) = metadata_rows
    taxa_a, taxa_b = (
        pa.RecordBatch.from_pylist(tile[side]) for side in ("taxa_a", "taxa_b")
    )
    weights = products[: len(taxa_a), : len(taxa_b)] - np.outer(
        taxa_a["level"], taxa_b["level"]
    )
    meets_threshold = np.abs(weights) >= min_correlation
    a, b = np.nonzero(
        np.triu(meets_threshold, 1)
        if tile["block_a"] == tile["block_b"]
        else meets_threshold
    )
    endpoints = {"source": taxa_a["taxon"].take(a), "target": taxa_b["taxon"].take(b)}
    return pa.record_batch(
        {
            "study_id": pa.repeat(tile["study_id"], len(a)),
            **endpoints,
            "weight": weights[a, b],
        }
    )
