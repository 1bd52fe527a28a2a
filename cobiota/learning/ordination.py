"""PCA of sparse vectors by subspace iteration, without materializing the covariance matrix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of basis vectors iterated together. A larger subspace costs more per pass but converges in fewer passes.
SUBSPACE_DIM = 32
TOLERANCE = 1e-7


def principal_coordinates(vectors: DataFrame, axes: int) -> DataFrame:
    """Add ``coordinates``, the projection of each ``sparse`` vector onto the leading principal axes.

    ``vectors`` must be staged and have at least two rows. Each axis is oriented so that its largest loading is
    positive. At most ``SUBSPACE_DIM`` values per dimension are collected to the driver or broadcast at a time.
    """
    n_rows, n_features = vectors.agg(F.count("*"), F.max("sparse.size")).first()
    entries = vectors.select(F.inline(F.arrays_zip("sparse.indices", "sparse.values")))
    mean = (
        _sum_to_matrix(entries.select("indices", F.array("values")), n_features, 1)[
            :, 0
        ]
        / n_rows
    )

    subspace = np.random.default_rng(0).normal(
        size=(n_features, min(SUBSPACE_DIM, n_features))
    )
    while True:
        basis = np.linalg.qr(subspace).Q
        subspace = _multiply_second_moments(vectors, basis) / n_rows - np.outer(
            mean, mean @ basis
        )
        variances, rotation = np.linalg.eigh(basis.T @ subspace)
        variances = variances[::-1][:axes]
        rotation = rotation[:, ::-1][:, :axes]
        components = basis @ rotation
        if np.abs(
            subspace @ rotation - components * variances
        ).max() <= TOLERANCE * max(variances[0], TOLERANCE):
            break

    components *= np.sign(components[np.abs(components).argmax(axis=0), range(axes)])
    components_bc = vectors.sparkSession.sparkContext.broadcast(components)
    centre = mean @ components

    def project(sparse: pa.Array) -> pa.Array:
        return pa.array(
            (_SparseMatrix(sparse).times(components_bc.value) - centre).tolist(),
            pa.list_(pa.float64()),
        )

    return vectors.withColumn(
        "coordinates", F.arrow_udf(project, "array<double>")("sparse")
    )


class _SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with one row per vector in a batch."""

    def __init__(self, vectors: pa.StructArray):
        self._n_rows = len(vectors)
        self._rows = pc.list_parent_indices(vectors.field("indices")).to_numpy()
        self._columns, self._values = (
            vectors.field(name).flatten().to_numpy() for name in ("indices", "values")
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(self._rows, self._values * column[self._columns], self._n_rows)
            for column in matrix.T
        ]
        return np.stack(sums, 1)

    def transposed_times(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the non-empty columns and the corresponding rows of ``self.T @ matrix``."""
        indices, inverse = np.unique(self._columns, return_inverse=True)
        return indices, np.stack(
            [
                np.bincount(inverse, self._values * column[self._rows])
                for column in matrix.T
            ],
            1,
        )


def _multiply_second_moments(vectors: DataFrame, basis: np.ndarray) -> np.ndarray:
    basis_bc = vectors.sparkSession.sparkContext.broadcast(basis)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _SparseMatrix(batch["sparse"])
            indices, product = matrix.transposed_times(matrix.times(basis_bc.value))
            yield pa.record_batch({"index": indices, "terms": list(product)})

    product = _sum_to_matrix(
        vectors.select("sparse").mapInArrow(multiply, "index int, terms array<double>"),
        *basis.shape,
    )
    basis_bc.destroy()
    return product


def _sum_to_matrix(df: DataFrame, n_rows: int, n_cols: int) -> np.ndarray:
    """Sum (index, array) rows element-wise by index and collect them into a dense matrix on the driver."""
    sums = F.array(*[F.sum(F.col("terms")[i]) for i in range(n_cols)]).alias("sums")
    collected = df.toDF("index", "terms").groupBy("index").agg(sums).toArrow()
    matrix = np.zeros((n_rows, n_cols))
    matrix[collected["index"].to_numpy()] = (
        pc.list_flatten(collected["sums"]).to_numpy().reshape(-1, n_cols)
    )
    return matrix
