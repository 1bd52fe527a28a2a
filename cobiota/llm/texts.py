"""Helpers for passing texts to Python workers in size-bounded slices and joining results back to their documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from cobiota.plans.skew import repartition_if_needed

SLICE_BYTES = 1 << 20
ROW_BYTES = 512
BATCH_BYTES = 2 * SLICE_BYTES
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about ``BATCH_BYTES``, unless a size is already configured.

    Each task holds several off-heap copies of a batch, which takes hundreds of megabytes at Spark's default size.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text(text_column: str) -> Column:
    """Replace null with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(text_column)), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column_name.lower() for column_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_document_keys(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``text_key``, a hash that distinguishes documents with null or duplicate ids."""
    configure_arrow_batch_size(docs.sparkSession)
    texts = repartition_if_needed(
        docs.select(
            column(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
        )
    )
    return texts.withColumn("text_key", F.xxhash64("text"))


def join_document_results(
    docs: DataFrame, results: DataFrame, doc_id: Column, text_column: str
) -> tuple[DataFrame, str]:
    """Left-join ``results`` to ``docs`` as a struct column, returning the joined DataFrame and that column's name.

    ``results`` must have at most one row per ``doc_id`` and ``text_key``, as produced by :func:`with_document_keys`.
    """
    result_column = unique_column_name(docs, "finding")
    key_column = unique_column_name(docs, "text_key")
    keyed_docs = docs.withColumn(key_column, F.xxhash64(sanitize_text(text_column)))
    join_condition = doc_id.eqNullSafe(F.col(result_column)["doc_id"]) & (
        F.col(key_column) == F.col(result_column)["text_key"]
    )
    return (
        keyed_docs.join(
            results.select(F.struct("*").alias(result_column)), join_condition, "left"
        ).drop(key_column),
        result_column,
    )


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of about ``SLICE_BYTES``, so that working memory scales only with the longest text."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    slice_starts = np.flatnonzero(np.diff(cumulative_bytes // SLICE_BYTES, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*slice_starts.tolist(), len(texts)])
    )


def make_text_udf(
    func: Callable[[pa.Array], object], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from ``func``, which maps a slice of texts to one ``return_type`` value per text."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(texts[row_slice]), arrow_type)
            for row_slice in iter_batch_slices(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, spark_type)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    return_schema: str,
    keep: list[str],
    by: str = "text",
) -> DataFrame:
    """Apply ``func`` to each slice of ``df``, returning the ``keep`` columns and the computed columns.

    ``func`` must return a dict that maps each column name in ``return_schema`` to one value per input row.
    """
    configure_arrow_batch_size(df.sparkSession)
    schema = df.select(*keep).schema
    for field in DataType.fromDDL(return_schema):
        schema = schema.add(field)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch[by]):
                yield pa.record_batch(
                    {name: batch[name][row_slice] for name in keep}
                    | func(batch[row_slice]),
                    arrow_schema,
                )
        # Release pooled memory, since this worker may stay idle while other workers need it.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array."""
    _, offsets_buffer, data_buffer = (
        binary := values.cast(pa.large_binary())
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one element for each segment of ``values`` between consecutive ``offsets``."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
