"""Read tables and raw inputs stored in a folder as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cobiota.schema import INPUT_SCHEMAS, TABLE_SCHEMAS
from cobiota.sources.files import build_file_stream_reader

_SCHEMAS = TABLE_SCHEMAS | INPUT_SCHEMAS


@dataclass(frozen=True)
class Snapshot:
    """Read-only access to datasets by name, e.g. ``snapshot["edges"]``. Each may be a single file or a folder."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a dataset as a streaming DataFrame that also picks up files added later."""
        reader = build_file_stream_reader(self.spark, files_per_batch).schema(
            _SCHEMAS[name]
        )
        # The streaming file source rejects a single-file path but accepts a glob, so wrap the name in braces.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
