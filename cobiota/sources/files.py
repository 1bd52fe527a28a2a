"""Load raw files as DataFrames from a folder, a watched folder or a table with one row per file."""

from __future__ import annotations

import os
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cobiota.plans.combine import union_all
from cobiota.plans.paths import HadoopPath
from cobiota.plans.scratch import stage
from cobiota.plans.skew import force_repartition, lookup, repartition_if_needed
from cobiota.sources.cutting import SplitSizes, Syntax
from cobiota.sources.parsed import get_file_errors
from cobiota.sources.splits import (
    ERROR_FIELD_DDL,
    HIDDEN_NAME_PATTERN,
    FILE_OPEN_COST_BYTES,
    FileSource,
    split_file_contents,
)

# Bytes per core in each micro-batch when a stream processes a backlog.
BATCH_BYTES_PER_CORE = 128 << 20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_JSON_START_PATTERN = r"^\s*\{"


def file_stem(file_name: Column | str = "file_name") -> Column:
    """Return the file name up to its first dot."""
    return F.substring_index(file_name, ".", 1)


def file_extension(file_name: Column | str = "file_name") -> Column:
    """Return the text after the last dot, preserving case, or an empty string if there is no dot."""
    return F.regexp_extract(file_name, r"\.([^.]*)$", 1)


class FileContents(NamedTuple):
    """File ``content`` by ``file_name``, with small files in ``whole`` and any large files split into ``sections``.

    Each section can be parsed independently. ``start`` is its offset in the file, and ``before`` counts the preceding
    entries of the list it continues. ``uncut`` holds the ``reason`` and ``detail`` for unsplittable large files.
    """

    whole: DataFrame
    sections: DataFrame | None = None
    uncut: DataFrame | None = None

    def lines(self) -> DataFrame:
        """Return ``file_name``, a sortable ``position`` and each ``line`` without LF or CRLF. May add empty lines."""
        contents_df = self.whole.withColumn("start", F.lit(0).cast("long"))
        contents_df = (
            contents_df
            if self.sections is None
            else contents_df.union(self.sections.select(*contents_df.columns))
        )
        lines_df = contents_df.select(
            "file_name", "start", F.posexplode(F.split("content", "\n"))
        )
        line = F.regexp_replace("col", r"\r\z", "")
        return lines_df.select(
            "file_name", F.struct("start", "pos").alias("position"), line.alias("line")
        )

    def with_uncut(self, errors_df: DataFrame) -> DataFrame:
        """Union a reader's errors with those of the files that could not be split."""
        return errors_df if self.uncut is None else errors_df.union(self.uncut)


@dataclass(frozen=True)
class RawFiles:
    """A set of files with unique names.

    ``entries`` holds each ``file_name`` and ``modified_at``, plus the text ``content`` unless the files are read from
    ``disk``. The split ``sizes`` do not affect the resulting rows or rejection reasons.
    """

    entries: DataFrame
    sizes: SplitSizes = SplitSizes()
    disk: FileSource | None = None

    def listing(self) -> DataFrame:
        """Return the ``file_name`` and ``modified_at`` of every file."""
        return self.entries.select("file_name", "modified_at")

    def named(self, condition: Column) -> RawFiles:
        """Filter the files by a condition on ``file_name``."""
        return replace(self, entries=self.entries.filter(condition))

    def json(self, keep_json: bool = True) -> RawFiles:
        """Select files whose first non-whitespace character is ``{``, or all other files if ``keep_json`` is false."""
        is_json = (
            F.col("is_json")
            if self.disk
            else F.col("content").rlike(_JSON_START_PATTERN)
        )
        return self.named(is_json == keep_json)

    def faults(self) -> DataFrame:
        """Return ``file_name``, ``reason`` and ``detail`` for files that are hidden or do not start with valid text."""
        empty_errors_df = self.entries.limit(0).withColumn(
            "fault", F.lit(None).cast(ERROR_FIELD_DDL.removeprefix("fault "))
        )
        return get_file_errors(self.entries if self.disk else empty_errors_df)

    def texts(self, syntax: Syntax = Syntax()) -> FileContents:
        """Read the files not in :meth:`faults`, splitting large ones according to ``syntax`` (by line by default)."""
        source = self.disk
        entries_df = (
            self.entries.filter(F.col("fault").isNull()) if self.disk else self.entries
        )
        length = F.col("length") if source else F.octet_length("content")
        is_large = length > self.sizes.block
        small_df = entries_df.filter(~is_large)
        large_df = entries_df.filter(is_large)
        byte_totals = [
            F.sum(F.when(condition, length + FILE_OPEN_COST_BYTES))
            for condition in (~is_large, is_large)
        ]
        small_bytes, large_bytes = entries_df.agg(*byte_totals).first()
        whole_df = (
            source.read_whole(small_df, small_bytes)
            if source
            else repartition_if_needed(
                small_df.select("file_name", "content"), "file_name"
            )
        )
        if not large_bytes:
            return FileContents(whole_df)

        planned_df = stage(
            source.plan_sections(large_df, large_bytes, syntax)
            if source
            else split_file_contents(large_df, syntax, self.sizes)
        )
        valid_df = lookup(
            planned_df, get_file_errors(planned_df), "file_name", "left_anti"
        )
        sections_df = (
            source.read_sections(valid_df, large_bytes)
            if source
            else force_repartition(valid_df, "file_name", "start")
        )
        return FileContents(
            whole_df,
            sections_df.select("file_name", "start", "before", "content"),
            get_file_errors(planned_df),
        )


def read_files(
    spark: SparkSession, location: str | os.PathLike, sizes: SplitSizes = SplitSizes()
) -> RawFiles:
    """Read a file or a folder (non-recursively). Names starting with ``_`` or ``.`` are reported as ``hidden``."""
    path = HadoopPath(spark, os.fspath(location))
    if not path.exists():
        raise FileNotFoundError(f"there is no file or folder {path}")
    source = FileSource(path.uri, sizes)
    return RawFiles(source.inspect(source.list(spark)), sizes, source)


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Build a stream reader that accepts files of any age. By default, Spark skips those a week older than the newest.

    Unless ``files_per_batch`` is set, a backlog is processed in micro-batches of one full task per core.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is None:
        return reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    return reader.option("maxFilesPerTrigger", files_per_batch)


@dataclass(frozen=True)
class WatchedFolder:
    """A folder monitored for new files. ``arrivals`` is a streaming DataFrame with only a ``file_name`` column."""

    arrivals: DataFrame
    disk: FileSource

    def batch(self, batch_df: DataFrame, reported_df: DataFrame) -> RawFiles:
        """Return the files of one micro-batch as :class:`RawFiles`.

        Spark's file stream omits empty and hidden files, so they are added unless already in ``reported_df``.
        """
        listing_df = stage(self.disk.list(batch_df.sparkSession))
        is_skipped_by_stream = (F.col("length") == 0) | F.col("file_name").rlike(
            HIDDEN_NAME_PATTERN
        )
        streamed_df = listing_df.filter(~is_skipped_by_stream).join(
            batch_df, "file_name", "left_semi"
        )
        skipped_df = listing_df.filter(is_skipped_by_stream).join(
            reported_df, "file_name", "left_anti"
        )
        return RawFiles(
            self.disk.inspect(union_all([streamed_df, skipped_df])),
            self.disk.sizes,
            self.disk,
        )


def watch_files(
    spark: SparkSession,
    folder: str | os.PathLike,
    files_per_batch: int | None = None,
    sizes: SplitSizes = SplitSizes(),
) -> WatchedFolder:
    """Watch a folder for files of any size. Move files in only when fully written; each name is processed once."""
    path = HadoopPath(spark, os.fspath(folder))
    stream_df = (
        build_file_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(path.pattern)
    )
    # Spark returns URI-encoded file names.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return WatchedFolder(
        stream_df.select(file_name.alias("file_name")), FileSource(path.uri, sizes)
    )
