"""Spark jobs that list files and read them by byte range. Tasks access the files through ``pyarrow.fs``."""

from __future__ import annotations

import codecs
import json
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cobiota.plans.combine import union_all
from cobiota.plans.paths import arrow_file_system
from cobiota.plans.scratch import stage_with_metric, stage
from cobiota.sources.cutting import NOT_TEXT_ERROR, LargeTextFile, SplitSizes, Syntax
from cobiota.sources.parsed import get_first_error

BYTES_PER_TASK = 64 << 20
# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
FILE_OPEN_COST_BYTES = 256 << 10

HIDDEN_NAME_PATTERN = "^[._]"
ERROR_FIELD_DDL = "fault struct<reason: string, detail: string>"

_LISTING_SCHEMA = (
    "file_name string, modified_at timestamp_ntz, path string, length bigint"
)
_SECTION_SCHEMA = (
    f"file_name string, start bigint, stop bigint, before bigint, {ERROR_FIELD_DDL}"
)
_HIDDEN_FILE_ERROR = "hidden", "the name starts with . or _"
_BATCH_BYTES = 1 << 20
_ROW_BYTES = 256

Rows = Iterator[dict]
Reader = Callable[[pa.NativeFile, dict], dict]


def map_rows(
    rows: DataFrame, transform: Callable[[Rows], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``transform`` to each partition's row iterator and emit the output in Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in transform(
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            buffer.append(row)
            buffer_bytes += _ROW_BYTES + len(row.get("content") or "")
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(buffer, pa.struct(arrow_schema))
                )
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(
            pa.array(buffer, pa.struct(arrow_schema))
        )

    return rows.mapInArrow(map_partition, schema)


@dataclass(frozen=True)
class FileSource:
    """A distributed reader for the file or folder at ``uri``. A method's ``n_bytes`` determines its task count."""

    uri: str
    sizes: SplitSizes

    def list(self, spark: SparkSession) -> DataFrame:
        """List each file's ``file_name``, ``modified_at`` (UTC, millisecond precision), ``path`` and ``length``."""
        return map_rows(
            spark.range(1, numPartitions=1),
            partial(_list_files, self.uri),
            _LISTING_SCHEMA,
        )

    def inspect(self, listing: DataFrame) -> DataFrame:
        """Inspect the start of each listed file and add ``is_json``, or the error in ``fault``."""
        listing, n_bytes = stage_with_metric(
            stage,
            listing,
            F.sum(F.least("length", F.lit(self.sizes.block)) + FILE_OPEN_COST_BYTES),
        )
        is_hidden = F.col("file_name").rlike(HIDDEN_NAME_PATTERN)
        schema = f"{_LISTING_SCHEMA}, is_json boolean, {ERROR_FIELD_DDL}"
        inspected = self._each(
            listing.where(~is_hidden),
            ["file_name"],
            n_bytes,
            partial(_inspect_file, self.sizes),
            schema,
        )
        hidden = listing.where(is_hidden).withColumn(
            "fault", get_first_error((~is_hidden, *_HIDDEN_FILE_ERROR))
        )
        return stage(union_all([inspected, hidden]))

    def read_whole(self, entries: DataFrame, n_bytes: int) -> DataFrame:
        """Read small files in full and return their ``file_name`` and ``content``."""
        return self._each(
            entries,
            ["file_name"],
            n_bytes,
            _read_whole_file,
            "file_name string, content string",
        )

    def plan_sections(
        self, entries: DataFrame, n_bytes: int, syntax: Syntax
    ) -> DataFrame:
        """Find the split points of large files. Blocks are summarized in parallel, then combined in order per file."""
        key = ["file_name", "offset"]
        schema = "file_name string, path string, offset bigint, outline string"
        offsets = F.sequence(
            F.lit(0).cast("long"), F.col("length") - 1, F.lit(self.sizes.block)
        )
        blocks = entries.select("file_name", "path", F.explode(offsets).alias("offset"))
        outlines = self._each(
            blocks, key, n_bytes, partial(_outline_block, syntax, self.sizes), schema
        )
        sorted_outlines = outlines.repartition("file_name").sortWithinPartitions(*key)
        schema = f"{_SECTION_SCHEMA}, path string, opening string, closing string"
        return map_rows(
            sorted_outlines,
            partial(_scan_sections, self.uri, syntax, self.sizes),
            schema,
        )

    def read_sections(self, sections: DataFrame, n_bytes: int) -> DataFrame:
        """Read the ``content`` of each planned section."""
        read = partial(_read_section, self.sizes)
        return self._each(
            sections,
            ["file_name", "start"],
            n_bytes,
            read,
            f"{_SECTION_SCHEMA}, content string",
        )

    def _each(
        self,
        rows: DataFrame,
        key: list[str],
        n_bytes: int | None,
        read: Reader,
        schema: str,
    ) -> DataFrame:
        """Repartition rows that describe file byte ranges by ``key``, and add the columns that ``read`` returns."""
        n_partitions = max(
            rows.sparkSession.sparkContext.defaultParallelism,
            (n_bytes or 0) // BYTES_PER_TASK,
        )
        return map_rows(
            rows.repartition(n_partitions, *key),
            partial(_map_open_files, self.uri, read),
            schema,
        )


def split_text(content: bytes, syntax: Syntax, sizes: SplitSizes) -> Rows:
    """Split in-memory text into sections and yield them with their ``content``."""
    text_file = LargeTextFile(pa.BufferReader(content), syntax, sizes)
    for section in text_file.sections(
        map(text_file.outline, range(0, len(content), sizes.block))
    ):
        yield (
            section
            if "fault" in section
            else section | {"content": text_file.content(section)}
        )


def split_file_contents(
    files: DataFrame, syntax: Syntax, sizes: SplitSizes
) -> DataFrame:
    """Split each file's ``content`` column into sections, so that a single file can be parsed in parallel."""

    def split_files(rows: Rows) -> Rows:
        for file in rows:
            yield from (
                {"file_name": file["file_name"]} | section
                for section in split_text(file["content"], syntax, sizes)
            )

    return map_rows(
        files.select("file_name", F.col("content").cast("binary")),
        split_files,
        f"{_SECTION_SCHEMA}, content string",
    )


def _list_files(uri: str, _rows: Rows) -> Rows:
    fs, root = arrow_file_system(uri)
    root_info = fs.get_file_info(root)
    for info in (
        [root_info] if root_info.is_file else fs.get_file_info(FileSelector(root))
    ):
        if info.is_file:
            mtime_micros = info.mtime_ns // 1_000_000 * 1000
            yield {
                "file_name": info.base_name,
                "modified_at": mtime_micros,
                "path": info.path,
                "length": info.size,
            }


def _map_open_files(uri: str, read: Reader, rows: Rows) -> Rows:
    fs, _ = arrow_file_system(uri)
    for row in rows:
        with fs.open_input_file(row["path"]) as file:
            yield row | read(file, row)


def _inspect_file(sizes: SplitSizes, file: pa.NativeFile, entry: dict) -> dict:
    blocks = codecs.iterdecode(iter(partial(file.read, sizes.block), b""), "utf-8-sig")
    try:
        texts = list(blocks) if entry["length"] <= sizes.block else blocks
        return {
            "is_json": next(
                filter(None, (text.lstrip(string.whitespace) for text in texts)), ""
            ).startswith("{")
        }
    except UnicodeDecodeError:
        return {"fault": NOT_TEXT_ERROR}


def _read_whole_file(file: pa.NativeFile, entry: dict) -> dict:
    return {"content": file.read(entry["length"]).decode("utf-8-sig")}


def _outline_block(
    syntax: Syntax, sizes: SplitSizes, file: pa.NativeFile, block: dict
) -> dict:
    return {
        "outline": json.dumps(
            LargeTextFile(file, syntax, sizes).outline(block["offset"])
        )
    }


def _scan_sections(uri: str, syntax: Syntax, sizes: SplitSizes, blocks: Rows) -> Rows:
    fs, _ = arrow_file_system(uri)
    for (name, path), file_blocks in groupby(blocks, itemgetter("file_name", "path")):
        with fs.open_input_file(path) as file:
            for section in LargeTextFile(file, syntax, sizes).sections(
                json.loads(block["outline"]) for block in file_blocks
            ):
                yield {"file_name": name, "path": path} | section


def _read_section(sizes: SplitSizes, file: pa.NativeFile, section: dict) -> dict:
    content = LargeTextFile(file, Syntax(), sizes).content(section)
    return {"content": content if section["start"] else content.removeprefix("\ufeff")}
