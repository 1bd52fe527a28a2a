"""A catalog database that holds the seven core tables at a user-specified location."""

from __future__ import annotations

import atexit
import hashlib
import re
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobiota.plans.combine import run_concurrently, union_all
from cobiota.plans.paths import HadoopPath
from cobiota.plans.placement import ZSTD_COMPRESSION_CONF, SMALL_PARTITIONS_CONF
from cobiota.plans.scratch import register_cleanup, create_scratch_folder
from cobiota.schema import INPUT_SCHEMAS, TABLE_SCHEMAS, Tables
from cobiota.session import use_default_settings
from cobiota.store.change import Change
from cobiota.store.table import Table, quote_sql_string

# Metadata columns that jobs add to the data model. A null means that no job has populated the column.
_METADATA_COLUMNS = {
    "studies": "tax_num bigint, sample_num bigint, file_name string, modified_at timestamp_ntz",
    "networks": (
        "node_num bigint, edge_num bigint, file_name string, modified_at timestamp_ntz, "
        "base_id string, tax_rank string, method string"
    ),
    "taxonomy": "n_members bigint",
    "edges": "feed_id bigint",
}

# Schema and bucketing columns of the log tables, which jobs create on demand.
_LOG_TABLES = {
    "file_log": (
        "kind string, file_name string, name string, status string, reason string, detail string",
        ["file_name"],
    ),
    "row_quarantine": ("table_name string, reason string, content string", ["content"]),
    "feed_quarantine": (f"{INPUT_SCHEMAS['edge_feed']}, reason string", ["feed_id"]),
}

_BUCKETS_MARKER = "_buckets="


class Store:
    """A database of bucketed tables. Read with ``store["edges"]`` and write through ``store.table("edges")``.

    Each table has ``buckets`` buckets, defaulting to the cluster's core count when the store is created; allow one
    per gigabyte of the largest table's expected size. The tables are registered in the catalog under ``database``,
    which is derived from the location by default.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.location = HadoopPath(spark, location)
        self.database = (
            database
            or f"cobiota_{hashlib.sha256(str(self.location).encode()).hexdigest()[:16]}"
        )
        if not re.fullmatch(r"\w+", self.database, re.ASCII):
            raise ValueError(
                f"a database name has only letters, digits and underscores: {self.database!r}"
            )
        self.buckets = (
            self._recorded_buckets() or buckets or spark.sparkContext.defaultParallelism
        )
        self._tables: dict[str, Table] = {}

    @classmethod
    def trial(cls, spark: SparkSession) -> Store:
        """Create an empty temporary store in a scratch folder. Its database is dropped along with that folder."""
        store = cls(spark, str(create_scratch_folder(spark, "store"))).create()

        def drop_database() -> None:
            if SparkContext._active_spark_context is spark.sparkContext:
                spark.sql(f"DROP DATABASE IF EXISTS {store.database} CASCADE")

        if not register_cleanup(drop_database):
            atexit.register(drop_database)
        return store

    def create(self) -> Store:
        """Create any missing tables. Existing tables keep their rows and are prepared for writing."""
        if self._recorded_buckets() is None and self.location.children():
            raise FileExistsError(
                f"{self.location} holds other files; a new store needs a folder of its own"
            )
        self._create_database()
        (self.location / f"{_BUCKETS_MARKER}{self.buckets}").touch()
        for name in TABLE_SCHEMAS:
            self.table(name).create()
        return self

    def open(self, complete: bool = True) -> Store:
        """Prepare the tables for writing; every job that writes calls this first. ``complete`` requires all seven."""
        existing_tables = [
            name for name in TABLE_SCHEMAS if self.table(name).has_folder()
        ]
        if self._recorded_buckets() is None or (
            complete and len(existing_tables) < len(TABLE_SCHEMAS)
        ):
            raise FileNotFoundError(
                f"there is no store with all its tables at {self.location}; create it first"
            )
        self._create_database()
        for name in existing_tables:
            self.table(name).create()
        return self

    def change(self) -> Change:
        """Return a transaction context manager. Each table may be written once, and all writes commit together."""
        return Change(self.spark, self.location)

    def drop(self) -> None:
        """Drop the core and log tables, including their rows. Streaming results and checkpoints are kept."""
        if self._recorded_buckets() is not None:
            self._create_database()
            for name in [*_LOG_TABLES, *reversed(TABLE_SCHEMAS)]:
                self.table(name).drop()

    def table(self, name: str) -> Table:
        """Return a core or log table by name."""
        if name in _LOG_TABLES:
            return self.result_table(name, *_LOG_TABLES[name])
        schema = ", ".join(
            filter(None, [TABLE_SCHEMAS[name], _METADATA_COLUMNS.get(name)])
        )
        return self.result_table(
            name,
            schema,
            ["network_id" if name in ("networks", "edges") else "study_id"],
        )

    def result_table(self, name: str, schema: str, bucket_by: list[str]) -> Table:
        """Return an additional table, alongside the core tables, for results that a job maintains."""
        if name not in self._tables:
            qualified_name = f"{self.database}.{name}"
            folder = self.location / name
            self._tables[name] = Table(
                self.spark, qualified_name, folder, schema, bucket_by, self.buckets
            )
        return self._tables[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a core table, or return an empty DataFrame if it has been dropped."""
        return (
            self[name]
            if self.table(name).exists()
            else self.spark.createDataFrame([], TABLE_SCHEMAS[name]).limit(0)
        )

    def inventory(self) -> DataFrame:
        """Report whether each core table is ``present`` and, if so, its row count as ``n_rows``."""

        def summarize_table(name: str) -> DataFrame:
            exists = self.table(name).exists()
            n_rows = F.when(F.lit(exists), F.count("*")).alias("n_rows")
            df = self[name] if exists else self.spark.range(0)
            return df.agg(
                F.lit(name).alias("table_name"), F.lit(exists).alias("present"), n_rows
            )

        return union_all(map(summarize_table, TABLE_SCHEMAS))

    def restore(
        self,
        source: Tables,
        names: Iterable[str] = TABLE_SCHEMAS,
        in_place: bool = False,
    ) -> Store:
        """Append all rows of the named tables from a snapshot or another store, without validation.

        With ``in_place``, the tasks that read the rows also write them, which avoids a shuffle but creates more files.
        """
        append = Table.append_in_place if in_place else Table.append
        with use_default_settings(
            self.spark,
            SMALL_PARTITIONS_CONF | ZSTD_COMPRESSION_CONF if in_place else {},
        ):
            run_concurrently(
                self.spark,
                *[partial(append, self.table(name), source[name]) for name in names],
            )
        return self

    def _create_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {quote_sql_string(self.location)}"
        )

    def _recorded_buckets(self) -> int | None:
        markers = [
            entry.name
            for entry in self.location.children()
            if entry.name.startswith(_BUCKETS_MARKER)
        ]
        return int(markers[0].removeprefix(_BUCKETS_MARKER)) if markers else None


def of_networks(
    tables: Tables, name: str, network_ids: Sequence[str] | None
) -> DataFrame:
    """Read ``networks`` or ``edges``, filtered to ``network_ids`` if any are given. A store prunes other buckets."""
    if not network_ids:
        return tables[name]
    df = tables[name]
    if isinstance(tables, Store):
        keys = tables.spark.range(1, numPartitions=1).select(
            F.explode(F.lit(list(network_ids))).alias("network_id")
        )
        df = tables.table(name).around(keys)
    return df.filter(F.col("network_id").isin(list(network_ids)))
