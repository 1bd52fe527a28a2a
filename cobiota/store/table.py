"""A Parquet table in the Spark catalog that supports upserts by key."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from contextlib import nullcontext
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cobiota.functions.hashing import hash_bucket
from cobiota.plans.bloom import bloom_might_contain
from cobiota.plans.paths import HadoopPath
from cobiota.plans.scratch import stage_with_metric, stage
from cobiota.store.change import DATA_FOLDER, Change, Partitions, list_pending_changes

MAX_PUSHDOWN_VALUES = 100
# Above this many buckets, writing one file per task and bucket would produce files that are too small.
MAX_FILES_PER_TASK = 64


def quote_sql_string(value: object) -> str:
    """Quote ``value`` as a SQL string literal, for the few DDL clauses that do not accept bound parameters."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


class Table:
    """A table partitioned by the batch that wrote the rows and by a hash bucket of their ``key``.

    Appends add new partitions. Updating a few keys reads their buckets and rewrites them once.

    A table supports one writer at a time. Input DataFrames may be evaluated more than once, so stage any that are
    expensive. When a method is given a ``change``, its partitions become visible only once that change commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: HadoopPath,
        schema: str,
        key: list[str],
        buckets: int,
    ):
        self.name = name
        self.key = key
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._buckets = buckets
        self._attached = False

    def exists(self) -> bool:
        return self._spark.catalog.tableExists(self.name)

    def has_folder(self) -> bool:
        """Return whether the table exists on disk, even if it is not yet registered in this session's catalog."""
        return self._folder.exists()

    def create(self) -> Table:
        """Create the table if it does not exist; otherwise keep its rows and complete any interrupted commits."""
        pending = list_pending_changes(self._folder.parent)
        committed = {
            batch: outdated
            for batch, outdated in pending.items()
            if outdated is not None
        }
        batches = [
            batch for batch, tables in committed.items() if self._folder.name in tables
        ]
        if not (self._attached and self.exists()):
            columns = f"{self._schema}, _batch string, bucket int"
            self._sql(
                "CREATE TABLE IF NOT EXISTS",
                f"({columns}) USING parquet PARTITIONED BY (_batch, bucket)",
            )
            # Without a metastore the catalog is not persisted, so a later session recovers the partitions from disk.
            batches += [
                batch.name
                for batch in self._data().children()
                if batch.name not in pending
            ]
        if batches:
            self._swap_in(
                batches,
                [
                    part
                    for tables in committed.values()
                    for part in tables.get(self._folder.name, [])
                ],
            )
        self._attached = True
        return self

    def drop(self) -> None:
        """Drop the table and its rows, if there are any."""
        if self.has_folder():
            self.create().overwrite(self._spark.range(0))
        self._sql("DROP TABLE IF EXISTS")

    def read(self) -> DataFrame:
        return self._stored().drop("bucket")

    def added_by(self, changes: Iterable[Change]) -> DataFrame:
        """Read only the partitions written by the committed ``changes``. Valid until their buckets are rewritten."""
        batches = [change.folder.name for change in changes]
        return (
            self._spark.table(self.name)
            .filter(F.col("_batch").isin(batches))
            .drop("_batch", "bucket")
        )

    def around(self, keys: DataFrame) -> DataFrame:
        """Read all rows in the buckets that may contain ``keys``, whose columns must include the table's ``key``."""
        return self._stored(self._possible(keys)).drop("bucket")

    def near(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching non-null ``keys``, plus a few false positives, without shuffling the table.

        Only the keys' buckets are read. A small set of values for the table's ``key`` is pushed down to Parquet,
        which is sorted by that key, and a Bloom filter drops nearly all other rows during the scan.
        """
        if not self._partitions():
            return self.read()
        keys = self._conformed(keys).select(*keys.columns).dropna().distinct()
        key_stats = F.struct(
            F.count("*"),
            F.collect_set(self._bucket()),
            F.approx_count_distinct(self.key[0]),
        )
        keys, (n_keys, buckets, leading_key_cardinality) = stage_with_metric(
            stage, keys, key_stats
        )
        df = self._stored(buckets).drop("bucket")
        if leading_key_cardinality <= MAX_PUSHDOWN_VALUES:
            df = df.filter(
                F.col(self.key[0]).isin(keys.agg(F.collect_set(self.key[0])).first()[0])
            )
        return df.filter(bloom_might_contain(keys, n_keys))

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the rows that match ``keys`` on all of its columns, which must include the table's ``key``."""
        return _join_on_keys(self.around(keys), keys, "left_semi")

    def append(self, df: DataFrame, change: Change | None = None) -> None:
        """Append ``df`` without validation. Missing columns are filled with nulls and extra columns are ignored."""
        self._write(self._conformed(df), [], change)

    def append_in_place(self, df: DataFrame, change: Change | None = None) -> None:
        """:meth:`append` for input partitions of bounded size. Skips the shuffle unless there are too many buckets."""
        self._write(
            self._conformed(df), [], change, shuffle=self._buckets > MAX_FILES_PER_TASK
        )

    def append_new(self, df: DataFrame, key: str) -> None:
        """Append ``df``, skipping replayed rows whose ``key`` and table key match an existing row."""
        dedup_key = list(dict.fromkeys([*self.key, key]))
        self.append(
            df.join(
                self.near(self._conformed(df).select(*dedup_key)),
                dedup_key,
                "left_anti",
            )
        )

    def delete(self, keys: DataFrame, change: Change | None = None) -> None:
        """Delete the rows that :meth:`matching` returns for ``keys``."""
        if affected_buckets := self._buckets_holding(keys):
            self._write(
                _join_on_keys(self._stored(affected_buckets), keys, "left_anti"),
                affected_buckets,
                change,
            )

    def replace(
        self, keys: DataFrame, df: DataFrame, change: Change | None = None
    ) -> None:
        """Upsert by deleting the rows that match ``keys`` and inserting ``df``.

        This is idempotent if ``keys`` covers ``df``, which makes every job built on it safe to restart.
        Buckets with no rows to delete are appended to rather than rewritten.
        """
        df = self._conformed(df)
        if affected_buckets := self._buckets_holding(keys):
            df = df.union(
                _join_on_keys(self._stored(affected_buckets), keys, "left_anti").drop(
                    "bucket"
                )
            )
        self._write(df, affected_buckets, change)

    def overwrite(self, df: DataFrame, change: Change | None = None) -> None:
        """Replace the entire contents of the table with ``df``."""
        self._write(self._conformed(df), list(range(self._buckets)), change)

    def compact(
        self, filter_rows: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Merge the small partitions created by repeated appends, optionally filtering the rows as well."""
        self.overwrite(filter_rows(self.read()))

    def _sql(self, command: str, clauses: str = "") -> DataFrame:
        return self._spark.sql(f"{command} {self.name} {clauses}")

    def _data(self) -> HadoopPath:
        return self._folder.parent / DATA_FOLDER

    def _bucket(self) -> Column:
        return hash_bucket(self._buckets, *self.key).alias("bucket")

    def _stored(self, buckets: list[int] | None = None) -> DataFrame:
        stored = self._spark.table(self.name).drop("_batch")
        return (
            stored if buckets is None else stored.filter(F.col("bucket").isin(buckets))
        )

    def _partitions(self) -> Partitions:
        specs = [
            name.removeprefix("_batch=").split("/bucket=")
            for (name,) in self._sql("SHOW PARTITIONS").collect()
        ]
        return [(batch, int(bucket)) for batch, bucket in specs]

    def _possible(self, keys: DataFrame) -> list[int]:
        return (
            _collect_buckets(keys.select(self._bucket())) if self._partitions() else []
        )

    def _buckets_holding(self, keys: DataFrame) -> list[int]:
        candidates = self._possible(keys)
        return (
            _collect_buckets(_join_on_keys(self._stored(candidates), keys, "left_semi"))
            if candidates
            else []
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self._schema)
        }
        input_columns = set(df.columns)
        cast_exprs = [
            f"CAST({name if name in input_columns else 'NULL'} AS {types[name]}) AS {name}"
            for name in types
        ]
        return df.selectExpr(*cast_exprs)

    def _write(
        self,
        df: DataFrame,
        replaced_buckets: list[int],
        change: Change | None,
        shuffle: bool = True,
    ) -> None:
        """Write ``df`` as new partitions that supersede all existing partitions of ``replaced_buckets``."""
        bucketed = df.withColumn("bucket", self._bucket())
        bucketed = bucketed.hint("rebalance", "bucket") if shuffle else bucketed
        with (
            nullcontext(change) if change else Change(self._spark, self._folder.parent)
        ) as change:
            output_path = change.folder / self._folder.name
            buckets = set(replaced_buckets)
            bucketed.sortWithinPartitions("bucket", *self.key).write.partitionBy(
                "bucket"
            ).parquet(str(output_path))
            outdated = change.outdated[output_path.name] = [
                part for part in self._partitions() if part[1] in buckets
            ]
            change.swaps[output_path.name] = partial(
                self._swap_in, [change.folder.name], outdated
            )

    def _swap_in(self, batches: list[str], outdated: Partitions) -> None:
        """Add the partitions of ``batches`` to the catalog and drop the ``outdated`` ones. This is idempotent."""
        new_specs = [
            f"{_format_partition_spec(batch, folder.name.removeprefix('bucket='))} LOCATION {quote_sql_string(folder)}"
            for batch in batches
            for folder in (self._data() / batch / self._folder.name).children()
            if folder.name.startswith("bucket=")
        ]
        if new_specs:
            self._sql("ALTER TABLE", f"ADD IF NOT EXISTS {' '.join(new_specs)}")
        if outdated:
            self._sql(
                "ALTER TABLE",
                f"DROP IF EXISTS {', '.join(_format_partition_spec(*part) for part in outdated)}",
            )


def _format_partition_spec(batch: str, bucket: int | str) -> str:
    return f"PARTITION (_batch = {quote_sql_string(batch)}, bucket = {int(bucket)})"


def _collect_buckets(df: DataFrame) -> list[int]:
    """Collect the distinct bucket IDs to the driver. The result size is bounded by the table's bucket count."""
    return [row.bucket for row in df.select("bucket").distinct().collect()]


def _join_on_keys(stored: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    join_conditions = [
        F.col(f"stored.{name}").eqNullSafe(F.col(f"keys.{name}"))
        for name in keys.columns
    ]
    return stored.alias("stored").join(
        keys.alias("keys"), reduce(and_, join_conditions), how
    )
