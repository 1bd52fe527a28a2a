"""A keyed result table that a stream can upsert into at a cost proportional to batch size, not table size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cobiota.plans.skew import top_per_group
from cobiota.store import Store

BATCHES_PER_COMPACTION = 50


class Changelog:
    """A merge-on-read table: each batch appends new row versions, and reads return the latest version per key.

    A row with ``deleted`` set is a tombstone for its key. Periodic compaction removes superseded and deleted rows.
    Writing a batch is idempotent, because it contains absolute values rather than increments.
    """

    def __init__(self, store: Store, name: str, schema: StructType, key: list[str]):
        data_schema = StructType(
            [field for field in schema.toNullable() if field.name != "deleted"]
        )
        self._key = key
        self._table = store.result_table(
            name, f"{data_schema.toDDL()}, deleted boolean, batch bigint", key
        ).create()

    def read(self) -> DataFrame:
        return self._current(self._table.read()).drop("deleted", "batch")

    def write(self, changes: DataFrame, batch_id: int) -> None:
        self._table.append(changes.withColumn("batch", F.lit(batch_id)))
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            self._table.compact(self._current)

    def _current(self, versions: DataFrame) -> DataFrame:
        latest = top_per_group(versions, self._key, [F.desc("batch")], 1).drop("rank")
        return latest.filter("deleted IS NOT TRUE")
