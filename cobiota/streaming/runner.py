"""Helpers for starting streaming queries that write to the store and can resume from a checkpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cobiota.plans.scratch import create_scratch_folder, scratch_scope
from cobiota.session import use_default_settings
from cobiota.store import Store

# Late rows are never dropped, so state is retained indefinitely. RocksDB stores it on disk, not on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    store: Store,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's new or updated rows and its batch ID.

    With a trigger ``interval``, such as ``"1 minute"``, the query runs until stopped; without one it processes the
    available data and terminates. The checkpoint is kept in the store under ``name``. On restart, Spark replays
    the unfinished batch with the same rows, so ``process_batch`` must be idempotent.
    """

    def on_batch(df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    with use_default_settings(stream.sparkSession, _STATE_SETTINGS):
        return writer.start(checkpointLocation=str(store.location / f"_streams/{name}"))


def stage_batch(store: Store, df: DataFrame) -> DataFrame:
    """Materialize a micro-batch, so that repeated reads do not update the streaming state each time.

    The result belongs to the store's session, where adaptive execution is enabled even if the stream's disables it.
    """
    folder = str(create_scratch_folder(store.spark, "batch"))
    df.write.mode("append").parquet(folder)
    return store.spark.read.schema(df.schema).parquet(folder)
