"""Helpers for unioning DataFrames and running Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from queue import SimpleQueue
from threading import Event
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark jobs concurrently, so that one job's stragglers do not leave the cluster idle.

    Waits for all jobs to finish before returning or raising.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def consume_in_background(
    spark: SparkSession,
    items: Iterable[T],
    consume: Callable[[list[T]], object],
    min_batch_size: int = 1,
) -> None:
    """Produce ``items`` in one thread while another passes all queued items to ``consume`` in ordered batches.

    Every batch except the last has at least ``min_batch_size`` items. A failure in either thread stops both, but
    items queued before a producer failure are still consumed.
    """
    queue = SimpleQueue()
    sentinel = object()
    consumer_done = Event()

    def run_producer() -> None:
        try:
            for item in items:
                queue.put(item)
                if consumer_done.is_set():
                    break
        finally:
            queue.put(sentinel)

    def run_consumer() -> None:
        try:
            exhausted = False
            while not exhausted:
                batch = [queue.get()]
                while batch[-1] is not sentinel and (
                    len(batch) < min_batch_size or queue.qsize()
                ):
                    batch.append(queue.get())
                exhausted = batch[-1] is sentinel
                if batch := [item for item in batch if item is not sentinel]:
                    consume(batch)
        finally:
            consumer_done.set()

    run_concurrently(spark, run_producer, run_consumer)
