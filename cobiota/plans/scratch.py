"""Staging of intermediate results in the cluster's shared checkpoint folder.

Staging a DataFrame as Parquet truncates its lineage, protects it from executor loss, and gives the optimizer
the actual size of the result, so later broadcast decisions use a measured size rather than an estimate.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cobiota.plans.paths import HadoopPath


def checkpoint_folder(spark: SparkSession) -> HadoopPath:
    """Return the configured checkpoint folder, falling back to one in the session's warehouse, which is also shared."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return HadoopPath(
        spark,
        folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/cobiota-checkpoints",
    )


class OwnedFolder(HadoopPath):
    """A randomly named folder that this run creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: HadoopPath, purpose: str):
        super().__init__(spark, f"{parent}/{purpose}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


class OwnedFile(HadoopPath):
    """An empty file that this run creates and can therefore safely delete. The path must not already exist."""

    def __init__(self, spark: SparkSession, path: HadoopPath):
        super().__init__(spark, str(path))
        self._fs.create(self._path, False).close()

    def remove(self) -> None:
        self._fs.delete(self._path, False)


_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. DataFrames backed by them become unusable.

    Long-running applications should wrap each unit of work in this to keep scratch space bounded.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def register_cleanup(callback: Callable[[], object]) -> bool:
    """Run ``callback`` when the enclosing :func:`scratch_scope` exits. Return False if no scope is active."""
    if scope := _scope.get():
        scope.callback(callback)
    return scope is not None


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Create a folder on shared storage, kept until the enclosing :func:`scratch_scope` or the application exits."""
    folder = OwnedFolder(spark, checkpoint_folder(spark), f"cobiota-{purpose}")
    if not register_cleanup(folder.remove):
        folder.remove_at_exit()
    return folder


def write_and_reread(rows: DataFrame, folder: HadoopPath) -> DataFrame:
    """Write ``rows`` to an empty folder as Parquet and read them back."""
    rows.write.mode("append").parquet(str(folder))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(folder))


def stage(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` in a scratch folder."""
    return write_and_reread(rows, create_scratch_folder(rows.sparkSession, "stage"))


def stage_with_metric(
    stage_fn: Callable[[DataFrame], DataFrame], rows: DataFrame, metric: Column
) -> tuple[DataFrame, Any]:
    """Stage ``rows`` with ``stage_fn`` and compute the aggregate ``metric`` in the same pass."""
    observation = Observation()
    staged_df = stage_fn(rows.observe(observation, metric.alias("value")))
    return staged_df, observation.get["value"]


def stage_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of a multi-step job, then delete its intermediate results."""
    folder = create_scratch_folder(spark, "stage")
    with scratch_scope():
        return write_and_reread(compute(), folder)


def stage_with_row_ids(rows: DataFrame, key: Sequence[str], id_col: str) -> DataFrame:
    """Stage shuffled rows with unique IDs in ``id_col``. Sorting by ``key`` keeps IDs stable across task retries."""
    return stage(
        rows.sortWithinPartitions(*key).withColumn(
            id_col, F.monotonically_increasing_id()
        )
    )


class RollingCheckpoint:
    """Stages the state of each iteration and retains only the latest ``keep`` checkpoints on disk."""

    def __init__(self, keep: int = 1):
        self._keep = keep
        self._folders: list[OwnedFolder] = []

    def stage(self, rows: DataFrame) -> DataFrame:
        self._folders.append(create_scratch_folder(rows.sparkSession, "state"))
        staged_df = write_and_reread(rows, self._folders[-1])
        while len(self._folders) > self._keep:
            self._folders.pop(0).remove()
        return staged_df


class AppendOnlyCheckpoint:
    """Stages the result of each iteration so that all results can later be read in a single scan."""

    def __init__(self, initial_df: DataFrame):
        self._folder = create_scratch_folder(initial_df.sparkSession, "layers")
        self.staged: list[DataFrame] = []
        self.add(initial_df)

    def add(self, rows: DataFrame) -> DataFrame:
        self.staged.append(write_and_reread(rows, self._folder / str(len(self.staged))))
        return self.staged[-1]

    def together(self) -> DataFrame:
        initial_df = self.staged[0]
        return initial_df.sparkSession.read.schema(initial_df.schema).parquet(
            str(self._folder), recursiveFileLookup=True
        )
