"""Atomic writes across multiple tables."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import SparkSession

from cobiota.plans.paths import HadoopPath
from cobiota.plans.scratch import OwnedFile, OwnedFolder
from cobiota.schema import TABLE_SCHEMAS

DATA_FOLDER = "_data"
_MARKERS_FOLDER = "_changes"

# A table partition is identified by the batch that wrote it and its bucket.
Partitions = list[tuple[str, int]]


class Change:
    """A transaction context manager that commits its writes on exit and rolls them back on an exception.

    Spark writes new partitions to their final location in the change's ``folder``, and the catalog is then updated to
    point to them. A marker file, initially empty, exists until that is done. Writing the partitions to drop into the
    marker commits the change, so that opening the store can complete the partition swap of an interrupted run.
    """

    def __init__(self, spark: SparkSession, store_folder: HadoopPath):
        self.folder = OwnedFolder(spark, store_folder / DATA_FOLDER, "batch")
        self.outdated: dict[str, Partitions] = {}
        self.swaps: dict[str, Callable[[], None]] = {}
        self._marker = OwnedFile(
            spark, store_folder / _MARKERS_FOLDER / self.folder.name
        )

    def __enter__(self) -> Change:
        return self

    def __exit__(self, exc_type: type | None, *_exc_info: object) -> None:
        if exc_type is None:
            self._marker.write_text(json.dumps(self.outdated))
            child_tables_first = dict.fromkeys([*reversed(TABLE_SCHEMAS), *self.swaps])
            for swap in filter(None, map(self.swaps.get, child_tables_first)):
                swap()
        else:
            self.folder.remove()
        self._marker.remove()


def list_pending_changes(
    store_folder: HadoopPath,
) -> dict[str, dict[str, Partitions] | None]:
    """Map each batch that still has a marker to the partitions it supersedes by table, or to None if uncommitted."""

    def read_outdated_partitions(marker: HadoopPath) -> dict[str, Partitions] | None:
        text = marker.read_text()
        return json.loads(text) if text.endswith("}") else None

    return {
        marker.name: read_outdated_partitions(marker)
        for marker in (store_folder / _MARKERS_FOLDER).children()
    }
