"""Streaming file imports. For each name, the most recently modified file is used, regardless of arrival order.

The input is a folder from :func:`cobiota.sources.files.watch_files`, or a stream of ``file_name``, ``modified_at``
and ``content``. Rejected files are recorded in the store's ``file_log``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cobiota.jobs.imports import Renames, import_networks, import_studies
from cobiota.sources.files import RawFiles, WatchedFolder
from cobiota.store import Store
from cobiota.streaming.runner import stage_batch, start

FileStreamSource = WatchedFolder | DataFrame


def stream_studies(
    store: Store,
    files: FileStreamSource,
    names: Renames = None,
    interval: str | None = None,
    zeros: bool = True,
) -> StreamingQuery:
    """Stream matrix files into the five study tables. A newer matrix replaces its entire study."""
    load = partial(import_studies, store, names=names, replace=True, zeros=zeros)
    return _start_import_query(store, "studies", "matrix", files, load, interval)


def stream_networks(
    store: Store,
    files: FileStreamSource,
    names: Renames = None,
    sources: Renames = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream files into ``networks`` and ``edges``. A newer file replaces its network; its study may arrive later."""
    load = partial(
        import_networks,
        store,
        names=names,
        sources=sources,
        replace=True,
        require_study=False,
    )
    return _start_import_query(store, "networks", "network", files, load, interval)


def _start_import_query(
    store: Store,
    name: str,
    kind: str,
    files: FileStreamSource,
    load: Callable[[RawFiles], object],
    interval: str | None,
) -> StreamingQuery:
    if not isinstance(files, WatchedFolder):
        return start(
            store,
            name,
            files,
            lambda df, _batch_id: load(RawFiles(stage_batch(store, df))),
            interval,
        )

    def load_batch(new_files: DataFrame, _batch_id: int) -> None:
        logged_files = (
            store.open().table("file_log").create().read().filter(F.col("kind") == kind)
        )
        load(files.batch(stage_batch(store, new_files), logged_files))

    return start(store, name, files.arrivals, load_batch, interval)
