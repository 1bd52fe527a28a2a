"""Format-independent result types returned by the readers. Invalid files appear only in ``faults``."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobiota.plans.skew import lookup

# Maximum number of taxa, cells, nodes or edges per row when staging a document.
ENTRIES_PER_ROW = 50_000


def get_first_error(*rules: tuple[Column, str, Column | str]) -> Column:
    """Return the ``reason`` and ``detail`` of the first rule whose condition is false or null, or null if all pass."""
    errors = [
        F.when(
            ~condition.eqNullSafe(True),
            F.struct(F.lit(reason).alias("reason"), F.lit(detail).alias("detail")),
        )
        for condition, reason, detail in rules
    ]
    return F.coalesce(*errors)


def get_file_errors(files_df: DataFrame) -> DataFrame:
    """Return ``file_name``, ``reason`` and ``detail`` for rows with a non-null ``fault``."""
    return files_df.filter(F.col("fault").isNotNull()).select("file_name", "fault.*")


class Matrices(NamedTuple):
    """Parsed abundance matrices. The first column of every DataFrame is ``file_name``.

    ``headers``: one row per file, with ``tax_num`` and ``sample_num``.
    ``taxa``: ``taxon`` and its raw ``lineage``.
    ``samples``: ``sample_id`` and its ``metadata``, a serialized JSON object or null.
    ``cells``: ``taxon``, ``sample_id`` and ``abundance`` of each non-zero cell.
    ``faults``: the error ``reason`` and ``detail`` for each invalid file.
    """

    headers: DataFrame
    taxa: DataFrame
    samples: DataFrame
    cells: DataFrame
    faults: DataFrame

    def sizes(self) -> DataFrame:
        """Return ``tax_num`` and ``sample_num`` per file, including all-zero taxa and samples."""
        return self.headers.select("file_name", "tax_num", "sample_num")

    @property
    def file_columns(self) -> list[str]:
        """The file-level columns: ``file_name`` and any columns added by :meth:`only`."""
        return [
            name
            for name in self.headers.columns
            if name not in ("tax_num", "sample_num")
        ]

    def only(self, files_df: DataFrame) -> Matrices:
        """Filter the matrices to the files in ``files_df`` and join its other columns onto their rows."""
        return Matrices(
            *(lookup(df, files_df, "file_name") for df in self[:-1]), self.faults
        )


class Graphs(NamedTuple):
    """Parsed networks. The first column of every DataFrame is ``file_name``.

    ``files``: one row per file, including graphs with no nodes.
    ``nodes``: one row per ``node``, including isolated nodes, with its non-empty ``name`` or null.
    ``edges``: ``source``, ``target`` and ``weight``.
    ``faults``: the error ``reason`` and ``detail`` for each invalid file.
    """

    files: DataFrame
    nodes: DataFrame
    edges: DataFrame
    faults: DataFrame

    def sizes(self) -> DataFrame:
        """Return ``node_num`` (including isolated nodes) and ``edge_num`` per file."""
        sizes_df = self.files
        for df, count_column in [(self.nodes, "node_num"), (self.edges, "edge_num")]:
            sizes_df = sizes_df.join(
                df.groupBy("file_name").agg(F.count("*").alias(count_column)),
                "file_name",
                "left",
            )
        return sizes_df.fillna(0)
