"""Tests that streaming results match batch results regardless of micro-batch boundaries or worst-case crashes."""

import os
import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from cobiota.queries import streams_sql
from cobiota.sources.files import read_files, watch_files
from cobiota.sources.snapshot import Snapshot
from cobiota.store import Table
from cobiota.streaming import aggregates, changelog, imports
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    query_duckdb,
    inject_failure,
    collect_sorted_rows,
    write_files,
)
from tests.sample_files import MATRICES, NETWORKS, make_biom


@pytest.mark.parametrize(
    ("source", "job", "arguments", "statement"),
    [
        (
            "edge_feed",
            aggregates.stream_intersection,
            [],
            streams_sql.STREAM_INTERSECTION,
        ),
        ("edge_feed", aggregates.stream_difference, [], streams_sql.STREAM_DIFFERENCE),
        (
            "edge_feed",
            aggregates.stream_label_links,
            ["genus"],
            streams_sql.STREAM_GENUS_LINKS,
        ),
        (
            "edge_feed",
            aggregates.stream_upload_days,
            [],
            streams_sql.STREAM_UPLOAD_WINDOWS,
        ),
        (
            "counts",
            aggregates.stream_sample_totals,
            ["phylum"],
            streams_sql.STREAM_SAMPLE_TOTALS,
        ),
    ],
    ids=["intersection", "difference", "label_links", "upload_days", "sample_totals"],
)
def test_stream_matches_batch_result_after_out_of_order_input_and_crash(
    spark, store, untidy_dir, tmp_path, monkeypatch, source, job, arguments, statement
):
    source_table = pq.read_table(f"{untidy_dir}/{source}.parquet")
    shuffled_indices = random.Random(0).sample(
        range(len(source_table)), len(source_table)
    )
    (tmp_path / f"{source}.parquet").mkdir()

    def ingest_parts(*parts):
        for part in parts:
            pq.write_table(
                source_table.take(shuffled_indices[part::3]),
                tmp_path / f"{source}.parquet/{part}.parquet",
            )
        stream_df = Snapshot(spark, str(tmp_path)).stream(source, files_per_batch=1)
        return job(store, stream_df, Snapshot(spark, untidy_dir), *arguments).final()

    def write_then_crash(
        table, changes, batch, original_write=changelog.Changelog.write
    ):
        original_write(table, changes, batch)
        raise SimulatedCrash

    monkeypatch.setattr(changelog, "BATCHES_PER_COMPACTION", 2)
    ingest_parts(0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(changelog.Changelog, "write", write_then_crash)
        ingest_parts(1)
    result_df = ingest_parts(2)
    assert_same_rows(result_df, query_duckdb(untidy_dir, statement))
    if "n_refused" in result_df.columns:
        assert store["feed_quarantine"].count() == sum(
            row.n_refused for row in result_df.collect()
        )


def deliver_file(input_dir, file_name, text, modified):
    """Write a file to a staging directory, then move the complete file into the watched directory."""
    staged_path = (
        write_files(input_dir.parent / "drafts", {file_name: text}) + f"/{file_name}"
    )
    os.utime(staged_path, (0, 1_700_000_000 + modified * 30 * 86400))
    input_dir.mkdir(exist_ok=True)
    shutil.move(staged_path, input_dir)


def test_newer_matrix_file_replaces_entire_study(spark, store, tmp_path):
    def process_available_files():
        imports.stream_studies(
            store, watch_files(spark, tmp_path / "in")
        ).awaitTermination()

    deliver_file(
        tmp_path / "in",
        "gut.v2.biom",
        make_biom({"old": ["k__K"]}, {"S1": {"ph": 7}}, [[0, 0, 1]]),
        modified=2,
    )
    process_available_files()
    deliver_file(tmp_path / "in", "gut.v3.tsv", "#OTU ID\tS2\nnew\t5\n", modified=3)
    with inject_failure(
        Table, "replace", lambda table: table.name.endswith("studies")
    ), pytest.raises(StreamingQueryException):
        process_available_files()
    deliver_file(tmp_path / "in", "gut.v1.tsv", "#OTU ID\tS0\noldest\t9\n", modified=1)
    deliver_file(tmp_path / "in", "gut.v4.tsv", "#OTU ID\tS3\nnewest\n", modified=4)
    process_available_files()

    assert collect_sorted_rows(store["counts"]) == [("gut", "new", "S2", 5.0)]
    assert [
        store[name].count()
        for name in ("studies", "taxonomy", "samples", "sample_meta")
    ] == [1, 1, 1, 0]
    file_statuses = [
        row[1:]
        for row in collect_sorted_rows(
            store["file_log"].select("file_name", "status", "reason")
        )
    ]
    assert file_statuses == [
        ("superseded", None),
        ("loaded", None),
        ("loaded", None),
        ("unsound", "bad_length"),
    ]


def test_newer_network_file_removes_stale_edges(spark, store, tmp_path):
    deliver_file(tmp_path / "in", "net.txt", "a b 1\nb c -1\n", modified=1)
    deliver_file(
        tmp_path / "in", "net.gml", 'graph [ node [ id 0 label "a" ] ]', modified=2
    )
    imports.stream_networks(
        store, watch_files(spark, tmp_path / "in", files_per_batch=1)
    ).awaitTermination()
    assert store["edges"].isEmpty()
    assert collect_sorted_rows(
        store["networks"].select("network_id", "file_name", "node_num", "edge_num")
    ) == [("net", "net.gml", 1, 0)]
