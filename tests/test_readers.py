"""Tests for the file readers, using hand-written files and pure-Python reference readers on whole directories."""

import json
import os
from datetime import datetime

import pytest
from cobiota.queries import files as queries
from cobiota.sources.cutting import SplitSizes
from cobiota.sources.files import RawFiles, read_files
from cobiota.sources.formats import explain_invalid_files, read_matrices, read_networks
from cobiota.sources.snapshot import Snapshot
from tests import sample_files
from tests.helpers import (
    assert_same_rows,
    query_duckdb,
    make_raw_files,
    collect_sorted_rows,
    override_settings,
    write_files,
)
from tests.plain_readers import is_json, read_valid_graphs, read_valid_matrices


@pytest.fixture(params=["medium_dir", "untidy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def filter_by_file(df, file_name):
    return df.filter(df.file_name == file_name).drop("file_name")


def get_nonzero_cells(matrices):
    return [
        (name, *cell)
        for name, matrix in matrices.items()
        for cell in matrix.grid()
        if cell[2]
    ]


def test_reads_only_valid_networks(spark):
    result = read_networks(make_raw_files(spark, sample_files.NETWORKS))
    assert {row.file_name for row in result.files.collect()} == set(
        sample_files.VALID_NETWORKS
    )
    assert_same_rows(
        filter_by_file(result.edges, "list.v2.txt"),
        [("a", "b", -0.1), ("c", "c", None), ("c", "d", None), ("01", "1", 0.5)],
    )
    assert_same_rows(
        filter_by_file(result.edges, "nested.gml"),
        [("a&<&&nope;", "t1", -1.5), ("4", "4", 2.0), ("4", "4", 2.0)],
    )
    assert_same_rows(
        filter_by_file(result.edges, "named.graphml"),
        [
            ("t1", 'µ "2"', 0.5),
            ("t1", "t1", None),
            ("n0", "n3", None),
            ("n0", "n3", None),
            ("undeclared", 'µ "2"', 100.0),
        ],
    )
    assert_same_rows(filter_by_file(result.sizes(), "named.graphml"), [(6, 5)])


def test_reads_biom_cells(spark, data_dir):
    assert_same_rows(
        queries.read_biom_json(spark, data_dir),
        get_nonzero_cells(read_valid_matrices(data_dir, is_json)),
    )


def test_reads_tsv_cells(spark, data_dir):
    matrices = read_valid_matrices(data_dir, lambda text: not is_json(text))
    assert_same_rows(
        queries.read_abundance_tsv(spark, data_dir), get_nonzero_cells(matrices)
    )


def test_reads_taxonomy_samples_and_dense_counts(spark, data_dir):
    matrices = read_valid_matrices(data_dir).items()
    assert_same_rows(
        queries.split_taxonomy(spark, data_dir),
        [(f, t, *m.ranks(t)) for f, m in matrices for t in m.lineages],
    )
    assert_same_rows(
        queries.extract_samples(spark, data_dir),
        [(f, sample) for f, m in matrices for sample in m.metadata],
    )
    assert_same_rows(
        queries.long_counts(spark, data_dir),
        [(f, *cell) for f, m in matrices for cell in m.grid()],
    )


def test_metadata_types_are_inferred_per_value(spark, data_dir):
    def to_typed_columns(value):
        if type(value) in (int, float):
            return None, float(value)
        is_str_or_null = value is None or isinstance(value, str)
        return (
            value
            if is_str_or_null
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        ), None

    expected = [
        (name, sample, key, *to_typed_columns(value))
        for name, matrix in read_valid_matrices(data_dir).items()
        for sample, metadata in matrix.metadata.items()
        for key, value in metadata.items()
    ]
    assert_same_rows(queries.unpivot_metadata(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "extension"),
    [(queries.read_edge_list, ".txt"), (queries.read_gml, ".gml")],
)
def test_reads_edges(spark, data_dir, query, extension):
    graphs = read_valid_graphs(data_dir, extension)
    assert_same_rows(
        query(spark, data_dir),
        [(name, *edge) for name, graph in graphs.items() for edge in graph.edges],
    )


def test_reads_graphml_edges_with_node_names(spark, data_dir):
    graphs = read_valid_graphs(data_dir, ".graphml").items()
    expected = [
        (name, a, b, graph.names[a], graph.names[b], w)
        for name, graph in graphs
        for a, b, w in graph.edges
    ]
    assert_same_rows(queries.read_graphml(spark, data_dir), expected)


def test_relabelling_report(spark, data_dir):
    expected = []
    for name, graph in read_valid_graphs(data_dir, (".graphml", ".gml")).items():
        relabelled = graph.relabelled()
        for node in relabelled.names:
            neighbours = {
                endpoint
                for *endpoints, _ in relabelled.edges
                if node in endpoints
                for endpoint in endpoints
            } - {node}
            expected.append(
                (
                    name,
                    node,
                    sorted(n for n in graph.names if graph.final_name(n) == node),
                    len(neighbours),
                )
            )
    assert_same_rows(queries.relabel_nodes(spark, data_dir), expected)


def test_network_sizes_count_isolated_nodes(spark, data_dir):
    expected = [
        (name, *map(len, graph.relabelled()))
        for name, graph in read_valid_graphs(data_dir).items()
    ]
    assert_same_rows(queries.network_summary(spark, data_dir), expected)


def test_large_line_based_files_are_read_in_splits(spark, tmp_path):
    edge_list = "".join(f"n{i % 7} n{i % 5} {i}\r\n" for i in range(3000))
    matrix = "#OTU ID\tA\tB\n" + "".join(f"t{i}\t{i}\t0\n" for i in range(3000))
    contents = {"big.txt": edge_list, "big.tsv": matrix, "small.txt": "a b 1"}
    files = read_files(spark, write_files(tmp_path, contents), SplitSizes(block=1000))
    assert files.texts().whole.count() == 1 and files.texts().sections.count() > 50
    assert_same_rows(
        read_networks(files).edges, read_networks(make_raw_files(spark, contents)).edges
    )
    assert_same_rows(
        read_matrices(files).cells,
        [("big.tsv", f"t{i}", "A", float(i)) for i in range(1, 3000)],
    )


FILES_BY_REASON = {
    "unknown_format": "empty.tsv, notes.md, upper.GML, txt",
    "syntax": (
        "cut.biom, trailing.biom, closed twice.biom, single quotes.biom, no data.biom, no type.biom, nan value.biom, "
        "short cell.biom, null cell.biom, cut.graphml, trailing.graphml, blank.graphml, endless.graphml, cut.gml, "
        "unbalanced.gml, valueless.gml, blank.gml"
    ),
    "bad_length": "missing row.biom, wide row.biom, short line.tsv, long line.tsv, wide.txt",
    "bad_id": (
        "repeated taxon.biom, repeated sample.biom, numeric id.biom, null id.biom, same taxon.tsv, same sample.tsv, "
        "same label.gml, same id.gml, unlabelled.gml"
    ),
    "bad_reference": "off axis.biom, far off axis.biom, negative index.biom, half index.biom, dangling.gml",
    "bad_number": (
        "quoted value.biom, null value.biom, huge value.biom, text value.tsv, java value.tsv, infinite.tsv, "
        "worded.txt, nan.txt, infinite.graphml, nan.gml"
    ),
    "long_lineage": "long lineage.biom, deep.tsv",
}


def test_invalid_files_report_highest_priority_reason(spark):
    # These files deliberately contain multiple errors, with the highest-priority one placed last.
    multi_error_matrices = {
        "1.tsv": "#OTU ID\tA\nt\tn/a\nt\t1\nu\n",
        "2.biom": sample_files.make_biom(
            {"t": list("abcdefgh")}, {"s": None}, [[0, 0, "n/a"], [0, 9, 1]]
        ),
    }
    multi_error_networks = {"3.txt": "a b strong\na b 1 2"}
    errors = explain_invalid_files(
        make_raw_files(spark, sample_files.MATRICES | multi_error_matrices),
        make_raw_files(spark, sample_files.NETWORKS | multi_error_networks),
    ).collect()
    expected = [
        (name, reason)
        for reason, names in FILES_BY_REASON.items()
        for name in names.split(", ")
    ]
    expected += [
        ("1.tsv", "bad_length"),
        ("2.biom", "bad_reference"),
        ("3.txt", "bad_length"),
    ]
    assert_same_rows([(row.file_name, row.reason) for row in errors], expected)
    assert all(row.detail for row in errors)


def test_error_report_lists_exactly_the_invalid_files(spark, medium_dir):
    expected = [
        (kind, name)
        for kind, valid_files in [
            ("matrix", read_valid_matrices(medium_dir)),
            ("network", read_valid_graphs(medium_dir)),
        ]
        for (name,) in query_duckdb(medium_dir, f"SELECT file_name FROM {kind}_files")
        if name not in valid_files
    ]
    assert_same_rows(
        queries.explain_unsound_files(spark, medium_dir).select("kind", "file_name"),
        expected,
    )


# Synthetic, deliberately corrupted files: misleading extensions, byte order marks, Latin-1, and binary data.
EDGE_CASE_FILES = {
    "json.txt": "\ufeff\r\n"
    + json.dumps(json.loads(sample_files.MATRICES["dense.tsv"]), indent=1),
    "table.biom": "\ufeff#OTU ID\tA\n\ufefft\t1\n",
    "latin.txt": b"\xe9 b 1\n\xe8 b 1\n",
    "binary.biom": b"\x89HDF\r\n\x1a\n",
    "_hidden.txt": "a b",
    ".hidden.txt": "a b",
}


@pytest.mark.parametrize(
    ("read", "contents"),
    [(read_matrices, sample_files.MATRICES), (read_networks, sample_files.NETWORKS)],
)
def test_split_read_matches_whole_file_read(spark, tmp_path, read, contents):
    folder = write_files(tmp_path, contents | EDGE_CASE_FILES)
    (tmp_path / "subfolder").mkdir()
    unsplit_results = [
        collect_sorted_rows(df) for df in read(read_files(spark, folder))
    ]
    assert [
        collect_sorted_rows(df)
        for df in read(read_files(spark, folder, SplitSizes(block=7)))
    ] == unsplit_results

    valid_files = {row[0] for row in unsplit_results[0]}
    reasons = {name: reason for name, reason, _ in unsplit_results[-1]}
    assert sorted([*valid_files, *reasons]) == sorted(contents | EDGE_CASE_FILES)
    assert [reasons[name] for name in list(EDGE_CASE_FILES)[2:]] == [
        "unknown_format"
    ] * 2 + ["hidden"] * 2
    assert read is read_networks or {"json.txt", "table.biom"} <= valid_files


@pytest.mark.parametrize(
    ("read", "table"),
    [(read_matrices, "matrix_files"), (read_networks, "network_files")],
)
def test_split_read_of_files_table_matches_whole_file_read(
    spark, medium_dir, read, table
):
    files = Snapshot(spark, medium_dir)[table]
    for split_df, unsplit_df in zip(
        read(RawFiles(files, SplitSizes(block=700))), read(RawFiles(files))
    ):
        assert_same_rows(split_df, unsplit_df)


def test_file_is_too_large_only_if_single_line_or_element_exceeds_limit(
    spark, tmp_path
):
    axis_entries = {f"t{i}": None for i in range(300)}
    contents = {
        "long line.tsv": "#OTU ID\tA\nt\t1\n" + "u" * 900 + "\t1\n",
        "long id.biom": sample_files.make_biom({"a,b" * 300: None}, {}, []),
        "many lines.biom": "#OTU ID\tA\n"
        + "".join(f"{taxon}\t1\n" for taxon in axis_entries),
        "one line.biom": sample_files.make_biom(
            axis_entries, axis_entries, [[i, i, 1] for i in range(300)]
        ),
        "latin end.tsv": b"#OTU ID\tA\n" + b"\n" * 900 + b"\xe9\t1\n",
    }
    result = read_matrices(
        read_files(
            spark, write_files(tmp_path, contents), SplitSizes(block=100, section=500)
        )
    )
    expected_errors = [
        ("latin end.tsv", "unknown_format"),
        ("long id.biom", "too_large"),
        ("long line.tsv", "too_large"),
    ]
    assert collect_sorted_rows(result.faults.drop("detail")) == expected_errors
    assert collect_sorted_rows(result.sizes()) == [
        ("many lines.biom", 300, 1),
        ("one line.biom", 300, 300),
    ]


def test_read_files_preserves_names_and_utc_modification_times(spark, tmp_path):
    name = "50% a+b [1].txt"
    folder = write_files(
        tmp_path / "in {box}", {name: "\ufeffa b 1", "latin.txt": b"\xe9 b 1"}
    )
    os.utime(f"{folder}/{name}", (0, 181 * 86400))
    with override_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert collect_sorted_rows(read_files(spark, f"{folder}/{name}").listing()) == [
            (name, datetime(1970, 7, 1))
        ]
    assert collect_sorted_rows(read_networks(read_files(spark, folder)).edges) == [
        (name, "a", "b", 1.0)
    ]
