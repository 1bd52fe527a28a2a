"""Tests for importing files into the store: loaded data, rejected files and the state after an interruption."""

from collections import defaultdict

import pytest
from cobiota.queries import loading, streams
from cobiota.queries.agglomeration_sql import AGGLOMERATE_SIGNED
from cobiota.sources.files import read_files
from cobiota.store import Table
from tests.helpers import assert_same_rows, query_duckdb, write_files
from tests.plain_readers import read_valid_graphs, read_valid_matrices
from tests.sample_files import make_biom, graphml
from tests.untidy import write_snapshot

GENUS = ["k__K", "p__P", "c__C", "o__O", "f__F", "g__G"]
COUNTS = [
    [0, 0, 1, 0, 0, 0],
    [5, 1, 0, 2, 3, 1],
    [0, 0, 1, 4, 0, 2],
    [2, 1, 1, 0, 0, 1],
    [0, 1, 1, 0, 0, 0],
]
STUDY = make_biom(
    {f"t{i}": [*GENUS, "s__named" if i == 4 else "s__"] for i in range(1, 6)},
    {
        f"S{j}": {
            "site": "gut" if j < 4 else "skin",
            "barcode": "ACGT",
            "run": "2.0",
            "ph": 6.5,
        }
        for j in range(1, 7)
    },
    [
        [i, j, value]
        for i, row in enumerate(COUNTS)
        for j, value in enumerate(row)
        if value
    ],
)
EDGES = [("t1", "t2", 1.0), ("t2", "t5", 1.0), ("t3", "t4", -1.0)]
NETWORK = graphml(
    "".join(
        f'<edge source="{b}" target="{a}"><data key="b">{w}</data></edge>'
        for a, b, w in EDGES
    )
    + '<node id="t9"/>'
)


@pytest.fixture
def inbox(tmp_path):
    matrices_dir = write_files(
        tmp_path / "matrices", {"test.v1.biom": STUDY, "notes.md": ""}
    )
    networks_dir = write_files(
        tmp_path / "networks",
        {"test.graphml": NETWORK, "test.txt": "a b", "stray.txt": "a b"},
    )
    return matrices_dir, networks_dir


class ExpectedImport:
    """Reference implementation that computes a snapshot's expected import results one file at a time."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.parsed = {"matrix": read_valid_matrices(data_dir)}
        self.parsed["network"] = {
            name: graph.relabelled()
            for name, graph in read_valid_graphs(data_dir).items()
        }
        self.names = dict(query_duckdb(data_dir, "FROM name_map"))
        self.sources = dict(query_duckdb(data_dir, "FROM source_map"))
        self.studies, self.networks = (
            {row[0] for row in query_duckdb(data_dir, f"FROM {name}")}
            for name in ("studies", "networks")
        )

    def admit(self, kind, existing_names=(), studies=None, order="file_name"):
        """Return ``{file: (name, status)}`` for all files and ``{name: (file, content)}`` for the loaded ones."""
        statuses, loaded = {}, {}
        for (file,) in query_duckdb(
            self.data_dir, f"SELECT file_name FROM {kind}_files ORDER BY {order}"
        ):
            name = self.names.get(file.split(".")[0])
            if file not in self.parsed[kind]:
                status = "unsound"
            elif name is None or (kind == "network" and self.sources.get(name) is None):
                status = "unmapped"
            elif studies is not None and self.sources[name] not in studies:
                status = "unknown_study"
            elif name in existing_names or name in loaded:
                status = "duplicate"
            else:
                status, loaded[name] = "loaded", (file, self.parsed[kind][file])
            statuses[file] = name, status
        return statuses, loaded


@pytest.fixture(scope="module", params=["medium_dir", "untidy_dir"])
def expected(request):
    return ExpectedImport(request.getfixturevalue(request.param))


def test_load_store_reports_every_file(spark, expected):
    matrix_statuses, studies = expected.admit("matrix", expected.studies)
    network_statuses, graphs = expected.admit(
        "network", expected.networks, expected.studies | set(studies)
    )
    sizes = {
        ("matrix", file): (len(m.lineages), len(m.metadata), None, None)
        for file, m in studies.values()
    }
    sizes |= {
        ("network", file): (None, None, *map(len, graph))
        for file, graph in graphs.values()
    }
    report = [
        (kind, file, *name_and_status, *sizes.get((kind, file), [None] * 4))
        for kind, statuses in [
            ("matrix", matrix_statuses),
            ("network", network_statuses),
        ]
        for file, name_and_status in statuses.items()
    ]
    assert_same_rows(loading.load_store(spark, expected.data_dir), report)


def test_import_studies_writes_counts(spark, expected):
    _, studies = expected.admit("matrix", expected.studies)
    counts = [
        (study, *cell)
        for study, (_, matrix) in studies.items()
        for cell in matrix.grid()
    ]
    assert_same_rows(loading.import_studies(spark, expected.data_dir), counts)


def test_import_networks_writes_edges(spark, expected):
    _, graphs = expected.admit("network", expected.networks, expected.studies)
    edges = [
        (name, expected.sources[name], *map(len, graph), *edge)
        for name, (_, graph) in graphs.items()
        for edge in graph.edges or [(None, None, None)]
    ]
    assert_same_rows(loading.import_networks(spark, expected.data_dir), edges)


def test_files_to_consensus(spark, expected):
    networks_by_edge = defaultdict(list)
    for name, (_, graph) in expected.admit("network")[1].items():
        for a, b, weight in graph.edges:
            networks_by_edge[
                expected.sources[name],
                a,
                b,
                None if weight is None else (weight > 0) - (weight < 0),
            ].append(name)
    shared_edges = [
        (*key, len(names), sorted(names))
        for key, names in networks_by_edge.items()
        if len(names) > 1
    ]
    assert_same_rows(loading.files_to_consensus(spark, expected.data_dir), shared_edges)


def test_files_to_genus_networks(spark, expected, tmp_path):
    _, studies = expected.admit("matrix")
    _, graphs = expected.admit("network", studies=studies)
    imported_tables = {
        "taxonomy": [
            (taxon, study, *m.ranks(taxon))
            for study, (_, m) in studies.items()
            for taxon in m.lineages
        ],
        "networks": [(name, expected.sources[name]) for name in graphs],
        "edges": [
            (name, *edge) for name, (_, graph) in graphs.items() for edge in graph.edges
        ],
    }
    genus_edges = query_duckdb(
        write_snapshot(tmp_path, imported_tables), AGGLOMERATE_SIGNED
    )
    assert genus_edges
    assert_same_rows(
        loading.files_to_genus_networks(spark, expected.data_dir), genus_edges
    )


def test_streaming_import_keeps_latest_file_per_name(spark, expected):
    latest_first = "modified_at DESC, file_name DESC"
    studies = [
        (
            name,
            file,
            len(m.lineages),
            len(m.metadata),
            sum(map(bool, m.cells.values())),
            m.cells.total(),
        )
        for name, (file, m) in expected.admit("matrix", order=latest_first)[1].items()
    ]
    assert_same_rows(streams.stream_import_studies(spark, expected.data_dir), studies)
    networks = [
        (
            name,
            expected.sources[name],
            file,
            *map(len, graph),
            sum((weight or 0) < 0 for *_, weight in graph.edges),
        )
        for name, (file, graph) in expected.admit("network", order=latest_first)[
            1
        ].items()
    ]
    assert_same_rows(streams.stream_import_networks(spark, expected.data_dir), networks)
