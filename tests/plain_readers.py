"""Pure-Python reference parsers that read one file at a time, used to validate the Spark readers."""

import html
import json
import math
import re
from collections import Counter
from typing import NamedTuple
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.helpers import query_duckdb

_PARSE_ERRORS = (
    AssertionError,
    ExpatError,
    LookupError,
    StopIteration,
    TypeError,
    ValueError,
)


class Matrix(NamedTuple):
    lineages: dict
    metadata: dict
    cells: Counter

    def ranks(self, taxon):
        labels = (self.lineages[taxon] + [None] * 7)[:7]
        return [
            label if label and not label.endswith("_") else None for label in labels
        ]

    def grid(self):
        return [
            (taxon, sample, float(self.cells[taxon, sample]))
            for taxon in self.lineages
            for sample in self.metadata
        ]


class Graph(NamedTuple):
    names: dict
    edges: list

    def final_name(self, node):
        return self.names[node] or node

    def relabelled(self):
        name_counts = Counter(map(self.final_name, self.names))
        edges, merged = [], {}
        for *endpoints, weight in self.edges:
            a, b = sorted(map(self.final_name, endpoints))
            if name_counts[a] == name_counts[b] == 1:
                edges.append((a, b, weight))
            else:
                merged[a, b] = max(
                    (w for w in (merged.get((a, b)), weight) if w is not None),
                    default=None,
                )
        return Graph(
            dict.fromkeys(name_counts),
            edges + [(*pair, weight) for pair, weight in merged.items()],
        )


def is_json(text):
    return text.lstrip().startswith("{")


def read_valid_matrices(data_dir, predicate=lambda text: True):
    files = [
        (name, text)
        for name, text in query_duckdb(
            data_dir, "SELECT file_name, content FROM matrix_files"
        )
        if predicate(text)
    ]
    return _parse_valid_files(
        files, lambda _, text: _parse_biom(text) if is_json(text) else _table(text)
    )


def read_valid_graphs(data_dir, extensions=(".txt", ".graphml", ".gml")):
    files = [
        row
        for row in query_duckdb(
            data_dir, "SELECT file_name, content FROM network_files"
        )
        if row[0].endswith(extensions)
    ]
    parsers = {"txt": _parse_edge_list, "graphml": _parse_graphml, "gml": _parse_gml}
    return _parse_valid_files(
        files, lambda name, text: parsers[name.split(".")[-1]](text)
    )


def _parse_valid_files(files, parse):
    parsed = {}
    for name, text in files:
        try:
            parsed[name] = parse(name, text)
        except _PARSE_ERRORS:
            continue
    return parsed


def _parse_number(value):
    assert math.isfinite(float(value))
    return float(value)


def _build_matrix(taxa, samples, entries):
    matrix = Matrix(dict(taxa), dict(samples), Counter())
    assert len(matrix.lineages) == len(taxa) and len(matrix.metadata) == len(samples)
    assert all(isinstance(name, str) for name, _ in taxa + samples) and all(
        len(lineage) <= 7 for _, lineage in taxa
    )
    for i, j, value in entries:
        assert i >= 0 and j >= 0 and not isinstance(value, str)
        matrix.cells[taxa[i][0], samples[j][0]] += _parse_number(value)
    return matrix


def _dense_to_entries(rows, num_rows, num_cols):
    assert [len(row) for row in rows] == [num_cols] * num_rows
    return [(i, j, value) for i, row in enumerate(rows) for j, value in enumerate(row)]


def _parse_biom(text):
    document = json.loads(text)
    taxa = [
        (row["id"], (row["metadata"] or {}).get("taxonomy") or [])
        for row in document["rows"]
    ]
    samples = [
        (column["id"], column["metadata"] or {}) for column in document["columns"]
    ]
    assert document["matrix_type"] in ("sparse", "dense")
    is_sparse = document["matrix_type"] == "sparse"
    return _build_matrix(
        taxa,
        samples,
        (
            document["data"]
            if is_sparse
            else _dense_to_entries(document["data"], len(taxa), len(samples))
        ),
    )


def _table(text):
    lines = re.split(r"\r?\n", text)
    column_names = next(line for line in lines if line.startswith("#OTU ID")).split(
        "\t"
    )[1:]
    rows = [line.split("\t") for line in lines if line and not line.startswith("#")]
    assert all(len(row) == len(column_names) + 1 for row in rows)
    has_lineage = column_names[-1:] == ["taxonomy"] and column_names.pop()
    taxa = [
        (
            row[0],
            [label.strip(" ") for label in row.pop().split(";")] if has_lineage else [],
        )
        for row in rows
    ]
    values = [[float(field) for field in row[1:]] for row in rows]
    return _build_matrix(
        taxa,
        [(name, {}) for name in column_names],
        _dense_to_entries(values, len(taxa), len(column_names)),
    )


def _parse_edge_list(text):
    weights = {}
    for line in text.split("\n"):
        fields = line.split("#")[0].split()
        assert len(fields) <= 3
        if len(fields) >= 2:
            pair = tuple(sorted(fields[:2]))
            weights[pair] = (
                _parse_number(fields[2]) if fields[2:] else weights.get(pair)
            )
    return Graph(
        {node: None for pair in weights for node in pair},
        [(*pair, weight) for pair, weight in weights.items()],
    )


def _parse_graphml(text):
    document = minidom.parseString(text)
    attr_names = {
        key.getAttribute("id"): key.getAttribute("attr.name")
        for key in document.getElementsByTagNameNS("*", "key")
    }

    def get_text(element):
        return "".join(
            child.data
            for child in element.childNodes
            if isinstance(child, minidom.Text)
        )

    def get_data(element):
        return {
            attr_names.get(child.getAttribute("key")): get_text(child)
            for child in element.getElementsByTagNameNS("*", "data")
        }

    graph = Graph(
        {
            node.getAttribute("id"): get_data(node).get("name") or None
            for node in document.getElementsByTagNameNS("*", "node")
        },
        [],
    )
    for edge in document.getElementsByTagNameNS("*", "edge"):
        endpoints = [edge.attributes[attr].value for attr in ("source", "target")]
        graph.edges.append(
            (
                *endpoints,
                (
                    _parse_number(get_data(edge)["weight"])
                    if "weight" in get_data(edge)
                    else None
                ),
            )
        )
        graph.names.update(
            {endpoint: None for endpoint in endpoints if endpoint not in graph.names}
        )
    return graph


def _parse_gml(text):
    tokens = (
        token
        for token in re.findall(r'"[^"]*"|#.*|[\[\]]|[^\s\[\]]+', text + "\n]")
        if not token.startswith("#")
    )

    def parse_block():
        entries = []
        while (key := next(tokens)) != "]":
            value = next(tokens)
            assert value != "]"
            entries.append(
                (
                    key,
                    parse_block() if value == "[" else html.unescape(value.strip('"')),
                )
            )
        return entries

    graph = dict(parse_block())["graph"]
    assert not list(tokens)
    nodes, edges = (
        [dict(value) for key, value in graph if key == kind]
        for kind in ("node", "edge")
    )
    labels = {node["id"]: node["label"] for node in nodes}
    assert len(set(labels.values())) == len(nodes)
    return Graph(
        {node["label"]: node.get("name") or None for node in nodes},
        [
            (
                labels[e["source"]],
                labels[e["target"]],
                _parse_number(e["weight"]) if "weight" in e else None,
            )
            for e in edges
        ],
    )
