"""Hand-written synthetic test files in every supported format. The invalid files are intentionally malformed."""

import json


def make_biom(taxa, samples, data, matrix_type="sparse"):
    """Build BIOM 1.0 JSON from {taxon: lineage} and {sample: metadata} dicts, or equivalent lists of pairs."""
    taxa, samples = (
        axis.items() if isinstance(axis, dict) else axis for axis in (taxa, samples)
    )
    return json.dumps(
        {
            "rows": [
                {
                    "id": taxon,
                    "metadata": None if lineage is None else {"taxonomy": lineage},
                }
                for taxon, lineage in taxa
            ],
            "columns": [
                {"id": sample, "metadata": metadata} for sample, metadata in samples
            ],
            "matrix_type": matrix_type,
            "shape": [99, 99],
            "data": data,
        }
    )


def graphml(body, root="<graphml>"):
    return f"""<?xml version="1.0" encoding="UTF-8"?>
        {root}
          <key id="a" for="node" attr.name="name"/>
          <key id="b" for="edge" attr.name="weight"/>
          <key id="weight" for="edge" attr.name="p_value"/>
          <graph edgedefault="undirected">{body}</graph>
        </graphml>\n"""


_TAXA = {
    "t1": ["k__A", "p__B", "c__", "", None, "g__X ", "s_"],
    'µ "2"': ["k__A", "p__B", "c__C", "o__D", "f__E", "g__X "],
    "003": None,
}
_SAMPLES = {
    "S1": {
        "ph": 6.5,
        "pH": "2.0",
        "depth": 3,
        "big": 1e300,
        "ok": True,
        "none": None,
        "note": " é\n",
        "": "unnamed",
    },
    "s1": {"tags": [1, "b", {"z": 1, "a": None}], "site": {"y": 2, "x": [True]}},
    "S2": {"escapes": '1"\\' * 20_000, "after": 5},
    "S 3": {},
    "S4": None,
}
_SINGLE_CELL_BIOM = make_biom({"t": None}, {"s": None}, [[0, 0, 1]])

VALID_MATRICES = {
    "sparse.v1.biom": make_biom(
        _TAXA,
        _SAMPLES,
        [[0, 0, 2], [0, 0, 1.5], [1, 4, 4], [2, 1, 1], [2, 1, -1], [1, 0, 0]],
    ),
    "dense.tsv": "\n  "
    + make_biom(_TAXA, {"A": None, "B": None}, [[1, 0], [0, 0], [2e0, 0.25]], "dense"),
    "nothing.json": make_biom({}, {}, []),
    "twice.json": _SINGLE_CELL_BIOM.replace(
        '"s", "metadata": null', '"s", "metadata": {"a": {"b": 1, "b": 2}, "a": -2}'
    ),
    "lists twice.json": (
        '{"data": [[0, 0, 9], [0, 0, 9], [0, 0, 9]], "rows": [{"id": "x"}, {"id": "y"}, {"id": "z"}], '
        + '"notes": {"a": "],\\"[", "b": [1, 2], "rows": [], "d": 4}, "tree": [[1, 2], "\\\\", ",", {"data": 1}], '
        + make_biom(
            {"a,]": None, 'b\\",': None, "{c": None},
            {"s": None},
            [[2, 0, 1], [1, 0, 2], [0, 0, 3], [2, 0, 4]],
        )[1:]
    ).replace('"data": [[2', '"d\\u0061ta" : [[2'),
    "lineages.biom": (
        '# note\r\n#OTU ID\tS1\t"S2"\ttaxonomy\r\n'
        "001\t1\t0.0\t k__A ;p__;c__C\r\n\r\n#OTU ID\tx\r\n t2\t-2.5e1\t.5\t\r\n"
    ),
    "plain.txt": "early\t7\t0\n#OTU ID\ttaxonomy\tB\nt1\t1\t2",
    "header only.tsv": "#OTU ID\tS1\n",
    "no samples.tsv": "#OTU ID\ttaxonomy\nt1\tk__A\n",
}

INVALID_MATRICES = {
    "cut.biom": _SINGLE_CELL_BIOM[:-1],
    "trailing.biom": _SINGLE_CELL_BIOM + " x",
    "closed twice.biom": _SINGLE_CELL_BIOM + "}",
    "single quotes.biom": _SINGLE_CELL_BIOM.replace('"', "'"),
    "no data.biom": _SINGLE_CELL_BIOM.replace('"data"', '"other"'),
    "no type.biom": make_biom({"t": None}, {"s": None}, [[0, 0, 1]], "banded"),
    "repeated taxon.biom": make_biom([("t", None), ("t", None)], {"s": None}, []),
    "repeated sample.biom": make_biom({"t": None}, [("s", None), ("s", None)], []),
    "numeric id.biom": make_biom({1: None}, {"s": None}, []),
    "null id.biom": make_biom({"t": None}, {None: None}, []),
    "long lineage.biom": make_biom({"t": list("abcdefgh")}, {"s": None}, []),
    "quoted value.biom": make_biom({"t": None}, {"s": None}, [[0, 0, "1"]]),
    "null value.biom": make_biom({"t": None}, {"s": None}, [[0, 0, None]]),
    "nan value.biom": make_biom({"t": None}, {"s": None}, [[0, 0, float("nan")]]),
    "huge value.biom": _SINGLE_CELL_BIOM.replace("[0, 0, 1]", "[0, 0, 1e999]"),
    "off axis.biom": make_biom({"t": None}, {"s": None}, [[0, 1, 1]]),
    "far off axis.biom": make_biom({"t": None}, {"s": None}, [[1e30, 0, 1]]),
    "negative index.biom": make_biom({"t": None}, {"s": None}, [[-1, 0, 1]]),
    "half index.biom": make_biom({"t": None}, {"s": None}, [[0.5, 0, 1]]),
    "short cell.biom": make_biom({"t": None}, {"s": None}, [[0, 0]]),
    "null cell.biom": make_biom({"t": None}, {"s": None}, [None]),
    "missing row.biom": make_biom({"t": None, "u": None}, {"s": None}, [[1]], "dense"),
    "wide row.biom": make_biom({"t": None}, {"s": None}, [[1, 2]], "dense"),
    "empty.tsv": "",
    "notes.md": "Lab notes\nnothing to see\n",
    "short line.tsv": "#OTU ID\tA\tB\nt1\t1\t2\nt2\t1\n",
    "long line.tsv": "#OTU ID\tA\nt1\t1\t2\n",
    "text value.tsv": "#OTU ID\tA\tB\nt1\t1\tn/a\n",
    "java value.tsv": "#OTU ID\tA\nt1\t1d\n",
    "infinite.tsv": "#OTU ID\tA\nt1\t1e999\n",
    "same taxon.tsv": "#OTU ID\tA\nt1\t1\nt1\t2\n",
    "same sample.tsv": "#OTU ID\tA\tA\nt1\t1\t2\n",
    "deep.tsv": "#OTU ID\tA\ttaxonomy\nt1\t1\ta;b;c;d;e;f;g;h\n",
}

VALID_NETWORKS = {
    "list.v2.txt": "# header\r\nb a 0.5\r\n  a\tb  -1e-1 # again\r\nb a\r\nlonely\r\n\r\nc c\r\nc d#e 3\r\n01 1 +.5",
    "pairs.txt": "a b\n",
    "empty.txt": "",
    "named.graphml": graphml(
        '<node id="n0"><data key="a">t1</data></node><node id="n1"><data key="a">t1</data></node>'
        '<node id="n2"><data key="a">µ &quot;2&quot;</data></node><node id="n3"><data key="a"></data></node>'
        '<node id="n4"><data key="a">n0</data></node><node id="alone"/><!-- <edge source="n0" target="alone"/> -->'
        '<edge source="n2" target="n0"><data key="b">0.5</data></edge>'
        '<edge target="n2" source="n1"><data key="b"> -2 </data></edge>'
        '<edge source="n0" target="n1"/><edge source="n3" target="n4"><data key="weight">0.01</data></edge>'
        '<edge source="n3" target="n4"/><edge source="undeclared" target="n2"><data key="b">1E2</data></edge>',
        '<graphml xmlns="urn:example:graphml">',
    ),
    "prefixed.graphml": (
        '<g:graphml xmlns:g="urn:x"><g:graph>'
        '<g:node id="a"><g:data key="k"> x<![CDATA[<y>]]><!-- -->z </g:data></g:node>'
        "<g:edge source='a' target='b'/></g:graph><g:key id='k' attr.name='name'/></g:graphml>"
    ),
    "grouped.graphml": (
        """<!DOCTYPE graphml [ <!ENTITY lab "lab &#38;#38; co"> <!ENTITY unused '<edge "'> <!-- it's <a> --> ]>"""
        '<graphml><?tool <edge source="no" target="no"> ?><graph><node id="group"><graph>'
        '<node id="&lab;"/><desc><![CDATA[</graph><!-- <edge>]]></desc><edge source="a>b" target="&lab;" x="/"/>'
        '</graph></node><!-- <!- </graph> ]]> --><edge source="group" target="a>b"><data key="w">7</data></edge>'
        '</graph><key id="w" attr.name="name"/><key id="w" attr.name="weight"><default>1</default></key></graphml>'
    ),
    "bare.graphml": graphml(""),
    "nested.gml": """Creator "tool [1]" # edge [ source 0 target 1 ]
        graph [ comment "node [ id 9 ] # kept"
          edge [ source 2 target 0 graphics [ weight 9 node [ id 7 ] ] weight -1.5e0 ]
          node [ id 0 graphics [ label "no" ] label "a&#38;&#x3C;&amp;&nope;" ] node [ id 1 label "b" name "t1" ]
          node [ id 2 label "t1" name "" ] node[id 3 label 4]
          edge [ source 1 target 0 ] edge [ source 3 target 3 weight 2 ] edge [ source 3 target 3 weight 2 ] ]""",
    "others.gml": """notes [ node [ id 9 ] node [ id 9 ] ] graph # not ] the end "
        [ node [ id 0 label "]" ] node [ id 1 label "#" ] edge [ source 1 target 0 ] ]
        subgraph [ edge [ ] edge [ ] ]""",
    "list.gml": "graph [ ]",
}

INVALID_NETWORKS = {
    "wide.txt": "a b 1\nc d 1 2\n",
    "worded.txt": "a b strong\na b 1\n",
    "nan.txt": "a b nan\n",
    "cut.graphml": graphml('<node id="a"/>')[:-5],
    "trailing.graphml": graphml('<node id="a"/>') + "junk",
    "blank.graphml": "",
    "infinite.graphml": graphml(
        '<edge source="a" target="b"><data key="b">INF</data></edge>'
    ),
    "endless.graphml": graphml('<edge source="a"/>'),
    "cut.gml": 'graph [ node [ id 0 label "a" ]',
    "unbalanced.gml": "graph [ ] ]",
    "valueless.gml": "graph [ node [ id ] ]",
    "dangling.gml": 'graph [ node [ id 0 label "a" ] edge [ source 0 target 1 ] ]',
    "same label.gml": 'graph [ node [ id 0 label "a" ] node [ id 1 label "a" ] ]',
    "same id.gml": 'graph [ node [ id 0 label "a" ] node [ id 0 label "b" ] ]',
    "unlabelled.gml": "graph [ node [ id 0 ] ]",
    "nan.gml": 'graph [ node [ id 0 label "a" ] edge [ source 0 target 0 weight NAN ] ]',
    "blank.gml": "",
    "upper.GML": "graph [ ]",
    "txt": "a b 1\n",
}

MATRICES = VALID_MATRICES | INVALID_MATRICES
NETWORKS = VALID_NETWORKS | INVALID_NETWORKS
