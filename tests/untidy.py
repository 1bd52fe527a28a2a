"""Generate a small synthetic test snapshot covering the edge cases the data model allows.

IDs are drawn from short lists to force key collisions. The data includes nulls, duplicates, dangling foreign keys,
non-finite numbers, IDs that differ in case or whitespace, and characters whose UTF-16 and code point orders differ.
"""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests import sample_files
from tests.helpers import SCHEMAS

NAN, INF = float("nan"), float("inf")
STUDIES = ["s1", "S1", "007", "o'neil, (b)", "bare"]
TAXA = [
    "t1",
    "T1",
    "t10",
    "t2",
    "t2 ",
    'a&<b>"',
    "µ",
    "Ａ",
    "\U0001f9a0",
    "",
    "x,y",
    "t3",
    "t4",
    "t5",
]
SAMPLES = ["S1", "S2", "s2", "3", "S 4", "S5"]
WEIGHTS = [0.5, 0.5, -0.5, 1.0, -1.0, 0.05, 0.25, 0.0, -0.0, None, None, NAN, INF, -INF]
_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_snapshot(output_dir, tables):
    """Write the given tables as a Parquet snapshot. Omitted tables are written empty."""
    for table_name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type])
            for column, data_type in map(str.split, ddl.split(","))
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(table_name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{table_name}.parquet"
        )
    return str(output_dir)


def write_edge_case_snapshot(output_dir, seed=1):
    rng = random.Random(seed)
    choice = rng.choice
    study_ids = [*STUDIES[:-1], "unknown"]
    start_time = datetime(2025, 3, 1, 22)

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 5)

    def make_lineage():
        return [
            choice(
                [
                    None,
                    f"{prefix}__A",
                    f"{prefix}__a",
                    *[f"{prefix}__{i}" for i in range(num_labels)],
                ]
            )
            for prefix, num_labels in zip("kpcofgs", [0, 1, 1, 2, 2, 3, 12])
        ]

    def make_sample_property():
        property_name = choice(
            [
                "habitat",
                "habitat",
                "ph",
                "pH",
                "depth_m",
                "temperature_c",
                "qc_status",
                None,
            ]
        )
        text_values = (
            ["soil", " Soil ", "SOIL", "soil", "gut", "", "\tsoil", None]
            if property_name == "habitat"
            else [
                "pass",
                "6.0",
                None,
            ]
        )
        return (
            property_name,
            choice(text_values),
            choice([5.5, 6.0, 6.5, 7.25, 4.0, None, NAN, INF]),
        )

    def make_feed_row(feed_id):
        sent_at = start_time + timedelta(hours=rng.randrange(4))
        delay = timedelta(seconds=choice([0, 3600, 3600.000001, 400_000]))
        return (
            feed_id,
            choice(network_ids),
            choice([*nodes, None]),
            choice([*nodes[:5], None]),
            choice(WEIGHTS),
            sent_at,
            sent_at + delay,
        )

    networks = [(f"n{i}", choice([*study_ids, None])) for i in range(12)]
    networks += [
        ("copy_n1", "s1"),
        ("Genus_n2", "s1"),
        ("../up", "S1"),
        ("sparse", "s1"),
        ("edgeless", "007"),
    ]
    network_ids = [*[network_id for network_id, _ in networks[:-2]], "unlisted", None]
    nodes = [*TAXA, "env_ph", "env_temp"]
    edges = [
        (choice(network_ids), choice(nodes), choice(nodes), choice(WEIGHTS))
        for _ in range(450)
    ]
    edges += [
        ("sparse", "t1", "env_ph", 0.5),
        ("sparse", "env_ph", "t1", 0.5),
        ("sparse", "t2", "env_ph", None),
    ]
    metadata = [
        (choice([*SAMPLES, None]), choice([*study_ids, None]), *make_sample_property())
        for _ in range(260)
    ]
    metadata += [
        ("S1", "007", "qc_status", "contaminated", None),
        ("S1", "unknown", "qc_status", "contaminated", None),
    ]
    abundances = [0.0, 1.0, 2.5, 40.0, 300.0, 0.25, -3.0, None, NAN, INF]
    counts = [
        (
            choice([*study_ids, None]),
            choice([*nodes, None]),
            choice([*SAMPLES, None]),
            choice(abundances),
        )
        for _ in range(900)
    ]

    def make_file_rows(contents):
        return [
            (name, start_time + timedelta(days=rng.randrange(2)), text)
            for name, text in contents.items()
        ]

    stems = sorted(
        {
            name.split(".")[0]
            for name in [*sample_files.MATRICES, *sample_files.NETWORKS]
        }
    )
    return write_snapshot(
        output_dir,
        {
            "studies": [(study_id,) for study_id in STUDIES],
            "networks": networks,
            "taxonomy": [
                (taxon, study_id, *make_lineage())
                for study_id in study_ids
                for taxon in TAXA
                if rng.random() < 0.9
            ],
            "samples": add_duplicates(
                [
                    (sample_id, study_id)
                    for study_id in study_ids
                    for sample_id in SAMPLES
                    if rng.random() < 0.9
                ]
            ),
            "sample_meta": add_duplicates(metadata),
            "counts": add_duplicates(counts),
            "edges": add_duplicates(edges),
            "edge_feed": add_duplicates([make_feed_row(i) for i in range(400)]),
            "matrix_files": make_file_rows(sample_files.MATRICES),
            "network_files": make_file_rows(sample_files.NETWORKS),
            "name_map": [
                (
                    stem,
                    {
                        "dense": "sparse",
                        "plain": "s1",
                        "empty": None,
                        "pairs": "n1",
                    }.get(stem, stem),
                )
                for stem in stems[1:]
            ],
            "source_map": [
                (
                    stem,
                    {
                        "named": "sparse",
                        "nested": "s1",
                        "prefixed": None,
                        "bare": "lost",
                    }.get(stem, "007"),
                )
                for stem in [*stems, "n1"]
            ],
        },
    )
