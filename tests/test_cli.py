"""End-to-end CLI tests, from loading raw files to exporting GraphML."""

import json
import re

import pytest

from cobiota.cli import main
from tests.helpers import collect_sorted_rows, write_files

MATRIX = "#OTU ID\tS1\ttaxonomy\na\t1\tk;p;c;o;f;g;s\nb\t2\tk;p;c;o;f;g;s\n"


def test_end_to_end_from_raw_files_to_graphml(spark, tmp_path, capsys):
    store_dir = str(tmp_path / "store")
    output_dir = str(tmp_path / "out")
    matrices_dir = write_files(tmp_path / "matrices", {"gut.tsv": MATRIX})
    networks_dir = write_files(tmp_path / "networks", {"one.txt": "a b 0.5"})
    write_files(tmp_path, {"sources.json": json.dumps({"one": "gut"})})

    main(
        [
            store_dir,
            "load",
            "--matrices",
            matrices_dir,
            "--networks",
            networks_dir,
            "--sources",
            f"{tmp_path}/sources.json",
        ]
    )
    assert capsys.readouterr().out.count("loaded") == 2
    main([store_dir, "agglomerate", "species", "--unsigned"])
    main([store_dir, "extract", "union", output_dir, "--networks", "one"])
    main([store_dir, "export", output_dir])
    assert {path.stem for path in (tmp_path / "out").iterdir()} == {
        "union",
        "one",
        "Species_one",
    }

    main(["--output", f"{tmp_path}/ends", store_dir, "sql", "SELECT source FROM edges"])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/ends")) == [
        ("Species:s",),
        ("a",),
    ]
    main(
        [
            store_dir,
            "apply",
            "INSERT INTO studies VALUES (:source)",
            f"{tmp_path}/ends",
            "--order-by",
            "source",
        ]
    )
    assert re.search(r"studies\| +2\|", capsys.readouterr().out)
    main([store_dir, "infer", "--threshold", "0.9", "--studies", "gut"])
    main(["--output", f"{tmp_path}/orphans", store_dir, "check-foreign-keys"])
    assert spark.read.parquet(f"{tmp_path}/orphans").isEmpty()


def test_missing_store_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        main([str(tmp_path / "nothing"), "check-keys"])
