"""Command-line interface for the main jobs: ``python -m cobiota STORE COMMAND ...``."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from cobiota import __version__
from cobiota.jobs import agglomeration, extraction, imports, inference, statements
from cobiota.operators import integrity
from cobiota.schema import Rank
from cobiota.session import build_session
from cobiota.store import Store


def _read_json_mapping(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cobiota", description="Microbiome studies and their association networks."
    )
    parser.add_argument("--version", action="version", version=__version__)
    parser.add_argument("--database", help="the store's name in the Spark catalog")
    parser.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; by default a preview is shown",
    )
    parser.add_argument("store", help="the folder of the store")
    commands = parser.add_subparsers(dest="command", required=True)

    network_args = argparse.ArgumentParser(add_help=False)
    network_args.add_argument(
        "--networks", nargs="+", metavar="NAME", help="all networks by default"
    )
    sign_args = argparse.ArgumentParser(add_help=False)
    sign_args.add_argument(
        "--unsigned",
        dest="signed",
        action="store_false",
        help="ignore the signs of the weights",
    )

    load = commands.add_parser("load", help="create the tables and import files")
    load.add_argument(
        "--matrices",
        nargs="+",
        default=[],
        metavar="PATH",
        help="files or folders of abundances",
    )
    load.add_argument(
        "--networks",
        nargs="+",
        default=[],
        metavar="PATH",
        help="files or folders of networks",
    )
    load.add_argument(
        "--names",
        type=_read_json_mapping,
        metavar="JSON",
        help="a file that maps file stems to names",
    )
    load.add_argument(
        "--sources",
        type=_read_json_mapping,
        metavar="JSON",
        help="a file that maps networks to studies",
    )
    load.add_argument(
        "--delete", action="store_true", help="drop the tables and all their rows first"
    )
    load.add_argument(
        "--no-create",
        dest="create",
        action="store_false",
        help="do not create absent tables",
    )
    load.add_argument(
        "--no-zeros",
        dest="zeros",
        action="store_false",
        help="store only the counts that are not zero",
    )

    infer = commands.add_parser(
        "infer", help="link the taxa whose abundances correlate"
    )
    infer.add_argument(
        "--threshold", type=float, default=0.7, help="the least strength of a link"
    )
    infer.add_argument(
        "--studies", nargs="+", metavar="NAME", help="all studies by default"
    )

    extract = commands.add_parser(
        "extract",
        parents=[network_args, sign_args],
        help="write a set of networks as GraphML",
    )
    extract.add_argument("name", choices=extraction.SET_NAMES)
    extract.add_argument("folder")
    extract.add_argument(
        "--size",
        type=float,
        help="the share of the networks that an intersection needs",
    )
    extract.add_argument(
        "--per-study", action="store_true", help="one graph for each study"
    )

    commands.add_parser(
        "export", parents=[network_args], help="write each network as GraphML"
    ).add_argument("folder")
    cascade = commands.add_parser(
        "agglomerate",
        parents=[network_args, sign_args],
        help="contract networks up to a rank",
    )
    cascade.add_argument("top", type=Rank.of, metavar="rank")
    cascade.add_argument(
        "--replace",
        action="store_true",
        help="first delete earlier results of the same names",
    )
    commands.add_parser("sql", help="query or change the tables").add_argument(
        "statement"
    )
    apply = commands.add_parser(
        "apply", help="run a statement for each row of a table of values"
    )
    apply.add_argument("statement")
    apply.add_argument("rows", help="a Parquet table with a column for each marker")
    apply.add_argument(
        "--order-by",
        nargs="+",
        required=True,
        metavar="COLUMN",
        help="the order of the rows",
    )
    commands.add_parser("check-keys", help="count null and repeated keys")
    commands.add_parser("check-foreign-keys", help="list missing parents")
    return parser


def _run_command(store: Store, command: str, options: dict) -> DataFrame:
    if command == "load":
        return imports.load_store(store, **options)
    store.open(complete=command != "sql")
    match command:
        case "extract":
            return extraction.extract_set(store, **options)
        case "export":
            return extraction.export_networks(store, **options)
        case "agglomerate":
            return agglomeration.agglomerate_cascade(store, **options).networks
        case "sql":
            return statements.run_sql(store.spark, store, **options)
        case "apply":
            params_df = store.spark.read.parquet(options.pop("rows"))
            return statements.change_counts_to_df(
                store.spark,
                statements.execute_modification(store, rows=params_df, **options),
            )
        case "infer":
            return inference.infer_networks(store, **options)
        case "check-keys":
            return integrity.check_keys(store)
        case _:
            return integrity.check_foreign_keys(store)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_parser().parse_args(argv))
    location, database, command, output = (
        options.pop(name) for name in ("store", "database", "command", "output")
    )
    result = _run_command(Store(build_session(), location, database), command, options)
    if output:
        result.write.parquet(output)
    else:
        result.show(50, truncate=60)
