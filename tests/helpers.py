"""Helpers for building small test inputs and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cobiota.schema import FILES_SCHEMA, INPUT_SCHEMAS, TABLE_SCHEMAS
from cobiota.sources.files import RawFiles

SCHEMAS = TABLE_SCHEMAS | INPUT_SCHEMAS


def make_df(spark, schema, rows):
    """Create a DataFrame from rows. ``schema`` is either a table name or a DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def network(spark, edges, network_id="g", study_id="s"):
    """Create a DataFrame of canonical edges for one network from (source, target, weight) triples."""
    rows = [
        (network_id, study_id, min(a, b), max(a, b), weight) for a, b, weight in edges
    ]
    return make_df(
        spark,
        "network_id string, study_id string, source string, target string, weight double",
        rows,
    )


def make_raw_files(spark, contents):
    return RawFiles(
        make_df(
            spark,
            FILES_SCHEMA,
            [(name, datetime(2025, 1, 1), text) for name, text in contents.items()],
        )
    )


def write_files(directory, contents):
    directory.mkdir(exist_ok=True)
    for name, text in contents.items():
        (directory / name).write_bytes(
            text if isinstance(text, bytes) else text.encode()
        )
    return str(directory)


def query_duckdb(data_dir, statement):
    """Run a DuckDB statement against a Parquet snapshot and return the rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).fetchall()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def collect_sorted_rows(rows):
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_sort_key,
    )


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a tolerance for floating-point summation error."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _approx_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def collect_store_tables(store):
    """Collect the sorted rows of all seven store tables, keyed by table name."""
    return {name: collect_sorted_rows(store[name]) for name in TABLE_SCHEMAS}


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def inject_failure(owner, method, when):
    """Patch a method to raise :class:`SimulatedCrash` instead of running if ``when(self)`` is true."""
    original = getattr(owner, method)

    def patched_method(self, *args, **kwargs):
        if when(self):
            raise SimulatedCrash
        return original(self, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, patched_method)
        yield


@contextmanager
def override_settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 6))
    return (0, 0) if value is None else (1, value)


def _approx_equal(a, b):
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_approx_equal, a, b))
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
