import os
from pathlib import Path

import pytest

from cobiota.session import build_session
from cobiota.store import Store
from tests.helpers import get_executed_plan
from tests.untidy import write_edge_case_snapshot

JVM_OPTIONS = "-Xms3g -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"


def _get_snapshot_path(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the snapshots sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.buffer.pageSize": "2m",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("cobiota-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return _get_snapshot_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_snapshot_path("sf0.01")


@pytest.fixture(scope="session")
def untidy_dir(tmp_path_factory):
    return write_edge_case_snapshot(tmp_path_factory.mktemp("untidy"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store")).create()


@pytest.fixture
def written(spark, monkeypatch):
    """Capture the executed plan of every DataFrame written during the test."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(get_executed_plan(df)) or original_write(df)),
    )
    return plans
