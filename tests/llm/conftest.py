import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cobiota.plans.scratch import scratch_scope


@pytest.fixture(autouse=True)
def own_scratch_space():
    with scratch_scope():
        yield


@pytest.fixture(scope="session")
def table(medium_dir):
    """Return a function that reads the named Parquet table as a list of dictionaries."""
    return lambda name: pq.read_table(f"{medium_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def vocabularies():
    return Path(os.environ["TOKENIZER_DIR"])
