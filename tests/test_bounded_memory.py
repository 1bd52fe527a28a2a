"""Tests that tables that scale with the input are neither broadcast nor aggregated an entire input split at a time."""

import re

import pytest

from cobiota.learning import embedding
from tests.helpers import make_df, network

TAXA = [(name, "s", "K", "P", "C", "O", "F", f"G{name}", None) for name in "abc"]
LINKS = [("a", "b", 1.0), ("b", "c", -1.0)]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(spark, monkeypatch, plan_of):
    """Capture the physical plan of every DataFrame written during the test."""
    plans, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(plan_of(df)) or get_writer(df)),
    )
    return plans


def get_lookup_join_types(key_pattern, plans):
    return set(re.findall(rf"(\w+Join) .*_lookup_(?:{key_pattern})#", "".join(plans)))


def test_embedding_does_not_broadcast_taxonomy(spark, written_plans):
    assert (
        embedding.embed_labels(
            network(spark, LINKS), make_df(spark, "taxonomy", TAXA), "genus"
        ).count()
        == 3
    )
    assert get_lookup_join_types("node|partner", written_plans) == {"ShuffledHashJoin"}
