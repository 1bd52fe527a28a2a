"""Extract analysis-ready values from free-form sample metadata stored in long format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobiota.functions.numbers import finite_or_null
from cobiota.plans.skew import top_per_group

SAMPLE_KEY = ["study_id", "sample_id"]


def sample_keys(samples: DataFrame) -> DataFrame:
    """Return the distinct sample keys, deduplicating samples that were loaded more than once."""
    return samples.select(*SAMPLE_KEY).distinct()


def habitat_term() -> Column:
    """Return a metadata row's habitat, trimmed and lowercased, or null if it has none."""
    return F.when(
        F.col("property") == "habitat",
        F.nullif(F.lower(F.trim("text_value")), F.lit("")),
    )


def _unambiguous_habitat() -> Column:
    return F.when(
        F.min(habitat_term()) == F.max(habitat_term()), F.min(habitat_term())
    ).alias("habitat")


def _max_measurement(property_name: str) -> Column:
    return F.max(
        F.when(F.col("property") == property_name, finite_or_null("num_value"))
    )


def sample_habitats(sample_meta: DataFrame) -> DataFrame:
    """Return the ``habitat`` of each sample that has exactly one distinct habitat."""
    habitat_rows = sample_meta.filter(F.col("property") == "habitat")
    return habitat_rows.groupBy(*SAMPLE_KEY).agg(_unambiguous_habitat()).dropna()


def study_habitats(sample_meta: DataFrame) -> DataFrame:
    """Return the most frequent ``habitat`` among each study's samples, breaking ties lexicographically."""
    habitat_counts = sample_habitats(sample_meta).groupBy("study_id", "habitat").count()
    return top_per_group(
        habitat_counts, ["study_id"], [F.desc("count"), "habitat"], 1
    ).select("study_id", "habitat")


def sample_measurements(sample_meta: DataFrame, property_name: str) -> DataFrame:
    """Return each sample's maximum finite ``value`` for a property. Numbers stored as text are ignored."""
    property_rows = sample_meta.filter(F.col("property") == property_name)
    return (
        property_rows.groupBy(*SAMPLE_KEY)
        .agg(_max_measurement(property_name).alias("value"))
        .dropna()
    )


def sample_sheet(
    samples: DataFrame, sample_meta: DataFrame, measurements: Sequence[str]
) -> DataFrame:
    """Pivot to one row per sample with its habitat, a column per measurement and its distinct property count."""
    per_property = sample_meta.groupBy(*SAMPLE_KEY, "property").agg(
        _unambiguous_habitat(), F.max(finite_or_null("num_value")).alias("num_value")
    )
    per_sample = per_property.groupBy(*SAMPLE_KEY).agg(
        F.max("habitat").alias("habitat"),
        *[_max_measurement(name).alias(name) for name in measurements],
        F.count("property").alias("n_properties"),
    )
    return (
        sample_keys(samples)
        .join(per_sample, SAMPLE_KEY, "left")
        .fillna(0, ["n_properties"])
    )
