"""SparkSession setup with the recommended settings for these jobs. Any other session also works."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Iterative and streaming jobs repeat the same stages. These three settings let them hit the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.dataFrameQueryContext.enabled": "false",
    # AQE regenerates the plan description for listeners after every stage, so keep it short.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    app_name: str = "cobiota",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override the recommended settings."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def disable_adaptive_execution(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable adaptive query execution (AQE) to avoid replanning after every stage.

    Useful for long chains of shuffles that handle their own key skew. The setting is session-wide, so use a
    separate session if other threads run queries concurrently.
    """
    config_key = "spark.sql.adaptive.enabled"
    was_enabled = spark.conf.get(config_key).lower() == "true"
    if was_enabled:
        spark.conf.set(config_key, "false")
    try:
        yield
    finally:
        if was_enabled:
            spark.conf.set(config_key, "true")
