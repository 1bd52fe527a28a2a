"""MLlib models trained on sample composition. The input is the valid reads of all studies."""

from __future__ import annotations

import math
import warnings

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobiota.functions.hashing import assign_train_test_split
from cobiota.learning.features import hashed_vectors, label_vectors, vocabulary
from cobiota.learning.ordination import principal_coordinates
from cobiota.operators.abundance import with_sample_facts
from cobiota.operators.metadata import SAMPLE_KEY
from cobiota.plans.scratch import stage
from cobiota.plans.skew import lookup
from cobiota.schema import Rank

# Coarse ranks generalize across studies; family adds detail where there is enough training data.
FEATURE_RANKS = (Rank.Phylum, Rank.Family)
FEATURE_SIZE = 4096
SAMPLES_PER_PARTITION = 200_000
# Training should stop on convergence, but MLlib requires an iteration limit. Reaching it emits a warning.
MAX_ITERATIONS = 10_000


def _prepare_examples(
    reads: DataFrame, labels: DataFrame, label_column: str
) -> DataFrame:
    examples = with_sample_facts(
        hashed_vectors(reads, FEATURE_RANKS, FEATURE_SIZE).drop("sparse"),
        labels,
        "left",
    )
    return stage(
        examples.withColumn(
            "split",
            assign_train_test_split(F.col(label_column), F.concat_ws("/", *SAMPLE_KEY)),
        )
    )


def _repartition_deterministically(samples: DataFrame) -> DataFrame:
    """Partition and sort by sample key, because MLlib's seeded sampling and sums depend on row layout."""
    n_partitions = max(math.ceil(samples.count() / SAMPLES_PER_PARTITION), 4)
    return samples.repartition(n_partitions, *SAMPLE_KEY).sortWithinPartitions(
        *SAMPLE_KEY
    )


def _fit(estimator: Estimator, samples: DataFrame) -> Model:
    model = estimator.setMaxIter(MAX_ITERATIONS).fit(
        _repartition_deterministically(samples)
    )
    summary = model.summary
    if (
        summary.numIter if isinstance(estimator, KMeans) else summary.totalIterations
    ) >= MAX_ITERATIONS:
        warnings.warn(
            f"{type(estimator).__name__} has not converged after {MAX_ITERATIONS} iterations"
        )
    return model


def _all_features_identical(vectors: DataFrame) -> bool:
    return vectors.select("features").distinct().limit(2).count() < 2


def classify_habitat(reads: DataFrame, habitats: DataFrame) -> DataFrame:
    """Predict every sample's habitat by multinomial logistic regression.

    A quarter of the labelled samples is held out for evaluation, as marked in the ``split`` column.
    ``predicted`` is null if there is no training data.
    """
    examples = _prepare_examples(reads, habitats, "habitat")
    training = examples.filter(F.col("split") == "train")
    classes, n_classes = vocabulary(training, "habitat")
    if n_classes > 1:
        estimator = LogisticRegression(
            labelCol="index", family="multinomial", regParam=0.03, tol=1e-3
        )
        scored = _fit(estimator, lookup(training, classes, "habitat")).transform(
            examples
        )
    else:
        scored = examples.withColumn("prediction", F.lit(0))
    predictions = lookup(
        scored, classes.toDF("predicted", "prediction"), "prediction", "left"
    )
    return predictions.select(*SAMPLE_KEY, "habitat", "split", "predicted")


def predict_measurement(reads: DataFrame, measurements: DataFrame) -> DataFrame:
    """Estimate a measured ``value``, such as the pH, for every sample by ridge regression.

    Samples are split as in :func:`classify_habitat`.
    """
    examples = _prepare_examples(reads, measurements, "value")
    training = examples.filter(F.col("split") == "train")
    min_value, max_value = training.agg(F.min("value"), F.max("value")).first()
    if min_value != max_value:
        estimator = LinearRegression(
            labelCol="value", solver="l-bfgs", regParam=0.2, tol=1e-3
        )
        scored = _fit(estimator, training).transform(examples)
    else:
        scored = examples.withColumn("prediction", F.lit(min_value).cast("double"))
    return scored.select(
        *SAMPLE_KEY, "value", "split", F.round("prediction", 6).alias("predicted")
    )


def cluster_samples(
    reads: DataFrame, rank: Rank | str, k: int, seed: int = 1
) -> DataFrame:
    """Cluster all samples into up to ``k`` community types by k-means on their composition at ``rank``."""
    vectors = stage(label_vectors(reads, rank))
    if _all_features_identical(vectors):
        return vectors.select(*SAMPLE_KEY, F.lit(0).alias("cluster"))
    model = _fit(
        KMeans(k=k, seed=seed, tol=2e-3, predictionCol="cluster"),
        vectors.drop("sparse"),
    )
    return model.transform(vectors).select(*SAMPLE_KEY, "cluster")


def ordinate_samples(reads: DataFrame, rank: Rank | str) -> DataFrame:
    """Project each sample's composition at ``rank`` onto the first two principal components, ``pc1`` and ``pc2``.

    Each axis is oriented so that its largest loading is positive.
    """
    vectors = stage(label_vectors(reads, rank))
    if _all_features_identical(vectors):
        return vectors.select(
            *SAMPLE_KEY, F.lit(0.0).alias("pc1"), F.lit(0.0).alias("pc2")
        )
    projected = principal_coordinates(vectors.drop("features"), axes=2)
    return projected.select(
        *SAMPLE_KEY, *[F.col("coordinates")[i].alias(f"pc{i + 1}") for i in (0, 1)]
    )
