"""K-means segmentation with Spark MLlib."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.session import run_concurrently
from ordermill.sources.scratch import materialize

# One model is fitted per entry. Random initialization on distinct points always finds k centroids and is not biased
# towards outliers.
INIT_MODES = ("k-means||", "k-means||", "random")
MAX_ITERATIONS = 40
TOLERANCE = 0.005


@dataclass(frozen=True)
class Segmentation:
    """Cluster assignments and per-cluster statistics.

    Attributes:
        members: the input rows with their ``segment`` and the ``distance`` to its centroid.
        segments: ``segment``, ``size`` and ``mean_profile``.
    """

    members: DataFrame
    segments: DataFrame


def segment(df: DataFrame, k: int, seed: int = 0) -> Segmentation:
    """Cluster rows by their ``profile``, an array of doubles, keeping the best of several initializations.

    Profiles are deduplicated and weighted by count, so duplicates add no training cost. If there are at most
    ``k`` distinct profiles, each gets its own segment.
    """
    df = materialize(df)
    points = materialize(df.groupBy("profile").agg(F.count("*").alias("weight")))
    if points.count() <= k:
        segment_lookup = points.selectExpr(
            "profile", "row_number() OVER (ORDER BY profile) - 1 AS segment"
        )
        assignments = _with_features(df).join(F.broadcast(segment_lookup), "profile")
    else:
        assignments = _fit_best_model(_with_features(points), k, seed).transform(
            _with_features(df)
        )
    segments = materialize(
        assignments.groupBy("segment").agg(
            F.count("*").alias("size"),
            vector_to_array(Summarizer.mean(F.col("features"))).alias("mean_profile"),
        )
    )
    squared_diffs = (
        "zip_with(profile, mean_profile, (x, mean) -> (x - mean) * (x - mean))"
    )
    members = assignments.join(F.broadcast(segments), "segment").selectExpr(
        *df.columns,
        "segment",
        f"sqrt(aggregate({squared_diffs}, 0D, (sum, square) -> sum + square)) AS distance",
    )
    return Segmentation(members, segments)


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("profile")))


def _fit_best_model(points: DataFrame, k: int, seed: int) -> KMeansModel:
    params = {
        "k": k,
        "maxIter": MAX_ITERATIONS,
        "tol": TOLERANCE,
        "weightCol": "weight",
        "predictionCol": "segment",
    }
    estimators = (
        KMeans(initMode=mode, seed=seed + i, **params)
        for i, mode in enumerate(INIT_MODES)
    )
    models = run_concurrently(
        points.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    return min(
        models,
        key=lambda model: (-len(model.clusterCenters()), model.summary.trainingCost),
    )
