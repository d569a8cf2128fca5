"""Cluster accounts by editing behaviour for finer segmentation than bot versus human."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.sources.scratch import materialize, materialize_with_metric

_SHARE_COLUMNS = ("bot_share", "minor_share", "edit_share")

# A standard deviation this small is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-12


def editor_profiles(events: DataFrame) -> DataFrame:
    """Return each account's event count and its shares of bot, minor and edit events."""
    count = F.count("*")
    return (
        events.where(F.col("user").isNotNull())
        .groupBy("user")
        .agg(
            count.alias("event_count"),
            (F.count_if("bot") / count).alias("bot_share"),
            (F.count_if("minor") / count).alias("minor_share"),
            (F.count_if(F.col("type") == "edit") / count).alias("edit_share"),
        )
    )


def behaviour_clusters(
    events: DataFrame, num_clusters: int = 5, num_restarts: int = 4
) -> DataFrame:
    """Return account profiles with a ``cluster`` assigned by k-means on standardized features.

    Most accounts share a profile with many others, so distinct profiles are clustered, weighted by
    account count. K-means can converge to a local minimum, so the best of several runs is kept.
    """
    features = [F.log("event_count"), *map(F.col, _SHARE_COLUMNS)]
    moments = F.array(
        *[F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    )
    profiles, feature_stats = materialize_with_metric(editor_profiles(events), moments)
    if feature_stats[0][0] is None:
        return profiles.withColumn("cluster", F.lit(0))

    point = F.array(
        *[
            _standardize(feature, *stats)
            for feature, stats in zip(features, feature_stats)
        ]
    )
    profile_counts = materialize(
        profiles.groupBy("event_count", *_SHARE_COLUMNS).count()
    )
    model = _fit_best_kmeans(
        profile_counts.withColumn("point", array_to_vector(point)),
        num_clusters,
        num_restarts,
    )
    return model.transform(profiles.withColumn("point", array_to_vector(point))).drop(
        "point"
    )


def _standardize(feature: Column, mean: float, stddev: float) -> Column:
    return (feature - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)


def _fit_best_kmeans(
    points: DataFrame, num_clusters: int, num_restarts: int
) -> KMeansModel:
    @inheritable_thread_target(points.sparkSession)
    def fit(seed: int) -> KMeansModel:
        column_params = {
            "featuresCol": "point",
            "weightCol": "count",
            "predictionCol": "cluster",
        }
        # The block solver fails when there are fewer distinct points than clusters.
        return KMeans(
            k=num_clusters, seed=seed, tol=0.01, solver="row", **column_params
        ).fit(points)

    with ThreadPoolExecutor(num_restarts) as pool:
        return min(
            pool.map(fit, range(num_restarts)),
            key=lambda model: model.summary.trainingCost,
        )
