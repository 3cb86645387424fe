"""Cluster zones by daily demand profile to find candidates for a shared model."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, sqrt, zip_with

from curbcast.functions.clock import HOURS_PER_DAY, HOURS_PER_WEEK
from curbcast.functions.numbers import array_sum
from curbcast.operators.patterns import compute_daily_profiles
from curbcast.runtime import (
    broadcast_if_small,
    collect_small,
    run_in_parallel,
    create_local_dataframe,
    materialize,
)


def _with_feature_vector(profiles_df: DataFrame) -> DataFrame:
    return profiles_df.withColumn("features", array_to_vector(col("profile")))


def _fit_best_kmeans(points_df: DataFrame, clusters: int, attempts: int) -> KMeansModel:
    """Fit k-means several times and return the model with the fewest empty clusters, then the lowest cost.

    Restarts are needed because k-means only finds a local optimum. k-means|| picks similar initial centroids for
    any seed, so all attempts after the first use random initialization.
    """

    def fit_with_seed(seed: int) -> tuple[int, float, KMeansModel]:
        init_mode = "random" if seed else "k-means||"
        k_means = KMeans(
            k=clusters,
            weightCol="zones",
            initMode=init_mode,
            initSteps=3,
            maxIter=300,
            tol=1e-9,
            seed=seed,
        )
        model = k_means.fit(points_df)
        summary = model.summary
        return (
            clusters - sum(size > 0 for size in summary.clusterSizes),
            summary.trainingCost,
            model,
        )

    fits = run_in_parallel(
        points_df.sparkSession, fit_with_seed, range(attempts), attempts
    )
    return min(fits, key=lambda fit: fit[:2])[2]


def cluster_zones(
    events_df: DataFrame,
    clusters: int = 4,
    min_pickups: int = HOURS_PER_WEEK,
    attempts: int = 8,
) -> DataFrame:
    """Assign each zone with at least ``min_pickups`` events a ``cluster`` and its ``distance`` to the centroid.

    Clusters are numbered from 0 in order of their smallest zone ID. Fewer than ``clusters`` are returned only if
    there are too few distinct profiles.
    """
    profiles_df = materialize(
        compute_daily_profiles(events_df, ["zone_id"]).where(
            col("pickups") >= min_pickups
        )
    )
    distinct_df = materialize(
        profiles_df.groupBy("profile").agg(count("*").alias("zones"))
    )
    k = min(clusters, distinct_df.count())
    if k < 2:
        assigned_df = profiles_df.withColumn("prediction", lit(0))
    else:
        assigned_df = _fit_best_kmeans(
            _with_feature_vector(distinct_df), k, attempts
        ).transform(_with_feature_vector(profiles_df))

    mean = array(*(avg(col("profile")[hour]) for hour in range(HOURS_PER_DAY)))
    centroids = collect_small(
        assigned_df.groupBy("prediction").agg(
            mean.alias("centre"), F.min("zone_id").alias("zone_id")
        )
    )
    sorted_centroids = sorted(centroids, key=lambda row: row.zone_id)
    centroid_rows = [
        (row.prediction, row.centre, cluster_id)
        for cluster_id, row in enumerate(sorted_centroids)
    ]
    centroids_df = create_local_dataframe(
        events_df.sparkSession,
        centroid_rows,
        "prediction int, centre array<double>, cluster int",
    )
    distance = sqrt(array_sum(zip_with("profile", "centre", lambda x, y: (x - y) ** 2)))
    return assigned_df.join(broadcast_if_small(centroids_df), "prediction").select(
        "zone_id", "pickups", "profile", "cluster", distance.alias("distance")
    )
