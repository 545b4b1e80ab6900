"""Cluster parking locations by their time-of-day order distribution."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.plans.orders import read_latest_headers
from curbside.session import run_concurrently, materialize
from curbside.sources.export import Export

NUM_SEGMENTS = 4
BLOCK_HOURS = 4
SHARE_COLUMNS = tuple(f"share_{block}" for block in range(24 // BLOCK_HOURS))
# K-means can converge to a poor local optimum, so run it once with each of these seeds.
_SEEDS = (1, 2, 3, 4)
_MAX_ITERATIONS = 200


def build_location_profiles(orders: DataFrame, truck_location: DataFrame) -> DataFrame:
    """Compute each known location's order count and share of orders per time-of-day block."""
    share_exprs = (
        F.expr(
            f"count_if(hour(order_ts) DIV {BLOCK_HOURS} = {block}) / count(*) AS {name}"
        )
        for block, name in enumerate(SHARE_COLUMNS)
    )
    return (
        orders.filter("order_ts IS NOT NULL")
        .groupBy("location_id")
        .agg(F.count("*").alias("order_count"), *share_exprs)
        .join(truck_location, "location_id", "left_semi")
    )


def segment_locations(
    profiles: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each location's ``segment`` and squared ``distance`` from the segment centroid."""
    clustered_df = _assign_clusters(
        materialize(profiles, "location-profiles"), num_segments
    )
    centroids = clustered_df.groupBy("segment").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in SHARE_COLUMNS)
    )
    distance_sql = " + ".join(f"pow({name} - mean_{name}, 2)" for name in SHARE_COLUMNS)
    return clustered_df.join(centroids, "segment").selectExpr(
        "location_id", "order_count", "segment", f"{distance_sql} AS distance"
    )


def _assign_clusters(profiles: DataFrame, num_segments: int) -> DataFrame:
    num_clusters = (
        profiles.select(*SHARE_COLUMNS).distinct().limit(num_segments).count()
    )
    if num_clusters < 2:
        return profiles.withColumn("segment", F.lit(0))
    features_df = VectorAssembler(
        inputCols=list(SHARE_COLUMNS), outputCol="features"
    ).transform(profiles)

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, tol=0.0)
        return kmeans.setPredictionCol("segment").fit(features_df)

    def evaluate(model: KMeansModel) -> tuple[int, float]:
        return num_clusters - len(model.clusterCenters()), model.summary.trainingCost

    return min(
        run_concurrently(profiles.sparkSession, fit, _SEEDS), key=evaluate
    ).transform(features_df)


def location_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster parking locations into four segments, such as breakfast, lunch and evening locations."""
    export = Export(spark, data_dir)
    profiles = build_location_profiles(
        read_latest_headers(export), export.table("truck_location")
    )
    return segment_locations(profiles)
