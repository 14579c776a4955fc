"""Marketing segmentation of buyers using k-means on order count, spend and recency."""

from datetime import datetime
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    greatest,
    least,
    lit,
    log1p,
    stddev_pop,
)

from martworks.defaults import RUN_AT
from martworks.models.customers import buyer_figures
from martworks.models.staging import ORDERS
from martworks.session import run_concurrently
from martworks.sources import Sources
from martworks.storage import materialize

MAX_RECENCY_DAYS = 365

# k-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def _scaled_features(buyers: DataFrame) -> list[Column]:
    """Return unit-variance features, log-scaling count and spend to avoid a reseller segment."""
    features = [
        log1p("total_orders"),
        log1p(greatest(col("lifetime_spend").cast("double"), lit(0.0))),
        col("recency_days").cast("double"),
    ]
    stddevs = buyers.agg(*map(stddev_pop, features)).first()
    return [
        feature / (stddev or 1.0)
        for feature, stddev in zip(features, stddevs, strict=True)
    ]


def _fit_cluster_assignment(buyers: DataFrame, segments: int) -> Column:
    """Fit k-means and return an expression for the 1-based index of a buyer's nearest centroid."""
    features = _scaled_features(buyers)
    vectors = buyers.select(array_to_vector(array(*features)).alias("features"))
    estimators = [
        KMeans(k=segments, seed=seed, maxIter=50, tol=0.005) for seed in SEEDS
    ]
    fit_tasks = [partial(estimator.fit, vectors) for estimator in estimators]
    best_model = min(
        run_concurrently(buyers.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (x - float(coord)) ** 2 for x, coord in zip(features, centroid, strict=True)
        )

    distances = array(*map(squared_distance, best_model.clusterCenters()))
    return array_position(distances, array_min(distances))


def assign_value_segments(
    orders: DataFrame, run_at: datetime, segments: int = 4
) -> DataFrame:
    """Assign each buyer a `segment`, numbered from 0 by ascending mean lifetime spend."""
    recency = least("recency_days", lit(MAX_RECENCY_DAYS)).alias("recency_days")
    metrics = buyer_figures(orders, run_at)
    buyers = materialize(
        metrics.select("customer_id", "total_orders", "lifetime_spend", recency)
    )
    if buyers.isEmpty():
        return buyers.withColumn("segment", lit(0))

    clustered = buyers.withColumn("segment", _fit_cluster_assignment(buyers, segments))
    mean_spend = (
        clustered.groupBy("segment").agg(avg("lifetime_spend").alias("mean")).collect()
    )
    ranked_clusters = lit(
        [
            row.segment
            for row in sorted(mean_spend, key=lambda row: (row.mean, row.segment))
        ]
    )
    segment_index = array_position(ranked_clusters, col("segment")) - 1
    return clustered.withColumn("segment", segment_index.cast("int"))


def customer_value_segments(
    spark: SparkSession, sources: Sources, run_at: datetime = RUN_AT, segments: int = 4
) -> DataFrame:
    """Cluster buyers into marketing segments by order count, spend and recency."""
    return assign_value_segments(ORDERS.read(spark, sources), run_at, segments)
