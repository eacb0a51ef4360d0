"""Customer segmentation using k-means on browsing and purchase activity."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.plans.activity import customer_days, events
from storemetrics.scratch import materialize
from storemetrics.session import run_concurrently
from storemetrics.sources.shop import Shop

_FEATURES = ("views", "orders", "active_days")
_RESTARTS = 4


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 4, seed: int = 42
) -> DataFrame:
    """Cluster active customers by views, orders and active days. Segment 1 is the largest.

    Each feature is transformed with ln(1 + x) and standardized, so neither outlier accounts nor the
    larger scale of views dominates the clustering.
    """
    shop = Shop(spark, data_dir)
    customers = materialize(
        customer_days(events(shop.views, shop.orders).filter("customer_id IS NOT NULL"))
        .groupBy("customer_id")
        .agg(
            F.sum("views").alias("views"),
            F.sum("orders").alias("orders"),
            F.count("*").cast("int").alias("active_days"),
        )
    )
    features = _standardize_features(customers)
    # Most customers share their feature values with many others, so run k-means on distinct, weighted points.
    points = materialize(
        customers.groupBy(*_FEATURES).agg(
            F.count("*").alias("weight"), F.min("customer_id").alias("first")
        )
    )
    if points.isEmpty():
        return customers.withColumn("segment", F.lit(1))
    cluster = _nearest_centroid(
        features,
        _fit_centroids(
            points.withColumn("features", array_to_vector(F.array(*features))),
            segments,
            seed,
        ),
    )
    sizes = points.groupBy(cluster.alias("cluster")).agg(
        F.sum("weight").alias("size"), F.min("first").alias("first")
    )
    clusters_by_size = [
        row.cluster
        for row in sorted(sizes.collect(), key=lambda row: (-row.size, row.first))
    ]
    return customers.withColumn(
        "segment", F.array_position(F.lit(clusters_by_size), cluster).cast("int")
    )


def _standardize_features(customers: DataFrame) -> list[Column]:
    log_cols = [F.log1p(name) for name in _FEATURES]
    stats = customers.agg(
        *(F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in log_cols)
    ).first()
    return [
        (x - mean) / std if has_variance else F.lit(0.0)
        for x, (mean, std, has_variance) in zip(log_cols, stats)
    ]


def _fit_centroids(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Return the centroids of the lowest-cost k-means run, or the points themselves if there are at most `k`."""
    if len(sample := points.take(k + 1)) <= k:
        return [point.features.toArray().tolist() for point in sample]
    estimators = (
        KMeans(k=k, weightCol="weight", maxIter=50, seed=seed + n)
        for n in range(_RESTARTS)
    )
    models = run_concurrently(
        points.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _nearest_centroid(
    features: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    distances = F.array(
        *(
            sum((x - coord) ** 2 for x, coord in zip(features, centroid))
            for centroid in centroids
        )
    )
    return F.array_position(distances, F.array_min(distances))
