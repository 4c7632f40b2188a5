"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from spokehouse.session import run_concurrently

_MEASURES = ("recency_days", "orders", "revenue")
_SEEDS = (1, 2, 3)
_BUYERS_PER_TASK = 500_000


def segment_customers(profiles: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a ``segment`` to each customer profile, numbered from 0 by ascending revenue.

    Segments are k-means clusters of the log-transformed, standardized RFM measures. The
    lowest-cost model from three fixed seeds is used, so results are reproducible.
    """
    log_cols = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _MEASURES
    ]
    num_customers, means, stddevs = profiles.agg(
        count("*"), array(*map(avg, log_cols)), array(*map(stddev_pop, log_cols))
    ).first()
    if not any(stddevs):
        return profiles.withColumn("segment", lit(0))

    features = [
        (value - mean) / stddev if stddev else lit(0.0)
        for value, mean, stddev in zip(log_cols, means, stddevs)
    ]
    centroids = _fit_centroids(
        profiles, features, num_segments, tasks=num_customers // _BUYERS_PER_TASK + 1
    )
    by_revenue = sorted(centroids, key=lambda centroid: centroid[::-1])
    distances = array(
        *(_squared_distance(features, centroid) for centroid in by_revenue)
    )
    nearest = (array_position("distances", array_min("distances")) - 1).cast("int")
    with_distances = profiles.withColumn("distances", distances)
    return with_distances.select(*profiles.columns, nearest.alias("segment"))


def _fit_centroids(
    profiles: DataFrame, features: list[Column], num_segments: int, tasks: int
) -> list[list[float]]:
    # Aggregate customers with identical measures into one weighted point. Partition and sort the
    # points deterministically, because the seeded initialization depends on row order.
    points = (
        profiles.groupBy(*_MEASURES)
        .count()
        .repartition(tasks, *_MEASURES)
        .sortWithinPartitions(*_MEASURES)
        .select(array_to_vector(array(*features)).alias("features"), "count")
        .persist()
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, weightCol="count", maxIter=100, tol=0.005
        ).fit(points)

    try:
        models = run_concurrently(profiles.sparkSession, fit, _SEEDS)
    finally:
        points.unpersist()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _squared_distance(features: list[Column], centroid: list[float]) -> Column:
    return sum(
        (value - coordinate) ** 2 for value, coordinate in zip(features, centroid)
    )
