"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.calendar import utc_day
from tillbook.functions.draws import DEFAULT_SEED
from tillbook.functions.money import amount_sum
from tillbook.functions.terms import not_cancelled
from tillbook.sources.dataset import read_table
from tillbook.sources.scratch import materialize

RFM_FEATURES = ("recency_days", "order_count", "spend")

Point = Sequence[float]


def buyer_profiles(orders: DataFrame) -> DataFrame:
    """Compute ``RFM_FEATURES`` per customer, with recency relative to the shop's latest order."""
    non_cancelled_orders = orders.filter(not_cancelled())
    last_order_date = utc_day(F.max("ordered_at"))
    profiles = non_cancelled_orders.groupBy("customer_id").agg(
        last_order_date.alias("last_day"),
        F.count("*").alias("order_count"),
        amount_sum("total").alias("spend"),
    )
    recency = F.date_diff(
        non_cancelled_orders.agg(last_order_date).scalar(), "last_day"
    )
    return profiles.withColumn("recency_days", recency).select(
        "customer_id", *RFM_FEATURES
    )


def customer_segments(
    orders: DataFrame, num_segments: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each buyer's RFM profile and segment. Segment 1 has the highest spend."""
    profiles = materialize(buyer_profiles(orders))
    points = profiles.withColumn("point", _standardized_log_features(profiles))
    centroids = sorted(
        _fit_centroids(points, num_segments, seed), key=lambda centroid: -centroid[-1]
    )
    return points.withColumn("segment", _nearest_centroid(centroids)["number"]).drop(
        "point"
    )


def run_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments for targeted marketing."""
    return customer_segments(read_table(spark, data_dir, "sales_orders"))


def _standardized_log_features(profiles: DataFrame) -> Column:
    """Log-transform features to dampen outliers, then standardize them for equal weighting."""
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_FEATURES
    ]
    stats = profiles.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    return F.array(
        *(
            (feature - mean) / stddev if stddev else F.lit(0.0)
            for feature, (mean, stddev) in zip(log_features, stats)
        )
    )


def _fit_centroids(points: DataFrame, count: int, seed: int) -> list[Point]:
    """Fit centroids for ``count`` non-empty clusters, or one per distinct point if fewer exist."""
    if points.isEmpty():
        return [[0.0] * len(RFM_FEATURES)]
    features = points.select(array_to_vector(F.col("point")).alias("features"))
    model = KMeans(k=count, seed=seed, maxIter=50, tol=0.01).fit(features)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]

    # k-means can leave a cluster empty; reseed it with the point farthest from its own centroid.
    while True:
        nearest = _nearest_centroid(centroids)
        farthest = F.max(F.struct(nearest["distance"], "point"))
        non_empty_clusters = points.groupBy(nearest["number"]).agg(farthest).collect()
        centroids = [
            centroids[cluster_id - 1] for cluster_id, _ in sorted(non_empty_clusters)
        ]
        distance, point = max(candidate for _, candidate in non_empty_clusters)
        if len(centroids) == count or distance == 0:
            return centroids
        centroids.append(point)


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and 1-based ``number``."""
    candidates = []
    for cluster_id, centroid in enumerate(centroids, start=1):
        distance = sum(
            (F.col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid)
        )
        candidates.append(
            F.struct(distance.alias("distance"), F.lit(cluster_id).alias("number"))
        )
    return F.array_min(F.array(*candidates))
