"""Subscriber segmentation by spending and engagement."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tierwise.functions.money import money_or_zero, sum_money
from tierwise.operators.billing import lifetime_billing
from tierwise.operators.engagement import user_engagement, with_engagement
from tierwise.session import map_concurrently
from tierwise.sources.catalog import Source, open_platform
from tierwise.sources.layouts import Platform
from tierwise.sources.scratch import materialize

FEATURE_COLUMNS = ("subscriptions", "spent", "comments", "reactions")


def segment_fans(
    spark: SparkSession, source: Source, segments: int = 5, restarts: int = 2
) -> DataFrame:
    """Return each subscriber's features and k-means segment, numbered by ascending spend.

    Features are log-transformed and standardised before clustering. The model with the lowest
    training cost across ``restarts`` runs is used.
    """
    fans = materialize(_build_fan_features(open_platform(spark, source)))
    scaled_features = _standardise_features(fans)
    weighted = materialize(fans.groupBy(array(*scaled_features).alias("point")).count())
    points = weighted.select(array_to_vector(col("point")).alias("features"), "count")
    if len(points.head(2)) < 2:
        return fans.withColumn("segment", lit(0))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=segments, seed=seed, weightCol="count", maxIter=40, tol=0.01
        ).fit(points)

    models = map_concurrently(spark, fit, range(restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = sorted(
        best_model.clusterCenters(),
        key=lambda centroid: centroid[FEATURE_COLUMNS.index("spent")],
    )
    distances = (
        struct(
            sum(
                (x - float(coord)) ** 2 for x, coord in zip(scaled_features, centroid)
            ).alias("gap"),
            lit(segment_id).alias("segment"),
        )
        for segment_id, centroid in enumerate(centroids)
    )
    return fans.withColumn("segment", array_min(array(*distances))["segment"])


def _build_fan_features(platform: Platform) -> DataFrame:
    subscribers = (
        platform.subscriptions.join(
            lifetime_billing(platform), "subscription_id", "left"
        )
        .groupBy("user_id")
        .agg(count("*").alias("subscriptions"), sum_money("billed").alias("spent"))
        .withColumn("spent", money_or_zero("spent"))
        .join(platform.users, "user_id", "left_semi")
    )
    return with_engagement(subscribers, user_engagement(platform), "user_id")


def _standardise_features(fans: DataFrame) -> list[Column]:
    """Return the z-score of ln(1 + x) for each feature, or 0 for a constant feature."""
    log_features = [log1p(greatest(name, lit(0))) for name in FEATURE_COLUMNS]
    stats = fans.agg(*(array(avg(x), stddev_pop(x)) for x in log_features)).first()
    return [
        (x - mean) / stddev if stddev else lit(0.0)
        for x, (mean, stddev) in zip(log_features, stats)
    ]
