"""Approximate percentiles of fan spend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx

from tierwise.operators.billing import lifetime_billing, payer_category_billing
from tierwise.sources.catalog import Source, open_platform

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_spend_percentiles(
    spark: SparkSession, source: Source, accuracy: int = 2000
) -> DataFrame:
    """Estimate the median and upper percentiles of lifetime spend per fan in each category.

    Each percentile is an observed value with a rank error of at most ``payers / accuracy``.
    """
    platform = open_platform(spark, source)
    quantiles = percentile_approx("billed", list(PERCENTILES.values()), accuracy)
    return (
        payer_category_billing(platform, lifetime_billing(platform), platform.creators)
        .groupBy("category_id")
        .agg(count("*").alias("payers"), quantiles.alias("quantiles"))
        .select(
            "category_id",
            "payers",
            *(
                col("quantiles")[index].alias(name)
                for index, name in enumerate(PERCENTILES)
            ),
        )
    )
