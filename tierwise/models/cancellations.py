"""Cancellation risk prediction from features available when a subscription starts."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    floor,
    greatest,
    lit,
    log1p,
    months_between,
    when,
)

from tierwise.functions.text import matches
from tierwise.models.results import store_with_quality
from tierwise.sources.catalog import Source, open_platform
from tierwise.sources.schemas import CANCELLED
from tierwise.sources.scratch import materialize

RISK_TABLE = "cancellation_risk"
DEFAULT_CUTOFF = date(2025, 10, 1)

# Lower bounds of the standard marketing age brackets.
AGE_BRACKETS = (18, 25, 35, 45, 55, 65)


def predict_cancellations(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the cancellation risk of subscriptions starting on or after ``cutoff``.

    Trains a logistic regression on earlier subscriptions, using the agreed price, tier position
    and subscriber age at the start date as features. The quality report includes the ROC AUC.
    """
    platform = open_platform(spark, source)
    subscriptions = (
        platform.subscriptions.join(platform.tiers, "tier_id", "left")
        .join(platform.users, "user_id", "left")
        .withColumn("age", floor(months_between("start_date", "birth_date") / 12))
        .withColumn("cancelled", matches("status", CANCELLED))
    )
    is_train = col("start_date") < cutoff
    risk = _fit_risk_model(subscriptions.where(is_train))
    scored = subscriptions.where(~is_train).select(
        "subscription_id", "cancelled", risk.alias("risk")
    )
    return store_with_quality(scored, _quality, RISK_TABLE, output_dir)


def _build_features() -> list[Column]:
    position = col("tier_position")
    age = col("age")
    indicators = [position.isNull(), position >= 2, position >= 3, age.isNull()]
    indicators += [age >= min_age for min_age in AGE_BRACKETS]
    log_price = log1p(greatest("agreed_price", lit(0)))
    return [
        log_price,
        *(when(indicator, 1.0).otherwise(0.0) for indicator in indicators),
    ]


def _fit_risk_model(train_df: DataFrame) -> Column:
    """Fit the model and return its predicted probability as a column expression.

    Identical examples are aggregated into one weighted row, so solver iterations do not scan the
    full history. Coefficients are rounded so floating-point summation order does not affect scores.
    """
    features = _build_features()
    label = col("cancelled").cast("double").alias("label")
    weighted = materialize(
        train_df.groupBy("agreed_price", "tier_position", "age", label).count()
    )
    label_counts = dict(weighted.groupBy("label").agg(F.sum("count")).collect())
    if len(label_counts) < 2:
        return lit((label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2))
    model = LogisticRegression(weightCol="count", regParam=0.001, tol=1e-5).fit(
        weighted.withColumn("features", array_to_vector(array(*features)))
    )
    terms = (
        feature * round(float(coef), 6)
        for feature, coef in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(round(model.intercept, 6)))))


def _quality(scored: DataFrame) -> DataFrame:
    labelled = scored.withColumn("label", col("cancelled").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(
        labelled
    )
    return labelled.agg(
        count("*").alias("subscriptions"),
        avg("label").alias("cancelled_share"),
        avg("risk").alias("mean_risk"),
        when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
    )
