"""One-month-ahead billing forecasts per creator, modelled as renewals plus new business.

Most creators have too little history for an individual model, so renewal rates are estimated
platform-wide per cohort (subscription age and price band). New business is forecast as each
creator's recent monthly average.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    log2,
    try_divide,
    when,
)

from tierwise.functions.dates import count_month_boundaries
from tierwise.functions.money import TAX_RATE, money_or_zero, sum_money
from tierwise.models.results import store_with_quality
from tierwise.operators.audience import with_creator
from tierwise.operators.billing import (
    aggregate_billing,
    creator_billing,
    distinct_invoices,
)
from tierwise.operators.joins import with_group_totals
from tierwise.sources.catalog import Source, open_platform
from tierwise.sources.layouts import Platform
from tierwise.sources.scratch import materialize

FORECAST_TABLE = "revenue_forecast"
DEFAULT_MONTH = date(2026, 2, 1)

# Cap on subscription age in months. Beyond it, age is assumed not to affect the renewal rate.
MATURITY_AGE = 3

# Lookback window, in months, for averaging new business.
RECENT_MONTHS = 6

_COHORT_COLUMNS = ["age", "price_band"]


def forecast_creator_revenue(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    month: date = DEFAULT_MONTH,
) -> DataFrame:
    """Return each creator's ``forecast`` for ``month``, with ``actual`` and ``previous`` billing.

    The forecast uses only invoices issued and subscriptions started before that month. Statuses
    and end dates are set later, so they are excluded to avoid leakage. The quality report compares
    the absolute error with a naive baseline that repeats the previous month.
    """
    platform = open_platform(spark, source)
    month = month.replace(day=1)
    result = (
        platform.creators.join(_compute_actuals(platform, month), "creator_id", "left")
        .join(
            _compute_forecasts(
                platform, materialize(_aggregate_billing_history(platform, month))
            ),
            "creator_id",
            "left",
        )
        .select(
            "creator_id",
            money_or_zero("previous"),
            money_or_zero("actual"),
            greatest(col("forecast").cast("double"), lit(0.0)).alias("forecast"),
        )
    )
    return store_with_quality(result, _quality, FORECAST_TABLE, output_dir)


def _aggregate_billing_history(platform: Platform, month: date) -> DataFrame:
    """Aggregate all billing before ``month`` by tier and cohort.

    ``at_stake`` sums the agreed prices of billed months whose following month has been observed,
    and ``renewed`` sums the billing in those following months. ``current`` sums the agreed prices
    of subscriptions billed in the previous month, and ``gained`` sums recent new business (billing
    that follows an unbilled month).
    """
    invoices = distinct_invoices(platform, _issued_before(month, 0))
    prior_subscriptions = platform.subscriptions.where(col("start_date") < month)
    offset = col("offset")
    price = greatest("agreed_price", lit(0))
    window = Window.partitionBy("subscription_id").orderBy("offset")
    is_renewed = lead("offset").over(window) == offset + 1
    age = count_month_boundaries("start_date", lit(month)) + offset
    subscription_months = (
        aggregate_billing(
            invoices, "subscription_id", _month_offset(month).alias("offset")
        )
        .join(prior_subscriptions, "subscription_id")
        .withColumns(
            {
                "billed_next": when(is_renewed, lead("billed").over(window)),
                "continued": lag("offset").over(window).eqNullSafe(offset - 1),
                "age": least(age, lit(MATURITY_AGE)),
                "price_band": floor(log2(price + 1)),
            }
        )
    )
    is_new_business = ~col("continued") & (offset >= -RECENT_MONTHS)
    return subscription_months.groupBy("tier_id", *_COHORT_COLUMNS).agg(
        _sum_if(offset < -1, price).alias("at_stake"),
        _sum_if(offset < -1, coalesce("billed_next", lit(0))).alias("renewed"),
        _sum_if(offset == -1, price).alias("current"),
        _sum_if(is_new_business, col("billed")).alias("gained"),
    )


def _compute_forecasts(platform: Platform, history: DataFrame) -> DataFrame:
    """Forecast billing per creator, assuming cohorts with no renewal history renew in full."""
    renewal_rate = try_divide(sum_money("renewed"), sum_money("at_stake")).cast(
        "decimal(24,8)"
    )
    with_rates = with_group_totals(history, _COHORT_COLUMNS, renewal_rate.alias("rate"))
    renewals = col("current") * coalesce("rate", lit(1 + TAX_RATE))
    forecast = F.sum(renewals + col("gained") / RECENT_MONTHS)
    return (
        with_creator(platform, with_rates)
        .groupBy("creator_id")
        .agg(forecast.alias("forecast"))
    )


def _compute_actuals(platform: Platform, month: date) -> DataFrame:
    invoices = distinct_invoices(
        platform, _issued_before(month, 1) & ~_issued_before(month, -1)
    )
    return (
        creator_billing(platform, invoices, offset=_month_offset(month))
        .groupBy("creator_id")
        .agg(
            _sum_if(col("offset") == -1, col("billed")).alias("previous"),
            _sum_if(col("offset") == 0, col("billed")).alias("actual"),
        )
    )


def _quality(result: DataFrame) -> DataFrame:
    def sum_absolute_error(prediction_column: str) -> Column:
        return F.sum(F.abs(col(prediction_column) - col("actual"))).cast("double")

    return result.agg(
        count("*").alias("creators"),
        sum_absolute_error("forecast").alias("forecast_error"),
        sum_absolute_error("previous").alias("previous_month_error"),
        F.sum("forecast").alias("forecast_total"),
        sum_money("actual").alias("actual_total"),
    )


def _month_offset(month: date) -> Column:
    """Return the offset in calendar months from ``month`` to an invoice's ``issued_at``."""
    return count_month_boundaries(lit(month), "issued_at")


def _issued_before(month: date, offset: int) -> Column:
    return col("issued_at") < add_months(lit(month), offset).cast("timestamp_ntz")


def _sum_if(condition: Column, amount: Column) -> Column:
    return sum_money(when(condition, amount).otherwise(0))
