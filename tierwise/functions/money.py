"""Exact decimal calculations for tax, commission, income classes and the price increase limit."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.types import DecimalType

from tierwise.functions import ColumnOrName, as_column
from tierwise.functions.numbers import percent_of

MONEY = DecimalType(10, 2)
MONEY_WITH_TAX = DecimalType(11, 2)
MONEY_SUM = DecimalType(20, 2)
MONEY_SHARE = DecimalType(22, 4)

# The platform's rates and thresholds.
TAX_RATE = Decimal("0.16")
COMMISSION_RATE = Decimal("0.20")
MAX_RISE_PERCENT = 50
DIAMANTE_ABOVE = 1000
ORO_FROM = 500


def sum_money(amount: ColumnOrName) -> Column:
    """Sum amounts as ``MONEY_SUM`` so that repeated rollups do not widen the decimal type."""
    return F.sum(amount).cast(MONEY_SUM)


def money_or_zero(name: str) -> Column:
    """Replace a null sum, e.g. from an outer join, with 0, preserving the column name."""
    return coalesce(name, lit(0)).cast(MONEY_SUM).alias(name)


def tax_on(amount: ColumnOrName, rate: Decimal = TAX_RATE) -> Column:
    """Compute the tax on an amount, rounded half away from zero to cents."""
    return F.round(as_column(amount) * lit(rate), 2).cast(MONEY)


def add_tax(amount: ColumnOrName, rate: Decimal = TAX_RATE) -> Column:
    """Return the amount including tax."""
    return (as_column(amount) + tax_on(amount, rate)).cast(MONEY_WITH_TAX)


def split_payout(
    billed: ColumnOrName, rate: Decimal = COMMISSION_RATE
) -> dict[str, Column]:
    """Split ``billed`` exactly into the platform's ``commission`` and the creator's ``payout``."""
    commission = (as_column(billed) * lit(rate)).cast(MONEY_SHARE)
    return {
        "commission": commission,
        "payout": (as_column(billed) - commission).cast(MONEY_SHARE),
    }


def income_class(amount: ColumnOrName) -> Column:
    """Classify an amount as Diamante, Oro or Plata. Null amounts are Plata."""
    amount = as_column(amount)
    return (
        when(amount > DIAMANTE_ABOVE, "Diamante")
        .when(amount >= ORO_FROM, "Oro")
        .otherwise("Plata")
    )


def price_change_percent(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Return the percentage change to two decimal places, or null if ``old`` is not positive."""
    old = as_column(old)
    return when(old > 0, percent_of(as_column(new) - old, old, 2)).cast(
        DecimalType(16, 2)
    )


def exceeds_max_increase(
    old: ColumnOrName, new: ColumnOrName, max_percent: int = MAX_RISE_PERCENT
) -> Column:
    """Check whether a price increase exceeds the limit. False for decreases or if ``old`` is 0."""
    return coalesce(price_change_percent(old, new) > max_percent, lit(False))


def price_change_rejection_reason(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Return the reason for rejecting a price change, or null if the change is valid."""
    new = as_column(new)
    return (
        when(new.isNull(), "missing_price")
        .when(new < 0, "negative_price")
        .when(exceeds_max_increase(old, new), "price_rise")
    )
