"""Exact division helpers. Spark's ``/`` and ``avg`` either round or fall back to floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when

from tierwise.functions import ColumnOrName, as_column


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", as_column(dividend), lit(divisor))


def truncated_divide(
    dividend: ColumnOrName, divisor: Column | int, scale: int
) -> Column:
    """Return the quotient as a decimal, truncated toward zero to ``scale`` decimal places."""
    scaled = as_column(dividend) * lit(Decimal(10**scale))
    return integer_divide(scaled, divisor) * lit(Decimal(1).scaleb(-scale))


def percent_of(part: ColumnOrName, total: ColumnOrName, scale: int) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0.

    Rounds half away from zero. Truncating to one extra digit first avoids the double rounding of
    decimal division.
    """
    total = as_column(total)
    percent = truncated_divide(
        as_column(part) * 100, when(total != 0, total), scale + 1
    )
    return F.round(percent, scale)


def count_or_zero(col_name: str) -> Column:
    """Replace a null count, e.g. from an outer join, with 0, preserving the column name."""
    return coalesce(col_name, lit(0)).alias(col_name)
