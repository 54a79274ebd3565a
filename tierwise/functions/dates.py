"""Date helpers. Timestamps are timezone-naive, and nothing depends on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import add_months, expr, lit, month, trunc, year

from tierwise.functions import ColumnOrName, as_column

# Jobs never read the wall clock, so reruns are deterministic. This is the default reference time;
# scheduled runs pass their own as ``as_of``.
DEFAULT_AS_OF = datetime(2026, 3, 31, 12, 0)

# The platform's age limits, in years.
SIGNUP_AGE = 13
ADULT_AGE = 18


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal that allows Parquet predicate pushdown."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def one_month_before(timestamp: datetime) -> Column:
    """Subtract one month, preserving the time of day and clamping to the end of that month."""
    return timestamp_ntz_literal(timestamp) - expr("INTERVAL 1 MONTH")


def day_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def month_of(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(day_of(timestamp), "month")


def count_month_boundaries(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count month boundaries from ``start`` to ``end``, e.g. 1 for 31 January to 1 February."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def too_young_to_sign_up(
    birth_date: ColumnOrName, today: Column, min_age: int = SIGNUP_AGE
) -> Column:
    """Check whether ``birth_date`` is after ``today`` minus ``min_age`` years.

    In non-leap years, a 29 February birthday is treated as 1 March.
    """
    return as_column(birth_date) > add_months(today, -12 * min_age)


def is_minor(
    birth_date: ColumnOrName, today: Column, adult_age: int = ADULT_AGE
) -> Column:
    """Check whether ``birth_date`` plus ``adult_age`` years is after ``today``.

    In non-leap years, a 29 February birthday is treated as 28 February.
    """
    return add_months(birth_date, 12 * adult_age) > today
