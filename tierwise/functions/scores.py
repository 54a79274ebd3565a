"""Scoring formulas for post virality and creator reputation."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit
from pyspark.sql.types import DecimalType

from tierwise.functions import ColumnOrName, as_column
from tierwise.functions.dates import count_month_boundaries

# Weights for the post virality score.
VIRALITY_PER_REACTION = Decimal("1.5")
VIRALITY_PER_COMMENT = 3

# Weights and cap for the creator reputation score.
REPUTATION_PER_SUBSCRIBER = Decimal("0.5")
REPUTATION_PER_RECENT_REACTION = Decimal("0.1")
REPUTATION_PER_MONTH = 2
MAX_REPUTATION = 100


def virality(reactions: ColumnOrName, comments: ColumnOrName) -> Column:
    """Compute a post's virality score from its reaction and comment counts."""
    score = (
        as_column(reactions) * lit(VIRALITY_PER_REACTION)
        + as_column(comments) * VIRALITY_PER_COMMENT
    )
    return score.cast(DecimalType(20, 1))


def seniority_months(first_published_at: ColumnOrName, today: ColumnOrName) -> Column:
    """Count month boundaries since a creator's first post; 0 if there is none as of ``today``."""
    return greatest(count_month_boundaries(first_published_at, today), lit(0))


def reputation(
    subscribers: ColumnOrName, recent_reactions: ColumnOrName, months: ColumnOrName
) -> Column:
    """Compute a creator's reputation score, capped before the narrowing cast to avoid overflow."""
    score = (
        as_column(subscribers) * lit(REPUTATION_PER_SUBSCRIBER)
        + as_column(recent_reactions) * lit(REPUTATION_PER_RECENT_REACTION)
        + as_column(months) * REPUTATION_PER_MONTH
    )
    return least(score, lit(MAX_REPUTATION)).cast(DecimalType(5, 2))
