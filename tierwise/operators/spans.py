"""Operations on date spans, from ``start_date`` to ``end_date`` inclusive.

Rows are first aggregated to one per key and day, so window partitions are bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    greatest,
    inline,
    lead,
    lit,
    struct,
)


def disjoint_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trim each key's spans so that they cover the same days without overlapping."""
    longest_spans = (
        spans.where(col("start_date") <= col("end_date"))
        .groupBy(*keys, "start_date")
        .agg(F.max("end_date").alias("end_date"))
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("start_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_uncovered_day = date_add(F.max("end_date").over(preceding_window), 1)
    trimmed = longest_spans.withColumn(
        "start_date", greatest("start_date", first_uncovered_day)
    )
    return trimmed.where(col("start_date") <= col("end_date"))


def overlap_periods(spans: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Return each key's maximal periods ``from_date``..``to_date`` with a constant span count.

    ``count_col`` holds the number of active spans. Periods with no active span are omitted.
    """
    start_event = struct(col("start_date").alias("from_date"), lit(1).alias("change"))
    end_event = struct(
        date_add("end_date", 1).alias("from_date"), lit(-1).alias("change")
    )
    changes = (
        spans.select(*keys, inline(array(start_event, end_event)))
        .groupBy(*keys, "from_date")
        .agg(F.sum("change").alias("change"))
        .where(col("change") != 0)
    )
    date_window = Window.partitionBy(*keys).orderBy("from_date")
    return changes.select(
        *keys,
        "from_date",
        date_sub(lead("from_date").over(date_window), 1).alias("to_date"),
        F.sum("change").over(date_window).alias(count_col),
    ).where(col(count_col) > 0)
