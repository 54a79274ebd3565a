"""Ordered replay of price changes that stays parallel even when skewed towards one tier.

Whether a change is accepted depends on all earlier ones, but a run of consecutive changes can be
summarized by two values. If its *lowest* price exceeds the maximum increase, so do the others and
the run is a no-op. Otherwise the lowest price is accepted when it is reached, because decreases are
always allowed, and the run then ends at the same *closing* price regardless of its opening price.
A run therefore behaves like a single change, and a long history reduces to a short history of runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    col,
    collect_list,
    element_at,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tierwise.functions.money import MONEY, exceeds_max_increase
from tierwise.functions.numbers import integer_divide
from tierwise.operators.counting import has_group_over
from tierwise.operators.ranking import number_rows
from tierwise.sources.scratch import materialize

RUN_LENGTH = 512


def replay_prices(requests: DataFrame, run_length: int = RUN_LENGTH) -> DataFrame:
    """Replace each request's ``price`` with its tier's price after all earlier accepted changes.

    ``requests`` has a unique ``request_id``, a ``tier_id`` with that tier's starting ``price``,
    and a ``new_price``, which is null for a request that only reads the price. Other columns are
    preserved. No task holds more than ``run_length`` requests of a tier at a time.
    """
    valid_price = when(col("new_price") >= 0, col("new_price"))
    steps = requests.withColumns({"lowest": valid_price, "closing": valid_price})
    return _replay_steps(steps, run_length).select(*requests.columns)


def _replay_steps(steps: DataFrame, run_length: int) -> DataFrame:
    steps = materialize(steps)
    if not has_group_over(steps, "tier_id", run_length):
        return _replay_runs(steps, ["tier_id"])

    numbered = number_rows(steps, ["tier_id", "request_id"], "run")
    runs = numbered.withColumn("run", integer_divide("run", run_length))
    # Any valid price is accepted from 0, so replaying a run from 0 gives its closing price.
    closing_price = aggregate(
        _collect_in_request_order(["lowest", "closing"]),
        lit(0).cast(MONEY),
        _next_price,
    )
    summaries = (
        runs.groupBy("tier_id", "price", "run")
        .agg(F.min("lowest").alias("lowest"), closing_price.alias("closing"))
        .withColumnRenamed("run", "request_id")
    )
    opening_prices = _replay_steps(summaries, run_length).select(
        "tier_id", col("request_id").alias("run"), "price"
    )
    priced_runs = runs.drop("price").join(opening_prices, ["tier_id", "run"])
    return _replay_runs(priced_runs, ["tier_id", "run"]).drop("run")


def _replay_runs(steps: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    """Replay runs of bounded length, each from the opening ``price`` shared by its rows."""
    payload_columns = [
        name for name in steps.columns if name not in (*run_keys, "price", "request_id")
    ]
    prices = aggregate(
        "steps",
        array("price"),
        lambda acc, step: array_append(acc, _next_price(element_at(acc, -1), step)),
    )
    return (
        steps.groupBy(*run_keys, "price")
        .agg(_collect_in_request_order(payload_columns).alias("steps"))
        .withColumn("price", F.slice(prices, 1, size("steps")))
        .select(*run_keys, inline(arrays_zip("steps", "price")))
        .select(*run_keys, "steps.*", "price")
    )


def _collect_in_request_order(columns: Sequence[str]) -> Column:
    return sort_array(collect_list(struct("request_id", *columns)))


def _next_price(price: Column, step: Column) -> Column:
    is_accepted = step["lowest"].isNotNull() & ~exceeds_max_increase(
        price, step["lowest"]
    )
    return when(is_accepted, step["closing"]).otherwise(price)
