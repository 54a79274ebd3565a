"""Streaming request processing in ``request_id`` order. Duplicates may arrive at any time.

Decisions are final, so a new request with an id below the high-water mark fails the job.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, when

from tierwise.operators.audience import active_fans, tier_offers
from tierwise.operators.joins import filter_by_batch_keys, splittable_join
from tierwise.operators.price_history import replay_prices
from tierwise.operators.repricing import closing_prices, decide_replayed
from tierwise.operators.requests import REPRICE, SUBSCRIBE, RequestKind, filter_by_kind
from tierwise.operators.subscribing import validate_subscription_requests, with_offer
from tierwise.session import map_concurrently
from tierwise.sources.catalog import Source, open_platform
from tierwise.sources.scratch import materialize
from tierwise.sources.warehouse import TableChange, Warehouse, append, replace, upsert
from tierwise.streaming.runner import Feed, run_available_now, deduplicate_stream

VERDICTS_TABLE = "subscription_verdicts"
PRICE_HISTORY_TABLE = "price_history"
CURRENT_PRICES_TABLE = "current_prices"


def track_subscription_requests(
    spark: SparkSession, feed: Feed, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Validate subscription requests against ``source`` using the same rules as the batch job.

    The verdicts table holds the job's state: an accepted request blocks later ones for the same
    user and creator, across micro-batches and restarts.
    """
    warehouse = Warehouse(spark, output_dir)
    platform = open_platform(spark, source)
    offers, fans = map_concurrently(
        spark, materialize, [tier_offers(platform), active_fans(platform)]
    )

    def build_changes(requests: DataFrame) -> list[TableChange]:
        subscribers = fans
        if VERDICTS_TABLE in warehouse:
            previously_accepted = warehouse.read(VERDICTS_TABLE).where("accepted")
            subscribers = fans.union(previously_accepted.select(*fans.columns))
        validated_requests = validate_subscription_requests(
            with_offer(requests, filter_by_batch_keys(offers, requests, "tier_id")),
            users=filter_by_batch_keys(platform.users, requests, "user_id"),
            cards=filter_by_batch_keys(platform.payment_methods, requests, "user_id"),
            subscribed=filter_by_batch_keys(subscribers, requests, "user_id"),
        )
        verdicts = validated_requests.select(
            "request_id",
            "user_id",
            "creator_id",
            isnull("reason").alias("accepted"),
            "reason",
        )
        return [append(VERDICTS_TABLE, verdicts)]

    _process_requests_in_order(
        feed, SUBSCRIBE, warehouse, VERDICTS_TABLE, build_changes
    )
    return warehouse.read(VERDICTS_TABLE).drop("user_id")


def track_tier_prices(
    spark: SparkSession, feed: Feed, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Apply price changes in order, enforcing the increase limit, and return the price history.

    Tiers start at their price in ``source``; changes to unknown tiers are ignored.
    """
    warehouse = Warehouse(spark, output_dir)
    tiers = open_platform(spark, source).tiers.select("tier_id", "price")

    def build_changes(requests: DataFrame) -> list[TableChange]:
        price_changes = requests.join(tiers, "tier_id")
        if CURRENT_PRICES_TABLE in warehouse:
            current_prices = filter_by_batch_keys(
                warehouse.read(CURRENT_PRICES_TABLE), requests, "tier_id"
            )
            price_changes = splittable_join(
                price_changes,
                current_prices.toDF("tier_id", "current"),
                "tier_id",
                "left",
            )
            price_changes = price_changes.withColumn(
                "price", coalesce("current", "price")
            )
        decisions = decide_replayed(replay_prices(price_changes))
        is_accepted = isnull("reason")
        price_after = when(is_accepted, col("new_price")).otherwise(col("old_price"))
        history = decisions.select(
            "request_id",
            "tier_id",
            col("old_price").alias("price_before"),
            "new_price",
            is_accepted.alias("accepted"),
            price_after.alias("price_after"),
        )
        return [
            append(PRICE_HISTORY_TABLE, history),
            upsert(CURRENT_PRICES_TABLE, closing_prices(decisions), ["tier_id"]),
        ]

    _process_requests_in_order(
        feed, REPRICE, warehouse, PRICE_HISTORY_TABLE, build_changes
    )
    return warehouse.read(PRICE_HISTORY_TABLE)


def _process_requests_in_order(
    feed: Feed,
    kind: RequestKind,
    warehouse: Warehouse,
    stream_name: str,
    build_changes: Callable[[DataFrame], list[TableChange]],
) -> None:
    """Process new requests of ``kind``, storing the id high-water mark in a one-row table."""
    progress_table = f"{stream_name}_progress"

    def build_changes_with_order_check(requests: DataFrame) -> list[TableChange]:
        ids = requests.select("request_id")
        if progress_table in warehouse:
            progress_df = warehouse.read(progress_table)
            min_id, last_processed_id = (
                ids.agg(F.min("request_id")).select("*", progress_df.scalar()).first()
            )
            if None not in (min_id, last_processed_id) and min_id <= last_processed_id:
                raise ValueError(
                    f"The feed is out of order: request {min_id} came after {last_processed_id}"
                )
            ids = ids.union(progress_df)
        high_water_mark = ids.agg(F.max("request_id").alias("request_id"))
        return [*build_changes(requests), replace(progress_table, high_water_mark)]

    requests = deduplicate_stream(
        filter_by_kind(feed.read(warehouse.spark, "requests"), kind)
    )
    run_available_now(requests, warehouse, stream_name, build_changes_with_order_check)
