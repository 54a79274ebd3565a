"""Streaming aggregation of daily creator revenue from invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierwise.functions.dates import day_of
from tierwise.operators.billing import (
    aggregate_billing,
    roll_up,
    attribute_to_creators,
    subscription_creator_mapping,
)
from tierwise.operators.joins import filter_by_batch_keys
from tierwise.operators.merging import build_upsert
from tierwise.sources.catalog import Source, open_platform
from tierwise.sources.scratch import materialize
from tierwise.sources.warehouse import TableChange, Warehouse, append
from tierwise.streaming.runner import Feed, run_available_now, deduplicate_stream

DAILY_REVENUE_TABLE = "daily_revenue"
UNMATCHED_INVOICES_TABLE = "daily_revenue_strays"

_KEY_COLUMNS = ["creator_id", "issue_date"]


def track_creator_revenue(
    spark: SparkSession, feed: Feed, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Update daily revenue per creator, counting each invoice once, on its issue date.

    Invoices that cannot be matched to a creator in ``source`` are quarantined with a reason.
    """
    warehouse = Warehouse(spark, output_dir)
    creator_mapping = materialize(
        subscription_creator_mapping(open_platform(spark, source))
    )

    def build_changes(invoices: DataFrame) -> list[TableChange]:
        batch_mapping = filter_by_batch_keys(
            creator_mapping, invoices, "subscription_id"
        )
        attributed_df = materialize(attribute_to_creators(invoices, batch_mapping))
        matched_df = attributed_df.where(col("reason").isNull())
        batch_revenue = aggregate_billing(
            matched_df, "creator_id", day_of("issued_at").alias("issue_date")
        )
        return [
            build_upsert(
                warehouse,
                DAILY_REVENUE_TABLE,
                batch_revenue,
                _KEY_COLUMNS,
                _aggregate_daily_revenue,
            ),
            append(
                UNMATCHED_INVOICES_TABLE,
                attributed_df.dropna(subset="reason").drop("creator_id"),
            ),
        ]

    invoices = deduplicate_stream(
        feed.read(spark, "invoices").drop("transaction_code", "subtotal")
    )
    run_available_now(invoices, warehouse, DAILY_REVENUE_TABLE, build_changes)
    return warehouse.read(DAILY_REVENUE_TABLE)


def _aggregate_daily_revenue(billing: DataFrame) -> DataFrame:
    return roll_up(billing, *_KEY_COLUMNS)
