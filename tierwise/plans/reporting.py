"""Run multiple reports against the same as-of time and table snapshot, and write the results."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, collect_list, sort_array, struct

from tierwise.functions.dates import DEFAULT_AS_OF
from tierwise.operators.counting import row_counts
from tierwise.operators.engagement import post_and_user_engagement
from tierwise.reports import (
    content,
    dashboard,
    reputation,
    revenue,
    spending,
    subscribers,
)
from tierwise.session import map_concurrently
from tierwise.sources.catalog import Source, open_platform, get_source_fingerprint
from tierwise.sources.warehouse import Warehouse, replace


def report_suite(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the fourteen standard reports to tables of the same name and return their row counts.

    Shared aggregates are computed once. The new results replace the old ones atomically; a restart
    on the same input runs only the reports that are still missing.
    """
    reports = {
        "creator_earnings": partial(revenue.creator_earnings, as_of=as_of),
        "top_post_by_category": content.top_post_by_category,
        "email_domains": subscribers.email_domains,
        "cancelled_retention": subscribers.cancelled_retention,
        "video_footprint": content.video_footprint,
        "revenue_by_country": revenue.revenue_by_country,
        "cross_category_spenders": spending.cross_category_spenders,
        "generation_spend": spending.generation_spend,
        "controversial_creators": content.controversial_creators,
        "reputation_ranking": partial(reputation.reputation_ranking, as_of=as_of),
        "silent_subscribers": subscribers.silent_subscribers,
        "trending_tags": partial(content.trending_tags, as_of=as_of),
        "full_reaction_coverage": subscribers.full_reaction_coverage,
        "creator_payouts": partial(revenue.creator_payouts, as_of=as_of),
    }
    platform = open_platform(spark, input_dir).for_many_reports()
    warehouse = Warehouse(spark, output_dir)
    draft = warehouse.draft(
        "report_suite", get_source_fingerprint(spark, input_dir), as_of, without=reports
    )

    def write_report(name: str) -> None:
        draft.commit([replace(name, reports[name](spark, platform))])

    map_concurrently(
        spark, write_report, [name for name in reports if name not in draft]
    )
    warehouse.publish(draft)
    return row_counts(
        {name: warehouse.read(name) for name in reports}, "report", "row_count"
    )


def creator_dashboard(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    start: date = dashboard.DEFAULT_START,
    end: date = dashboard.DEFAULT_END,
    creator_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Write the three dashboard panels in one commit and return a summary row per creator.

    Without ``creator_ids``, two panels share a single engagement aggregation. With it, each panel
    aggregates only the interactions it needs.
    """
    platform = open_platform(spark, source)
    post_engagement, user_engagement = (
        post_and_user_engagement(platform) if creator_ids is None else (None, None)
    )
    panels = {
        "dashboard_kpis": dashboard.dashboard_kpis(
            spark, platform, start, end, creator_ids
        ),
        "dashboard_top_fans": dashboard.dashboard_top_fans(
            spark, platform, creator_ids=creator_ids, engagement=user_engagement
        ),
        "dashboard_best_post": dashboard.dashboard_best_post(
            spark, platform, start, end, creator_ids, engagement=post_engagement
        ),
    }
    warehouse = Warehouse(spark, output_dir)
    warehouse.commit(replace(name, df) for name, df in panels.items())

    kpis, top_fans, best_posts = map(warehouse.read, panels)
    ranked_fans = sort_array(collect_list(struct("fan_rank", "user_id")))
    fan_lists = top_fans.groupBy("creator_id").agg(
        ranked_fans["user_id"].alias("fan_ids")
    )
    return (
        kpis.join(fan_lists, "creator_id", "left")
        .join(best_posts, "creator_id", "left")
        .select(
            *kpis.columns,
            coalesce("fan_ids", array()).alias("top_fan_ids"),
            col("post_id").alias("best_post_id"),
        )
    )
