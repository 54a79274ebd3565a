"""Registry of jobs by name. Each job takes a SparkSession first and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tierwise.estimates import percentiles, similarity, traffic
from tierwise.graphs import accounts, influence, overlap, threads
from tierwise.models import (
    cancellations,
    forecasts,
    recommendations,
    segments,
    tag_suggestions,
)
from tierwise.plans import (
    account_data,
    appending,
    changes,
    deliveries,
    erasure,
    importing,
    loading,
    maintenance,
    preparation,
    renewals,
    reporting,
    request_log,
    requests,
)
from tierwise.quality import audits, guards, keys, profile, values
from tierwise.reports import (
    content,
    dashboard,
    feeds,
    reputation,
    revenue,
    spending,
    subscribers,
)
from tierwise.sources import catalog
from tierwise.streaming import content as content_streams
from tierwise.streaming import fans as fan_streams
from tierwise.streaming import requests as request_streams
from tierwise.streaming import revenue as revenue_streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        loading.load_platform,
        loading.load_lookups,
        loading.load_delimited,
        loading.load_posts,
        appending.append_delivery,
        importing.import_rows,
        changes.copy_export,
        changes.compare_exports,
        changes.apply_changes,
        erasure.erase_closed_accounts,
        account_data.export_account_data,
        account_data.account_data,
        catalog.scan_table,
        preparation.apply_defaults,
        preparation.assign_ids,
        preparation.resolve_keys,
        requests.register_users,
        requests.create_subscriptions,
        requests.generate_invoices,
        requests.publish_posts,
        requests.attach_tags,
        requests.update_tier_prices,
        request_log.apply_request_log,
        request_log.apply_linked_requests,
        renewals.renew_subscriptions,
        deliveries.merge_reaction_delivery,
        deliveries.post_invoice_delivery,
        maintenance.compact_tables,
        maintenance.superseded_folders,
        reporting.report_suite,
        reporting.creator_dashboard,
        revenue.creator_earnings,
        revenue.creator_payouts,
        revenue.revenue_by_country,
        revenue.revenue_cube,
        revenue.classify_income,
        revenue.revenue_movements,
        revenue.legacy_price_gap,
        revenue.compute_tax,
        spending.cross_category_spenders,
        spending.category_pair_spenders,
        spending.generation_spend,
        spending.cohort_retention,
        spending.subscription_attribution,
        subscribers.email_domains,
        subscribers.cancelled_retention,
        subscribers.silent_subscribers,
        subscribers.full_reaction_coverage,
        subscribers.subscriber_timeline,
        feeds.subscriber_feed,
        content.top_post_by_category,
        content.video_footprint,
        content.controversial_creators,
        content.trending_tags,
        reputation.creator_reputation,
        reputation.reputation_ranking,
        reputation.reputation_history,
        dashboard.dashboard_kpis,
        dashboard.dashboard_top_fans,
        dashboard.dashboard_best_post,
        guards.guard_price_increase,
        guards.guard_adult_content,
        guards.guard_signup_age,
        values.check_not_null,
        values.check_enums,
        values.check_non_negative,
        values.check_email,
        values.check_type_bounds,
        values.check_post_details,
        keys.check_primary_keys,
        keys.check_unique,
        keys.check_foreign_keys,
        profile.scan_all_tables,
        profile.volume_thresholds,
        profile.user_role_split,
        profile.tiers_per_creator,
        profile.content_type_mix,
        audits.reconcile_invoices,
        audits.billing_cycle_audit,
        audits.duplicate_active_subscriptions,
        audits.renewals_without_card,
        audits.shared_payout_accounts,
        audits.paywall_audit,
        revenue_streams.track_creator_revenue,
        request_streams.track_subscription_requests,
        request_streams.track_tier_prices,
        content_streams.track_post_scores,
        content_streams.track_trending_tags,
        fan_streams.track_reaction_coverage,
        fan_streams.track_fan_sessions,
        threads.comment_threads,
        accounts.linked_accounts,
        influence.creator_influence,
        overlap.audience_overlap,
        overlap.related_tags,
        traffic.approx_creator_reach,
        traffic.approx_viral_posts,
        percentiles.approx_spend_percentiles,
        similarity.approx_similar_creators,
        cancellations.predict_cancellations,
        recommendations.recommend_creators,
        tag_suggestions.suggest_tags,
        segments.segment_fans,
        forecasts.forecast_creator_revenue,
    )
}
