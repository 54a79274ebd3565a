"""Test reports on small scenarios with hand-calculated expected results."""

from decimal import Decimal
from itertools import count

from tests import building as build
from tests.building import parse_timestamp, day
from tests.comparing import collect_sorted_rows
from tierwise.reports import (
    content,
    dashboard,
    reputation,
    revenue,
    spending,
    subscribers,
)


def build_creator_tables(*categories):
    """Build users 1-9 and, numbered from 1, a creator and tier sharing an ID for each category."""
    creator_ids = range(1, len(categories) + 1)
    return {
        "lookups": [
            build.lookup(n, "category", name)
            for n, name in zip(creator_ids, categories)
        ],
        "users": [build.user(n) for n in range(1, 10)],
        "creators": [build.creator(n, category_id=n) for n in creator_ids],
        "tiers": [build.tier(n, n) for n in creator_ids],
    }


def posts_with(*post_specs):
    """Build one post per (creator ID, comment count, reaction count), with IDs starting at 1."""
    tables = {"posts": [], "post_comments": [], "reactions": []}
    comment_ids = count()
    for post_id, (creator_id, comment_count, reaction_count) in enumerate(
        post_specs, 1
    ):
        tables["posts"].append(build.post(post_id, creator_id))
        tables["reactions"] += [
            build.reaction(100 + n, post_id) for n in range(reaction_count)
        ]
        tables["post_comments"] += [
            build.comment(next(comment_ids), 9, post_id) for _ in range(comment_count)
        ]
    return tables


def test_earnings_window_starts_exactly_one_month_back_with_no_upper_bound(
    spark, export
):
    times = {"1": "2026-02-28 11:59", "20": "2026-02-28 12:00", "480": "2026-04-05"}
    invoices = [
        build.invoice(int(total), 1, total, issued_at=parse_timestamp(t))
        for total, t in times.items()
    ]
    export_dir = export(
        **build_creator_tables("Art", "Idle"),
        subscriptions=[
            build.subscription(1, 5, 1),
            build.subscription(2, 5, 1, status="ACTIVA "),
        ],
        invoices=invoices * 2,
    )
    assert collect_sorted_rows(revenue.creator_earnings(spark, export_dir)) == [
        (1, "user1", "Art", 2, 500, "Oro"),
        (2, "user2", "Idle", 0, 0, "Plata"),
    ]
    later_earnings_df = revenue.creator_earnings(
        spark, export_dir, as_of=parse_timestamp("2026-05-01")
    )
    assert collect_sorted_rows(later_earnings_df, "billed") == [(0,), (480,)]


def test_payouts_cover_active_subscriptions_in_calendar_month(spark, export):
    export_dir = export(
        **build_creator_tables("Art"),
        subscriptions=[
            build.subscription(1, 5, 1),
            build.subscription(2, 6, 1, status="Vencida"),
        ],
        invoices=[
            build.invoice(1, 1, "5.79", issued_at=parse_timestamp("2025-12-31 23:59")),
            build.invoice(2, 1, issued_at=parse_timestamp("2026-01-01")),
            build.invoice(3, 2, issued_at=parse_timestamp("2025-12-15")),
        ],
    )
    assert collect_sorted_rows(
        revenue.creator_payouts(spark, export_dir, as_of=parse_timestamp("2025-12-02"))
    ) == [
        (
            1,
            "Bank",
            "0001",
            "user1",
            Decimal("5.79"),
            Decimal("1.158"),
            Decimal("4.632"),
        )
    ]


def test_country_shares_are_null_when_total_revenue_is_zero(spark, export):
    export_dir = export(
        users=[build.user(1)],
        subscriptions=[build.subscription(1, 1, 1)],
        invoices=[build.invoice(1, 1, "5"), build.invoice(2, 404, "-5")],
    )
    assert collect_sorted_rows(revenue.revenue_by_country(spark, export_dir)) == [
        ("Valdoria", 5, None)
    ]


def test_cross_category_spenders_require_both_categories_and_spend_above_threshold(
    spark, export
):
    payments = [
        (5, 1, "100"),
        (5, 2, "50"),
        (6, 1, "70"),
        (6, 2, "70"),
        (6, 3, "9"),
        (7, 1, "200"),
    ]
    export_dir = export(
        **build_creator_tables("Tecnología", "FITNESS ", "Art"),
        subscriptions=[
            build.subscription(n, fan, tier)
            for n, (fan, tier, _) in enumerate(payments)
        ],
        invoices=[
            build.invoice(n, n, total) for n, (_, _, total) in enumerate(payments)
        ],
    )
    assert collect_sorted_rows(spending.cross_category_spenders(spark, export_dir)) == [
        (5, "user5", 150)
    ]
    art_fitness_df = spending.cross_category_spenders(
        spark, export_dir, ("art", "fitness"), more_than=0
    )
    assert collect_sorted_rows(art_fitness_df) == [(6, "user6", 79)]


def test_generation_boundaries_are_1981_and_2001(spark, export):
    fans = {
        1: (1980, "1"),
        2: (1981, "1"),
        3: (2000, "1"),
        4: (2000, "0"),
        5: (2001, "2"),
    }
    export_dir = export(
        users=[
            build.user(n, birth_date=day(f"{year}-06-01"))
            for n, (year, _) in fans.items()
        ],
        subscriptions=[
            build.subscription(n, n, 1, price) for n, (_, price) in fans.items()
        ],
    )
    assert collect_sorted_rows(spending.generation_spend(spark, export_dir)) == [
        ("Gen X", 1, 1),
        ("Gen Z", 1, 2),
        ("Millennials", 3, Decimal("0.666666")),
    ]


def test_controversy_requires_ratio_above_two_and_skips_posts_without_reactions(
    spark, export
):
    post_tables = posts_with((1, 5, 1), (1, 3, 1), (1, 9, 0), (2, 1, 5), (3, 4, 2))
    export_dir = export(**build_creator_tables("A", "B", "C"), **post_tables)
    assert collect_sorted_rows(content.controversial_creators(spark, export_dir)) == [
        (1, "user1", 3, 4.0)
    ]


def test_top_post_by_category_includes_ties_and_zero_scores(spark, export):
    post_tables = posts_with((1, 1, 0), (1, 0, 2), (1, 0, 1), (2, 0, 0))
    top_posts_df = content.top_post_by_category(
        spark, export(**build_creator_tables("A", "B", "C"), **post_tables)
    )
    assert collect_sorted_rows(top_posts_df, "post_id", "score") == [
        (1, 3),
        (2, 3),
        (4, 0),
    ]


def test_video_footprint_counts_videos_regardless_of_content_type(spark, export):
    video = build.VIDEO | {"duration_s": 3719, "resolution": "4k"}
    export_dir = export(
        **build_creator_tables("Gaming"), posts=[build.post(1, 1, video=video)]
    )
    assert collect_sorted_rows(content.video_footprint(spark, export_dir)) == [
        (1, "user1", "1h 1m", Decimal("30.99"))
    ]


def test_silent_subscribers_prefers_renewal_date_over_later_start_date(spark, export):
    export_dir = export(
        **build_creator_tables("Art"),
        subscriptions=[
            build.subscription(1, 5, 1, renewal_date=day("2026-02-01")),
            build.subscription(
                2, 5, 1, renewal_date=None, start_date=day("2026-03-01")
            ),
            build.subscription(3, 6, 1),
            build.subscription(4, 7, 1, status="Vencida"),
        ],
        invoices=[build.invoice(1, 1, "15"), build.invoice(2, 1, "15")],
        reactions=[build.reaction(6, 404)],
    )
    assert collect_sorted_rows(subscribers.silent_subscribers(spark, export_dir)) == [
        (5, "user5", day("2026-02-01"), 30)
    ]


def test_full_reaction_coverage_ignores_second_reaction_to_same_post(spark, export):
    export_dir = export(
        lookups=[build.lookup(n, "reaction_type", "name") for n in (101, 102)],
        users=[build.user(1), build.user(2)],
        reactions=[
            *(build.reaction(1, post_id, 100 + post_id) for post_id in (1, 2, 3)),
            *(build.reaction(2, 1, reaction_type) for reaction_type in (101, 102)),
        ],
    )
    assert collect_sorted_rows(
        subscribers.full_reaction_coverage(spark, export_dir)
    ) == [(1, "user1", 3)]


def test_late_january_reaction_counts_as_recent_at_two_month_ends(spark, export):
    export_dir = export(
        **build_creator_tables("Art"),
        posts=[build.post(1, 1, published_at=parse_timestamp("2026-01-31"))],
        reactions=[build.reaction(5, 1, when=parse_timestamp("2026-01-31"))],
    )
    history_df = reputation.reputation_history(spark, export_dir, months=4)
    assert collect_sorted_rows(
        history_df, "month_end", "recent_reactions", "reputation"
    ) == [
        (day("2025-12-31"), 0, 0),
        (day("2026-01-31"), 1, Decimal("0.1")),
        (day("2026-02-28"), 1, Decimal("2.1")),
        (day("2026-03-31"), 0, 4),
    ]


def test_dashboard_date_range_ends_at_start_of_last_day(spark, export):
    export_dir = export(
        **build_creator_tables("A", "B"),
        subscriptions=[build.subscription(1, 5, 1, start_date=day("2026-03-15"))],
        invoices=[
            build.invoice(1, 1, "7", issued_at=parse_timestamp("2026-03-15 00:00")),
            build.invoice(2, 1, "9", issued_at=parse_timestamp("2026-03-15 10:00")),
        ],
    )
    assert collect_sorted_rows(dashboard.dashboard_kpis(spark, export_dir)) == [
        (1, 7, 1),
        (2, 0, 0),
    ]


def test_top_fans_count_interactions_with_other_creators(spark, export):
    export_dir = export(
        **build_creator_tables("A", "B"),
        **posts_with((2, 2, 0)),
        subscriptions=[build.subscription(fan, fan, 1) for fan in (7, 8, 9)],
    )
    top_fans_df = dashboard.dashboard_top_fans(spark, export_dir, k=2)
    assert collect_sorted_rows(top_fans_df, "fan_rank", "user_id", "interactions") == [
        (1, 9, 2),
        (2, 7, 0),
    ]
