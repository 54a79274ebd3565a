"""Test jobs on small examples with hand-calculated expected results."""

from decimal import Decimal

from tests import building as build
from tests.building import parse_timestamp, day
from tests.comparing import collect_sorted_rows
from tierwise.jobs import JOBS

JANUARY, FEBRUARY, MARCH = (day(f"2026-0{month}-01") for month in (1, 2, 3))


def invoices(*entries):
    """Build invoices from (subscription ID, month of 2026, total), duplicating the first row."""
    rows = [
        build.invoice(
            n, subscription_id, total, issued_at=parse_timestamp(f"2026-{month:02}-15")
        )
        for n, (subscription_id, month, total) in enumerate(entries)
    ]
    return [*rows, rows[0]]


def build_creator_with_subscribers(subscriber_count, **overrides):
    return {
        "lookups": [build.lookup(1, "category", "Art")],
        "users": [build.user(9)],
        "creators": [build.creator(9)],
        "tiers": [build.tier(1, 9)],
        "subscriptions": [
            build.subscription(fan, fan, 1) for fan in range(1, subscriber_count + 1)
        ],
    } | overrides


def test_revenue_movements_reconcile_opening_and_closing_revenue(spark, export):
    invoice_rows = invoices(
        *((1, 1, "10"), (1, 2, "15"), (1, 3, "12")),
        *((2, 1, "20"), (2, 3, "25")),
        *((3, 2, "7"), (3, 4, "99")),
    )
    export_dir = export(**build_creator_with_subscribers(3, invoices=invoice_rows))
    # Amounts: opening, new, reactivation, expansion, contraction, churn, closing.
    assert collect_sorted_rows(JOBS["revenue_movements"](spark, export_dir)) == [
        (9, JANUARY, 0, 30, 0, 0, 0, 0, 30),
        (9, FEBRUARY, 30, 7, 0, 5, 0, -20, 22),
        (9, MARCH, 22, 0, 25, 0, -3, -7, 37),
    ]


def test_revenue_movements_reconcile_on_edge_case_data(spark, odd_export):
    rows = collect_sorted_rows(JOBS["revenue_movements"](spark, odd_export))
    assert rows and all(sum(row[2:-1]) == row[-1] for row in rows)


def test_legacy_price_gap_counts_only_active_subscriptions_below_tier_price(
    spark, export
):
    prices = ["8.00", "8.00", "9.50", "10.00", "12.00"]
    subscriptions = [
        build.subscription(n, n, 1, price) for n, price in enumerate(prices)
    ]
    subscriptions.append(build.subscription(7, 7, 1, "1.00", status="Vencida"))
    subscriptions.append(build.subscription(8, 8, 2))
    export_dir = export(
        tiers=[build.tier(1, 9), build.tier(2, 9)], subscriptions=subscriptions
    )
    assert collect_sorted_rows(JOBS["legacy_price_gap"](spark, export_dir)) == [
        (1, 9, 10, 5, 3, Decimal("4.50"))
    ]


def test_shared_payout_accounts_match_across_banks_and_ignore_blanks(spark, export):
    accounts = ["es01", "ES01 ", "0es01", "", " ", None, None]
    creators = [
        build.creator(n, bank_account=a, bank_name=f"B{n}")
        for n, a in enumerate(accounts)
    ]
    assert collect_sorted_rows(
        JOBS["shared_payout_accounts"](spark, export(creators=creators))
    ) == [
        (0, "B0", "es01", 2, 0),
        (1, "B1", "ES01 ", 2, 0),
    ]


def test_revenue_cube_counts_distinct_payers_in_every_subtotal(spark, export):
    users = [build.user(9), build.user(1, country="PERÚ "), build.user(2, country=None)]
    invoice_rows = invoices((1, 1, "10"), (1, 2, "20"), (2, 2, "-5"), (3, 2, "99"))
    export_dir = export(
        **build_creator_with_subscribers(3, users=users, invoices=invoice_rows)
    )
    cube_df = JOBS["revenue_cube"](spark, export_dir)
    # Columns: grouping ID, country, month, invoices, payers, billed.
    category_rows = [
        (0, None, FEBRUARY, 1, 1, -5),
        (0, "perú", JANUARY, 1, 1, 10),
        (0, "perú", FEBRUARY, 1, 1, 20),
        (1, None, None, 1, 1, -5),
        (1, "perú", None, 2, 1, 30),
        (2, None, JANUARY, 1, 1, 10),
        (2, None, FEBRUARY, 2, 2, 15),
        (3, None, None, 3, 2, 25),
    ]
    rollup_rows = [(grouping_id + 4, *rest) for grouping_id, *rest in category_rows]
    assert (
        collect_sorted_rows(cube_df.drop("category_id", "tax"))
        == category_rows + rollup_rows
    )


def test_income_classes_at_thresholds_and_after_unbilled_month(spark, export):
    invoice_rows = invoices(
        (1, 1, "500"), (1, 2, "1000.01"), (1, 4, "1000"), (1, 5, "499.99")
    )
    export_dir = export(**build_creator_with_subscribers(1, invoices=invoice_rows))
    assert collect_sorted_rows(
        JOBS["classify_income"](spark, export_dir).drop("creator_id", "billed")
    ) == [
        (JANUARY, "Oro", "Plata"),
        (FEBRUARY, "Diamante", "Oro"),
        (day("2026-04-01"), "Oro", "Plata"),
        (day("2026-05-01"), "Plata", "Oro"),
    ]


def test_reactivated_payer_stays_in_original_cohort(spark, export):
    invoice_rows = invoices(
        (1, 1, "10"), (1, 3, "4"), (1, 3, "1"), (2, 1, "20"), (3, 2, "7")
    )
    export_dir = export(**build_creator_with_subscribers(3, invoices=invoice_rows))
    assert collect_sorted_rows(JOBS["cohort_retention"](spark, export_dir)) == [
        (JANUARY, 0, 2, 2, 30, 1.0),
        (JANUARY, 2, 2, 1, 5, 0.5),
        (FEBRUARY, 0, 1, 1, 7, 1.0),
    ]


def test_billing_cycles_are_anchored_to_start_date_and_clamped_to_month_end(
    spark, export
):
    times = ["2026-01-31", "2026-02-27 23:59", "2026-02-28", "2026-01-30"]
    invoice_rows = [
        build.invoice(n, 1, "5", issued_at=parse_timestamp(time))
        for n, time in enumerate(times)
    ]
    date_range = {"start_date": day("2026-01-31"), "end_date": day("2026-12-31")}
    export_dir = export(
        subscriptions=[build.subscription(1, 1, 1, **date_range)],
        invoices=invoice_rows * 2,
    )
    assert collect_sorted_rows(JOBS["billing_cycle_audit"](spark, export_dir)) == [
        (1, day("2026-01-31"), 2, 10),
        (1, day("2026-03-31"), 0, 0),
    ]


def test_paywall_audit_treats_subscription_dates_as_inclusive(spark, export):
    tables = build_creator_with_subscribers(
        1,
        posts=[build.post(1, 9, is_public=False), build.post(2, 9)],
        reactions=[
            *(
                build.reaction(1, 1, when=parse_timestamp(time))
                for time in ("2026-03-09", "2026-03-12")
            ),
            *(
                build.reaction(user_id, post_id)
                for user_id, post_id in [(2, 1), (2, 2), (9, 1)]
            ),
        ],
        post_comments=[
            build.comment(n, 1, 1, commented_at=parse_timestamp(time))
            for n, time in enumerate(["2026-03-10", "2026-04-10 23:59", "2026-04-11"])
        ],
    )
    assert collect_sorted_rows(JOBS["paywall_audit"](spark, export(**tables))) == [
        (9, 5, 3, 2)
    ]


def test_cancelled_retention_merges_equivalent_tiers_and_truncates_mean(spark, export):
    def build_subscription(n, tier_id, end_day, status="cancelada "):
        return build.subscription(
            n, n, tier_id, end_date=day(f"2026-03-{end_day}"), status=status
        )

    tables = build_creator_with_subscribers(
        0,
        tiers=[
            build.tier(1, 9),
            build.tier(2, 9, tier_name="BASIC"),
            build.tier(3, 9, tier_position=0),
        ],
        subscriptions=[
            *(
                build_subscription(1, 1, "11"),
                build_subscription(2, 2, "12"),
                build_subscription(3, 1, "31", "Vencida"),
            ),
            *(build_subscription(4, 3, "09"), build_subscription(5, 3, "08")),
        ],
    )
    rows = JOBS["cancelled_retention"](spark, export(**tables)).collect()
    assert list(map(tuple, rows)) == [
        (9, "user9", "Basic", 0, -1),
        (9, "user9", "BASIC", 1, 1),
    ]


def test_email_domains_split_on_first_at_sign_and_require_eleven_users(spark, export):
    emails = ["a@ten.test"] * 10 + ["a@b@c.test"] * 11 + ["a@mail.test"] * 11
    emails += ["b@MAIL.test ", None]
    users = [build.user(n, email=email) for n, email in enumerate(emails)]
    rows = JOBS["email_domains"](spark, export(users=users)).collect()
    assert list(map(tuple, rows)) == [("MAIL.test ", 12), ("b@c.test", 11)]


def test_reputation_ranking_scores_subscribers_recent_reactions_and_tenure(
    spark, export
):
    def build_image_post(post_id, creator_id, published_at):
        return build.post(
            post_id,
            creator_id,
            content_type="imagen",
            published_at=parse_timestamp(published_at),
        )

    tables = build_creator_with_subscribers(
        3,
        users=[build.user(n) for n in (6, 7, 8, 9)],
        creators=[build.creator(n, is_nsfw=n == 6) for n in (6, 7, 8, 9)],
        posts=[
            *(build_image_post(6, 6, "2026-01-31"), build.post(7, 7)),
            *(
                build_image_post(8, 8, "2020-01-01"),
                build_image_post(9, 9, "2026-01-31"),
            ),
        ],
        reactions=[
            build.reaction(
                user_id, 9, when=parse_timestamp(f"2026-03-01 {time_of_day}")
            )
            for user_id, time_of_day in [(1, "12:00"), (2, "11:59"), (2, "20:00")]
        ],
    )
    rows = JOBS["reputation_ranking"](spark, export(**tables)).collect()
    # Creator 9 scores 3 * 0.5 + 1 * 0.1 + 2 * 2; creator 8 hits the cap with 74 months of tenure.
    assert list(map(tuple, rows)) == [
        (8, "user8", 0, 100),
        (9, "user9", 3, Decimal("5.60")),
    ]


def test_feed_excludes_engaged_and_future_posts_and_counts_remaining(spark, export):
    publish_dates = {
        1: "03-01",
        2: "03-02",
        3: "03-02",
        4: "03-03",
        5: "03-04",
        6: "04-01",
    }
    tables = build_creator_with_subscribers(
        2,
        posts=[
            build.post(n, 9, published_at=parse_timestamp(f"2026-{month_day}"))
            for n, month_day in publish_dates.items()
        ],
        reactions=[
            build.reaction(1, 5),
            *(build.reaction(2, n) for n in publish_dates),
        ],
        post_comments=[build.comment(1, 1, 4), build.comment(2, 1, 5)],
    )
    feed_df = JOBS["subscriber_feed"](spark, export(**tables), k=2)
    assert collect_sorted_rows(feed_df.drop("creator_id", "published_at")) == [
        (1, 1, 2, 3),
        (1, 2, 3, 3),
    ]
