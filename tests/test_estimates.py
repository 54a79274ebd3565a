"""Verify that estimates meet their error bounds, even on inputs too large for exact sketches."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests import building as build
from tests.building import parse_timestamp
from tests.comparing import connect_duckdb, collect_sorted_rows, sample_export_path
from tierwise.estimates.percentiles import approx_spend_percentiles
from tierwise.estimates.similarity import approx_similar_creators
from tierwise.estimates.traffic import approx_creator_reach, approx_viral_posts


@pytest.fixture(scope="module")
def crowded_export(tmp_path_factory):
    """Write an export with audiences and monthly volumes too large for exact sketches.

    One user subscribes to every creator.
    """
    rng = random.Random(8)
    audiences = [range(9000), range(3000, 12000), range(7000, 16000)]
    audiences += [
        rng.sample(range(30000, 30014), rng.randrange(3, 9)) for _ in range(60)
    ]
    user_tier_pairs = [
        (user_id, tier_id)
        for tier_id, fans in enumerate(audiences)
        for user_id in (*fans, -1)
    ]

    def sample_skewed_post_id():
        return (
            int(rng.paretovariate(0.5)) if rng.random() < 0.3 else rng.randrange(10**6)
        )

    tables = {
        "creators": [
            build.creator(n, category_id=n % 2) for n in range(len(audiences))
        ],
        "tiers": [build.tier(n, n) for n in range(len(audiences))],
        "subscriptions": [
            build.subscription(n, *pair) for n, pair in enumerate(user_tier_pairs)
        ],
        "invoices": [
            build.invoice(n, n, f"{rng.uniform(-9, 900):.2f}")
            for n in range(len(user_tier_pairs))
        ],
        "posts": [build.post(n, 0) for n in range(20)],
        "reactions": [
            build.reaction(
                rng.randrange(40000),
                sample_skewed_post_id(),
                when=parse_timestamp(f"2026-0{n % 2 + 1}-05"),
            )
            for n in range(80000)
        ],
    }
    return build.write_export(tmp_path_factory.mktemp("crowded"), tables)


@pytest.fixture(params=["generated", "odd_export", "crowded_export", "empty_export"])
def folder(request):
    if request.param == "generated":
        return sample_export_path("sf0.01")
    return request.getfixturevalue(request.param)


def test_creator_reach_is_within_error_bounds(spark, folder):
    monthly_users = connect_duckdb(folder).sql("""
        SELECT creator_id, date_trunc('month', reacted_at)::DATE, list(DISTINCT user_id)
        FROM (SELECT user_id, post_id, reacted_at FROM reactions
              UNION ALL SELECT user_id, post_id, commented_at FROM post_comments)
        JOIN posts USING (post_id) GROUP BY 1, 2 ORDER BY 1, 2""")
    exact, cumulative_users = [], defaultdict(set)
    for creator_id, month, user_ids in monthly_users.fetchall():
        cumulative_users[creator_id].update(user_ids)
        exact.append(
            (creator_id, month, len(user_ids), len(cumulative_users[creator_id]))
        )

    estimates = collect_sorted_rows(approx_creator_reach(spark, folder))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    for estimate, expected in zip(estimates, exact):
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.03)


def test_viral_post_counts_are_within_error_bounds(spark, folder):
    reactions_sql = (
        "SELECT date_trunc('month', reacted_at)::DATE, post_id FROM reactions"
    )
    rows = connect_duckdb(folder).sql(reactions_sql).fetchall()
    exact = Counter(rows)
    monthly_totals = Counter(month for month, _ in rows)

    estimates = collect_sorted_rows(approx_viral_posts(spark, folder))
    viral_keys = {
        key for key, count in exact.items() if count >= 0.002 * monthly_totals[key[0]]
    }
    assert viral_keys <= {row[:2] for row in estimates}
    for month, post_id, estimate, total in estimates:
        assert total == monthly_totals[month]
        assert (
            exact[month, post_id]
            >= 0.001 * total
            >= abs(estimate - exact[month, post_id])
        )


def test_spend_percentiles_are_within_error_bounds(spark, folder):
    spend_by_category = connect_duckdb(folder).sql("""
        SELECT category_id, list(spent) FROM (
            SELECT category_id, sum(total) AS spent
            FROM (SELECT DISTINCT * FROM invoices) JOIN subscriptions USING (subscription_id)
            JOIN tiers USING (tier_id) JOIN creators USING (creator_id) GROUP BY 1, user_id
        ) GROUP BY 1""")
    exact = dict(spend_by_category.fetchall())

    estimates = collect_sorted_rows(approx_spend_percentiles(spark, folder))
    assert [row[:2] for row in estimates] == sorted(
        (key, len(exact[key])) for key in exact
    )
    for category_id, payer_count, *quantiles in estimates:
        sorted_spend = sorted(exact[category_id])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            rank = sorted_spend.index(value)
            assert rank <= (probability + 0.001) * payer_count + 1
            assert (
                rank + sorted_spend.count(value)
                >= (probability - 0.001) * payer_count - 1
            )


def test_creator_similarity_is_within_error_bounds(spark, folder):
    audiences = connect_duckdb(folder).sql("""
        SELECT creator_id, list(DISTINCT user_id) AS fans
        FROM subscriptions JOIN tiers USING (tier_id) JOIN creators USING (creator_id)
        GROUP BY 1 HAVING len(fans) >= 5 ORDER BY 1""")
    fans = {creator_id: set(user_ids) for creator_id, user_ids in audiences.fetchall()}
    exact_jaccard = {
        (a, b): len(fans[a] & fans[b]) / len(fans[a] | fans[b])
        for a, b in combinations(fans, 2)
    }

    estimates = collect_sorted_rows(approx_similar_creators(spark, folder))
    assert {pair for pair in exact_jaccard if exact_jaccard[pair] >= 0.5} <= {
        row[:2] for row in estimates
    }
    for a, b, audience_a, audience_b, similarity in estimates:
        assert (audience_a, audience_b) == (len(fans[a]), len(fans[b]))
        assert exact_jaccard[a, b] >= 0.4 and similarity == pytest.approx(
            exact_jaccard[a, b], abs=0.05
        )


def test_similarities_do_not_depend_on_partitioning(spark, crowded_export, configure):
    baseline = collect_sorted_rows(approx_similar_creators(spark, crowded_export))
    configure(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert (
        collect_sorted_rows(approx_similar_creators(spark, crowded_export)) == baseline
    )
