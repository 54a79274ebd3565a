"""Verify that models are accurate on holdout data, avoid data leakage and score every row."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tests import building as build
from tests.building import parse_timestamp, day
from tests.comparing import connect_duckdb, collect_sorted_rows, sample_export_path
from tierwise.models import cancellations, forecasts, segments, tag_suggestions
from tierwise.sources.catalog import open_export, scan_table


def run_query(folder, sql):
    return connect_duckdb(folder).sql(sql).fetchall()


def transform_tables(spark, folder, **transforms):
    """Return an export's tables, applying each transform to the table of the same name."""
    export = open_export(spark, folder)
    return {
        name: transforms.get(name, lambda df: df)(export[name]) for name in export.names
    }


def quality(spark, output_dir, table):
    return scan_table(spark, output_dir, f"{table}_quality").first()


def validate_and_group_rankings(rows):
    """Group ranked items by entity, asserting consecutive ranks and non-increasing scores."""
    rankings = defaultdict(list)
    previous_scores = defaultdict(lambda: math.inf)
    for entity_id, rank, item, score in rows:
        assert rank == len(rankings[entity_id]) + 1 and item not in rankings[entity_id]
        assert math.isfinite(score) and score <= previous_scores[entity_id]
        rankings[entity_id].append(item)
        previous_scores[entity_id] = score
    return rankings


def test_cancellation_model_meets_auc_threshold_without_leakage(spark, output_dir):
    folder = sample_export_path("sf0.01")
    predictions = collect_sorted_rows(
        cancellations.predict_cancellations(spark, folder, output_dir)
    )
    labels_sql = """SELECT subscription_id, lower(rtrim(status)) = 'cancelada' FROM subscriptions
                WHERE start_date >= '2025-10-01' ORDER BY 1"""
    assert [row[:2] for row in predictions] == run_query(folder, labels_sql)
    cancelled, risks = (np.array(column) for column in list(zip(*predictions))[1:])
    auc = (
        np.sign(np.subtract.outer(risks[cancelled], risks[~cancelled])).mean() + 1
    ) / 2
    assert auc >= 0.67
    metrics = quality(spark, output_dir, cancellations.RISK_TABLE)
    assert metrics.area_under_roc == pytest.approx(auc)

    masked_status = expr("if(start_date >= '2025-10-01', 'Cancelada', status)")
    tables = transform_tables(
        spark, folder, subscriptions=lambda df: df.withColumn("status", masked_status)
    )
    masked_predictions = collect_sorted_rows(
        cancellations.predict_cancellations(spark, tables)
    )
    assert [row[2] for row in masked_predictions] == list(risks)


def test_edge_case_subscriptions_are_scored_even_without_training_data(
    spark, odd_export
):
    for cutoff in (day("2025-10-01"), day("2000-01-01")):
        predictions = collect_sorted_rows(
            cancellations.predict_cancellations(spark, odd_export, cutoff=cutoff)
        )
        holdout_count_sql = (
            f"SELECT count(*) FROM subscriptions WHERE start_date >= '{cutoff}'"
        )
        assert [(len(predictions),)] == run_query(odd_export, holdout_count_sql)
        assert all(0 <= risk <= 1 for _, _, risk in predictions)


def subscription_pairs(folder):
    train = defaultdict(set)
    holdout = defaultdict(set)
    pairs_sql = """SELECT user_id, creator_id, min(start_date) < '2026-01-01'
               FROM subscriptions JOIN tiers USING (tier_id) JOIN creators USING (creator_id)
               WHERE user_id <> creator_id GROUP BY 1, 2"""
    for user_id, creator_id, is_train in run_query(folder, pairs_sql):
        (train if is_train else holdout)[user_id].add(creator_id)
    return train, holdout


def test_tag_suggestions_meet_hit_rate_threshold_without_leakage(spark, output_dir):
    folder = sample_export_path("sf0.01")
    tags_sql = """SELECT post_id, list(lower(rtrim(lookup_name))) FILTER (kind = 'tag')
                FROM posts LEFT JOIN post_tags USING (post_id)
                LEFT JOIN lookups ON lookup_id = tag_id
                WHERE published_at >= '2026-01-01' GROUP BY 1"""
    actual_tags = dict(run_query(folder, tags_sql))

    rows = collect_sorted_rows(tag_suggestions.suggest_tags(spark, folder, output_dir))
    suggestions = validate_and_group_rankings(rows)
    assert {
        post_id: len(tags) for post_id, tags in suggestions.items()
    } == dict.fromkeys(actual_tags, 3)
    hit_rate = np.mean(
        [
            bool({*tags} & {*suggestions[post_id]})
            for post_id, tags in actual_tags.items()
            if tags
        ]
    )
    assert hit_rate >= 0.6
    metrics = quality(spark, output_dir, tag_suggestions.SUGGESTIONS_TABLE)
    assert metrics.hit_rate == pytest.approx(hit_rate)

    is_holdout = col("post_id").isin(list(actual_tags))
    tables = transform_tables(spark, folder, post_tags=lambda df: df.where(~is_holdout))
    assert collect_sorted_rows(tag_suggestions.suggest_tags(spark, tables)) == rows


def test_edge_case_posts_get_three_tag_suggestions(spark, odd_export):
    expected_counts = run_query(
        odd_export, "SELECT post_id, 3 FROM posts WHERE published_at >= '2026-01-01'"
    )
    suggestions = validate_and_group_rankings(
        collect_sorted_rows(tag_suggestions.suggest_tags(spark, odd_export))
    )
    assert {post_id: len(tags) for post_id, tags in suggestions.items()} == dict(
        expected_counts
    )


def test_cold_start_post_falls_back_to_most_common_tags(spark, export):
    folder = export(
        lookups=[build.lookup(1, "tag", "Rare"), build.lookup(2, "tag", "Usual ")],
        posts=[
            *(
                build.post(n, 7, published_at=parse_timestamp("2025-01-01"))
                for n in (1, 2)
            ),
            build.post(3, 404, title=None),
        ],
        post_tags=[build.link(1, 1), build.link(1, 2), build.link(2, 2)],
    )
    suggestions = validate_and_group_rankings(
        collect_sorted_rows(tag_suggestions.suggest_tags(spark, folder))
    )
    assert suggestions == {3: ["usual", "rare"]}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_use_expected_features_and_form_compact_clusters(spark, scale):
    folder = sample_export_path(scale)
    features_sql = """
        SELECT user_id, count(DISTINCT subscription_id), coalesce(sum(total), 0),
               (SELECT count(DISTINCT comment_id) FROM post_comments WHERE user_id = u.user_id),
               (SELECT count(DISTINCT post_id) FROM reactions WHERE user_id = u.user_id)
        FROM users u JOIN subscriptions USING (user_id)
        LEFT JOIN (SELECT DISTINCT * FROM invoices) USING (subscription_id) GROUP BY 1 ORDER BY 1"""
    rows = collect_sorted_rows(segments.segment_fans(spark, folder))
    assert [row[:5] for row in rows] == run_query(folder, features_sql)

    log_features = np.log1p(np.array([row[1:5] for row in rows], dtype=float).clip(0))
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    labels = np.array([row[5] for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == segment].mean(0) for segment in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.42 * (points**2).sum()


def test_edge_case_subscribers_are_assigned_segments(spark, odd_export):
    fans = run_query(
        odd_export, "SELECT user_id FROM users SEMI JOIN subscriptions USING (user_id)"
    )
    rows = collect_sorted_rows(
        segments.segment_fans(spark, odd_export), "user_id", "segment"
    )
    assert [row[:1] for row in rows] == sorted(fans)
    assert {segment for _, segment in rows} == set(range(5))


def test_fans_with_identical_features_share_one_segment(spark, export):
    folder = export(
        users=[build.user(n) for n in range(3)],
        subscriptions=[build.subscription(n, n, 1) for n in range(3)],
        invoices=[build.invoice(n, n, -n) for n in range(3)],
    )
    assert collect_sorted_rows(segments.segment_fans(spark, folder)) == [
        (n, 1, -n, 0, 0, 0) for n in range(3)
    ]


def test_forecast_is_within_tolerance_without_leakage(spark, output_dir):
    folder = sample_export_path("sf0.1")
    revenue_sql = """
        SELECT creator_id,
               coalesce(sum(total) FILTER (strftime(issued_at, '%Y-%m') = '2026-01'), 0),
               coalesce(sum(total) FILTER (strftime(issued_at, '%Y-%m') = '2026-02'), 0)
        FROM creators LEFT JOIN tiers USING (creator_id) LEFT JOIN subscriptions USING (tier_id)
        LEFT JOIN (SELECT DISTINCT * FROM invoices) USING (subscription_id) GROUP BY 1 ORDER BY 1"""
    predictions = collect_sorted_rows(
        forecasts.forecast_creator_revenue(spark, folder, output_dir)
    )
    assert [row[:3] for row in predictions] == run_query(folder, revenue_sql)
    _, previous, actual, forecast = np.array(predictions, dtype=float).T
    assert (forecast >= 0).all() and forecast.sum() == pytest.approx(
        actual.sum(), rel=0.2
    )
    assert abs(forecast - actual).sum() <= 1.25 * abs(previous - actual).sum()
    metrics = quality(spark, output_dir, forecasts.FORECAST_TABLE)
    assert metrics.forecast_error == pytest.approx(abs(forecast - actual).sum())

    tables = transform_tables(
        spark,
        folder,
        invoices=lambda df: df.where("issued_at < '2026-02-01'"),
        subscriptions=lambda df: df.where("start_date < '2026-02-01'").drop(
            "status", "end_date", "renewal_date"
        ),
    )
    masked_predictions = collect_sorted_rows(
        forecasts.forecast_creator_revenue(spark, tables)
    )
    assert [row[3] for row in masked_predictions] == [row[3] for row in predictions]


def test_forecast_sums_predicted_renewals_and_recent_new_business(spark, export):
    charges = [(1, "2025-12-05", 12), (1, "2026-01-05", 12), (2, "2025-12-05", 12)]
    charges += [(3, "2026-01-05", -90), (404, "2026-01-05", 12), (1, "2026-02-05", 7)]
    invoices = [
        build.invoice(n, subscription_id, total, issued_at=parse_timestamp(issued_at))
        for n, (subscription_id, issued_at, total) in enumerate(charges)
    ]
    folder = export(
        creators=[build.creator(n) for n in (7, 8, 9)],
        tiers=[build.tier(1, 7), build.tier(2, 7), build.tier(3, 8)],
        subscriptions=[
            build.subscription(n, 5, n, "10", start_date=day("2025-12-05"))
            for n in (1, 2, 3)
        ],
        invoices=invoices * 2,
    )
    unseen_group_full_renewal = 11.6
    new_business = 24 / forecasts.RECENT_MONTHS
    assert collect_sorted_rows(forecasts.forecast_creator_revenue(spark, folder)) == [
        (7, 12, 7, pytest.approx(unseen_group_full_renewal + new_business)),
        (8, -90, 0, 0),
        (9, 0, 0, 0),
    ]
