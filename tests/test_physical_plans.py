"""Test that physical plans scale to large, skewed tables."""

import inspect
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from tests.comparing import sample_export_path
from tests.metering import LARGE_SCALE_CONF
from tierwise.jobs import JOBS
from tierwise.operators.joins import (
    filter_by_batch_keys,
    splittable_join,
    with_group_totals,
)
from tierwise.quality.keys import get_primary_and_foreign_ids
from tierwise.sources.catalog import open_export, open_platform
from tierwise.sources.layouts import Platform

READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if inspect.getmodule(job).__package__ in ("tierwise.reports", "tierwise.quality")
]


@pytest.fixture
def plan_of(configure, capsys):
    configure(
        {
            "spark.sql.maxPlanStringLength": "9999999",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark, configure):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    configure(LARGE_SCALE_CONF)
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    return spark.range(60000, numPartitions=8).select(
        key.alias("number"),
        key.cast("string").alias("name"),
        xxhash64("id").alias("value"),
    )


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_python_udf_cross_join_or_unpartitioned_window(
    spark, plan_of, name
):
    plan = plan_of(JOBS[name](spark, sample_export_path("sf0.001")))
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )
    assert not re.search(r"Sort \[.*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("creator_earnings", "GreaterThanOrEqual(issued_at,2026-02-28T12:00)"),
        ("creator_payouts", "LessThan(issued_at,2026-04-01T00:00)"),
        ("dashboard_kpis", "LessThanOrEqual(issued_at,2026-03-15T00:00)"),
        ("trending_tags", "GreaterThanOrEqual(published_at,2026-02-28T12:00)"),
        ("renewals_without_card", "LessThanOrEqual(renewal_date,2026-04-30)"),
    ],
)
def test_filters_are_pushed_down(spark, plan_of, name, pushed):
    assert pushed in plan_of(JOBS[name](spark, sample_export_path("sf0.001")))


@pytest.mark.parametrize(
    "name", ["video_footprint", "dashboard_best_post", "revenue_cube"]
)
def test_large_columns_are_pruned(spark, plan_of, name):
    plan = plan_of(JOBS[name](spark, sample_export_path("sf0.001")))
    assert not re.search(
        "html|stream_url|body|bio|transaction_code|password_hash", plan
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("dashboard_kpis", "tiers"),
        ("dashboard_top_fans", "tiers"),
        ("dashboard_best_post", "posts"),
    ],
)
def test_creator_id_filter_is_pushed_down(spark, plan_of, name, table):
    plan = plan_of(JOBS[name](spark, sample_export_path("sf0.001"), creator_ids=[1, 2]))
    assert re.search(rf"{table}\.parquet.*In\(creator_id, \[1,2\]\)", plan)


@pytest.mark.parametrize("name", ["dashboard_top_fans", "dashboard_best_post"])
def test_top_k_per_creator_is_limited_before_shuffle(spark, plan_of, configure, name):
    configure(LARGE_SCALE_CONF)
    plan = plan_of(JOBS[name](spark, sample_export_path("sf0.001")))
    assert re.search(
        r"Exchange hashpartitioning\(creator_id.*\n.*WindowGroupLimit.*Partial", plan
    )


@pytest.mark.parametrize(
    ("name", "key", "table"),
    [
        ("dashboard_best_post", "user_id#\\w+, post_id", "reactions"),
        ("dashboard_best_post", "comment_id", "post_comments"),
        ("dashboard_top_fans", "user_id#\\w+, post_id", "reactions"),
        ("dashboard_top_fans", "comment_id", "post_comments"),
        ("trending_tags", "post_id#\\w+, tag_id", "post_tags"),
    ],
)
def test_semi_join_runs_before_deduplication(
    spark, plan_of, configure, name, key, table
):
    configure(LARGE_SCALE_CONF)
    plan = plan_of(JOBS[name](spark, sample_export_path("sf0.001")))
    plan_above_scan = re.split("FileScan", plan[: plan.index(f"/{table}.parquet")])[-2]
    plan_above_join, plan_below_join = plan_above_scan.split("LeftSemi")
    assert re.search(rf"Aggregate\(keys=\[{key}", plan_above_join)
    assert "Aggregate" not in plan_below_join


def test_video_footprint_scans_posts_once(spark, plan_of, configure):
    configure(LARGE_SCALE_CONF)
    plan = plan_of(JOBS["video_footprint"](spark, sample_export_path("sf0.001")))
    assert plan.count("/posts.parquet") == 1 and plan.rindex("Aggregate") < plan.index(
        "Join"
    )


def test_foreign_key_check_scans_each_table_once_per_pass(spark, plan_of):
    export = open_export(spark, sample_export_path("sf0.001"))
    for pass_df in (
        get_primary_and_foreign_ids(export),
        JOBS["check_foreign_keys"](spark, export),
    ):
        scanned_tables = re.findall(r"/(\w+)\.parquet", plan_of(pass_df))
        assert "reactions" in scanned_tables and len(scanned_tables) == len(
            set(scanned_tables)
        )


def test_tables_deduplicated_on_load_are_not_deduplicated_again(spark, plan_of):
    raw = open_platform(spark, sample_export_path("sf0.001"))
    loaded = Platform(raw.names, raw.__getitem__, deduplicated=raw.names)
    assert "invoice_id" in plan_of(JOBS["classify_income"](spark, raw))
    assert "invoice_id" not in plan_of(JOBS["classify_income"](spark, loaded))


@pytest.mark.parametrize("key", ["number", "name"])
def test_group_totals_use_skew_join_where_plain_join_does_not(skewed, plan_of, key):
    min_value = F.min("value").alias("lowest")
    plain_join_df = skewed.join(skewed.groupBy(key).agg(min_value), key, "left")
    skew_join_df = with_group_totals(skewed, [key], min_value).select(
        *plain_join_df.columns
    )
    assert sorted(skew_join_df.collect()) == sorted(plain_join_df.collect())
    assert "skew=true" in plan_of(skew_join_df) and "skew=true" not in plan_of(
        plain_join_df
    )


def test_skew_join_applies_even_when_grouping_by_join_key(spark, skewed, plan_of):
    keys_df = spark.range(4000).toDF("number")
    totals_df = (
        splittable_join(skewed, keys_df, "number").groupBy("number").max("value")
    )
    assert len(totals_df.collect()) == 4000
    assert "skew=true" in plan_of(totals_df)


def test_filtering_by_small_batch_uses_broadcast_join(spark, plan_of):
    plan = plan_of(filter_by_batch_keys(spark.range(10**12), spark.range(5), "id"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
