"""Tests for loader output, quarantine handling and failure recovery."""

from pathlib import Path

import pytest

from tests import building as build
from tests.building import NOW, parse_timestamp, day
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.odd_rows import generate_edge_case_tables
from tests.stopping import stop_while_writing
from tierwise.crosscheck import crosscheck_sql
from tierwise.jobs import JOBS
from tierwise.operators.joins import DUPLICATE_SKEW_THRESHOLD
from tierwise.operators.screening import validate_unique_keys
from tierwise.plans import loading
from tierwise.sources.catalog import open_export, scan_table
from tierwise.sources.delimited import read_delimited, write_delimited
from tierwise.sources.schemas import (
    EXPORT_TABLES,
    PLATFORM_TABLES,
    RESOLUTIONS,
    STATUSES,
)
from tierwise.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def installed(spark, tmp_path_factory):
    """Load edge-case rows plus cyclic and orphaned comments, restarting after an interruption."""
    tables = generate_edge_case_tables(seed=2, size=200)
    tables["users"].append(build.user(9000))
    tables["creators"].append(build.creator(9000))
    tables["posts"].append(build.post(9000, 9000))
    parents = {9001: 9002, 9002: 9001, 9003: 9002, 9005: 9004, 9006: 9005, 9007: 9999}
    tables["post_comments"] += [
        build.comment(9004, 9000, 9000, parent=9006, body=None),
        *(
            build.comment(comment_id, 9000, 9000, parent)
            for comment_id, parent in parents.items()
        ),
    ]
    input_dir = build.write_export(tmp_path_factory.mktemp("raw"), tables)
    output_dir = str(tmp_path_factory.mktemp("installed"))
    with stop_while_writing("tiers"):
        loading.load_platform(spark, input_dir, output_dir)
    assert Warehouse(spark, output_dir).table_names == []
    summary_df = loading.load_platform(spark, input_dir, output_dir)
    assert_matches_sql(summary_df, crosscheck_sql(loading.load_platform), input_dir)
    return output_dir


@pytest.fixture(scope="module")
def exported_again(spark, installed, tmp_path_factory):
    export = open_export(spark, installed)
    tables = {name: export[name].toArrow().to_pylist() for name in export.names}
    return build.write_export(tmp_path_factory.mktemp("again"), tables)


def test_all_tables_are_loaded_with_declared_schemas(spark, installed):
    assert len(PLATFORM_TABLES) == 16
    for name, table in PLATFORM_TABLES.items():
        assert scan_table(spark, installed, name).schema == table.schema
    row_counts = dict(collect_sorted_rows(JOBS["scan_all_tables"](spark, installed)))
    assert all(row_counts[name] > 0 for name in PLATFORM_TABLES)


def test_restart_reuses_completed_tables(installed):
    assert len(list(Path(installed, "users").iterdir())) == 1


def test_enum_values_are_normalized(spark, installed):
    def get_distinct_values(table, column):
        return {
            value
            for (value,) in collect_sorted_rows(
                scan_table(spark, installed, table), column
            )
        }

    assert get_distinct_values("subscriptions", "status") == set(STATUSES)
    assert get_distinct_values("videos", "resolution") == set(RESOLUTIONS)


def test_comment_cycle_is_loaded_unless_a_member_is_rejected(spark, installed):
    quarantine_df = scan_table(spark, installed, "quarantine_post_comments").where(
        "user_id = 9000"
    )
    assert collect_sorted_rows(quarantine_df, "comment_id", "reason") == [
        (9004, "missing_value:body"),
        *(
            (comment_id, "orphaned:parent_comment_id")
            for comment_id in (9005, 9006, 9007)
        ),
    ]


@pytest.mark.parametrize(
    "report",
    [
        "creator_earnings",
        "dashboard_top_fans",
        "full_reaction_coverage",
        "trending_tags",
    ],
)
def test_warehouse_reports_match_reference_sql(
    spark, installed, exported_again, report
):
    assert_matches_sql(
        JOBS[report](spark, installed), crosscheck_sql(JOBS[report]), exported_again
    )


@pytest.mark.parametrize("copies", [2, DUPLICATE_SKEW_THRESHOLD + 1])
def test_identical_rows_are_deduplicated_and_key_conflicts_are_rejected(
    spark, export, copies
):
    folder = export(
        posts=[build.post(1, 7)] * copies + [build.post(1, 8), build.post(2, 7)]
    )
    assert collect_sorted_rows(JOBS["check_primary_keys"](spark, folder)) == [
        ("posts", "1", copies + 1, 2)
    ]
    validated_df = validate_unique_keys(
        scan_table(spark, folder, "posts"), EXPORT_TABLES["posts"]
    )
    assert collect_sorted_rows(validated_df, "post_id", "creator_id", "reason") == [
        (1, 7, None),
        (1, 8, "not_first:key"),
        (2, 7, None),
    ]


def test_load_lookups_is_idempotent(spark, export, output_dir):
    lookups = [
        build.lookup(7, "reaction_type", "Familia", "👨‍👩‍👧"),
        build.lookup(8, "reaction_type", "Long", "e" * 11),
        build.lookup(9, "tag", "left out"),
    ]
    for _ in range(2):
        loaded_df = loading.load_lookups(spark, export(lookups=lookups), output_dir)
    assert collect_sorted_rows(loaded_df) == [tuple(lookups[0].values())]
    quarantine_df = scan_table(spark, output_dir, "quarantine_lookups")
    assert collect_sorted_rows(quarantine_df, "lookup_id", "reason") == [
        (8, "too_long:lookup_detail")
    ]


def test_post_with_invalid_detail_is_quarantined(spark, export, output_dir):
    posts = [
        build.post(1, 1, video=build.VIDEO),
        build.post(2, 1, video=build.VIDEO | {"resolution": "480p"}),
        build.post(3, 404),
    ]
    loading.load_posts(
        spark, export(creators=[build.creator(1)], posts=posts), output_dir
    )
    for table in ("posts", "videos", "texts"):
        assert collect_sorted_rows(scan_table(spark, output_dir, table), "post_id") == [
            (1,)
        ]
    assert collect_sorted_rows(
        scan_table(spark, output_dir, "quarantine_posts"), "post_id", "reason"
    ) == [
        (2, "not_allowed:video.resolution"),
        (3, "orphaned:creator_id"),
    ]


@pytest.mark.parametrize("table", ["users", "tiers"])
def test_delimited_text_round_trips_exactly(spark, odd_export, tmp_path, table):
    source_df = scan_table(spark, odd_export, table)
    write_delimited(source_df, tmp_path / "text")
    round_trip_df = read_delimited(spark, tmp_path / "text", EXPORT_TABLES[table])
    assert collect_sorted_rows(round_trip_df) == [
        (*row, None, None) for row in collect_sorted_rows(source_df)
    ]


def test_malformed_and_invalid_lines_are_quarantined(spark, tmp_path, output_dir):
    # Synthetic accounts; all but the first two are intentionally invalid.
    lines = [
        "1|a@bc.de|hash|two\\nlines|2024-05-06 07:08:09.5|1990-01-02||1",
        "2|a@bc.de|hash|name|\\N|1990-01-02|Perú|0",
        "3|a@bc.de|hash|name|\\N|1990-02-30|Perú|1",
        "4|a@bc.de|hash|name|\\N|1990-01-02|Perú|yes",
        "5|a@bc.de|hash",
        "6|\\N|hash|name|\\N|1990-01-02|Perú|1",
        f"7|a@bc.de|hash|{'n' * 51}|\\N|1990-01-02|Perú|1",
    ]
    (tmp_path / "users.txt").write_text(
        "\n".join(lines).replace("|", "\t"), encoding="utf-8"
    )
    loaded_df = loading.load_delimited(spark, tmp_path / "users.txt", output_dir)
    birth_date = day("1990-01-02")
    assert collect_sorted_rows(loaded_df) == [
        (
            1,
            "a@bc.de",
            "hash",
            "two\nlines",
            parse_timestamp("2024-05-06 07:08:09.5"),
            birth_date,
            "",
            True,
        ),
        (2, "a@bc.de", "hash", "name", NOW, birth_date, "Perú", False),
    ]
    assert collect_sorted_rows(
        scan_table(spark, output_dir, "quarantine_users"), "user_id", "reason"
    ) == [
        (3, "unreadable:birth_date"),
        (4, "unreadable:is_active"),
        (5, "unreadable:field_count"),
        (6, "missing_value:email"),
        (7, "too_long:nickname"),
    ]
