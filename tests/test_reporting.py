"""Test that persisted report runs are complete, resumable and replaced atomically."""

from pathlib import Path

from tests.comparing import assert_matches_sql, connect_duckdb, collect_sorted_rows
from tests.stopping import stop_while_writing
from tierwise.crosscheck import crosscheck_sql
from tierwise.jobs import JOBS
from tierwise.plans.reporting import creator_dashboard, report_suite
from tierwise.sources.warehouse import Warehouse


def test_report_suite_resumes_after_failure_and_overwrites_on_rerun(
    spark, odd_export, empty_export, output_dir
):
    with stop_while_writing("trending_tags"):
        report_suite(spark, odd_export, output_dir)
    assert Warehouse(spark, output_dir).table_names == []

    counts = collect_sorted_rows(report_suite(spark, odd_export, output_dir))
    assert len(counts) == 14
    warehouse = Warehouse(spark, output_dir)
    for report, row_count in counts:
        sql = crosscheck_sql(JOBS[report])
        assert_matches_sql(warehouse.read(report), sql, odd_export, in_order=False)
        assert row_count == len(connect_duckdb(odd_export).sql(sql).fetchall())
        assert (
            len(list(Path(output_dir, report).iterdir())) == 1
        ), "a finished report ran again"

    assert collect_sorted_rows(report_suite(spark, empty_export, output_dir)) == [
        (name, 0) for name, _ in counts
    ]


def test_dashboard_rerun_replaces_all_panels_atomically(spark, odd_export, output_dir):
    def get_creator_ids_per_panel():
        warehouse = Warehouse(spark, output_dir)
        return [
            set(collect_sorted_rows(warehouse.read(name), "creator_id"))
            for name in warehouse.table_names
        ]

    all_creators = collect_sorted_rows(creator_dashboard(spark, odd_export, output_dir))
    selected_creator = next(row for row in all_creators if row[3] and row[4])
    initial_ids = get_creator_ids_per_panel()
    with stop_while_writing("dashboard_best_post"):
        creator_dashboard(
            spark, odd_export, output_dir, creator_ids=[selected_creator[0]]
        )
    assert get_creator_ids_per_panel() == initial_ids

    filtered_df = creator_dashboard(
        spark, odd_export, output_dir, creator_ids=[selected_creator[0], 404404]
    )
    assert collect_sorted_rows(filtered_df) == [selected_creator]
    assert get_creator_ids_per_panel() == [{selected_creator[:1]}] * 3
