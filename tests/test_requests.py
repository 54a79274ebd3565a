"""Test that request jobs produce the same tables as sequential, exactly-once processing."""

from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests import building as build
from tests.building import parse_timestamp, day
from tests.comparing import collect_sorted_rows, sample_export_path
from tests.odd_rows import generate_edge_case_tables
from tests.one_by_one import SequentialReference
from tests.stopping import stop_while_writing
from tierwise.plans.loading import load_platform
from tierwise.plans.request_log import apply_linked_requests, apply_request_log
from tierwise.sources.catalog import scan_table
from tierwise.sources.schemas import EXPORT_TABLES
from tierwise.sources.warehouse import Warehouse

POST_TABLES = ["posts", "videos", "texts", "images", "tags", "post_tags"]


def assert_requests_applied(
    expected: SequentialReference, decisions_df, warehouse, tables
):
    assert collect_sorted_rows(decisions_df, "request_id", "reason") == sorted(
        expected.reasons.items()
    )
    assert collect_sorted_rows(
        warehouse.read("rejected_requests"), "request_id", "reason"
    ) == [
        (request_id, reason)
        for request_id, reason in expected.reasons.items()
        if reason
    ]
    for table in tables:
        assert Counter(collect_sorted_rows(warehouse.read(table))) == Counter(
            expected.rows(table)
        ), table


@pytest.mark.parametrize(("seed", "stops"), [(4, [None]), (5, [700, None, None])])
def test_mixed_request_log_matches_reference_in_full_and_incremental_runs(
    spark, export, output_dir, seed, stops
):
    tables = generate_edge_case_tables(seed, size=120)
    export_dir = export(**tables)
    for through_request_id in stops:
        decisions_df = apply_request_log(
            spark, export_dir, output_dir, through_request_id
        )
    changed_tables = ["users", "tiers", "subscriptions", "invoices", *POST_TABLES]
    assert_requests_applied(
        SequentialReference(tables),
        decisions_df,
        Warehouse(spark, output_dir),
        changed_tables,
    )


@pytest.mark.parametrize("parts", [1, 2])
def test_linked_requests_match_reference_in_full_and_incremental_runs(
    spark, output_dir, parts
):
    export_dir = sample_export_path("sf0.001")
    table_names = [*EXPORT_TABLES, "request_log"]
    tables = {
        name: pq.read_table(f"{export_dir}/{name}.parquet").to_pylist()
        for name in table_names
    }
    expected = SequentialReference(tables, "request_log")
    linked_requests = (row for row in tables["request_log"] if row["card_request_id"])
    assert (
        len({expected.reasons[row["request_id"]] is None for row in linked_requests})
        == 2
    )

    request_ids = list(expected.reasons)
    for part in range(1, parts + 1):
        through_request_id = request_ids[len(request_ids) * part // parts - 1]
        decisions_df = apply_linked_requests(
            spark, export_dir, output_dir, through_request_id
        )
    changed_tables = [
        "users",
        "payment_methods",
        "tiers",
        "subscriptions",
        "invoices",
        *POST_TABLES,
    ]
    assert_requests_applied(
        expected, decisions_df, Warehouse(spark, output_dir), changed_tables
    )


def test_request_sees_changes_from_earlier_requests_of_other_types(
    spark, export, output_dir
):
    subscribe_fields = {"user_id": 2, "tier_id": 1, "payment_method_id": 1}
    export_dir = export(
        users=[build.user(1)],
        payment_methods=[build.card(1, 2)],
        tiers=[build.tier(1, 1, "10.00")],
        requests=[
            build.request(1, "subscribe", **subscribe_fields),
            build.request(2, "signup", signup=build.account("newcomer")),
            build.request(3, "reprice", tier_id=1, new_price=Decimal(14)),
            build.request(4, "invoice", subscription_id=1),
            build.request(5, "subscribe", **subscribe_fields),
            build.request(6, "reprice", tier_id=1, new_price=Decimal(20)),
            build.request(7, "invoice", subscription_id=1),
            build.request(8, "refund"),
        ],
    )
    apply_request_log(spark, export_dir, output_dir, through_request_id=0)
    with stop_while_writing("invoices"):
        apply_request_log(spark, export_dir, output_dir)
    assert scan_table(spark, output_dir, "users").count() == 1

    decisions_df = apply_request_log(spark, export_dir, output_dir)
    assert collect_sorted_rows(
        decisions_df, "request_id", "reason", "invoice_id", "total"
    ) == [
        (1, "unknown_user", None, None),
        (2, None, None, None),
        (3, None, None, None),
        (4, "unknown_subscription", None, None),
        (5, None, 1, Decimal("16.24")),
        (6, None, None, None),
        (7, None, 2, Decimal("16.24")),
        (8, "unknown_kind", None, None),
    ]
