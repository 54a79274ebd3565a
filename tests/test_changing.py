"""Tests for warehouse updates: deliveries, imports, erasures, guarded saves and reloads."""

import shutil
from decimal import Decimal

import pytest

from tests import building as build
from tests.comparing import create_dataframe, collect_sorted_rows
from tests.stopping import stop_while_writing
from tierwise.jobs import JOBS
from tierwise.operators.engagement import post_engagement
from tierwise.plans.appending import append_delivery
from tierwise.plans.history import UnsafeReloadError
from tierwise.plans.importing import PORTABLE_TABLES, import_rows
from tierwise.plans.loading import load_platform, load_posts
from tierwise.quality import guards
from tierwise.sources.catalog import open_export, scan_table
from tierwise.sources.schemas import PLATFORM_TABLES, VALIDATED_TABLES
from tierwise.sources.warehouse import Warehouse

CHECKS = ["not_null", "type_bounds", "email", "primary_keys", "unique", "foreign_keys"]


@pytest.fixture(scope="module")
def first_export(tmp_path_factory):
    tables = {
        "lookups": [
            build.lookup(1, "category", "Art"),
            build.lookup(101, "reaction_type", "Like"),
        ],
        "users": [build.user(1), build.user(2)],
        "creators": [build.creator(1)],
        "tiers": [build.tier(5, 1)],
        "subscriptions": [build.subscription(7, 2, 5)],
        "posts": [build.post(8, 1)],
        "post_comments": [build.comment(1, 1, 8)],
    }
    return build.write_export(tmp_path_factory.mktemp("first"), tables)


@pytest.fixture(scope="module")
def first_load(spark, first_export, tmp_path_factory):
    folder = tmp_path_factory.mktemp("first-load")
    load_platform(spark, first_export, str(folder))
    return folder


@pytest.fixture
def loaded(first_load, output_dir):
    """Return the path to a per-test copy of the loaded warehouse."""
    return shutil.copytree(first_load, output_dir)


def snapshot(spark, folder):
    warehouse = Warehouse(spark, folder)
    return {name: collect_sorted_rows(warehouse.read(name)) for name in PLATFORM_TABLES}


def assert_constraints_hold(spark, folder):
    assert [
        collect_sorted_rows(JOBS[f"check_{name}"](spark, folder)) for name in CHECKS
    ] == [[]] * len(CHECKS)


def test_append_delivery_is_idempotent_and_quarantines_invalid_rows(
    spark, export, loaded
):
    delivery = export(
        lookups=[build.lookup(101, "tag", "Taken id")],
        users=[
            build.user(2, nickname="other"),
            build.user(3),
            build.user(4, nickname="USER1 "),
        ],
        subscriptions=[
            build.subscription(9, 3, 5, status="ACTIVA"),
            build.subscription(10, 4, 5),
        ],
        post_comments=[
            build.comment(n, 2, 8, parent) for n, parent in [(2, 1), (3, 2), (4, 404)]
        ],
        reactions=[build.reaction(2, 8)] * 2,
    )
    before = snapshot(spark, loaded)
    assert collect_sorted_rows(
        JOBS["silent_subscribers"](spark, loaded), "nickname"
    ) == [("user2",)]
    with stop_while_writing("reactions"):
        append_delivery(spark, delivery, loaded, 1)
    assert snapshot(spark, loaded) == before

    for _ in range(2):
        summary_df = append_delivery(spark, delivery, loaded, 1)
    # Row counts per table: read, duplicate, invalid, orphaned, loaded, stored.
    assert summary_df.count() == 11 and collect_sorted_rows(
        summary_df.where("rows_read > 0").drop("delivery")
    ) == [
        ("lookups", 1, 0, 1, 0, 0, 2),
        ("post_comments", 3, 0, 0, 1, 2, 3),
        ("reactions", 2, 1, 0, 0, 1, 1),
        ("subscriptions", 2, 0, 0, 1, 1, 2),
        ("users", 3, 0, 2, 0, 1, 3),
    ]
    with pytest.raises(ValueError, match="as delivery 1"):
        append_delivery(spark, export(users=[build.user(8)]), loaded, 1)
    delivery_tables = open_export(spark, delivery)
    repartitioned = {
        name: delivery_tables[name].repartition(2) for name in VALIDATED_TABLES
    }
    assert collect_sorted_rows(
        append_delivery(spark, repartitioned, loaded, 1)
    ) == collect_sorted_rows(summary_df)
    corrected = repartitioned | {
        "users": delivery_tables.users.replace("USER1 ", "user4")
    }
    with pytest.raises(ValueError, match="as delivery 1"):
        append_delivery(spark, corrected, loaded, 1)
    quarantine_df = scan_table(spark, loaded, "delivery_quarantine_users")
    assert collect_sorted_rows(quarantine_df, "delivery", "reason") == [
        (1, "taken:key"),
        (1, "taken:nickname"),
    ]
    assert collect_sorted_rows(JOBS["controversial_creators"](spark, loaded)) == [
        (1, "user1", 1, 3.0)
    ]
    assert collect_sorted_rows(
        JOBS["silent_subscribers"](spark, loaded), "nickname"
    ) == [("user3",)]
    assert_constraints_hold(spark, loaded)


def test_import_resolves_parents_by_composite_key_and_assigns_new_ids(
    spark, export, loaded
):
    duplicate_email_export = export(
        users=[build.user(n, email="twin@mail.test") for n in (3, 4)]
    )
    guards.guard_signup_age(spark, duplicate_email_export, save_to=loaded)
    natural_keys = {
        "creator_email": "USER1@mail.test ",
        "user_email": "user2@mail.test",
    }
    rows = {
        "payment_methods": [
            build.card(70, 0),
            build.card(60, 0, user_email="twin@mail.test"),
        ],
        "tiers": [
            build.tier(90, 0, tier_name="Gold"),
            build.tier(80, 0, tier_name="basic"),
        ],
        "subscriptions": [
            build.subscription(n, 0, 0, tier_name=name)
            for n, name in enumerate(["GOLD", "Basic", None])
        ],
        "invoices": [build.invoice(3, 0, tier_name="gold")] * 2,
        "reactions": [build.reaction(0, 0) | {"title": "title"}],
    }

    def build_import_df(name):
        table = PORTABLE_TABLES[name]
        keyed_rows = (
            natural_keys | row | {"row_key": str(next(iter(row.values())))}
            for row in rows[name]
        )
        return create_dataframe(
            spark,
            (map(row.get, table.columns) for row in keyed_rows),
            table.schema.toDDL(),
        )

    source = {name: build_import_df(name) for name in rows}
    before = snapshot(spark, loaded)
    with stop_while_writing("invoices"):
        import_rows(spark, source, loaded)
    assert snapshot(spark, loaded) == before
    for _ in range(2):
        outcomes_df = import_rows(spark, source, loaded)
    assert collect_sorted_rows(outcomes_df) == [
        ("invoices", "3", "imported", 1, None, 8),
        ("payment_methods", "60", "ambiguous", None, None, None),
        ("payment_methods", "70", "imported", 1, 2, None),
        ("reactions", "0", "imported", None, 2, 8),
        ("subscriptions", "0", "imported", 8, 2, 7),
        ("subscriptions", "1", "ambiguous", None, None, None),
        ("subscriptions", "2", "missing", None, None, None),
        ("tiers", "80", "imported", 6, 1, None),
        ("tiers", "90", "imported", 7, 1, None),
    ]
    assert collect_sorted_rows(
        scan_table(spark, loaded, "invoices"), "subscription_id"
    ) == [(8,)]
    assert scan_table(spark, loaded, "import_quarantine_subscriptions").count() == 2
    assert_constraints_hold(spark, loaded)


def test_import_rejects_comment_id_collisions_across_senders(spark, loaded):
    table = PORTABLE_TABLES["post_comments"]
    natural_keys = {
        "creator_email": "user1@mail.test",
        "user_email": "user2@mail.test",
        "title": "Title",
    }

    def import_comments(sender, **comments):
        rows = (
            natural_keys
            | build.comment(comment_id, 0, 0, parent, body=key, row_key=key)
            for key, (comment_id, parent) in comments.items()
        )
        comments_df = create_dataframe(
            spark, (map(row.get, table.columns) for row in rows), table.schema.toDDL()
        )
        outcomes_df = import_rows(spark, {table.name: comments_df}, loaded, sender)
        return dict(
            collect_sorted_rows(
                outcomes_df.where("new_id IS NULL"), "row_key", "outcome"
            )
        )

    north_outcomes = import_comments(
        "north", a=(1, None), b=(2, None), c=(3, 2), d=(3, None)
    )
    assert north_outcomes == {
        "a": "taken",
        "b": "imported",
        "c": "imported",
        "d": "taken",
    }
    import_comments("south", e=(2, None), f=(4, 2), g=(5, None))
    south_outcomes = import_comments("south", h=(6, 2), i=(7, 5))
    assert south_outcomes == dict.fromkeys("efh", "taken") | dict.fromkeys(
        "gi", "imported"
    )
    stored_rows = collect_sorted_rows(
        scan_table(spark, loaded, "post_comments"), "comment_id", "body"
    )
    assert stored_rows == [(1, "body"), (2, "b"), (3, "c"), (5, "g"), (7, "i")]
    assert collect_sorted_rows(
        post_engagement(Warehouse(spark, loaded).platform())
    ) == [(8, 5, 0)]
    assert scan_table(spark, loaded, "import_quarantine_post_comments").count() == 5


@pytest.mark.parametrize(
    ("table", "row", "reason"),
    [
        ("users", build.user(1, country="Elsewhere"), "taken:key"),
        ("users", build.user(3, nickname="USER2"), "taken:nickname"),
        ("users", build.user(3, nickname="user9"), "not_first:nickname"),
        ("users", build.user(3, nickname=None), "missing_value:nickname"),
        ("users", build.user(3, email="bad"), "bad_email:email"),
        ("subscriptions", build.subscription(7, 1, 5), "taken:key"),
        ("subscriptions", build.subscription(8, 2, 404), "orphaned:tier_id"),
    ],
)
def test_guarded_save_rejects_batch_on_constraint_violation(
    spark, export, loaded, table, row, reason
):
    guard, valid_row = {
        "users": (guards.guard_signup_age, build.user(9)),
        "subscriptions": (guards.guard_adult_content, build.subscription(9, 1, 5)),
    }[table]
    with pytest.raises(guards.BatchRejectedError) as exc_info:
        guard(spark, export(**{table: [valid_row, row]}), save_to=loaded)
    assert exc_info.value.counts == {reason: 1}
    assert Warehouse(spark, loaded).version == 1


def test_guarded_save_skips_existing_rows(spark, export, loaded):
    batch = export(
        users=[build.user(2), build.user(3, registered_at=None)],
        subscriptions=[build.subscription(8, 3, 5, status="ACTIVA ")],
    )
    for guard in [guards.guard_signup_age, guards.guard_adult_content] * 2:
        guard(spark, batch, save_to=loaded)
    assert scan_table(spark, loaded, "users").count() == 3
    assert (
        collect_sorted_rows(scan_table(spark, loaded, "subscriptions"), "status")
        == [("Activa",)] * 2
    )
    with pytest.raises(UnsafeReloadError, match="guarded_saves"):
        load_platform(spark, batch, loaded)


def test_export_requests_are_evaluated_against_warehouse(spark, export, loaded):
    account = build.account("new", email="USER2@mail.test", registered_at=None)
    requests = export(
        requests=[
            build.request(1, "signup", signup=account),
            build.request(2, "reprice", tier_id=5, new_price=Decimal(13)),
        ]
    )
    assert JOBS["apply_defaults"](spark, loaded, requests=requests).first().defaulted
    assert collect_sorted_rows(JOBS["resolve_keys"](spark, loaded, requests)) == [
        (1, 2, 1, "resolved")
    ]
    guards.guard_price_increase(spark, loaded, save_to=loaded, requests=requests)
    assert collect_sorted_rows(scan_table(spark, loaded, "price_changes")) == [
        (2, 5, 10, 13, 30)
    ]
    assert collect_sorted_rows(scan_table(spark, loaded, "tiers"), "price") == [(10,)]
    with pytest.raises(ValueError, match="holds no requests"):
        JOBS["resolve_keys"](spark, loaded)
