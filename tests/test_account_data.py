"""Verify that account exports contain exactly the expected rows, using a plain JSON parser."""

import gzip
import json
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql.functions import col, lit, when

from tests import building as build
from tests.comparing import collect_sorted_rows
from tests.metering import LARGE_SCALE_CONF, metered
from tests.stopping import stop_while_writing
from tierwise.plans.account_data import account_data, export_account_data
from tierwise.plans.maintenance import superseded_folders
from tierwise.sources.catalog import open_export, scan_table
from tierwise.sources.schemas import VALIDATED_TABLES
from tierwise.sources.warehouse import Warehouse, append


def list_input_files(df):
    return sorted(Path(unquote(urlparse(file).path)) for file in df.inputFiles())


def read_json_lines(spark, folder):
    files = list_input_files(scan_table(spark, folder, "account_data"))
    lines = (
        line
        for file in files
        for line in gzip.decompress(file.read_bytes()).splitlines()
    )
    return [json.loads(line, parse_float=Decimal) for line in lines]


def freeze_row(row):
    return frozenset(
        (k, freeze_row(v) if isinstance(v, dict) else v) for k, v in row.items()
    )


def typed(line):
    parsers = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}
    row = line["row"]
    for field in VALIDATED_TABLES[line["table_name"]].fields:
        if field.type.typeName() in parsers and row[field.name] is not None:
            row[field.name] = parsers[field.type.typeName()](row[field.name])
    return line["user_id"], line["table_name"], freeze_row(row)


def expected_account_records(spark, folder):
    export = open_export(spark, folder)
    tables = {
        name: export[name].collect() for name in VALIDATED_TABLES.keys() - {"lookups"}
    }
    subscribers = {row.subscription_id: row.user_id for row in tables["subscriptions"]}
    authors = {row.post_id: row.creator_id for row in tables["posts"]}
    user_ids = {row.user_id for row in tables["users"]}
    records = set()
    for name, rows in tables.items():
        for row in (row.asDict(recursive=True) for row in rows):
            row.pop("password_hash", None)
            parent_owner_id = subscribers.get(
                row.get("subscription_id"), authors.get(row.get("post_id"))
            )
            records.add(
                (
                    row.get("user_id", row.get("creator_id", parent_owner_id)),
                    name,
                    freeze_row(row),
                )
            )
    return {record for record in records if record[0] in user_ids}


def test_export_preserves_values_and_account_lookup_prunes_files(
    spark, configure, odd_export, output_dir
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    export_account_data(spark, odd_export, output_dir)
    lines = read_json_lines(spark, output_dir)
    assert "made-up-hash" not in repr(lines)
    sort_keys = [(line["user_id"], line["table_name"]) for line in lines]
    assert sort_keys == sorted(sort_keys)
    assert Counter(map(typed, lines)) == Counter(
        expected_account_records(spark, odd_export)
    )

    user_id = sort_keys[len(sort_keys) // 2][0]
    account_df = account_data(spark, output_dir, user_id)
    assert collect_sorted_rows(account_df, "user_id", "table_name") == [
        key for key in sort_keys if key[0] == user_id
    ]
    assert (
        len(list_input_files(account_df))
        <= 2
        < len(list_input_files(scan_table(spark, output_dir, "account_data")))
    )
    assert account_data(spark, output_dir, -404).collect() == []


def test_rerun_overwrites_export_atomically(spark, export, output_dir):
    folder = export(
        users=[
            build.user(1),
            build.user(2, is_active=False),
            build.user(3, registered_at=None),
        ],
        subscriptions=[build.subscription(7, 2, 404), build.subscription(8, 404, 5)],
        invoices=[build.invoice(1, 7), build.invoice(1, 7), build.invoice(2, 8)],
    )
    manifest_df = export_account_data(spark, folder, output_dir, user_ids=[3])
    assert collect_sorted_rows(manifest_df) == [(3, "users", 1, None, None)]
    with stop_while_writing("account_manifest"):
        export_account_data(spark, folder, output_dir, user_ids=[2, 404])
    assert [line["user_id"] for line in read_json_lines(spark, output_dir)] == [3]

    for _ in range(2):
        manifest_df = export_account_data(
            spark, folder, output_dir, user_ids=[404, 2, 2]
        )
        expected = [(2, name, 1) for name in ("invoices", "subscriptions", "users")]
        assert (
            collect_sorted_rows(manifest_df, "user_id", "table_name", "row_count")
            == expected
        )
        assert [line["user_id"] for line in read_json_lines(spark, output_dir)] == [
            2
        ] * 3
    assert (
        superseded_folders(spark, output_dir)
        .where("table_name = 'account_data'")
        .count()
        == 2
    )
    assert export_account_data(spark, folder, output_dir, user_ids=[]).collect() == []


def test_export_rejects_output_dir_with_platform_tables(spark, odd_export, output_dir):
    Warehouse(spark, output_dir).commit(
        [append("users", open_export(spark, odd_export).users)]
    )
    with pytest.raises(ValueError, match="choose another folder"):
        export_account_data(spark, odd_export, output_dir)


def test_skewed_account_is_split_across_files(spark, configure, export, output_dir):
    configure(
        LARGE_SCALE_CONF
        | {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    )
    base_tables = open_export(spark, export(users=[build.user(n) for n in range(100)]))
    reactions_df = spark.range(30_000, numPartitions=8).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id") % 110 + 1).alias("user_id"),
        *(col("id").alias(name) for name in ("post_id", "reaction_type_id")),
        lit("2026-03-11").cast("timestamp_ntz").alias("reacted_at"),
    )
    source = {name: base_tables[name] for name in VALIDATED_TABLES} | {
        "reactions": reactions_df
    }
    with metered(spark) as metrics:
        export_account_data(spark, source, output_dir)
    account_df = account_data(spark, output_dir, 0)
    assert account_df.count() == 10_001 and len(list_input_files(account_df)) > 2
    assert metrics.largest_task < 5000


def test_export_files_are_compressed(spark, export, output_dir):
    reactions = [build.reaction(1, post_id) for post_id in range(5000)]
    export_account_data(
        spark, export(users=[build.user(1)], reactions=reactions), output_dir
    )
    files = list_input_files(scan_table(spark, output_dir, "account_data"))
    assert sum(file.stat().st_size for file in files) < 20 * len(reactions)
    assert len(read_json_lines(spark, output_dir)) == len(reactions) + 1
