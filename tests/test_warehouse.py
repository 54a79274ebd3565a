"""Test that multi-table commits are atomic and reads reflect the committed changes."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests import building as build
from tests.comparing import create_dataframe, collect_sorted_rows
from tests.stopping import stop_while_writing
from tierwise.plans.maintenance import compact_tables, superseded_folders
from tierwise.sources import warehouse as warehouse_module
from tierwise.sources.catalog import scan_table
from tierwise.sources.scratch import (
    new_scratch_path,
    keeps_only_result,
    materialize,
    scratch_scope,
)
from tierwise.sources.warehouse import (
    Warehouse,
    append,
    replace,
    replace_partitions,
    upsert,
)


@pytest.fixture
def rows(spark):
    return lambda *values: create_dataframe(spark, values, "id long, value string")


@pytest.fixture
def warehouse(spark, output_dir):
    return Warehouse(spark, output_dir)


def test_failed_write_aborts_entire_commit(spark, warehouse, output_dir, rows):
    warehouse.commit([append("a", rows((1, "old")))])
    with stop_while_writing("b"):
        warehouse.commit(
            [replace("a", rows((1, "new"))), append("b", rows((2, "new")))]
        )
    reopened = Warehouse(spark, output_dir)
    assert reopened.table_names == ["a"]
    assert collect_sorted_rows(reopened.read("a")) == [(1, "old")]


def test_reads_have_snapshot_isolation(warehouse, rows):
    warehouse.commit([replace("a", rows((1, "old")))])
    snapshot_df = warehouse.read("a")
    warehouse.commit([replace("a", rows((2, "new")))])
    assert (
        collect_sorted_rows(snapshot_df),
        collect_sorted_rows(warehouse.read("a")),
    ) == ([(1, "old")], [(2, "new")])


def test_commit_from_stale_snapshot_is_rejected(spark, warehouse, output_dir, rows):
    Warehouse(spark, output_dir).commit([append("a", rows((1, "first")))])
    with pytest.raises(FileExistsError):
        warehouse.commit([append("a", rows((1, "second")))])
    assert collect_sorted_rows(Warehouse(spark, output_dir).read("a")) == [(1, "first")]


def test_superseded_folders_lists_exactly_the_obsolete_folders(
    spark, warehouse, output_dir, rows
):
    assert superseded_folders(spark, output_dir).collect() == []
    warehouse.draft("abandoned").commit([append("a", rows((1, "abandoned")))])
    partition_overwrite = replace_partitions(
        "b", rows((1, "kept"), (2, "outdated")), "id"
    )
    warehouse.commit([replace("a", rows((1, "replaced"))), partition_overwrite])
    with stop_while_writing("b"):
        warehouse.commit([append("a", rows((1, "stopped"))), partition_overwrite])
    current_df = rows((2, "current"))
    warehouse.commit(
        [replace("a", current_df), replace_partitions("b", current_df, "id")]
    )
    warehouse.draft("paused").commit([append("a", rows((3, "resumable")))])

    superseded = superseded_folders(spark, output_dir).collect()
    assert [row.table_name for row in superseded] == ["a", "a", "a", "b"]
    for row in superseded:
        shutil.rmtree(urlparse(row.folder).path)
    files = map(str, Path(output_dir).rglob("*.parquet"))
    remaining_values = {
        value for value, in spark.read.schema("value string").parquet(*files).collect()
    }
    assert remaining_values == {"kept", "current", "resumable"}
    warehouse.publish(warehouse.draft("paused"))
    assert warehouse.read("a").count() == warehouse.read("b").count() == 2


def test_append_with_mismatched_schema_is_rejected(warehouse, rows):
    warehouse.commit([append("a", rows((1, "x")))])
    with pytest.raises(ValueError, match="must have the columns"):
        warehouse.commit([append("a", rows((2, "y")).drop("value"))])


def test_rows_can_be_upserted_deleted_and_reinserted_by_key(
    warehouse, rows, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_UPSERTS", 2)
    warehouse.commit([upsert("a", rows((1, "old"), (2, "old"), (3, "old")), ["id"])])
    warehouse.commit(
        [upsert("a", rows((1, "new")), ["id"], removing=rows((1, ""), (2, "")))]
    )
    assert collect_sorted_rows(warehouse.read("a")) == [(1, "new"), (3, "old")]

    warehouse.commit([append("a", rows((2, "back")))])
    warehouse.commit([upsert("a", rows((4, "new")), ["id"])])
    assert collect_sorted_rows(warehouse.read("a")) == [
        (1, "new"),
        (2, "back"),
        (3, "old"),
        (4, "new"),
    ]

    warehouse.commit([upsert("a", rows(), ["id"], removing=rows((3, "")))])
    compacted_df = warehouse.read("a")
    assert collect_sorted_rows(compacted_df) == [(1, "new"), (2, "back"), (4, "new")]
    assert len({Path(file).parent for file in compacted_df.inputFiles()}) == 1


def test_replace_partitions_overwrites_only_partitions_in_input(spark, warehouse):
    january = date(2026, 1, 1)
    february = date(2026, 2, 1)
    for values in ([(january, 1), (february, 2), (february, 3)], [(february, 4)], []):
        monthly_df = create_dataframe(spark, values, "month date, value int")
        warehouse.commit([replace_partitions("a", monthly_df, "month")])
    assert collect_sorted_rows(warehouse.read("a")) == [(january, 1), (february, 4)]


def test_compaction_preserves_rows_and_partitioning(spark, warehouse, output_dir, rows):
    for row in ((1, "x"), (2, "y")):
        warehouse.commit(
            [append("a", rows(row)), replace_partitions("b", rows(row), "id")]
        )
    assert collect_sorted_rows(compact_tables(spark, output_dir, ("a", "b"))) == [
        ("a", 2),
        ("b", 2),
    ]
    assert len(scan_table(spark, output_dir, "a").inputFiles()) == 1
    assert all(
        "/id=" in file for file in scan_table(spark, output_dir, "b").inputFiles()
    )


def test_warehouse_extends_export_without_copying_it(spark, export, output_dir):
    export_dir = export(users=[build.user(1), build.user(2)], posts=[build.post(7, 1)])
    updates_df = scan_table(
        spark, export(users=[build.user(2, nickname="new"), build.user(3)])
    )
    Warehouse(spark, output_dir, export=export_dir).commit(
        [upsert("users", updates_df, ["user_id"])]
    )
    assert collect_sorted_rows(scan_table(spark, output_dir), "nickname") == [
        ("new",),
        ("user1",),
        ("user3",),
    ]
    assert collect_sorted_rows(scan_table(spark, output_dir, "texts"), "post_id") == [
        (7,)
    ]
    assert scan_table(spark, export_dir).count() == 2


def test_draft_is_isolated_resumable_and_reset_after_publish(
    spark, warehouse, output_dir, rows
):
    warehouse.draft("job", 1).commit(
        [replace("a", rows((1, "drafted")))], batch=("a", 0)
    )
    restarted = Warehouse(spark, output_dir)
    assert "a" not in restarted and "a" not in restarted.draft("job", 2)
    assert restarted.draft("job", 1).has_batch("a", 0)
    restarted.publish(restarted.draft("job", 1))
    assert collect_sorted_rows(restarted.read("a")) == [(1, "drafted")]
    assert not restarted.draft("job", 1).has_batch("a", 0)
    assert "a" not in restarted.draft("job", 1, without={"a"})


def test_reopened_warehouse_loads_latest_commit(spark, warehouse, output_dir):
    for batch_id in range(11):
        warehouse.commit([], batch=("stream", batch_id))
        reopened = Warehouse(spark, output_dir)
        assert reopened.has_batch("stream", batch_id)
        assert not reopened.has_batch("stream", batch_id + 1)


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    (file,) = materialize(rows((1, "x"))).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_scope_deletes_only_its_own_intermediate_tables(rows):
    unscoped_df = materialize(rows((1, "x")))
    with scratch_scope():
        (scoped_file,) = materialize(rows((2, "y"))).inputFiles()
    assert not Path(urlparse(scoped_file).path).exists()
    assert collect_sorted_rows(unscoped_df) == [(1, "x")]


def test_step_keeps_result_and_deletes_intermediate_tables(rows):
    intermediate_files = []

    @keeps_only_result
    def run_step():
        intermediate_df = materialize(rows((1, "x")))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.select("value")

    assert collect_sorted_rows(run_step()) == [("x",)]
    assert not Path(urlparse(intermediate_files[0]).path).exists()


def test_later_upsert_replaces_rows_appended_in_draft(warehouse, rows):
    draft = warehouse.draft("job")
    for row_id in range(4):
        draft.commit([append("a", rows((row_id, "old")))])
    warehouse.publish(draft)
    warehouse.commit([upsert("a", rows((3, "new")), ["id"])])
    assert collect_sorted_rows(warehouse.read("a"), "value") == [
        ("new",),
        ("old",),
        ("old",),
        ("old",),
    ]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "output")
