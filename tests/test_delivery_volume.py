"""Verify that task result size scales with delivery size, not the shuffle partition count."""

from tests import building as build
from tests.comparing import collect_sorted_rows
from tests.metering import metered
from tierwise.plans.appending import append_delivery
from tierwise.sources.catalog import open_export


def test_task_result_size_does_not_scale_with_shuffle_partitions(
    spark, configure, export, tmp_path
):
    tables = open_export(
        spark, export(users=[build.user(1)], payment_methods=[build.card(1, 1)])
    )
    delivery = {name: tables[name] for name in ("users", "payment_methods")}
    result_bytes = {}
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for num_partitions in ("4", "400"):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        with metered(spark) as metrics:
            summary_df = append_delivery(
                spark, delivery, str(tmp_path / num_partitions), 1
            )
        assert collect_sorted_rows(
            summary_df.where("rows_read > 0"), "rows_stored"
        ) == [(1,), (1,)]
        result_bytes[num_partitions] = metrics.result_bytes
    assert result_bytes["400"] < 2 * result_bytes["4"]
