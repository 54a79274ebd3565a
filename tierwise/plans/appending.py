"""Incremental loads that validate a delivery of new rows and append it to an existing warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tierwise.functions.dates import DEFAULT_AS_OF
from tierwise.functions.digests import rows_digest
from tierwise.operators import screening
from tierwise.operators.counting import row_counts
from tierwise.operators.joins import union_all
from tierwise.plans import admission
from tierwise.plans.history import (
    DELIVERY_DIGESTS_TABLE,
    DELIVERY_SUMMARY_TABLE,
    quarantine_table_name,
)
from tierwise.sources.catalog import (
    Source,
    get_source_fingerprint,
    open_tables_or_empty,
)
from tierwise.sources.schemas import LOOKUPS, VALIDATED_TABLES, Table
from tierwise.sources.scratch import scratch_scope
from tierwise.sources.warehouse import Warehouse, append

_COUNTS_TABLE = "last_delivery_counts"


def append_delivery(
    spark: SparkSession,
    delivery: Source,
    output_dir: str,
    number: int,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Append a delivery in the export layout to the tables that the reports read.

    Rows are validated as in ``load_platform``, except that foreign keys may also match existing
    rows, and a row is invalid if its key or nickname already exists. Existing rows never change.
    Rejected rows go to ``delivery_quarantine_<table>`` with the ``number`` and the reason. Tables
    missing from the delivery are treated as empty.

    The delivery is published atomically across all tables. A restart skips completed tables. Each
    ``number`` is applied only once; reusing it with different rows, ignoring row order, raises
    ``ValueError``. Returns, per input table, the row counts by outcome and the total number of
    rows stored after the append.
    """
    warehouse = Warehouse(spark, output_dir)
    raw_tables = open_tables_or_empty(spark, delivery, VALIDATED_TABLES)
    if (
        DELIVERY_SUMMARY_TABLE in warehouse
        and not _read_delivery_summary(warehouse, number).isEmpty()
    ):
        if _differs_from_applied(raw_tables, warehouse, number):
            raise ValueError(f"Other rows have been applied as delivery {number}")
    else:
        run_key = (
            "append_delivery",
            number,
            get_source_fingerprint(spark, delivery),
            as_of,
        )
        draft = warehouse.draft(*run_key, without={_COUNTS_TABLE})
        _append_delivery(raw_tables, draft, number, as_of)
        warehouse.publish(draft)
    return _read_delivery_summary(warehouse, number)


def _append_delivery(
    raw_tables: dict[str, DataFrame], draft: Warehouse, number: int, as_of: datetime
) -> None:
    output_columns = [lit(number).alias("delivery"), "*"]

    @scratch_scope()
    def append_table(table: Table) -> None:
        validated = admission.validate_export_table(
            raw_tables[table.name], table, draft, as_of, adding=True
        )
        rows_by_table = admission.to_platform_rows(validated, table)
        rejected = screening.get_rejected_rows(validated).select(
            *table.columns, "reason"
        )
        counts = admission.summary(table, raw_tables[table.name], validated)
        changes = [
            *(
                append(name, df, deduplicated=True)
                for name, df in rows_by_table.items()
            ),
            append(
                quarantine_table_name(table.name, "delivery"),
                rejected.select(*output_columns),
            ),
            append(_COUNTS_TABLE, counts),
        ]
        draft.commit(changes, batch=(table.name, 0))

    admission.run_in_dependency_order(draft, append_table)
    if not draft.has_batch(DELIVERY_SUMMARY_TABLE, 0):
        platform = draft.platform()
        stored_tables = {
            name: platform[name] for name in raw_tables.keys() - {LOOKUPS.name}
        }
        stored_tables[LOOKUPS.name] = platform.as_export().lookups
        stored_counts = row_counts(stored_tables, "table_name", "rows_stored")
        summary = (
            draft.read(_COUNTS_TABLE)
            .join(stored_counts, "table_name")
            .select(*output_columns)
        )
        audit_changes = [
            append(DELIVERY_SUMMARY_TABLE, summary),
            append(
                DELIVERY_DIGESTS_TABLE,
                _compute_digests(raw_tables).select(*output_columns),
            ),
        ]
        draft.commit(audit_changes, batch=(DELIVERY_SUMMARY_TABLE, 0))


def _compute_digests(raw_tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.agg(lit(name).alias("table_name"), rows_digest(*df.columns).alias("digest"))
        for name, df in raw_tables.items()
    )


def _differs_from_applied(
    raw_tables: dict[str, DataFrame], warehouse: Warehouse, number: int
) -> bool:
    """Compare digests and row counts, since a delivery stored without digests has only counts."""
    incoming_stats = {
        DELIVERY_SUMMARY_TABLE: row_counts(raw_tables, "table_name", "rows_read"),
        DELIVERY_DIGESTS_TABLE: _compute_digests(raw_tables),
    }
    mismatches = (
        warehouse.read(name)
        .where(col("delivery") == number)
        .join(stats, stats.columns, "left_anti")
        for name, stats in incoming_stats.items()
        if name in warehouse
    )
    return not all(df.isEmpty() for df in mismatches)


def _read_delivery_summary(warehouse: Warehouse, number: int) -> DataFrame:
    return warehouse.read(DELIVERY_SUMMARY_TABLE).where(col("delivery") == number)
