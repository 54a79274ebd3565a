"""History tables that record the changes jobs have applied to the platform tables.

These tables make reruns idempotent, so they must not outlive the rows that they describe. A load
that replaces platform tables must therefore discard the history tables too.
"""

from pyspark.sql import SparkSession

from tierwise.operators.requests import OTHER, REQUEST_KINDS
from tierwise.sources.schemas import PLATFORM_TABLES, VALIDATED_TABLES
from tierwise.sources.warehouse import Warehouse

REJECTED_TABLE = "rejected_requests"
REQUEST_TAGS_TABLE = "request_tags"
PRICE_REVIEW_TABLE = "tier_price_review"
BILLING_LOG_TABLE = "billing_log"
DELIVERY_SUMMARY_TABLE = "delivery_summary"
DELIVERY_DIGESTS_TABLE = "delivery_digests"
APPLIED_CHANGES_TABLE = "applied_changes"
IMPORT_LOG_TABLE = "import_log"
ERASURE_LOG_TABLE = "erasure_log"
GUARDED_SAVES_TABLE = "guarded_saves"


def quarantine_table_name(table: str, job: str | None = None) -> str:
    """Return the quarantine table name for rows rejected by a load, a delivery or an import."""
    return f"{job}_quarantine_{table}" if job else f"quarantine_{table}"


HISTORY_TABLES = (
    *(kind.decisions_table for kind in (*REQUEST_KINDS, OTHER)),
    REJECTED_TABLE,
    REQUEST_TAGS_TABLE,
    PRICE_REVIEW_TABLE,
    BILLING_LOG_TABLE,
    DELIVERY_SUMMARY_TABLE,
    DELIVERY_DIGESTS_TABLE,
    APPLIED_CHANGES_TABLE,
    IMPORT_LOG_TABLE,
    ERASURE_LOG_TABLE,
    GUARDED_SAVES_TABLE,
    *(
        quarantine_table_name(table, job)
        for table in VALIDATED_TABLES
        for job in ("delivery", "import")
    ),
)


class UnsafeReloadError(RuntimeError):
    """Raised when a load would overwrite changes that other jobs made to the warehouse."""


def raise_if_modified(warehouse: Warehouse) -> None:
    """Raise if the warehouse has a history of applied requests, billing, added rows or erasures."""
    for name in HISTORY_TABLES:
        if name in warehouse and not warehouse.read(name).isEmpty():
            raise UnsafeReloadError(
                f"Loading into {warehouse.root} would lose the changes recorded in {name}. Append"
                " a delivery, load into a new folder, or run load_platform with discard_changes."
            )


def open_separate_warehouse(spark: SparkSession, path: str | None) -> Warehouse:
    """Open a warehouse for full row copies, which erasure would miss in the platform warehouse."""
    warehouse = Warehouse(spark, path)
    if any(name in warehouse for name in PLATFORM_TABLES):
        raise ValueError(
            f"{warehouse.root} holds the platform's tables; choose another folder"
        )
    return warehouse
