"""Full loads that validate raw tables against their declared rules and write them to a warehouse.

Valid rows go to the platform tables. Rejected rows go to ``quarantine_<input table>`` with their
reason. A load overwrites its target tables, so it fails if other jobs have modified them.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from tierwise.functions.dates import DEFAULT_AS_OF, timestamp_ntz_literal
from tierwise.operators import screening
from tierwise.operators.intake import with_defaults
from tierwise.operators.joins import union_all
from tierwise.operators.rules import MISSING_VALUE, TOO_LONG
from tierwise.plans import admission
from tierwise.plans.history import (
    HISTORY_TABLES,
    quarantine_table_name,
    raise_if_modified,
)
from tierwise.sources.catalog import Source, open_export, get_source_fingerprint
from tierwise.sources.delimited import read_delimited
from tierwise.sources.schemas import (
    EXPORTED_POSTS,
    LOOKUP_COLUMNS,
    LOOKUP_KINDS,
    LOOKUPS,
    PLATFORM_TABLES,
    Table,
)
from tierwise.sources.scratch import cached, scratch_scope
from tierwise.sources.warehouse import TableChange, Warehouse, append, replace

SUMMARY_TABLE = "load_summary"


def load_platform(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    discard_changes: bool = False,
) -> DataFrame:
    """Validate an export, load the sixteen platform tables and return row counts by outcome.

    Identical rows are deduplicated. A row is *invalid* if it violates a rule itself, and *orphaned*
    if it references a row that is missing or was not loaded. All tables are published atomically
    at the end; a restart skips those that the interrupted run had completed.

    Fails if other jobs have modified the warehouse. With ``discard_changes``, their history is
    dropped in the same commit as their rows, so all requests are treated as new again.
    """
    export = open_export(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    if not discard_changes:
        raise_if_modified(warehouse)
    run_key = "load_platform", get_source_fingerprint(spark, input_dir), as_of
    draft = warehouse.draft(*run_key, without={*HISTORY_TABLES, SUMMARY_TABLE})

    @scratch_scope()
    def load_table(table: Table) -> None:
        validated = admission.validate_export_table(
            export[table.name], table, draft, as_of
        )
        summary_change = append(
            SUMMARY_TABLE, admission.summary(table, export[table.name], validated)
        )
        draft.commit(
            [*_split(validated, table, deduplicated=True), summary_change],
            batch=(table.name, 0),
        )

    admission.run_in_dependency_order(draft, load_table)
    warehouse.publish(draft)
    return warehouse.read(SUMMARY_TABLE)


def load_lookups(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load the categories and reaction types with their source ids, and return their union."""
    tables_by_kind = {
        kind: LOOKUP_KINDS[kind].name for kind in ("category", "reaction_type")
    }
    lookups = open_export(spark, source).lookups.where(
        col("kind").isin(*tables_by_kind)
    )
    warehouse = _open_unmodified_warehouse(spark, output_dir)
    warehouse.commit(
        _split(
            screening.validate_values(lookups, LOOKUPS),
            LOOKUPS,
            tables_by_kind.values(),
        )
    )
    stored_lookups = (
        warehouse.read(table).toDF(*LOOKUP_COLUMNS).withColumn("kind", lit(kind))
        for kind, table in tables_by_kind.items()
    )
    return union_all(stored_lookups).select(*LOOKUPS.columns)


def load_posts(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load the posts of known creators into a post table and three detail tables.

    Every non-null detail is stored, regardless of the post's content type. Returns the stored
    posts with their video, article and image size metadata.
    """
    export = open_export(spark, source)
    validated = screening.validate_foreign_keys(
        screening.validate_values(export.posts, EXPORTED_POSTS),
        {"creator_id": export.creators.select("creator_id")},
    )
    warehouse = _open_unmodified_warehouse(spark, output_dir)
    with cached(validated):
        warehouse.commit(_split(validated, EXPORTED_POSTS))
    stored_posts = warehouse.platform().as_export().posts
    return stored_posts.select(
        "post_id",
        "creator_id",
        "title",
        "published_at",
        "content_type",
        "video.duration_s",
        "video.resolution",
        length("article.html").alias("html_chars"),
        "image.width",
        "image.height",
    )


def load_delimited(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table: str = "users",
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Bulk-load delimited text files into one typed platform table, and return the stored table.

    Lines that are malformed, lack a required value or exceed a declared length are rejected.
    Cross-row and cross-table rules are left to the data quality checks.
    """
    table_spec = PLATFORM_TABLES[table]
    df = with_defaults(
        read_delimited(spark, input_dir, table_spec),
        table_spec,
        timestamp_ntz_literal(as_of),
    )
    validated = screening.validate_values(df, table_spec, [MISSING_VALUE, TOO_LONG])
    warehouse = _open_unmodified_warehouse(spark, output_dir)
    with cached(validated):
        accepted = table_spec.conform(validated.where(col("reason").isNull()))
        rejected = screening.get_rejected_rows(validated)
        warehouse.commit(
            [replace(table, accepted), replace(quarantine_table_name(table), rejected)]
        )
    return warehouse.read(table)


def _open_unmodified_warehouse(
    spark: SparkSession, output_dir: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, output_dir)
    raise_if_modified(warehouse)
    return warehouse


def _split(
    validated: DataFrame,
    table: Table,
    targets: Iterable[str] | None = None,
    deduplicated: bool = False,
) -> list[TableChange]:
    """Build changes that write valid rows to platform tables and rejected rows to quarantine."""
    rows_by_table = admission.to_platform_rows(validated, table, targets)
    return [
        *(replace(name, df, deduplicated) for name, df in rows_by_table.items()),
        replace(
            quarantine_table_name(table.name), screening.get_rejected_rows(validated)
        ),
    ]
