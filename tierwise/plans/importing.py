"""Import of rows from an external system whose ids do not correspond to the warehouse's."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    struct,
    when,
)

from tierwise.operators.counting import has_group_over
from tierwise.operators.intake import look_up_ids
from tierwise.operators.joins import (
    filter_by_batch_keys,
    splittable_join,
    filter_new_rows,
    with_group_totals,
)
from tierwise.operators.natural_keys import (
    NATURAL_KEYS,
    ROW_KEY,
    get_natural_key_references,
    build_natural_key_lookup,
    to_portable_table,
)
from tierwise.operators.ranking import number_rows
from tierwise.operators.repeats import deduplicate_rows
from tierwise.operators.screening import TAKEN, reject_where
from tierwise.plans.admission import last_id, run_in_dependency_order, stored_rows
from tierwise.plans.history import IMPORT_LOG_TABLE, quarantine_table_name
from tierwise.sources.catalog import (
    Source,
    open_platform,
    get_source_fingerprint,
    open_tables_or_empty,
)
from tierwise.sources.layouts import get_platform_table_names
from tierwise.sources.schemas import (
    PLATFORM_TABLES,
    POST_COMMENTS,
    VALIDATED_TABLES,
    Table,
)
from tierwise.sources.scratch import materialize, scratch_scope
from tierwise.sources.warehouse import TableChange, Warehouse, append

RENUMBERED_TABLES = ("payment_methods", "tiers", "posts", "subscriptions", "invoices")
PORTABLE_TABLES = {
    name: to_portable_table(VALIDATED_TABLES[name])
    for name in (*RENUMBERED_TABLES, "post_comments", "reactions")
}

_ACCOUNT_ID_COLUMNS = ("user_id", "creator_id")


def import_rows(
    spark: SparkSession, source: Source, output_dir: str, sender: str = "default"
) -> DataFrame:
    """Import rows that reference their parents by natural key. The accounts must already exist.

    ``source`` holds any of the ``PORTABLE_TABLES``, where each row with an id has its own
    ``row_key``. Parents are imported first, then looked up among all stored rows, ignoring case and
    trailing spaces. A row is rejected as *missing* if one of its keys has no match, or else as
    *ambiguous* if one has several. Comments keep their ids, so a comment is rejected as *taken* if
    its id conflicts with another comment's, or if it replies to such a comment and would attach to
    the wrong parent. Rejected rows go to ``import_quarantine_<table>`` with their reason. No other
    validation is performed.

    Cards, tiers, posts, subscriptions and invoices get new sequential ids, in source id order. All
    tables are updated atomically, and each row key is processed only once per ``sender``. Returns
    each row key's outcome, new id, account id and other parent id.
    """
    source_tables = open_tables_or_empty(spark, source, PORTABLE_TABLES)
    warehouse = Warehouse(spark, output_dir)
    draft = warehouse.draft(
        "import_rows", sender, get_source_fingerprint(spark, source)
    )

    def read_import_log() -> DataFrame:
        return (
            warehouse.read(IMPORT_LOG_TABLE)
            .where(col("sender") == sender)
            .drop("sender")
        )

    @scratch_scope()
    def import_table(table: Table) -> None:
        if table.name not in source_tables:
            return
        df = deduplicate_rows(source_tables[table.name])
        if IMPORT_LOG_TABLE in warehouse:
            already_processed = read_import_log().where(col("table_name") == table.name)
            df = filter_new_rows(materialize(df), already_processed, ROW_KEY)
        resolved = _resolve(df, table, draft)
        if table == POST_COMMENTS:
            resolved = _reject_conflicting_ids(resolved, draft, sender)
        draft.commit(_build_changes(resolved, table, sender), batch=(table.name, 0))

    run_in_dependency_order(draft, import_table)
    warehouse.publish(draft)
    return read_import_log()


def _resolve(df: DataFrame, table: Table, warehouse: Warehouse) -> DataFrame:
    """Return materialized rows with natural keys resolved to ids and a ``reason`` or ``new_id``."""
    read_table = partial(stored_rows, warehouse)
    count_columns = []
    for column in get_natural_key_references(table):
        count_columns.append(f"_matches_{column}")
        df = look_up_ids(
            df,
            build_natural_key_lookup(column, read_table),
            NATURAL_KEYS[column],
            column,
        )
        df = df.withColumnRenamed("match_count", count_columns[-1])
    match_counts = array(*count_columns)
    reason = when(array_min(match_counts) == 0, "missing").when(
        array_max(match_counts) > 1, "ambiguous"
    )
    df = df.withColumn("reason", reason).drop(*count_columns)
    if table != POST_COMMENTS:
        # Only quarantined rows still need their natural keys, and only comments can be rejected later.
        key_columns = (
            name
            for column in get_natural_key_references(table)
            for name in NATURAL_KEYS[column]
        )
        is_rejected = col("reason").isNotNull()
        df = df.withColumns(
            {name: when(is_rejected, col(name)) for name in key_columns}
        )
    validated = materialize(df)
    if table.name not in RENUMBERED_TABLES:
        return validated.withColumn("new_id", lit(None).cast("long"))
    sort_keys = [col("reason").isNotNull(), table.key[0], ROW_KEY]
    return number_rows(validated, sort_keys, "new_id", last_id(warehouse, table))


def _reject_conflicting_ids(
    comments: DataFrame, warehouse: Warehouse, sender: str
) -> DataFrame:
    """Reject comment id conflicts. Reports count each id once, so one comment would be hidden."""
    source_ids = comments.select("comment_id")
    quarantine = quarantine_table_name(POST_COMMENTS.name, "import")
    if quarantine in warehouse:
        is_prior_conflict = (col("sender") == sender) & (col("reason") == TAKEN)
        source_ids = source_ids.union(
            warehouse.read(quarantine).where(is_prior_conflict).select("comment_id")
        )
    existing_ids = stored_rows(warehouse, POST_COMMENTS.name).select("comment_id")
    conflicting_ids = materialize(
        filter_by_batch_keys(existing_ids, source_ids, "comment_id").distinct()
    )
    if conflicting_ids.isEmpty() and not has_group_over(comments, "comment_id", 1):
        return comments
    for column in ("comment_id", "parent_comment_id"):
        conflict_flags = conflicting_ids.toDF(column).withColumn("_taken", lit(True))
        flagged = splittable_join(comments, conflict_flags, column, "left")
        comments = reject_where(flagged, col("_taken"), TAKEN).drop("_taken")
    sort_key = when(col("reason").isNull(), struct(ROW_KEY, *POST_COMMENTS.columns))
    with_min_key = with_group_totals(
        comments, ["comment_id"], F.min(sort_key).alias("_first")
    )
    return materialize(
        reject_where(with_min_key, sort_key != col("_first"), TAKEN).drop("_first")
    )


def _build_changes(resolved: DataFrame, table: Table, sender: str) -> list[TableChange]:
    is_imported = col("reason").isNull()
    imported = resolved.where(is_imported)
    if table.name in RENUMBERED_TABLES:
        imported = imported.withColumn(table.key[0], col("new_id"))
    views = open_platform(resolved.sparkSession, {table.name: table.conform(imported)})

    foreign_keys = get_natural_key_references(table)
    account_id = next(
        (col(name) for name in foreign_keys if name in _ACCOUNT_ID_COLUMNS), None
    )
    parent_id = next(
        (col(name) for name in foreign_keys if name not in _ACCOUNT_ID_COLUMNS), None
    )
    ids = {"new_id": col("new_id"), "account_id": account_id, "parent_id": parent_id}
    import_log = resolved.select(
        lit(sender).alias("sender"),
        lit(table.name).alias("table_name"),
        ROW_KEY,
        coalesce("reason", lit("imported")).alias("outcome"),
        *(
            when(is_imported, value).cast("long").alias(name)
            for name, value in ids.items()
        ),
    )
    rejected = resolved.where(~is_imported).select(
        lit(sender).alias("sender"), *PORTABLE_TABLES[table.name].columns, "reason"
    )
    has_new_keys = table.name in RENUMBERED_TABLES
    return [
        *(
            append(
                name,
                PLATFORM_TABLES[name].conform(views[name]),
                deduplicated=has_new_keys,
            )
            for name in get_platform_table_names(table.name)
        ),
        append(quarantine_table_name(table.name, "import"), rejected),
        append(
            IMPORT_LOG_TABLE,
            import_log if has_new_keys else deduplicate_rows(import_log),
        ),
    ]
