"""JSON export of all data stored about an account, for data access requests.

An export is a three-table warehouse. ``account_data`` is gzipped JSON Lines, one line per row::

    {"user_id":7,"table_name":"post_tags","row":{"post_id":8,"tag_id":200}}

Lines are sorted by account, table and time, and split into files of similar size, so a very large
account spans consecutive files. ``account_files`` indexes the range of accounts in each file, and
``account_manifest`` summarizes the data exported for each account.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    input_file_name,
    lit,
    struct,
    substring_index,
    to_variant_object,
    variant_get,
    xxhash64,
)

from tierwise.operators.joins import union_all, padded_skew_join
from tierwise.plans.history import open_separate_warehouse
from tierwise.sources.catalog import Source, open_export, get_source_fingerprint
from tierwise.sources.layouts import Export
from tierwise.sources.schemas import TABLES_WITH_DUPLICATES, VALIDATED_TABLES
from tierwise.sources.scratch import materialize, scratch_scope
from tierwise.sources.warehouse import TableChange, Warehouse, replace

DATA_TABLE = "account_data"
FILES_TABLE = "account_files"
MANIFEST_TABLE = "account_manifest"
SECRET_COLUMNS = ("password_hash",)

# Each table's owner is identified directly by a column, or indirectly by a foreign key to a parent.
OWNER_COLUMNS = {
    "users": "user_id",
    "creators": "creator_id",
    "tiers": "creator_id",
    "posts": "creator_id",
    "payment_methods": "user_id",
    "subscriptions": "user_id",
    "post_comments": "user_id",
    "reactions": "user_id",
}
INDIRECT_OWNER_KEYS = {"invoices": "subscription_id", "post_tags": "post_id"}

# Each table has at most one of these columns.
TIME_COLUMNS = (
    "registered_at",
    "start_date",
    "issued_at",
    "published_at",
    "commented_at",
    "reacted_at",
)


def export_account_data(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    user_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Export all rows of every account, or of ``user_ids``, as JSON readable by ``account_data``.

    Each account, open or closed, gets its user row without the password hash; its creator profile,
    tiers and posts with their tags; and its cards, subscriptions with their invoices, comments and
    reactions. Rows are deduplicated but not validated, and rows with no matching account are
    dropped. Nulls are preserved, as is precision to the cent and the microsecond.

    Fully replaces any previous export in ``output_dir``. Returns the manifest, computed from the
    written files: the row count and time range per account and table.
    """
    selected_ids = None if user_ids is None else sorted(set(user_ids))
    warehouse = open_separate_warehouse(spark, output_dir)
    run_key = "export_account_data", get_source_fingerprint(spark, source), selected_ids
    draft = warehouse.draft(*run_key, without={DATA_TABLE, FILES_TABLE, MANIFEST_TABLE})
    with scratch_scope():
        if DATA_TABLE not in draft:
            lines = _build_export_lines(open_export(spark, source), selected_ids)
            draft.commit([replace(DATA_TABLE, lines, file_format="json")])
        draft.commit(_build_manifest_changes(draft.read(DATA_TABLE)))
    warehouse.publish(draft)
    return warehouse.read(MANIFEST_TABLE)


def account_data(spark: SparkSession, export_dir: str, user_id: int) -> DataFrame:
    """Read one account's ``export_account_data`` output, scanning only the files that cover it."""
    warehouse = Warehouse(spark, export_dir)
    covers_user = lit(user_id).between(col("first_user_id"), col("last_user_id"))
    files = warehouse.read(FILES_TABLE).where(covers_user).collect()
    reader = spark.read.schema("user_id long, table_name string, row variant")
    lines = reader.json([str(warehouse.root / row.file) for row in files])
    return lines.where(col("user_id") == user_id)


def _build_export_lines(export: Export, user_ids: list[int] | None) -> DataFrame:
    """Build the sorted export lines. Rows are shuffled as typed structs, which are more compact."""
    user_tables = dict(_iter_user_rows(export, user_ids))
    schemas = {name: df.schema["row"].dataType for name, df in user_tables.items()}

    def to_union_schema(name: str) -> DataFrame:
        null_columns = {
            table_name: lit(None).cast(schema) for table_name, schema in schemas.items()
        }
        metadata_columns = {"table_name": lit(name)}
        df = (
            user_tables[name].distinct()
            if name in TABLES_WITH_DUPLICATES
            else user_tables[name]
        )
        return df.withColumns(
            metadata_columns | null_columns | {name: col("row")}
        ).drop("row")

    # Find orphans from ids alone. They are usually few enough to filter wide rows without a shuffle.
    owner_ids = union_all(
        df.select("user_id") for df in user_tables.values()
    ).distinct()
    orphan_ids = materialize(
        owner_ids.join(user_tables["users"], "user_id", "left_anti")
    )
    records = padded_skew_join(
        union_all(map(to_union_schema, user_tables)), orphan_ids, "user_id", "left_anti"
    )
    timestamps = (
        col(name)[column].cast("timestamp_ntz")
        for name, schema in schemas.items()
        for column in TIME_COLUMNS
        if column in schema.names
    )
    # Keep the timestamp and tie-breaking hash as expressions so they add no columns to the shuffle.
    sort_keys = ["user_id", "table_name", coalesce(*timestamps), xxhash64(*user_tables)]
    row = coalesce(*map(to_variant_object, user_tables)).alias("row")
    sorted_records = records.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_records.select("user_id", "table_name", row)


def _iter_user_rows(
    export: Export, user_ids: list[int] | None
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each table's name and its rows as a ``row`` struct with the owner's ``user_id``."""

    def select_for_users(name: str, column: Column | str) -> DataFrame:
        owner = col(OWNER_COLUMNS[name])
        is_selected = owner.isNotNull() if user_ids is None else owner.isin(user_ids)
        return export[name].where(is_selected).select(owner.alias("user_id"), column)

    def build_row_struct(name: str) -> Column:
        exported_columns = (
            column
            for column in VALIDATED_TABLES[name].columns
            if column not in SECRET_COLUMNS
        )
        return struct(*exported_columns).alias("row")

    for name in OWNER_COLUMNS:
        yield name, select_for_users(name, build_row_struct(name))
    for name, foreign_key in INDIRECT_OWNER_KEYS.items():
        parents = select_for_users(
            VALIDATED_TABLES[name].references[foreign_key], foreign_key
        )
        yield name, padded_skew_join(export[name], parents, foreign_key).select(
            "user_id", build_row_struct(name)
        )


def _build_manifest_changes(lines: DataFrame) -> list[TableChange]:
    """Build the manifest and the file index from a single scan of the written lines."""
    timestamp = coalesce(
        *(variant_get("row", f"$.{name}", "timestamp_ntz") for name in TIME_COLUMNS)
    )
    file_path = substring_index(input_file_name(), "/", -3)
    file_stats = materialize(
        lines.withColumns({"at": timestamp, "file": file_path})
        .groupBy("user_id", "table_name", "file")
        .agg(
            count("*").alias("rows"),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
        )
    )
    manifest = file_stats.groupBy("user_id", "table_name").agg(
        F.sum("rows").alias("row_count"),
        F.min("first").alias("first_at"),
        F.max("last").alias("last_at"),
    )
    file_index = file_stats.groupBy("file").agg(
        F.min("user_id").alias("first_user_id"), F.max("user_id").alias("last_user_id")
    )
    return [replace(MANIFEST_TABLE, manifest), replace(FILES_TABLE, file_index)]
