"""Primary key, nickname uniqueness and foreign key checks.

The key checks first scan only the key columns to find violations, then fetch the matching rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tierwise.functions.text import normalize_text_key
from tierwise.operators.joins import (
    DUPLICATE_SKEW_THRESHOLD,
    splittable_join,
    union_all,
    with_duplicate_counts,
)
from tierwise.quality.values import row_key
from tierwise.sources.catalog import Source, open_export
from tierwise.sources.layouts import Export
from tierwise.sources.schemas import LOOKUP_KINDS, LOOKUPS, VALIDATED_TABLES, Table
from tierwise.sources.scratch import materialize

# Broadcast up to this many missing ids. Above that, deduplicate first and use a shuffle join.
MAX_BROADCAST_IDS = 500_000

_ID_COLUMNS = ["first_id", "second_id"]


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return each duplicate primary key with its total and distinct row counts."""
    export = open_export(spark, source)
    keyed_dfs = {
        name: export[name].select(
            lit(name).alias("table_name"), *_id_pair(table.key), "*"
        )
        for name, table in VALIDATED_TABLES.items()
    }
    key_cols = ["table_name", *_ID_COLUMNS]
    all_keys = union_all(df.select(*key_cols) for df in keyed_dfs.values())
    duplicate_keys = materialize(
        all_keys.groupBy(*key_cols).count().where(col("count") > 1)
    )

    variants = [duplicate_keys.limit(0)]
    for name, max_rows_per_key in (
        duplicate_keys.groupBy("table_name").max("count").collect()
    ):
        df, table_duplicates = keyed_dfs[name], duplicate_keys.where(
            col("table_name") == name
        )
        if max_rows_per_key > DUPLICATE_SKEW_THRESHOLD:
            counts = splittable_join(
                _count_identical_rows(df), table_duplicates, _ID_COLUMNS, "left_semi"
            )
        else:
            counts = _count_identical_rows(
                splittable_join(df, table_duplicates, _ID_COLUMNS, "left_semi")
            )
        variants.append(counts.select(*key_cols, "count"))
    composite_key_tables = [
        name for name, table in VALIDATED_TABLES.items() if table.key_width == 2
    ]
    return (
        union_all(variants)
        .groupBy(*key_cols)
        .agg(F.sum("count").alias("row_count"), count("*").alias("variant_count"))
        .select(
            "table_name",
            _row_key_from_pair(composite_key_tables),
            "row_count",
            "variant_count",
        )
    )


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Return users with a duplicate nickname, with that nickname's user count and first user id."""
    users = open_export(spark, source).users.withColumn(
        "name", normalize_text_key("nickname")
    )
    return with_duplicate_counts(users, ["name"], "user_id").select(
        "user_id",
        "nickname",
        col("holders").alias("user_count"),
        col("first_holder").alias("first_user_id"),
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return orphaned foreign keys. An invalid parent row still satisfies the reference.

    One scan of each table finds the referenced ids that do not exist. A second scan fetches the
    rows that reference them.
    """
    all_ids = get_primary_and_foreign_ids(open_export(spark, source))
    key_cols = ["parent", "id"]
    id_presence = all_ids.groupBy(*key_cols).agg(
        bool_or(isnull("rule")).alias("is_held")
    )
    missing_ids = materialize(id_presence.where(~col("is_held")).select(*key_cols))
    references = all_ids.where(col("rule").isNotNull())
    if missing_ids.count() <= MAX_BROADCAST_IDS:
        orphans = references.join(broadcast(missing_ids), key_cols).distinct()
    else:
        orphans = splittable_join(references.distinct(), missing_ids, key_cols)
    composite_key_tables = [
        name for name, table in VALIDATED_TABLES.items() if len(table.row_id) == 2
    ]
    return orphans.select(
        "table_name",
        "rule",
        _row_key_from_pair(composite_key_tables),
        col("id").alias("missing_id"),
    )


def get_primary_and_foreign_ids(export: Export) -> DataFrame:
    """Return every ``id`` that is a primary key of, or a foreign key to, a ``parent`` table.

    ``rule`` is the foreign key column name, or null for a primary key.
    """
    tables = VALIDATED_TABLES.values()
    parents = sorted(
        {parent for table in tables for parent in table.references.values()}
    )

    def build_id_struct(
        parent: str, value: Column, fk_col: str | None = None
    ) -> Column:
        return struct(
            lit(fk_col).cast("string").alias("rule"),
            lit(parents.index(parent)).alias("parent"),
            value.alias("id"),
        )

    def extract_ids(table: Table) -> DataFrame:
        id_structs = [
            build_id_struct(parent, col(fk_col), fk_col)
            for fk_col, parent in table.references.items()
        ]
        primary_id = col(table.key[0])
        if table == LOOKUPS:
            for kind, parent in LOOKUP_KINDS.items():
                id_structs.append(
                    build_id_struct(parent.name, when(col("kind") == kind, primary_id))
                )
        elif table.name in parents:
            id_structs.append(build_id_struct(table.name, primary_id))
        return export[table.name].select(
            lit(table.name).alias("table_name"),
            *_id_pair(table.row_id),
            inline(array(id_structs)),
        )

    return union_all(map(extract_ids, tables)).where(col("id").isNotNull())


def _count_identical_rows(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).count()


def _id_pair(key_cols: Sequence[str]) -> list[Column]:
    """Normalize a one- or two-column key to two columns so all tables can share one aggregation."""
    return [
        col(key_cols[0]).alias(_ID_COLUMNS[0]),
        col(key_cols[-1]).alias(_ID_COLUMNS[1]),
    ]


def _row_key_from_pair(composite_key_tables: list[str]) -> Column:
    is_composite = col("table_name").isin(composite_key_tables)
    return (
        when(is_composite, row_key(*_ID_COLUMNS))
        .otherwise(row_key(_ID_COLUMNS[0]))
        .alias("row_key")
    )
