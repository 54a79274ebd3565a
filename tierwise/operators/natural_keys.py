"""Mapping of foreign keys to natural keys, so that rows can be migrated between platforms.

Natural keys are nested: an account is identified by its email, a tier by its creator and name, a
post by its creator and title, and a subscription by its user and tier.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from tierwise.operators.joins import padded_skew_join
from tierwise.sources.schemas import VALIDATED_TABLES, Field, Table

ROW_KEY = "row_key"

# The natural key columns that replace each foreign key.
NATURAL_KEYS = {
    "user_id": ["user_email"],
    "creator_id": ["creator_email"],
    "tier_id": ["creator_email", "tier_name"],
    "post_id": ["creator_email", "title"],
    "subscription_id": ["user_email", "creator_email", "tier_name"],
}
_PARENT_TABLES = {
    "tier_id": "tiers",
    "post_id": "posts",
    "subscription_id": "subscriptions",
}

TableOpener = Callable[[str], DataFrame]


def get_natural_key_references(table: Table) -> list[str]:
    """Return the table's foreign key columns that map to a natural key."""
    return [column for column in table.references if column in NATURAL_KEYS]


def to_portable_table(table: Table) -> Table:
    """Return the schema with natural keys instead of foreign keys and a sender-chosen ``row_key``."""
    foreign_keys = get_natural_key_references(table)
    key_columns = [
        ROW_KEY,
        *(name for column in foreign_keys for name in NATURAL_KEYS[column]),
    ]
    other_fields = (field for field in table.fields if field.name not in foreign_keys)
    return Table(
        table.name,
        (*(Field(name, StringType()) for name in key_columns), *other_fields),
    )


def with_natural_keys(
    df: DataFrame, table: Table, open_table: TableOpener
) -> DataFrame:
    """Add the natural key of each parent row that ``df`` references, or nulls if it is missing."""
    for column in get_natural_key_references(table):
        df = padded_skew_join(
            df, build_natural_key_lookup(column, open_table), column, "left"
        )
    return df


def build_natural_key_lookup(column: str, open_table: TableOpener) -> DataFrame:
    """Build a lookup from parent id to natural key for the foreign key ``column``."""
    if column not in _PARENT_TABLES:
        return (
            open_table("users")
            .select("user_id", "email")
            .toDF(column, *NATURAL_KEYS[column])
        )
    parent = VALIDATED_TABLES[_PARENT_TABLES[column]]
    parent_df = with_natural_keys(open_table(parent.name), parent, open_table)
    return parent_df.select(column, *NATURAL_KEYS[column])
