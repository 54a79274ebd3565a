"""Table schemas, primary keys and validation constraints.

There are two layouts. An *export* is the raw source data: twelve tables that may violate any
constraint. The *platform* layout is the normalised form that jobs work on: sixteen tables,
with lookups split by kind and post details split from posts.

Readers, quality checks, loaders and request jobs all share these definitions.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tierwise.functions.money import MONEY, MONEY_WITH_TAX

# Allowed values, spelled exactly as they are stored.
ACTIVE, CANCELLED, EXPIRED = STATUSES = ("Activa", "Cancelada", "Vencida")
VIDEO, TEXT, IMAGE = CONTENT_TYPES = ("VIDEO", "TEXTO", "IMAGEN")
RESOLUTIONS = ("720p", "1080p", "4K")


@dataclass(frozen=True)
class Field:
    """A column or nested struct field and its validation constraints."""

    name: str
    type: DataType
    optional: bool = False
    defaults_to_now: bool = False
    max_length: int | None = None
    bounds: tuple[int, int] | None = None
    non_negative: bool = False
    allowed: tuple[str, ...] = ()
    is_email: bool = False
    references: str | None = None
    fields: tuple["Field", ...] = ()


@dataclass(frozen=True)
class Table:
    """A table definition whose first ``key_width`` columns are its primary key.

    Deduplication keeps the first row per key, ordered by ``first_by``, or by all columns if unset.
    """

    name: str
    fields: tuple[Field, ...]
    key_width: int = 1
    first_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_width]

    @property
    def row_id(self) -> list[str]:
        """The columns that identify a row: its own id, or both ids in a junction table."""
        return self.key if self.fields[0].references else self.key[:1]

    @property
    def schema(self) -> StructType:
        return _struct_type(self.fields)

    @property
    def references(self) -> dict[str, str]:
        """A mapping from each foreign key column to the platform table it references."""
        return {
            field.name: field.references for field in self.fields if field.references
        }

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` in schema order, cast to their declared types."""
        return df.select(*(col(field.name).cast(field.type) for field in self.fields))


@dataclass(frozen=True)
class ContentDetail:
    """Post fields specific to a content type: a struct in an export, a table on the platform."""

    content_type: str
    struct: Field
    table: Table


def _struct_type(fields: tuple[Field, ...]) -> StructType:
    return StructType([StructField(field.name, field.type) for field in fields])


def _table(name: str, *fields: Field, **key_options) -> Table:
    return Table(name, fields, **key_options)


def _id_field(
    name: str, references: str | None = None, optional: bool = False
) -> Field:
    return Field(name, LongType(), optional, references=references)


def _text_field(name: str, max_length: int | None = None, **constraints) -> Field:
    return Field(name, StringType(), max_length=max_length, **constraints)


def _money_field(name: str) -> Field:
    return Field(name, MONEY, non_negative=True)


def _struct_field(name: str, *fields: Field) -> Field:
    return Field(name, _struct_type(fields), optional=True, fields=fields)


def _content_detail(
    content_type: str, struct_name: str, table_name: str, *fields: Field
) -> ContentDetail:
    detail_table = _table(table_name, _id_field("post_id", "posts"), *fields)
    return ContentDetail(
        content_type, _struct_field(struct_name, *fields), detail_table
    )


def _index_by_name(*tables: Table) -> dict[str, Table]:
    return {table.name: table for table in tables}


LOOKUPS = _table(
    "lookups",
    _id_field("lookup_id"),
    _text_field("kind"),
    _text_field("lookup_name", 30),
    _text_field("lookup_detail"),
)
CATEGORIES = _table(
    "categories",
    _id_field("category_id"),
    _text_field("category", 50),
    _text_field("description", 320),
)
REACTION_TYPES = _table(
    "reaction_types",
    _id_field("reaction_type_id"),
    _text_field("reaction", 30),
    _text_field("emoji", 10),
)
TAGS = _table(
    "tags",
    _id_field("tag_id"),
    _text_field("tag_name", 30),
    _text_field("note", optional=True),
)

# The target table for each lookup kind. Its columns and constraints map to LOOKUP_COLUMNS in order.
LOOKUP_KINDS = {"category": CATEGORIES, "reaction_type": REACTION_TYPES, "tag": TAGS}
LOOKUP_COLUMNS = ("lookup_id", "lookup_name", "lookup_detail")

USERS = _table(
    "users",
    _id_field("user_id"),
    _text_field("email", 320, is_email=True),
    _text_field("password_hash", 60),
    _text_field("nickname", 50),
    Field("registered_at", TimestampNTZType(), defaults_to_now=True),
    Field("birth_date", DateType()),
    _text_field("country", 50),
    Field("is_active", BooleanType()),
)
CREATORS = _table(
    "creators",
    _id_field("creator_id", "users"),
    _text_field("bio", 320),
    _text_field("bank_name", 50),
    _text_field("bank_account", 50),
    Field("is_nsfw", BooleanType()),
    _id_field("category_id", "categories"),
)
PAYMENT_METHODS = _table(
    "payment_methods",
    _id_field("payment_method_id"),
    _id_field("user_id", "users"),
    _text_field("last4", 4),
    _text_field("brand", 30),
    _text_field("holder", 30),
    Field("expires_on", DateType()),
    Field("is_default", BooleanType()),
    key_width=2,
)
TIERS = _table(
    "tiers",
    _id_field("tier_id"),
    _id_field("creator_id", "creators"),
    _text_field("tier_name", 50),
    _text_field("description", 320),
    _money_field("price"),
    Field("is_active", BooleanType()),
    Field("tier_position", ShortType(), bounds=(0, 255)),
)
SUBSCRIPTIONS = _table(
    "subscriptions",
    _id_field("subscription_id"),
    _id_field("user_id", "users"),
    _id_field("tier_id", "tiers"),
    Field("start_date", DateType()),
    Field("renewal_date", DateType(), optional=True),
    Field("end_date", DateType()),
    _text_field("status", allowed=STATUSES),
    _money_field("agreed_price"),
)
EXPORTED_INVOICES = _table(
    "invoices",
    _id_field("invoice_id"),
    _id_field("subscription_id", "subscriptions"),
    _text_field("transaction_code", 32),
    Field("issued_at", TimestampNTZType()),
    _money_field("subtotal"),
    _money_field("tax"),
    _money_field("total"),
)
# A stored total has one more digit than a price, so that every valid price can be invoiced.
INVOICES = _table(
    "invoices",
    *EXPORTED_INVOICES.fields[:-1],
    replace(EXPORTED_INVOICES.field("total"), type=MONEY_WITH_TAX),
)
POSTS = _table(
    "posts",
    _id_field("post_id"),
    _id_field("creator_id", "creators"),
    _text_field("title", 60),
    Field("published_at", TimestampNTZType()),
    Field("is_public", BooleanType()),
    _text_field("content_type", allowed=CONTENT_TYPES),
)
VIDEO_DETAIL, TEXT_DETAIL, IMAGE_DETAIL = DETAILS = (
    _content_detail(
        VIDEO,
        "video",
        "videos",
        Field("duration_s", IntegerType()),
        _text_field("resolution", allowed=RESOLUTIONS),
        _text_field("stream_url", 100),
    ),
    _content_detail(
        TEXT, "article", "texts", _text_field("html"), _text_field("free_summary", 500)
    ),
    _content_detail(
        IMAGE,
        "image",
        "images",
        Field("width", IntegerType()),
        Field("height", IntegerType()),
        _text_field("media_type", 30),
        _text_field("alt_text", 255, optional=True),
        _text_field("image_url", 100),
    ),
)
EXPORTED_POSTS = _table("posts", *POSTS.fields, *(detail.struct for detail in DETAILS))
POST_TAGS = _table(
    "post_tags", _id_field("post_id", "posts"), _id_field("tag_id", "tags"), key_width=2
)
POST_COMMENTS = _table(
    "post_comments",
    _id_field("comment_id"),
    _id_field("user_id", "users"),
    _id_field("post_id", "posts"),
    _id_field("parent_comment_id", "post_comments", optional=True),
    _text_field("body", 255),
    Field("commented_at", TimestampNTZType()),
)
REACTIONS = _table(
    "reactions",
    _id_field("user_id", "users"),
    _id_field("post_id", "posts"),
    _id_field("reaction_type_id", "reaction_types"),
    Field("reacted_at", TimestampNTZType()),
    key_width=2,
    first_by=("reacted_at", "reaction_type_id"),
)
REQUESTS = _table(
    "requests",
    _id_field("request_id"),
    _text_field("kind"),
    Field("requested_at", TimestampNTZType()),
    _id_field("user_id", optional=True),
    _id_field("tier_id", optional=True),
    _id_field("payment_method_id", optional=True),
    _id_field("subscription_id", optional=True),
    _id_field("creator_id", optional=True),
    Field("new_price", MONEY, optional=True),
    _struct_field("signup", *USERS.fields[1:]),
    _struct_field("post", *EXPORTED_POSTS.fields[2:]),
    _text_field("tag_list", optional=True),
)
# An optional request log alongside an export. Its requests may add cards, and may reference a row
# by the id of the earlier request that created it.
LINKED_REQUESTS = _table(
    "request_log",
    *REQUESTS.fields,
    _struct_field("card", *PAYMENT_METHODS.fields[2:]),
    _id_field("user_request_id", optional=True),
    _id_field("card_request_id", optional=True),
    _id_field("subscription_request_id", optional=True),
)

# Export tables with validation constraints.
VALIDATED_TABLES = _index_by_name(
    LOOKUPS,
    USERS,
    CREATORS,
    PAYMENT_METHODS,
    TIERS,
    SUBSCRIPTIONS,
    EXPORTED_INVOICES,
    EXPORTED_POSTS,
    POST_TAGS,
    POST_COMMENTS,
    REACTIONS,
)
# Validated tables that may contain duplicates. The others have unique ids.
TABLES_WITH_DUPLICATES = _index_by_name(
    EXPORTED_INVOICES, POST_TAGS, POST_COMMENTS, REACTIONS
)
EXPORT_TABLES = _index_by_name(*VALIDATED_TABLES.values(), REQUESTS)
PLATFORM_TABLES = _index_by_name(
    *LOOKUP_KINDS.values(),
    USERS,
    CREATORS,
    PAYMENT_METHODS,
    TIERS,
    SUBSCRIPTIONS,
    INVOICES,
    POSTS,
    *(detail.table for detail in DETAILS),
    POST_TAGS,
    POST_COMMENTS,
    REACTIONS,
)
