"""Definitions and helpers shared by all request kinds.

Requests are applied in ``request_id`` order and fail independently. Processing them adds a
rejection ``reason``, which is null for accepted requests.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tierwise.operators.joins import splittable_join
from tierwise.operators.ranking import number_rows


@dataclass(frozen=True)
class RequestKind:
    """A request kind with its input columns (``arguments``) and output columns (``outcome``).

    The first outcome column is the id that the request produces. Later requests can reference that
    id through the column named by ``link``.
    """

    name: str
    arguments: tuple[str, ...]
    outcome: tuple[str, ...]
    link: str | None = None

    @property
    def decisions_table(self) -> str:
        """The name of the warehouse table that stores decisions for this request kind."""
        return f"{self.name}_decisions"


SIGNUP = RequestKind(
    "signup", ("signup.*",), ("user_id", "nickname", "registered_at"), "user_request_id"
)
ADD_CARD = RequestKind(
    "add_card",
    ("user_id", "card.*"),
    ("payment_method_id", "user_id"),
    "card_request_id",
)
REPRICE = RequestKind(
    "reprice", ("tier_id", "new_price"), ("tier_id", "old_price", "new_price")
)
SUBSCRIBE = RequestKind(
    "subscribe",
    ("user_id", "tier_id", "payment_method_id"),
    (
        "subscription_id",
        "invoice_id",
        "creator_id",
        "agreed_price",
        "start_date",
        "renewal_date",
        "total",
    ),
    "subscription_request_id",
)
INVOICE = RequestKind(
    "invoice",
    ("subscription_id",),
    (
        "invoice_id",
        "subscription_id",
        "transaction_code",
        "issued_at",
        "subtotal",
        "tax",
        "total",
    ),
)
PUBLISH = RequestKind(
    "publish",
    ("creator_id", "post.*", "tag_list"),
    ("post_id", "title", "content_type", "tag_count"),
)
REQUEST_KINDS = (SIGNUP, ADD_CARD, REPRICE, SUBSCRIBE, INVOICE, PUBLISH)

# Catch-all for unrecognized request kinds.
OTHER = RequestKind("other", (), ())


def filter_by_kind(requests: DataFrame, kind: RequestKind) -> DataFrame:
    """Select static or streaming requests of one kind, with their argument and link columns."""
    if kind == OTHER:
        matches_kind = ~col("kind").isin([known.name for known in REQUEST_KINDS])
    else:
        matches_kind = col("kind") == kind.name
    parent_kinds = (
        parent for parent in REQUEST_KINDS if parent.outcome[0] in kind.arguments
    )
    link_columns = (
        parent.link for parent in parent_kinds if parent.link in requests.columns
    )
    return requests.where(matches_kind).select(
        "request_id", "requested_at", *kind.arguments, *link_columns
    )


def get_distinct_requests(requests: DataFrame, kind: RequestKind) -> DataFrame:
    """Return the requests of one kind, deduplicated by ``request_id``."""
    return filter_by_kind(requests, kind).dropDuplicates(["request_id"])


def resolve_request_reference(
    requests: DataFrame, parent_kind: RequestKind, decisions: DataFrame
) -> DataFrame:
    """Resolve links to ``parent_kind`` requests into the ids recorded in their ``decisions``.

    A link overrides the id argument when both are given. It resolves to null unless it references
    an earlier, accepted request of that kind.
    """
    id_column = parent_kind.outcome[0]
    link = col(parent_kind.link)
    created_ids = (
        filter_accepted(decisions)
        .select("request_id", id_column)
        .toDF(parent_kind.link, "_made")
    )
    links = requests.where(link < col("request_id")).select("request_id", link)
    resolved_ids = splittable_join(links, created_ids, parent_kind.link).drop(
        parent_kind.link
    )
    effective_id = when(link.isNull(), col(id_column)).otherwise(col("_made"))
    resolved = requests.join(resolved_ids, "request_id", "left").withColumn(
        id_column, effective_id
    )
    return resolved.drop(parent_kind.link, "_made")


def filter_accepted(decisions: DataFrame) -> DataFrame:
    """Return the requests that have no rejection reason."""
    return decisions.where(col("reason").isNull())


def union_with_accepted(
    existing: DataFrame, decisions: DataFrame | None, *columns: str
) -> DataFrame:
    """Union existing rows with accepted requests, adding the source request id as ``made_by``."""
    df = existing.select(*columns, lit(None).cast("long").alias("made_by"))
    return (
        df
        if decisions is None
        else df.union(filter_accepted(decisions).select(*columns, "request_id"))
    )


def join_as_of_request(
    requests: DataFrame, lookup: DataFrame, key: Sequence[str], exists_column: str
) -> DataFrame:
    """Left-join :func:`union_with_accepted` rows, flagging those that existed before the request."""
    joined = splittable_join(
        requests, lookup.withColumn(exists_column, lit(True)), key, "left"
    )
    existed_before = coalesce(
        col("made_by") < col("request_id"), exists_column, lit(False)
    )
    return joined.withColumn(exists_column, existed_before).drop("made_by")


def assign_accepted_ids(decisions: DataFrame, id_column: str, max_id: int) -> DataFrame:
    """Materialize decisions, assigning accepted requests the ids after ``max_id`` in request order."""
    numbered = number_rows(
        decisions, [col("reason").isNotNull(), "request_id"], id_column, max_id
    )
    return numbered.withColumn(id_column, when(col("reason").isNull(), col(id_column)))


def select_outcomes(decisions: DataFrame, kind: RequestKind) -> DataFrame:
    """Select each request's rejection reason or, if it was accepted, its outcome columns."""
    outcome_columns = (
        when(col("reason").isNull(), col(name)).alias(name) for name in kind.outcome
    )
    return decisions.select("request_id", "reason", *outcome_columns)
