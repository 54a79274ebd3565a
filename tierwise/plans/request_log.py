"""Apply a mixed request log with the same result as sequential execution.

Dependencies between request kinds are acyclic: cards depend on sign-ups, subscriptions on both of
those and on price changes, and invoices on subscriptions. Each kind is therefore validated as one
batch, in dependency order, and a request's effects are visible only to later requests.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tierwise.operators.audience import active_fans, tier_offers
from tierwise.operators.cards import validate_card_requests
from tierwise.operators.invoicing import decide_invoices, with_invoice
from tierwise.operators.joins import union_all
from tierwise.operators.price_history import replay_prices
from tierwise.operators.publishing import decide_posts
from tierwise.operators.ranking import get_max_id
from tierwise.operators.repricing import closing_prices, decide_replayed
from tierwise.operators.requests import (
    ADD_CARD,
    INVOICE,
    OTHER,
    PUBLISH,
    REPRICE,
    REQUEST_KINDS,
    SIGNUP,
    SUBSCRIBE,
    RequestKind,
    assign_accepted_ids,
)
from tierwise.operators.signups import validate_signup_requests
from tierwise.operators.subscribing import (
    validate_subscription_requests,
    create_subscriptions,
    with_offer,
)
from tierwise.plans.journal import Journal, add_accepted, record
from tierwise.session import map_concurrently
from tierwise.sources.layouts import Platform
from tierwise.sources.schemas import (
    INVOICES,
    LINKED_REQUESTS,
    PAYMENT_METHODS,
    SUBSCRIPTIONS,
    TIERS,
    USERS,
)
from tierwise.sources.scratch import materialize
from tierwise.sources.warehouse import TableChange, upsert

# Output columns describing what a request created or updated, across all request kinds.
_EFFECT_COLUMN_TYPES = {
    "user_id": "bigint",
    "payment_method_id": "bigint",
    "tier_id": "bigint",
    "subscription_id": "bigint",
    "invoice_id": "bigint",
    "post_id": "bigint",
    "new_price": "decimal(10,2)",
    "total": "decimal(11,2)",
}


def apply_request_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    through_request_id: int | None = None,
) -> DataFrame:
    """Apply pending requests, optionally up to an id, and return the decision for every request.

    Validation matches the per-kind jobs, except that each price change is a separate statement.
    Subscriptions use the price in effect at request time, and invoice ids follow request order
    across kinds. Each run is one commit, and applying a log incrementally produces the same tables
    as applying it in one run, so a restart reprocesses only the uncommitted part.
    """
    journal = Journal(spark, input_dir, output_dir)
    null_card = lit(None).cast(LINKED_REQUESTS.field("card").type)
    journal.requests = journal.requests.withColumn("card", null_card)
    return _apply_requests(journal, through_request_id)


def apply_linked_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    through_request_id: int | None = None,
) -> DataFrame:
    """Apply the ``request_log`` table, a mixed log whose requests can reference earlier ones.

    Requests may add cards, and may reference an account, card or subscription by the request that
    created it, so one log can cover a user from sign-up to invoicing. A reference to a rejected,
    later or missing request does not resolve. A card is rejected for unknown_user, missing_value
    or too_long. Otherwise this behaves like ``apply_request_log``. Decisions are keyed by request
    id, so a warehouse must consume only one of the two logs.
    """
    return _apply_requests(
        Journal(spark, input_dir, output_dir, LINKED_REQUESTS), through_request_id
    )


def _apply_requests(journal: Journal, through_request_id: int | None) -> DataFrame:
    if through_request_id is not None:
        journal.requests = journal.requests.where(
            col("request_id") <= through_request_id
        )
    platform = journal.platform

    independent_tasks: list[Callable] = [
        lambda: validate_signup_requests(
            journal.pending(SIGNUP), platform.users, journal.last_id(USERS)
        ),
        lambda: _resolve_point_in_time_prices(
            platform, journal.pending(REPRICE), journal.pending(SUBSCRIBE)
        ),
        lambda: _build_publish_changes(journal),
    ]
    signups, (repricings, priced_requests), publish_changes = map_concurrently(
        journal.warehouse.spark, lambda task: task(), independent_tasks
    )
    card_requests = journal.linked(journal.pending(ADD_CARD), SIGNUP, signups)
    cards = validate_card_requests(
        card_requests, platform.users, signups, journal.last_id(PAYMENT_METHODS)
    )
    billing_decisions = _subscribe_and_bill(journal, priced_requests, signups, cards)
    subscriptions = _filter_kind(SUBSCRIBE, billing_decisions)
    repriced_tiers = platform.tiers.drop("price").join(
        closing_prices(repricings), "tier_id"
    )
    journal.warehouse.commit(
        [
            add_accepted(USERS, signups),
            add_accepted(PAYMENT_METHODS, cards),
            upsert(TIERS.name, TIERS.conform(repriced_tiers), TIERS.key),
            add_accepted(SUBSCRIPTIONS, subscriptions),
            add_accepted(INVOICES, billing_decisions),
            *record(SIGNUP, signups),
            *record(ADD_CARD, cards),
            *record(REPRICE, repricings),
            *record(SUBSCRIBE, subscriptions),
            *record(INVOICE, _filter_kind(INVOICE, billing_decisions)),
            *record(
                OTHER, journal.pending(OTHER).withColumn("reason", lit("unknown_kind"))
            ),
            *publish_changes,
        ]
    )
    return union_all(
        _select_effects(kind, journal.decisions(kind))
        for kind in (*REQUEST_KINDS, OTHER)
    )


def _resolve_point_in_time_prices(
    platform: Platform, reprice_requests: DataFrame, subscribe_requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Validate price changes and attach the point-in-time offer to each subscribe request.

    Subscribe requests are included in the price replay as read-only events.
    """
    events = _union_kinds({REPRICE: reprice_requests, SUBSCRIBE: subscribe_requests})
    enriched = materialize(with_offer(events, tier_offers(platform)))
    is_known_tier = col("creator_id").isNotNull()
    replayed = materialize(
        replay_prices(enriched.where(is_known_tier)).unionByName(
            enriched.where(~is_known_tier)
        )
    )
    decisions = decide_replayed(_filter_kind(REPRICE, replayed))
    reason = when(is_known_tier, col("reason")).otherwise("unknown_tier")
    return decisions.withColumn("reason", reason), _filter_kind(SUBSCRIBE, replayed)


def _subscribe_and_bill(
    journal: Journal, priced_requests: DataFrame, signups: DataFrame, cards: DataFrame
) -> DataFrame:
    """Return the union of subscribe and invoice decisions, with invoices for accepted requests."""
    platform = journal.platform
    priced_requests = journal.linked(
        journal.linked(priced_requests, SIGNUP, signups), ADD_CARD, cards
    )
    validated = validate_subscription_requests(
        priced_requests,
        platform.users,
        platform.payment_methods,
        active_fans(platform),
        signups,
        cards,
    )
    subscriptions = create_subscriptions(
        validated, get_max_id(platform.subscriptions, "subscription_id")
    )
    invoice_requests = journal.linked(
        journal.pending(INVOICE), SUBSCRIBE, subscriptions
    )
    decisions = _union_kinds(
        {
            SUBSCRIBE: subscriptions,
            INVOICE: decide_invoices(platform, invoice_requests, subscriptions),
        }
    )
    with_ids = assign_accepted_ids(
        decisions, "invoice_id", get_max_id(platform.invoices, "invoice_id")
    )
    return with_invoice(with_ids, col("requested_at"))


def _build_publish_changes(journal: Journal) -> list[TableChange]:
    decisions = decide_posts(journal.platform, journal.pending(PUBLISH))
    return [*journal.post_changes(decisions), *record(PUBLISH, decisions)]


def _union_kinds(dfs_by_kind: dict[RequestKind, DataFrame]) -> DataFrame:
    first, second = (
        df.withColumn("kind", lit(kind.name)) for kind, df in dfs_by_kind.items()
    )
    return first.unionByName(second, allowMissingColumns=True)


def _filter_kind(kind: RequestKind, df: DataFrame) -> DataFrame:
    return df.where(col("kind") == kind.name)


def _select_effects(kind: RequestKind, decisions: DataFrame) -> DataFrame:
    effect_cols = (
        (col(name) if name in kind.outcome else lit(None)).cast(sql_type).alias(name)
        for name, sql_type in _EFFECT_COLUMN_TYPES.items()
    )
    return decisions.select(
        "request_id",
        lit(kind.name).alias("kind"),
        col("reason").isNull().alias("accepted"),
        "reason",
        *effect_cols,
    )
