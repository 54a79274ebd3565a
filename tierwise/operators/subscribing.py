"""Validation of subscription requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, lit, when

from tierwise.functions.dates import day_of, is_minor
from tierwise.operators.claims import mark_taken
from tierwise.operators.joins import splittable_join
from tierwise.operators.requests import (
    join_as_of_request,
    assign_accepted_ids,
    union_with_accepted,
)
from tierwise.sources.schemas import ACTIVE


def with_offer(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Add the requested tier's ``creator_id``, ``price`` and ``is_nsfw``; null if it is unknown."""
    return splittable_join(requests, offers, "tier_id", "left")


def validate_subscription_requests(
    requests: DataFrame,
    users: DataFrame,
    cards: DataFrame,
    subscribed: DataFrame,
    signups: DataFrame | None = None,
    new_cards: DataFrame | None = None,
) -> DataFrame:
    """Add the first applicable rejection ``reason`` to each request from :func:`with_offer`.

    ``subscribed`` holds the ``user_id`` and ``creator_id`` of active subscriptions. Accounts and
    cards accepted in ``signups`` and ``new_cards`` are visible from their own request onward.
    Tiers no longer on offer, expired cards and self-subscriptions are not rejected.
    """
    card_key = ["payment_method_id", "user_id"]
    accounts = union_with_accepted(users, signups, "user_id", "birth_date")
    enriched = join_as_of_request(
        requests, union_with_accepted(cards, new_cards, *card_key), card_key, "has_card"
    )
    enriched = join_as_of_request(enriched, accounts, ["user_id"], "has_account")
    is_underage = col("is_nsfw") & is_minor("birth_date", day_of("requested_at"))
    error = (
        when(col("creator_id").isNull(), "unknown_tier")
        .when(~col("has_card"), "wrong_card")
        .when(~col("has_account"), "unknown_user")
        .when(is_underage, "under_age")
        .when(col("price") < 0, "negative_price")
    )
    flagged = mark_taken(
        enriched.select(*requests.columns, error.alias("fault")),
        subscribed.select("user_id", "creator_id"),
    )
    reason = when(col("taken"), "already_active").otherwise(col("fault"))
    return flagged.select(*requests.columns, reason.alias("reason"))


def create_subscriptions(validated: DataFrame, last_id: int) -> DataFrame:
    """Assign ids to accepted requests and add the columns of an active one-month subscription."""
    renewal_date = add_months(day_of("requested_at"), 1)
    return assign_accepted_ids(validated, "subscription_id", last_id).withColumns(
        {
            "start_date": day_of("requested_at"),
            "renewal_date": renewal_date,
            "end_date": renewal_date,
            "status": lit(ACTIVE),
            "agreed_price": col("price"),
        }
    )
