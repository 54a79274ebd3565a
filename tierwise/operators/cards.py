"""Validation of requests to add a payment card."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tierwise.operators.joins import filter_by_batch_keys
from tierwise.operators.requests import (
    join_as_of_request,
    assign_accepted_ids,
    union_with_accepted,
)
from tierwise.operators.rules import (
    MISSING_VALUE,
    TOO_LONG,
    has_violation,
    build_field_rules,
)
from tierwise.sources.schemas import LINKED_REQUESTS


def validate_card_requests(
    requests: DataFrame, users: DataFrame, signups: DataFrame, last_id: int
) -> DataFrame:
    """Assign each request a rejection ``reason`` or the next sequential id after ``last_id``.

    Expired cards are allowed. Accounts accepted in the already validated ``signups`` count as
    existing from their signup request onwards.
    """
    accounts = union_with_accepted(
        filter_by_batch_keys(users, requests, "user_id"), signups, "user_id"
    )
    fields = LINKED_REQUESTS.field("card").fields
    reason = when(~col("has_account"), "unknown_user")
    for violation in (MISSING_VALUE, TOO_LONG):
        reason = reason.when(
            has_violation(build_field_rules(fields, [violation])), violation
        )
    validated = join_as_of_request(
        requests, accounts, ["user_id"], "has_account"
    ).withColumn("reason", reason)
    return assign_accepted_ids(validated, "payment_method_id", last_id)
