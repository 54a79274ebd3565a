"""Validation of sign-up requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from tierwise.functions.dates import day_of, too_young_to_sign_up
from tierwise.functions.text import normalize_text_key
from tierwise.operators.claims import mark_taken
from tierwise.operators.intake import with_defaults
from tierwise.operators.requests import assign_accepted_ids
from tierwise.operators.rules import (
    BAD_EMAIL,
    MISSING_VALUE,
    TOO_LONG,
    has_violation,
    build_field_rules,
)
from tierwise.sources.schemas import REQUESTS, USERS


def validate_signup_requests(
    requests: DataFrame, users: DataFrame, last_id: int
) -> DataFrame:
    """Assign each sign-up a rejection ``reason`` or the next ``user_id`` after ``last_id``.

    A nickname is taken if it exists in ``users`` or an earlier valid request asked for it.
    """
    error = when(
        too_young_to_sign_up("birth_date", day_of("requested_at")), "under_age"
    )
    for name in (MISSING_VALUE, TOO_LONG, BAD_EMAIL):
        error = error.when(
            has_violation(build_field_rules(REQUESTS.field("signup").fields, [name])),
            name,
        )
    name = normalize_text_key("nickname").alias("name")
    checked = with_defaults(requests, USERS, col("requested_at")).select(
        "*", error.alias("fault"), name
    )
    reason = coalesce("fault", when(col("taken"), "nickname_taken"))
    validated = mark_taken(checked, users.select(name)).withColumn("reason", reason)
    return assign_accepted_ids(
        validated.drop("fault", "name", "taken"), "user_id", last_id
    )
