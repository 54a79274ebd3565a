"""Load preparation: default values, surrogate key assignment and id lookup by natural key."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tierwise.functions.dates import DEFAULT_AS_OF, timestamp_ntz_literal
from tierwise.operators.billing import distinct_invoices
from tierwise.operators.intake import look_up_ids, with_defaults
from tierwise.operators.ranking import number_rows
from tierwise.operators.requests import SIGNUP, get_distinct_requests
from tierwise.sources.catalog import Source, open_platform, open_requests
from tierwise.sources.schemas import USERS


def apply_defaults(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    requests: Source | None = None,
) -> DataFrame:
    """Apply column defaults to sign-up requests; a null ``registered_at`` becomes ``as_of``.

    Requests are read from ``requests`` if provided, otherwise from ``source``.
    """
    signups = get_distinct_requests(
        open_requests(spark, source, requests), SIGNUP
    ).drop("requested_at")
    flagged = signups.withColumn("defaulted", col("registered_at").isNull())
    return with_defaults(flagged, USERS, timestamp_ntz_literal(as_of))


def assign_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Renumber subscriptions and invoices from 1 in chronological order, as a reload does.

    Returns the old and new id of each invoice, and of its subscription if it exists. The ids are
    deterministic regardless of input order or file layout.
    """
    platform = open_platform(spark, source)
    subscription_order = ["start_date", "subscription_id"]
    invoice_order = ["issued_at", "invoice_id"]
    subscriptions = number_rows(
        platform.subscriptions.select(*subscription_order),
        subscription_order,
        "new_subscription_id",
    )
    invoices = distinct_invoices(platform).select(*invoice_order, "subscription_id")
    return (
        number_rows(invoices, invoice_order, "new_invoice_id")
        .join(subscriptions, "subscription_id", "left")
        .select(
            "invoice_id", "subscription_id", "new_invoice_id", "new_subscription_id"
        )
    )


def resolve_keys(
    spark: SparkSession, source: Source, requests: Source | None = None
) -> DataFrame:
    """Look up each sign-up's user id by email and label it missing, resolved or ambiguous.

    Requests are read from ``requests`` if provided, otherwise from ``source``.
    """
    platform = open_platform(spark, source)
    signups = get_distinct_requests(open_requests(spark, platform, requests), SIGNUP)
    match_count = col("match_count")
    outcome = (
        when(match_count == 0, "missing")
        .when(match_count == 1, "resolved")
        .otherwise("ambiguous")
    )
    return look_up_ids(signups, platform.users, ["email"], "user_id").select(
        "request_id", "user_id", "match_count", outcome.alias("outcome")
    )
