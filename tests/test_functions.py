"""Boundary tests for the scalar functions that implement the platform's business rules."""

import re
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import lit

from tests.building import parse_timestamp, day
from tierwise.functions import dates, money, numbers, scores, text


@pytest.fixture
def value(spark):
    return (
        lambda expression: spark.range(1, numPartitions=1).select(expression).first()[0]
    )


def money_literal(amount):
    return lit(amount).cast(money.MONEY)


@pytest.mark.parametrize(
    ("price", "tax"),
    [
        ("100", "16"),
        ("4.99", "0.80"),
        ("14.99", "2.40"),
        ("-4.99", "-0.80"),
        ("0", "0"),
    ],
)
def test_tax_is_rounded_to_cents(value, price, tax):
    assert value(money.tax_on(money_literal(price))) == Decimal(tax)


def test_add_tax_propagates_null_and_does_not_overflow(value):
    assert value(money.add_tax(money_literal(None))) is None
    assert value(money.add_tax(money_literal("99999999.99"))) == Decimal("115999999.99")


@pytest.mark.parametrize(
    ("billed", "expected"),
    [
        ("499.99", "Plata"),
        ("500", "Oro"),
        ("1000", "Oro"),
        ("1000.01", "Diamante"),
        (None, "Plata"),
    ],
)
def test_income_class_boundaries(value, billed, expected):
    assert value(money.income_class(money_literal(billed))) == expected


def test_commission_and_payout_are_unrounded(value):
    amounts = {
        name: value(column)
        for name, column in money.split_payout(money_literal("5.79")).items()
    }
    assert amounts == {"commission": Decimal("1.158"), "payout": Decimal("4.632")}


@pytest.mark.parametrize(
    ("old", "new", "too_steep"),
    [
        ("1000", "1500.04", False),
        ("1000", "1500.05", True),
        ("10", "13", False),
        ("10", "20", True),
        ("0.01", "99999999.99", True),
        ("0", "99", False),
        ("-1", "99", False),
        ("10", "-5", False),
    ],
)
def test_price_increase_limit(value, old, new, too_steep):
    assert (
        value(money.exceeds_max_increase(money_literal(old), money_literal(new)))
        is too_steep
    )


def test_division_truncates_toward_zero(value):
    assert value(numbers.truncated_divide(money_literal("2"), 3, 6)) == Decimal(
        "0.666666"
    )
    assert value(numbers.truncated_divide(money_literal("-2"), 3, 6)) == Decimal(
        "-0.666666"
    )
    assert value(numbers.integer_divide(lit(-3), 2)) == -1


def test_percent_of_avoids_double_rounding(value):
    just_below_midpoint = numbers.percent_of(
        money_literal("12349999.99"), money_literal("99999999.99"), 1
    )
    assert value(just_below_midpoint) == Decimal("12.3")
    assert value(
        numbers.percent_of(money_literal("-1"), money_literal("16"), 1)
    ) == Decimal("-6.3")
    assert value(numbers.percent_of(money_literal("1"), money_literal("0"), 1)) is None


def test_age_rules_handle_leap_day_birthdays_differently(value):
    def evaluate_rule(rule, birth_date, today):
        return value(rule(lit(day(birth_date)), lit(day(today))))

    assert evaluate_rule(dates.is_minor, "2008-02-29", "2026-02-27")
    assert not evaluate_rule(dates.is_minor, "2008-02-29", "2026-02-28")
    assert evaluate_rule(dates.too_young_to_sign_up, "2012-02-29", "2025-02-28")
    assert not evaluate_rule(dates.too_young_to_sign_up, "2012-02-29", "2025-03-01")


def test_one_month_before_preserves_time_of_day_even_in_dst_gap(value):
    assert value(
        dates.one_month_before(parse_timestamp("2026-03-31 12:00"))
    ) == parse_timestamp("2026-02-28 12:00")
    assert value(
        dates.one_month_before(parse_timestamp("2026-04-08 02:30"))
    ) == parse_timestamp("2026-03-08 02:30")


def test_seniority_counts_month_boundaries_and_reputation_is_capped(value):
    today = lit(day("2026-02-01"))
    assert value(scores.seniority_months(lit(day("2026-01-31")), today)) == 1
    assert value(scores.seniority_months(lit(day("2026-04-01")), today)) == 0
    assert value(scores.seniority_months(lit(None).cast("date"), today)) == 0
    assert value(scores.reputation(lit(3), lit(4), lit(5))) == Decimal("11.9")
    assert value(scores.reputation(lit(10**15), lit(0), lit(0))) == 100


def test_text_matching_ignores_only_case_and_trailing_spaces(spark):
    spellings = ["PERÚ  ", "perú", "Peru", " Perú", "Perú\t"]
    df = spark.createDataFrame([(spelling,) for spelling in spellings], "name string")
    assert [
        row.name for row in df.where(text.matches("name", "Perú")).collect()
    ] == spellings[:2]


def test_email_validation_matches_reference_regex_on_short_strings(spark):
    candidates = [
        "".join(chars)
        for length in range(9)
        for chars in product("@.🌵\n", repeat=length)
    ]
    df = spark.createDataFrame([(email,) for email in candidates], "email string")
    valid_emails = {
        row.email for row in df.where(text.is_valid_email("email")).collect()
    }
    assert valid_emails == {
        email for email in candidates if re.fullmatch(r"(?s).+@.{2,}\..{2,}", email)
    }
