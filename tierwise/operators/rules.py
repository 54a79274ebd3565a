"""Field-level validation rules from the table schemas, as column expressions."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, length, lit, substring, when

from tierwise.functions.text import to_canonical_value, is_valid_email, matches
from tierwise.sources.schemas import LOOKUP_COLUMNS, LOOKUP_KINDS, LOOKUPS, Field, Table

MISSING_VALUE = "missing_value"
TOO_LONG = "too_long"
OUT_OF_RANGE = "out_of_range"
NEGATIVE_AMOUNT = "negative_amount"
NOT_ALLOWED = "not_allowed"
BAD_EMAIL = "bad_email"
ALL_VIOLATIONS = (
    MISSING_VALUE,
    TOO_LONG,
    OUT_OF_RANGE,
    NEGATIVE_AMOUNT,
    NOT_ALLOWED,
    BAD_EMAIL,
)


@dataclass(frozen=True)
class Rule:
    """A validation rule for the field at ``path``.

    ``fault`` is the violation type, ``broken`` is true for rows that violate the rule, and
    ``found`` is the observed value to report. A null violates only the ``MISSING_VALUE`` rule.
    """

    fault: str
    path: str
    broken: Column
    found: Column

    def only_if(self, condition: Column) -> "Rule":
        return replace(self, broken=condition & self.broken)


def build_table_rules(
    table: Table, violation_types: Sequence[str] = ALL_VIOLATIONS
) -> list[Rule]:
    """Build a table's rules for the given violation types. Lookup rules depend on the row's kind."""
    if table != LOOKUPS:
        return build_field_rules(table.fields, violation_types)
    is_unknown_kind = ~coalesce(col("kind").isin(*LOOKUP_KINDS), lit(False))
    rules = [
        rule.only_if(is_unknown_kind)
        for rule in build_field_rules(table.fields, violation_types)
    ]
    for kind, target in LOOKUP_KINDS.items():
        fields = [
            replace(field, name=name)
            for field, name in zip(target.fields, LOOKUP_COLUMNS)
        ]
        rules += [
            rule.only_if(col("kind") == kind)
            for rule in build_field_rules(fields, violation_types)
        ]
    return rules


def build_field_rules(
    fields: Iterable[Field], violation_types: Sequence[str], prefix: str = ""
) -> list[Rule]:
    """Build field rules for the given violation types, including fields of non-null structs."""
    rules = []
    for field in fields:
        path = prefix + field.name
        rules += _build_value_rules(field, path, violation_types)
        nested_rules = build_field_rules(field.fields, violation_types, f"{path}.")
        rules += [rule.only_if(col(path).isNotNull()) for rule in nested_rules]
    return rules


def has_violation(rules: Iterable[Rule]) -> Column:
    """Return true if a row violates any of the rules, otherwise false or null."""
    return reduce(or_, (rule.broken for rule in rules))


def first_violation(rules: Iterable[Rule]) -> Column:
    """Return the first violated rule as ``fault:path``, or null if there is none."""
    return coalesce(*(when(rule.broken, f"{rule.fault}:{rule.path}") for rule in rules))


def normalize_field(field: Field, prefix: str = "") -> Column:
    """Normalize a valid value for storage: use its canonical spelling or truncate to max length."""
    value = col(prefix + field.name)
    if field.allowed:
        value = to_canonical_value(value, field.allowed)
    elif field.max_length:
        value = substring(value, 1, field.max_length)
    return value.cast(field.type).alias(field.name)


def _build_value_rules(
    field: Field, path: str, violation_types: Sequence[str]
) -> Iterator[Rule]:
    if MISSING_VALUE in violation_types and not field.optional:
        yield Rule(MISSING_VALUE, path, isnull(path), col(path))
    if TOO_LONG in violation_types and field.max_length:
        yield Rule(TOO_LONG, path, length(path) > field.max_length, length(path))
    if OUT_OF_RANGE in violation_types and field.bounds:
        yield Rule(OUT_OF_RANGE, path, ~col(path).between(*field.bounds), col(path))
    if NEGATIVE_AMOUNT in violation_types and field.non_negative:
        yield Rule(NEGATIVE_AMOUNT, path, col(path) < 0, col(path))
    if NOT_ALLOWED in violation_types and field.allowed:
        yield Rule(NOT_ALLOWED, path, ~matches(path, *field.allowed), col(path))
    if BAD_EMAIL in violation_types and field.is_email:
        yield Rule(BAD_EMAIL, path, ~is_valid_email(path), col(path))
