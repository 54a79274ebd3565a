"""String helpers. Comparisons ignore case and trailing spaces, not accents or leading spaces."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    instr,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    rtrim,
    substr,
    when,
)

from tierwise.functions import ColumnOrName


def normalize_text_key(value: ColumnOrName) -> Column:
    """Lowercase and right-trim a string for use as a comparison, grouping or join key."""
    return lower(rtrim(value))


def matches(value: ColumnOrName, *options: str) -> Column:
    """Check whether ``value`` is one of ``options`` after normalization; null for null input."""
    return normalize_text_key(value).isin(
        [option.rstrip(" ").lower() for option in options]
    )


def to_canonical_value(value: ColumnOrName, allowed: Sequence[str]) -> Column:
    """Return the entry in ``allowed`` that matches ``value``, or null if there is none."""
    return coalesce(*(when(matches(value, option), option) for option in allowed))


def email_domain(email: ColumnOrName) -> Column:
    """Return the substring after the first ``@``, or the whole address if it has none."""
    return substr(email, instr(email, "@") + 1)


def is_valid_email(email: ColumnOrName) -> Column:
    """Check that an address has 1+ characters, ``@``, 2+ characters, ``.`` and 2+ characters.

    Matching the earliest valid ``@`` and dot leaves the longest remainder, so the pattern can use
    possessive quantifiers to avoid backtracking.
    """
    return regexp_like(email, lit(r"(?s)\A.[^@]*+@..[^.]*+\..."))


def words(value: ColumnOrName) -> Column:
    """Return the distinct lowercase alphanumeric tokens, or an empty array for null input."""
    text = lower(coalesce(value, lit("")))
    return array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0))
