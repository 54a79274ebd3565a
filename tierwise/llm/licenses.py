"""Detect license notices anywhere in a document using patience alignment against templates.

:mod:`tierwise.llm.license_matching` finds the template alignments. Each alignment is then checked
against its context, since a few words in or next to a notice can restrict or negate it. No shuffle
is needed, and only the templates are broadcast.
"""

import re
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, lit, struct, transform

from tierwise.llm.documents import text_column
from tierwise.llm.license_matching import Alignment, TemplateMatcher
from tierwise.llm.license_templates import (
    CATEGORIES,
    COPYLEFT,
    PROPRIETARY,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    Template,
)
from tierwise.llm.tasks import with_computed_columns
from tierwise.llm.words import Words

MIN_SCORE = 0.8
RESERVATION_MAX_DISTANCE = 200

_MATCH_SCHEMA = (
    "struct<license: string, category: string, coverage: double, score: double,"
    " start: long, stop: long, binding: boolean>"
)
_CONTEXT_WORDS = 4
_NEGATION_PATTERN = re.compile(
    rb"(\bnot|n't|\bnever|\bno longer)( +\w+){0,2} +\Z", re.IGNORECASE
)
_NEGATION_LOOKBACK_BYTES = 48


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = MIN_SCORE,
    reservation_max_distance: int = RESERVATION_MAX_DISTANCE,
) -> DataFrame:
    """Add the license ``matches`` of each text, and its strictest ``license`` and ``category``.

    A match has a license, its category, and zero-based ``start`` and ``stop`` character offsets.
    Its ``coverage`` is the fraction of template words that align, and its ``score`` also accounts
    for the text's unaligned words. Both must be at least ``min_score``, with all required words
    aligned. Case, punctuation and line breaks are ignored. Among overlapping matches, the one with
    the highest count of aligned minus unaligned words is kept; ties go to the stricter match, then
    to the earlier template.

    Restrictive wording in or next to a notice makes it stricter, as in ``MIT WITH NonCommercial``.
    A free license negated in the same sentence does not match. "All rights reserved" is not
    ``binding``, and so cannot be the strictest, if a license grant follows within
    ``reservation_max_distance`` words or the text has an SPDX line. Among equally strict matches,
    the longest is chosen.

    A text without a match, such as a null or empty one, gets an empty list and nulls. Rows are
    processed independently, so duplicates are preserved and empty input gives an empty result.
    Other columns pass through unless their names collide with the new ones. Even a very long text
    is processed in one piece, using about 10 times its size in memory.
    """
    matcher = documents.sparkSession.sparkContext.broadcast(
        TemplateMatcher(templates, min_score)
    )
    scanned_df = with_computed_columns(
        documents,
        lambda texts: [find_notices(texts, matcher.value, reservation_max_distance)],
        [text_column()],
        f"matches array<{_MATCH_SCHEMA}>",
    )
    binding_matches = F.filter("matches", lambda match: match["binding"])
    strictest = array_max(transform(binding_matches, _strictness_sort_key))
    return scanned_df.withColumns(
        {name: strictest[name] for name in ("license", "category")}
    )


class Match(NamedTuple):
    license: str
    category: str
    coverage: float
    score: float
    start: int
    stop: int
    binding: bool


def find_notices(
    texts: pa.Array,
    matcher: TemplateMatcher,
    reservation_max_distance: int = RESERVATION_MAX_DISTANCE,
) -> list[list[Match]]:
    """Return the license matches of each text, ordered by position."""
    words = matcher.words(texts)
    continuation_offsets = np.flatnonzero((words.data & 0xC0) == 0x80)
    matches = [[] for _ in words.counts]
    for text_idx, alignments in groupby(
        matcher.alignments(words), lambda a: words.text_of(a.first)
    ):
        context = _Context(words, text_idx)
        notices = [
            alignment for alignment in alignments if not context.voids(alignment)
        ]
        # A notice's context is bounded by the adjacent notices.
        context_starts = [words.bounds[text_idx], *(notice.after for notice in notices)]
        context_stops = [
            *(notice.first for notice in notices[1:]),
            words.bounds[text_idx + 1],
        ]
        binding = _compute_binding_flags(notices, reservation_max_distance)
        for notice, context_range, is_binding in zip(
            notices, map(range, context_starts, context_stops), binding
        ):
            start = words.starts[notice.first]
            stop = words.stops[notice.after - 1]
            byte_offsets = np.array([words.text_offsets[text_idx], start, stop])
            text_start, start, stop = (
                byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            ).tolist()
            match_fields = (
                notice.coverage,
                notice.score,
                start - text_start,
                stop - text_start,
            )
            matches[text_idx].append(
                Match(
                    *context.terms_of(notice, context_range), *match_fields, is_binding
                )
            )
    return matches


class _Context:
    """Checks the words surrounding the alignments in a single text."""

    def __init__(self, words: Words, text: int):
        self._words = words
        self._origin = words.text_offsets[text]
        self._first, self._after = words.bounds[text : text + 2]

    def voids(self, alignment: Alignment) -> bool:
        """Return whether forbidden words occur nearby or the sentence negates a free license."""
        if self._has_around(
            alignment.template.forbidden, alignment.first, alignment.after
        ):
            return True
        start = self._words.starts[alignment.first]
        prefix = self._words.data[
            max(start - _NEGATION_LOOKBACK_BYTES, self._origin) : start
        ].tobytes()
        is_free = CATEGORIES.index(alignment.template.category) <= CATEGORIES.index(
            COPYLEFT
        )
        return is_free and _NEGATION_PATTERN.search(prefix) is not None

    def terms_of(self, alignment: Alignment, context_range: range) -> tuple[str, str]:
        """Return the license and category, applying restrictions found in ``context_range``."""
        template, restrictions = alignment.template, {}
        for rule in template.restrictions:
            if CATEGORIES.index(rule.category) > CATEGORIES.index(template.category):
                start = alignment.first - rule.reach
                stop = alignment.after + rule.reach
                nearby_text = self._between(
                    max(start, context_range.start), min(stop, context_range.stop)
                )
                if _contains_pattern(
                    rule.pattern, nearby_text
                ) and not self._has_around(rule.unless, start, stop):
                    restrictions[rule.name] = rule.category
        category = max(
            [template.category, *restrictions.values()], key=CATEGORIES.index
        )
        return " WITH ".join([template.license, *restrictions]), category

    def _has_around(self, pattern: str | None, start: int, stop: int) -> bool:
        return bool(pattern) and _contains_pattern(
            pattern, self._between(start - _CONTEXT_WORDS, stop + _CONTEXT_WORDS)
        )

    def _between(self, start: int, stop: int) -> str:
        span = slice(max(start, self._first), min(stop, self._after))
        words = self._words
        tokens = (
            words.data[a:b].tobytes()
            for a, b in zip(words.starts[span], words.stops[span])
        )
        return b" ".join(tokens).lower().decode(errors="replace")


def _contains_pattern(pattern: str, words: str) -> bool:
    return re.search(rf"\b({pattern})\b", words) is not None


def _compute_binding_flags(notices: list[Alignment], max_distance: int) -> list[bool]:
    """Return whether each notice is binding.

    "All rights reserved" is part of a copyright line, so a license grant overrides it.
    """
    has_document_license = any(notice.template.covers_text for notice in notices)
    next_grant_start, binding = np.inf, []
    for notice in reversed(notices):
        is_overridden = (
            has_document_license or next_grant_start - notice.after <= max_distance
        )
        binding.append(
            notice.template.license != ALL_RIGHTS_RESERVED or not is_overridden
        )
        if notice.template.category != PROPRIETARY:
            next_grant_start = notice.first
    return binding[::-1]


def _strictness_sort_key(match: Column) -> Column:
    return struct(
        array_position(lit(list(CATEGORIES)), match["category"]).alias("strictness"),
        (match["stop"] - match["start"]).alias("length"),
        *(match[name].alias(name) for name in ("license", "category")),
    )
