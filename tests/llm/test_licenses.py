"""Tests for patience alignment and license notice detection on synthetic documents."""

import random
import re
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows, sample_export_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    read_sample_rows,
    with_clashing_columns,
)
from tests.llm.notices import NOTICES
from tierwise.llm import queries
from tierwise.llm.license_matching import TemplateMatcher
from tierwise.llm.license_templates import CATEGORIES, SPELLINGS, TEMPLATES, Template
from tierwise.llm.licenses import MIN_SCORE, find_notices, scan_licenses
from tierwise.llm.patience import align, longest_increasing_subsequence

WORD_LISTS = st.lists(st.integers(0, 9), max_size=16)


@pytest.fixture(scope="module")
def matcher():
    return TemplateMatcher(TEMPLATES, MIN_SCORE)


def detect_licenses(spark, texts, templates=TEMPLATES):
    scanned_df = scan_licenses(create_documents_df(spark, enumerate(texts)), templates)
    return [
        [match.license for match in row.matches]
        for row in scanned_df.orderBy("doc_id").collect()
    ]


def split_words(text):
    return [SPELLINGS.get(word, word) for word in re.findall("[a-z0-9]+", text.lower())]


def brute_force(text):
    """Align every template at every offset and return the licenses of the best non-overlapping matches."""
    words, candidates = split_words(text), set()
    for template_index, template in enumerate(TEMPLATES):
        required = set(split_words(template.required))
        template_words = split_words(template.text) if required <= set(words) else []
        for offset in range(-len(template_words), len(words) if template_words else 0):
            start, stop = max(offset, 0), offset + len(template_words) * 3 // 2
            pairs = align(words[start:stop], template_words)
            if len(pairs) / len(template_words) >= 0.8 and required <= {
                template_words[b] for _, b in pairs
            }:
                span = range(start + pairs[0][0], start + pairs[-1][0] + 1)
                if 2 * len(pairs) / (len(template_words) + len(span)) >= 0.8:
                    cost = len(template_words) + len(span) - 3 * len(pairs)
                    strictness = CATEGORIES.index(template.category)
                    candidates.add(
                        (cost, -strictness, template_index, span.start, span.stop)
                    )
    selected = {}
    for *_, template_index, start, stop in sorted(candidates):
        if not any(
            start < other_stop and other_start < stop
            for other_start, other_stop in selected
        ):
            selected[start, stop] = TEMPLATES[template_index].license
    return [selected[span] for span in sorted(selected)]


@given(st.lists(st.integers(0, 20), max_size=9, unique=True))
def test_patience_sorting_finds_a_longest_increasing_subsequence(values):
    actual = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert actual == sorted(actual) and tuple(actual) in combinations(
        values, len(actual)
    )
    assert not any(
        list(longer) == sorted(longer)
        for longer in combinations(values, len(actual) + 1)
    )


@given(WORD_LISTS, WORD_LISTS)
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[a] == template[b] for a, b in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))


def test_aligns_words_unique_only_within_a_gap():
    pairs = align("A x the y B z the w C".split(), "A q the r B s the t C".split())
    assert pairs == [(0, 0), (2, 2), (4, 4), (6, 6), (8, 8)]


def test_each_template_matches_only_its_own_license(spark):
    rng = random.Random(8)
    texts = [
        " ".join([*random_words(rng, 30), template.text.upper(), *random_words(rng, 9)])
        for template in TEMPLATES
    ]
    assert detect_licenses(spark, texts) == [
        [template.license] for template in TEMPLATES
    ]


def test_classifies_real_world_notices(spark):
    expected = [
        (text, name, category)
        for category, notices in NOTICES.items()
        for text, name in notices.items()
    ]
    scanned_df = scan_licenses(
        create_documents_df(spark, [(0, text) for text, *_ in expected])
    )
    assert collect_sorted_rows(scanned_df, "text", "license", "category") == sorted(
        expected
    )


def test_candidate_voting_approximates_brute_force_alignment(matcher):
    rng, texts = random.Random(12), []
    # Deliberately corrupted for this test: words are dropped, replaced and inserted.
    for notice in [text for notices in NOTICES.values() for text in notices] * 6:
        words = split_words(notice)
        for _ in range(rng.randint(1, 1 + len(words) // 5)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = random_words(
                rng, rng.randrange(3)
            )
        texts.append(" ".join([*random_words(rng, 5), *words, *random_words(rng, 5)]))
    expected = [(n, name) for n, text in enumerate(texts) for name in brute_force(text)]
    words = matcher.words(pa.array(texts))
    actual = [
        (words.text_of(alignment.first), alignment.template.license)
        for alignment in matcher.alignments(words)
    ]
    true_positives = len(set(actual) & set(expected))
    print(
        f"{true_positives} of {len(expected)} matches found, and {len(actual) - true_positives} others"
    )
    assert len(expected) > 200 and true_positives >= 0.97 * max(
        len(expected), len(actual)
    )


def test_notice_with_non_commercial_term_is_never_classified_as_open(matcher):
    rng, texts = random.Random(13), []
    for words in (template.text.split() for template in TEMPLATES):
        words.insert(
            rng.randint(1, len(words)), rng.choice(["NonCommercial", "non-commercial"])
        )
        texts.append(" ".join(words))
    strictest_categories = {
        max((match.category for match in matches), key=CATEGORIES.index, default=None)
        for matches in find_notices(pa.array(texts), matcher)
    }
    assert strictest_categories == {None, "non-commercial", "proprietary"}


def test_breaks_ties_by_strictness_then_template_order(spark):
    templates = [
        Template("Free", "permissive", "you may use this freely"),
        Template("Shared", "copyleft", "you may use this reciprocally"),
        Template("Also shared", "copyleft", "you may use this alike"),
    ]
    texts = [
        "you may use this",
        "you may use this freely",
        "you may use this very freely",
    ]
    assert detect_licenses(spark, texts, templates) == [["Shared"], ["Free"], ["Free"]]
    assert detect_licenses(spark, texts[:1], templates[::-1]) == [["Also shared"]]


def test_supports_non_latin_templates(spark):
    templates = [Template("Reserved", "proprietary", "Все права защищены")]
    assert detect_licenses(spark, ["2024. Все права  защищены."], templates) == [
        ["Reserved"]
    ]


def test_extra_words_lower_score_but_not_coverage(matcher):
    texts = [f"Released {'now ' * count}under the MIT License" for count in (0, 1)]
    metrics = [
        (matches[0].coverage, matches[0].score)
        for matches in find_notices(pa.array(texts), matcher)
    ]
    assert metrics == [(1, 1), (1, 10 / 11)]


def test_missing_words_lower_coverage(spark):
    words = next(
        template.text
        for template in TEMPLATES
        if template.text.startswith("Permission is")
    ).split()
    # Deliberately corrupted for this test.
    corrupted = " ".join(
        "blah blah" if n % 10 == 5 else word for n, word in enumerate(words)
    )
    texts = [corrupted, " ".join(words[:40]), " ".join(reversed(words))]
    rows = (
        scan_licenses(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.license for row in rows] == ["MIT", None, None]
    assert rows[0].matches[0].coverage == pytest.approx(0.9, abs=0.02)


def test_ignores_near_misses_and_detects_consecutive_notices(spark):
    texts = ["Released under the Made-up License.", "All rights", "reserved"]
    texts.append("All rights reserved. " * 3)
    assert detect_licenses(spark, texts) == [[], [], [], ["All-Rights-Reserved"] * 3]


def test_reports_character_offsets_and_strictest_license(spark):
    filler = "the ñandú under license 🙂 " * 60_000
    text = (
        f"{filler}Licensed under\nCC BY-NC 4.0. {filler}Released under the MIT License"
    )
    rows = [(None, text), (None, text), *enumerate(EDGE_CASE_TEXTS)]
    scanned_df = scan_licenses(with_clashing_columns(create_documents_df(spark, rows)))
    expected = [(None, None)] * len(EDGE_CASE_TEXTS) + [
        ("CC-BY-NC-4.0", "non-commercial")
    ] * 2
    assert collect_sorted_rows(scanned_df, "license", "category") == expected
    matched_texts = [
        text[m.start : m.stop]
        for m in scanned_df.where("doc_id IS NULL").first().matches
    ]
    assert matched_texts == [
        "Licensed under\nCC BY-NC 4.0",
        "Released under the MIT License",
    ]


def test_detects_notices_in_sample_data(spark):
    notices = {
        "GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": "All-Rights-Reserved",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "under the MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
    }
    texts = dict(read_sample_rows("sf0.01", "documents", "doc_id", "text"))
    rows = queries.document_licenses(spark, sample_export_path("sf0.01")).collect()
    assert sum(row.n_matches for row in rows) > 20
    for row in rows:
        expected = {
            name for notice, name in notices.items() if notice in texts[row.doc_id]
        }
        assert {match.license for match in row.matches} == expected
