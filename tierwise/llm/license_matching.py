"""Match license templates against texts by word-level alignment.

Each bigram that a text shares with a template votes for the template's start position. Only windows
with enough votes are aligned, which also keeps words locally unique even if a long document repeats
them elsewhere. Scoring penalizes both template words that are missing from the text and extra words
inserted within the matched span.
"""

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tierwise.llm.arrays import to_python_list, concat_ranges
from tierwise.llm.license_templates import CATEGORIES, SPELLINGS, Template
from tierwise.llm.patience import align
from tierwise.llm.words import Words


class Alignment(NamedTuple):
    """A match of ``aligned`` of a template's ``length`` words, spanning ``[first, after)``."""

    template: Template
    length: int
    aligned: int
    first: int
    after: int

    @property
    def coverage(self) -> float:
        return self.aligned / self.length

    @property
    def score(self) -> float:
        """The fraction of words aligned across the template and the span (Dice coefficient)."""
        return 2 * self.aligned / (self.length + self.after - self.first)

    @property
    def margin(self) -> int:
        """The number of aligned words minus the unaligned words in the template and the span."""
        return 3 * self.aligned - self.length - (self.after - self.first)


class TemplateMatcher:
    """Match texts against templates encoded as token ids.

    A word is a run of ASCII letters and digits, so notices are found regardless of the surrounding
    punctuation or script. Letters from other scripts count only if a template is written in them.
    """

    def __init__(self, templates: Sequence[Template], min_score: float):
        self.templates = templates
        self._minimum = min_score
        non_ascii_words = re.findall(
            r"\b[^\W\x00-\x7F]+\b", " ".join(template.text for template in templates)
        )
        word_bytes = set(
            "".join([string.ascii_letters, string.digits, *non_ascii_words]).encode()
        )
        self._word_bytes = bytes(byte in word_bytes for byte in range(256))
        tokenized_templates = self._spelled([template.text for template in templates])
        if (
            not 0.5 < min_score <= 1
            or min(map(len, tokenized_templates), default=2) < 2
        ):
            raise ValueError(
                "Needs 0.5 < minimum <= 1, and templates of two words or more"
            )

        aliases = {
            variant.encode(): canonical.encode()
            for variant, canonical in SPELLINGS.items()
        }
        vocabulary = sorted({*aliases, *aliases.values()}.union(*tokenized_templates))
        word_to_index = {word: index for index, word in enumerate(vocabulary)}
        word_to_id = {
            word: word_to_index[aliases.get(word, word)] for word in vocabulary
        }
        self._vocabulary = pa.array(vocabulary, pa.large_binary())
        self._numbers = np.array([*word_to_id.values(), -1])
        self._wordings = [
            [word_to_id[word] for word in tokens] for tokens in tokenized_templates
        ]
        required = self._spelled([template.required for template in templates])
        self._required = [{word_to_id[word] for word in words} for words in required]

    def words(self, texts: pa.Array) -> Words:
        return Words(texts, self._word_bytes)

    def alignments(self, words: Words) -> list[Alignment]:
        """Return alignments in text order, keeping the highest margin where they overlap.

        Ties go to the stricter category, then the earlier template, then the earlier position.
        """
        token_ids = self._numbers[words.places_in(self._vocabulary)]
        candidates = {
            (
                -alignment.margin,
                -CATEGORIES.index(alignment.template.category),
                template_idx,
                alignment.first,
            ): alignment
            for template_idx, start, stop in self.stretches(words, token_ids)
            if (
                alignment := self._align(
                    template_idx, token_ids[start:stop].tolist(), start
                )
            )
        }
        is_covered = np.zeros(len(words), bool)
        selected = []
        for alignment in map(candidates.get, sorted(candidates)):
            if not is_covered[alignment.first : alignment.after].any():
                is_covered[alignment.first : alignment.after] = True
                selected.append(alignment)
        return sorted(selected, key=lambda alignment: alignment.first)

    def stretches(
        self, words: Words, token_ids: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (template index, start, stop) windows with all required words and enough votes."""
        can_end_bigram = np.append(token_ids >= 0, False)
        known_positions = np.flatnonzero(can_end_bigram)
        can_end_bigram[words.bounds] = False
        bigram_starts = known_positions[can_end_bigram[known_positions + 1]]
        word_index = _Places(token_ids[known_positions], known_positions)
        bigram_index = _Places(
            token_ids[bigram_starts] << 32 | token_ids[bigram_starts + 1], bigram_starts
        )
        present_ids = set(
            np.flatnonzero(np.bincount(token_ids[known_positions])).tolist()
        )
        for template_idx, required_ids in enumerate(self._required):
            if required_ids <= present_ids:
                starts, stops = self._voted(
                    np.array(self._wordings[template_idx]), bigram_index, words
                )
                for positions in map(
                    word_index.of, required_ids if len(starts) else ()
                ):
                    contains_word = np.searchsorted(
                        positions, starts
                    ) < np.searchsorted(positions, stops)
                    starts, stops = starts[contains_word], stops[contains_word]
                yield from (
                    (template_idx, *span)
                    for span in set(zip(starts.tolist(), stops.tolist()))
                )

    def _voted(
        self, template_tokens: np.ndarray, bigram_index: "_Places", words: Words
    ) -> tuple[np.ndarray, ...]:
        """Return candidate windows of 1.5 template lengths, padded on either end for insertions."""
        positions, offsets = bigram_index.of_each(
            template_tokens[:-1] << 32 | template_tokens[1:]
        )
        order = np.argsort(positions - offsets)
        padding = len(template_tokens) // 2
        origins = (positions - offsets)[order]
        votes = np.searchsorted(origins, origins + padding, "right") - np.arange(
            len(origins)
        )
        # A missing word breaks two bigrams. Insertions may break half of the remaining ones.
        has_enough_votes = votes >= (self._minimum - 0.5) * (len(template_tokens) - 1)
        origins = origins[has_enough_votes] - [[0], [padding]]
        text_ids = words.text_of(positions[order][has_enough_votes])
        starts = np.maximum(origins, words.bounds[text_ids])
        stops = np.minimum(
            origins + len(template_tokens) + padding, words.bounds[text_ids + 1]
        )
        return starts.ravel(), stops.ravel()

    def _align(
        self, template_idx: int, window: list[int], start: int
    ) -> Alignment | None:
        template_tokens = self._wordings[template_idx]
        required_ids = self._required[template_idx]
        pairs = align(window, template_tokens) if required_ids.issubset(window) else []
        if not pairs or not required_ids <= {
            template_tokens[position] for _, position in pairs
        }:
            return None
        span = start + pairs[0][0], start + pairs[-1][0] + 1
        alignment = Alignment(
            self.templates[template_idx], len(template_tokens), len(pairs), *span
        )
        return (
            alignment
            if min(alignment.coverage, alignment.score) >= self._minimum
            else None
        )

    def _spelled(self, texts: list[str]) -> list[list[bytes]]:
        words = self.words(pa.array(texts, pa.string()))
        tokens = to_python_list(words.strings(fold_ascii=True))
        return [
            tokens[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
        ]


class _Places:
    """An inverted index from each value to its positions, in ascending order."""

    def __init__(self, values: np.ndarray, positions: np.ndarray):
        order = np.argsort(values, kind="stable")
        self._values = values[order]
        self._positions = positions[order]

    def of(self, value: int) -> np.ndarray:
        return self._positions[
            slice(*np.searchsorted(self._values, [value, value + 1]))
        ]

    def of_each(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matching positions and, for each one, its index into ``values``."""
        starts = np.searchsorted(self._values, values)
        counts = np.searchsorted(self._values, values, "right") - starts
        return self._positions[concat_ranges(starts, counts)], np.repeat(
            np.arange(len(values)), counts
        )
