"""Word sequence alignment using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return index pairs of matching words in ``text`` and ``template``, increasing in both.

    Words that occur exactly once in each sequence are candidate anchors, and the longest
    order-preserving chain of them is selected. Matches are then extended from the anchors into each
    gap. The rest of the gap is aligned the same way, since a word can be unique within a gap
    without being unique in the full sequence.
    """
    pairs = []
    gaps = [(0, 0, len(text), len(template))]
    while gaps:
        a, b, a_stop, b_stop = gaps.pop()
        has_left_anchor = b > 0
        has_right_anchor = b_stop < len(template)
        while has_left_anchor and a < a_stop and b < b_stop and text[a] == template[b]:
            pairs.append((a, b))
            a, b = a + 1, b + 1
        while has_right_anchor and a < a_stop and b < b_stop:
            if text[a_stop - 1] != template[b_stop - 1]:
                break
            a_stop, b_stop = a_stop - 1, b_stop - 1
            pairs.append((a_stop, b_stop))
        a_positions, b_positions = _unique_word_positions(
            text, a, a_stop
        ), _unique_word_positions(template, b, b_stop)
        shared = [
            (i, b_positions[word])
            for word, i in a_positions.items()
            if word in b_positions
        ]
        anchors = longest_increasing_subsequence(shared)
        if anchors:
            pairs += anchors
            starts = [(a, b), *((i + 1, j + 1) for i, j in anchors)]
            gaps += [
                (*start, *stop)
                for start, stop in zip(starts, [*anchors, (a_stop, b_stop)])
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Find a longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, piles = [], []
    for pair in pairs:
        pile_index = bisect_left(pile_tops, pair[1])
        pile_tops[pile_index : pile_index + 1] = [pair[1]]
        piles[pile_index : pile_index + 1] = [
            (pair, piles[pile_index - 1] if pile_index else None)
        ]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], start: int, stop: int
) -> dict[Hashable, int]:
    """Map each word that occurs exactly once in ``words[start:stop]`` to its index, in order."""
    counts = Counter(words[start:stop])
    return {words[i]: i for i in range(start, stop) if counts[words[i]] == 1}
