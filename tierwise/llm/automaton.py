"""A generalised suffix automaton over the words of benchmark items.

It recognises every contiguous word sequence of every item. A *window* is an n-gram long enough to
indicate contamination by its item. States that contain a window are marked, and each state points
to its nearest marked suffix. The built automaton is stored in flat integer arrays, which serialise
compactly and load quickly.
"""

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate

_ROOT = 0


class SuffixAutomaton:
    """Finds n-grams from ``items``, which are sequences of word IDs, in other such sequences.

    ``windows[i]`` is the window size (n-gram length) for item ``i``.
    """

    def __init__(self, items: Sequence[Sequence[int]], windows: Sequence[int]):
        builder = _AutomatonBuilder()
        for item in items:
            builder.add(item)
        self._length = array("i", builder.length)
        self._link = array("i", builder.link)
        self._first_move = array("i", accumulate(map(len, builder.moves), initial=0))
        self._words = array("i")
        self._targets = array("i")
        for transitions in builder.moves:
            words = sorted(transitions)
            self._words.extend(words)
            self._targets.extend(map(transitions.get, words))

        items_by_state = defaultdict(list)
        for item_id, (item, window) in enumerate(zip(items, windows)):
            for state in set(builder.window_states(item, window)):
                items_by_state[state].append(item_id)
        mark_ids: dict[tuple[int, ...], int] = {}
        self._mark = array("i", bytes(4 * len(builder.moves)))
        self._marked_suffix = array("i", self._mark)
        for state in sorted(
            range(1, len(builder.moves)), key=builder.length.__getitem__
        ):
            if state in items_by_state:
                self._mark[state] = mark_ids.setdefault(
                    tuple(items_by_state[state]), len(mark_ids)
                )
                self._marked_suffix[state] = state
            else:
                self._marked_suffix[state] = self._marked_suffix[builder.link[state]]
        self._marks = [
            _group_by_window_size(item_ids, windows) for item_ids in mark_ids
        ]

    def windows_in(
        self, words: Sequence[int]
    ) -> Iterator[tuple[int, int, frozenset[int]]]:
        """Yield ``(start, stop, item_ids)`` for every occurrence of a window in ``words``."""
        state, match_length = _ROOT, 0
        for stop, word in enumerate(words, 1):
            while not (target := self._move(state, word)) and state != _ROOT:
                state = self._link[state]
                match_length = self._length[state]
            state = target
            match_length = match_length + 1 if target else 0
            marked_state = self._marked_suffix[state]
            while marked_state != _ROOT:
                for window, item_ids in self._marks[self._mark[marked_state]]:
                    if window <= match_length:
                        yield stop - window, stop, item_ids
                marked_state = self._marked_suffix[self._link[marked_state]]

    def _move(self, state: int, word: int) -> int:
        """Follow the transition from ``state`` on ``word``, or return the root if there is none."""
        stop = self._first_move[state + 1]
        index = bisect_left(self._words, word, self._first_move[state], stop)
        return (
            self._targets[index]
            if index < stop and self._words[index] == word
            else _ROOT
        )


class _AutomatonBuilder:
    """Builds the automaton, tracking each state's maximum length, suffix link and transitions."""

    def __init__(self):
        self.length = [0]
        self.link = [-1]
        self.moves = [{}]

    def add(self, item: Sequence[int]) -> None:
        last = _ROOT
        for word in item:
            if word in self.moves[last]:
                last = self._exact_target(last, word)
                continue
            state = last
            last = self._new_state(self.length[last] + 1, _ROOT, {})
            while state >= 0 and word not in self.moves[state]:
                self.moves[state][word] = last
                state = self.link[state]
            if state >= 0:
                self.link[last] = self._exact_target(state, word)

    def window_states(self, item: Sequence[int], window: int) -> Iterator[int]:
        """Yield the state for each n-gram of length ``window`` in a previously added item."""
        state = _ROOT
        for prefix_length, word in enumerate(item, 1):
            state = self.moves[state][word]
            while self.length[self.link[state]] >= window:
                state = self.link[state]
            if prefix_length >= window:
                yield state

    def _exact_target(self, state: int, word: int) -> int:
        """Return a transition's target, cloning it if its length exceeds ``length[state] + 1``."""
        target = self.moves[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._new_state(
            self.length[state] + 1, self.link[target], dict(self.moves[target])
        )
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        self.link[target] = clone
        return clone

    def _new_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.moves.append(transitions)
        return len(self.moves) - 1


def _group_by_window_size(
    item_ids: Sequence[int], windows: Sequence[int]
) -> list[tuple[int, frozenset[int]]]:
    sizes = {windows[i] for i in item_ids}
    return [
        (size, frozenset(i for i in item_ids if windows[i] == size)) for size in sizes
    ]
