"""Find and remove passages in training documents that overlap with benchmark items.

The items are indexed in a suffix automaton, which is broadcast. Each task streams its documents'
words through it, tracking the longest match ending at each word; the corpus is not shuffled. A
benchmark too large for one automaton is split across several, each needing its own corpus scan.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    sort_array,
)

from tierwise.llm.arrays import (
    coverage_depth,
    flatten_lists,
    to_list_array,
    find_true_runs,
)
from tierwise.llm.automaton import SuffixAutomaton
from tierwise.llm.documents import (
    ROW_KEY,
    pack_with_row_key,
    text_column,
    iter_text_batches,
    unpack_rows,
)
from tierwise.llm.tasks import with_computed_columns
from tierwise.llm.words import LETTERS_AND_DIGITS, Words
from tierwise.operators.joins import splittable_join, union_all
from tierwise.sources.scratch import materialize

MATCH_WORDS = 10
AUTOMATON_BYTES = 4 << 20

_SPANS = "array<struct<start: int, stop: int>>"


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    match_words: int = MATCH_WORDS,
    item_coverage: float = 1.0,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Add ``kept_text``: the text with passages matching ``benchmark`` (item_id, text) removed.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A shared
    sequence matches if it has at least ``match_words`` words or covers ``item_coverage`` of its
    item, so by default a shorter item must appear in full. Also adds ``n_words``, ``n_hit``,
    ``hit_spans`` as zero-based, half-open word ranges, and ``item_ids`` as sorted strings.

    Null text has no words, in either table. Text without matches is returned unchanged. Items with
    a null id match but are not listed, and duplicate items are listed once. Documents are processed
    independently, so duplicate rows are kept, and either table may be empty. Other columns pass
    through unless an output column has the same name. Long texts are not chunked and need about 10
    times their size in memory.

    Each automaton indexes up to ``automaton_bytes`` of items, or a single larger item. Only one is
    held at a time: matches from all but the last are written to the shared checkpoint directory.
    """
    if match_words < 1 or not 0 < item_coverage <= 1:
        raise ValueError(
            "match_words must be positive, and item_coverage above 0 and at most 1"
        )
    sc = documents.sparkSession.sparkContext
    batches = iter_text_batches(
        benchmark.select(text_column("item_id"), "text"), automaton_bytes
    )
    indexes = (_ItemIndex(items, match_words, item_coverage) for items in batches)
    packed = pack_with_row_key(documents)
    scan_input = packed.withColumns({"spans": lit(None).cast(_SPANS), "items": array()})
    index_bc = sc.broadcast(next(indexes))
    prior_matches = []
    for next_index in indexes:
        matches = _scan(scan_input, index_bc).where(col("n_hit") > 0)
        prior_matches.append(materialize(matches.select(*ROW_KEY, "spans", "items")))
        index_bc.destroy()
        index_bc = sc.broadcast(next_index)
    if prior_matches:
        agg_exprs = (
            flatten(collect_set(name)).alias(name) for name in ("spans", "items")
        )
        merged_matches = union_all(prior_matches).groupBy(*ROW_KEY).agg(*agg_exprs)
        scan_input = splittable_join(packed, merged_matches, ROW_KEY, "left")
    return unpack_rows(
        _scan(scan_input, index_bc),
        n_words=col("n_words"),
        n_hit=col("n_hit"),
        hit_spans=col("spans"),
        item_ids=sort_array("items"),
        kept_text=coalesce(text_column("rest"), text_column("row.text")),
    )


class _ItemIndex:
    """The vocabulary and suffix automaton for a batch of benchmark items."""

    def __init__(
        self, items: list[tuple[str | None, bytes]], match_words: int, coverage: float
    ):
        words = Words(
            pa.array([text for _, text in items], pa.large_binary()), LETTERS_AND_DIGITS
        )
        self._ids = [item_id for item_id, _ in items]
        self._vocabulary = words.strings(fold_ascii=True).unique()
        word_ids = np.split(words.places_in(self._vocabulary), words.bounds[1:])[:-1]
        windows = (
            np.ceil(np.round(words.counts * coverage, 9))
            .astype(int)
            .clip(1, match_words)
        )
        self._shortest_window = windows[words.counts > 0].min(initial=match_words)
        self._automaton = SuffixAutomaton(
            [item.tolist() for item in word_ids], windows.tolist()
        )

    def search(self, words: Words) -> tuple[np.ndarray, list[list[str]]]:
        """Return a mask of matched words and the ids of the items matched in each text."""
        word_ids = words.places_in(self._vocabulary)
        # An out-of-vocabulary word resets the automaton to its root.
        run_starts, run_stops = find_true_runs(word_ids >= 0, words.bounds)
        long_enough = run_stops - run_starts >= self._shortest_window
        run_starts = run_starts[long_enough]
        run_stops = run_stops[long_enough]
        is_match = np.zeros(len(words), bool)
        matched_items = [set() for _ in words.counts]
        for run_start, run_stop, text_idx in zip(
            run_starts.tolist(), run_stops.tolist(), words.text_of(run_starts)
        ):
            for start, stop, items in self._automaton.windows_in(
                word_ids[run_start:run_stop].tolist()
            ):
                is_match[run_start + start : run_start + stop] = True
                matched_items[text_idx].add(items)
        ids = (
            {self._ids[item] for items in groups for item in items} - {None}
            for groups in matched_items
        )
        return is_match, list(map(list, ids))


def _scan(df: DataFrame, index_bc: Broadcast) -> DataFrame:
    """Scan with one automaton and merge its matches into the existing ``spans`` and ``items``."""

    def scan_batch(texts: pa.Array, prior_spans: pa.Array) -> list:
        words = Words(texts, LETTERS_AND_DIGITS)
        is_match, item_ids = index_bc.value.search(words)
        flat_spans, span_offsets = flatten_lists(prior_spans)
        text_starts = np.repeat(words.bounds[:-1], np.diff(span_offsets))
        is_match |= (
            coverage_depth(
                *(field.to_numpy() + text_starts for field in flat_spans.flatten()),
                len(words),
            )
            > 0
        )
        starts, stops = find_true_runs(is_match, words.bounds)
        text_starts = words.bounds[words.text_of(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, stops - text_starts], ["start", "stop"]
        )
        span_lists = to_list_array(spans, np.searchsorted(starts, words.bounds))
        return [
            words.counts,
            words.count_per_text(is_match),
            span_lists,
            item_ids,
            words.without(is_match),
        ]

    output_schema = (
        f"n_words long, n_hit long, spans {_SPANS}, found array<string>, rest binary"
    )
    scanned = with_computed_columns(
        df, scan_batch, [text_column("row.text"), "spans"], output_schema
    )
    return scanned.withColumn("items", array_union("found", coalesce("items", array())))
