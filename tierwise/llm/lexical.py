"""Rank documents against text queries with integer BM25 scores.

A score is the inner product of a query's term weights and a document's *impacts*: its saturated,
length-normalized term frequencies. Each block of queries is broadcast, and one scan counts the
query terms in each document. These counts provide the corpus statistics. Each task then sorts its
impact vectors by norm and searches them in buckets, so only its top k per query are shuffled.
"""

import math
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, length, monotonically_increasing_id

from tierwise.llm.arrays import to_binary_array, flatten_bytes
from tierwise.llm.documents import text_column, iter_text_batches
from tierwise.llm.norm_buckets import TopKSearch, SparseVectors
from tierwise.llm.tasks import (
    ResultTable,
    broadcasting,
    map_partitions,
    with_computed_columns,
)
from tierwise.llm.words import LETTERS_AND_DIGITS, Words
from tierwise.operators.ranking import top_per_group
from tierwise.sources.scratch import materialize, scratch_scope

BLOCK_BYTES = 1 << 20

_ENTRY = np.dtype([("coordinate", "<u4"), ("value", "<u4")])


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: saturation (k1) in tenths and length normalization (b) in percent."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("Needs k1_tenths >= 0 and 0 <= b_percent <= 100")

    def weight(self, doc_freq: int, num_docs: int) -> int:
        """Return a term's inverse document frequency, in thousandths."""
        return math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))

    def impacts(
        self,
        term_counts: SparseVectors,
        doc_lengths: np.ndarray,
        num_docs: int,
        total_terms: int,
    ) -> SparseVectors:
        """Return saturated, length-normalized term frequencies, in millionths."""
        relative_lengths = (
            doc_lengths.astype(object) * (self.b_percent * num_docs) // total_terms
        ).astype(np.int64)
        damping = (
            self.k1_tenths
            * (100 - self.b_percent + relative_lengths)[term_counts.holders()]
        )
        term_freqs = term_counts.values.astype(np.int64)
        values = 1_000_000_000 * term_freqs // (1000 * term_freqs + damping)
        return SparseVectors(term_counts.coordinates, values, term_counts.bounds)


def rank_documents(
    documents: DataFrame,
    items: DataFrame,
    k: int,
    scoring: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the top ``k`` documents with a positive score for each of ``items`` (item_id, text).

    Returns ``item_id``, a 1-based ``rank``, ``doc_id`` and ``score``; ties go to the lower id.
    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    score is the exact sum of weight times impact over the item's terms, including repeats.

    Null or empty texts have no terms: such documents are ignored, and such items return no rows.
    Documents with a null id count toward the statistics but are never returned; items with a null
    id are handled normally. Duplicate rows count separately in both tables. Either table may be
    empty, and other columns are ignored. Very long texts are processed whole, using about 10 times
    their size in memory.

    Items are batched into blocks of at most ``block_bytes`` (or one larger item), one scan each.
    """
    if k < 1:
        raise ValueError("k must be positive")
    texts = documents.select(col("doc_id").cast("long"), text_column().alias("text"))
    surrogate_key = monotonically_increasing_id().alias("item")
    items = materialize(
        items.select(surrogate_key, "item_id", text_column().alias("text"))
    )
    results = ResultTable(
        documents.sparkSession, "item long, rank int, doc_id long, score long"
    )
    for block in filter(
        None, iter_text_batches(items.select("item", "text"), block_bytes)
    ):
        _search_block(texts, block, k, scoring, results)
    rankings = results.read().join(items.select("item", "item_id"), "item")
    return rankings.select("item_id", "rank", "doc_id", "score")


@scratch_scope()
def _search_block(
    texts: DataFrame,
    block: list[tuple[int, bytes]],
    k: int,
    scoring: Bm25,
    found: ResultTable,
) -> None:
    spark, (item_keys, item_texts) = texts.sparkSession, zip(*block)
    words = Words(pa.array(item_texts, pa.large_binary()), LETTERS_AND_DIGITS)
    vocabulary = words.strings(fold_ascii=True).unique()
    with broadcasting(spark, vocabulary) as broadcast:
        doc_term_counts = materialize(_count_terms(texts, broadcast))
    num_docs, total_terms = doc_term_counts.agg(count("*"), F.sum("size")).first()
    doc_freqs = _holders(doc_term_counts, len(vocabulary)).tolist()
    weights = np.array(
        [scoring.weight(doc_freq, num_docs) for doc_freq in doc_freqs], np.int64
    )
    query_term_counts = _build_term_vectors(words, vocabulary)
    values = query_term_counts.values * weights[query_term_counts.coordinates]
    queries = np.array(item_keys), SparseVectors(
        query_term_counts.coordinates, values, query_term_counts.bounds
    )

    def compute_impacts(term_counts: pa.Array, doc_lengths: pa.Array) -> tuple:
        impacts = scoring.impacts(
            _unpack_vectors(term_counts), doc_lengths.to_numpy(), num_docs, total_terms
        )
        return _pack_vectors(impacts), impacts.lengths()

    candidates = doc_term_counts.where(
        col("doc_id").isNotNull() & (length("counts") > 0)
    )
    output_schema = "vector binary, length double"
    vectors = with_computed_columns(
        candidates, compute_impacts, ["counts", "size"], output_schema
    )
    sorted_vectors = vectors.select("doc_id", "vector", "length").sortWithinPartitions(
        desc("length")
    )
    with broadcasting(spark, queries) as broadcast:
        search = partial(
            _search_partition, queries=broadcast, dimensions=len(vocabulary), k=k
        )
        partition_top_k = map_partitions(
            sorted_vectors, search, "item long, doc_id long, score long"
        )
        found.add(
            top_per_group(partition_top_k, ["item"], [desc("score"), "doc_id"], k)
        )


def _count_terms(texts: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Return the total term count (``size``) and vocabulary ``counts`` of documents with terms."""

    def count_batch(batch: pa.Array) -> tuple:
        words = Words(batch, LETTERS_AND_DIGITS)
        return words.counts, _pack_vectors(_build_term_vectors(words, vocabulary.value))

    doc_term_counts = with_computed_columns(
        texts, count_batch, ["text"], "size long, counts binary"
    )
    return doc_term_counts.where(col("size") > 0).drop("text")


def _build_term_vectors(words: Words, vocabulary: pa.Array) -> SparseVectors:
    term_ids = words.places_in(vocabulary)
    text_ids = np.arange(len(words.counts) + 1)
    text_term_keys = np.repeat(text_ids[:-1] << 32, words.counts) | term_ids
    unique_keys, counts = np.unique(text_term_keys[term_ids >= 0], return_counts=True)
    return SparseVectors(
        unique_keys & 0xFFFFFFFF, counts, np.searchsorted(unique_keys, text_ids << 32)
    )


def _holders(doc_term_counts: DataFrame, dimensions: int) -> np.ndarray:
    """Compute document frequencies, pre-aggregating to one row per term in each task."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        doc_freqs = np.zeros(dimensions, np.int64)
        for batch in batches:
            doc_freqs += np.bincount(
                _unpack_vectors(batch["counts"]).coordinates, minlength=dimensions
            )
        yield np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]

    partial_counts = map_partitions(
        doc_term_counts.select("counts"), count_partition, "term long, holders long"
    )
    totals = (
        partial_counts.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_freqs = np.zeros(dimensions, np.int64)
    doc_freqs[totals["term"].to_numpy()] = totals["holders"].to_numpy()
    return doc_freqs


def _search_partition(
    batches: Iterable[pa.RecordBatch], queries: Broadcast, dimensions: int, k: int
) -> Iterator[tuple]:
    item_keys, query_vectors = queries.value
    doc_batches = (
        (batch["doc_id"].to_numpy(), _unpack_vectors(batch["vector"]))
        for batch in batches
    )
    query_indices, doc_ids, scores = TopKSearch(query_vectors, dimensions, k).run(
        doc_batches
    )
    # Drain any pruned batches: Spark only reuses a worker that has consumed all its input.
    deque(batches, maxlen=0)
    yield item_keys[query_indices], doc_ids, scores


def _pack_vectors(vectors: SparseVectors) -> pa.Array:
    entries = np.empty(len(vectors.values), _ENTRY)
    entries["coordinate"], entries["value"] = vectors.coordinates, vectors.values
    return to_binary_array(entries.view(np.uint64), vectors.bounds)


def _unpack_vectors(packed: pa.Array) -> SparseVectors:
    data, offsets = flatten_bytes(packed)
    entries = data.view(_ENTRY)
    return SparseVectors(
        entries["coordinate"], entries["value"], offsets // _ENTRY.itemsize
    )
