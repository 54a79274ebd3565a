"""Deduplicate lines across documents to remove boilerplate such as menus, footers and disclaimers.

Lines are shuffled only as 128-bit hashes. These are range-partitioned and sorted by hash, document
and position, so a task can keep each line's first document and mark all later ones in a single
pass. A very common line can span partitions like any other, and a small aggregation over the
partition boundaries finds its first document overall. The result is a compressed bitmap per
document rather than its text.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    replace,
    size,
    struct,
    when,
    zeroifnull,
)

from tierwise.llm import bitmaps
from tierwise.llm.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    to_python_list,
)
from tierwise.llm.documents import ROW_KEY, pack_with_row_key, text_column, unpack_rows
from tierwise.llm.tasks import map_partitions, map_chunks, with_computed_columns
from tierwise.operators.joins import (
    split_by_keys,
    splittable_join,
    union_all,
    with_group_totals,
)
from tierwise.sources.scratch import keeps_only_result, materialize, releasing_shuffles

MIN_KEY_LENGTH = 10

# Each line occurrence is a matrix column of these fields, which also define the sort order.
_HASH = ["high", "low"]
_HOLDER = ["no_id", "row_id"]
_OCCURRENCE_COLUMNS = [*_HASH, *_HOLDER, "line", "row_hash"]
_OF_HASH = slice(len(_HASH))
_OF_HOLDER = slice(len(_HASH + _HOLDER))
_VERDICT_SCHEMA = ", ".join(
    f"{name} long" for name in (*_OCCURRENCE_COLUMNS, "verdict")
)

# Verdict codes. Each document has one end marker row, at the position after its last line.
_OPEN, _DROPPED, _END = range(3)


def drop_repeated_lines(
    documents: DataFrame, shortest_key: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Drop lines that also occur under a lower id; add ``kept_text``, ``n_lines``, ``n_dropped``.

    Texts are split on line feeds and rejoined with them. Lines are compared by a normalized key,
    with ASCII whitespace trimmed and A to Z lowercased. Lines whose key has fewer than
    ``shortest_key`` characters are always kept, as are all repeats within a line's first document.

    A null or empty text counts as one empty line, and a text with no dropped lines is unchanged.
    Rows that share an id are one document, so duplicate rows are preserved and not deduplicated
    against each other. Null ids sort last. Empty input gives an empty result. Other columns pass
    through unless their names collide with the new ones. Even a very long text is processed in one
    piece, using about 5 times its size in memory plus a few hundred bytes per line.
    """
    return apply_keep_bitmaps(documents, compute_keep_bitmaps(documents, shortest_key))


def compute_keep_bitmaps(
    documents: DataFrame, shortest_key: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Materialize the bitmaps for :func:`drop_repeated_lines`, one row per distinct id and text.

    Each row has the ``doc_id``, a ``row_hash`` that distinguishes texts with the same id,
    ``n_lines``, ``n_dropped``, and ``keep``: a flag per line, compressed by
    :mod:`tierwise.llm.bitmaps`.
    """
    with releasing_shuffles(documents.sparkSession):
        return _build_keep_bitmaps(pack_with_row_key(documents), shortest_key)


def apply_keep_bitmaps(documents: DataFrame, bitmaps_df: DataFrame) -> DataFrame:
    """Filter each document's lines using the materialized output of :func:`compute_keep_bitmaps`.

    Documents without a bitmap are unchanged. Documents with no dropped lines are not shuffled.
    """
    drops_df = bitmaps_df.where(col("n_dropped") > 0).select(
        coalesce("doc_id", lit(0)).alias("row_id"), "row_hash", "n_dropped", "keep"
    )
    candidates_df, unchanged_df = split_by_keys(
        pack_with_row_key(documents), drops_df, ["row_id"]
    )
    text = text_column("row.text")
    text_to_filter = when(col("keep").isNotNull(), text).cast("binary")
    joined_df = splittable_join(candidates_df, drops_df, ROW_KEY, "left")
    filtered_df = with_computed_columns(
        joined_df, _filter_lines, [text_to_filter, "keep"], "rest binary"
    )
    n_line_feeds = octet_length(text) - octet_length(replace(text, lit("\n")))
    return unpack_rows(
        filtered_df.unionByName(unchanged_df, allowMissingColumns=True),
        n_lines=zeroifnull(n_line_feeds).cast("long") + 1,
        n_dropped=zeroifnull("n_dropped"),
        kept_text=coalesce(text_column("rest"), text),
    )


@keeps_only_result
def _build_keep_bitmaps(rows: DataFrame, shortest_key: int) -> DataFrame:
    no_id = col("row.doc_id").isNull().cast("long").alias("no_id")
    texts_df = rows.select(no_id, *ROW_KEY, text_column("row.text").alias("text"))
    hashed_df = materialize(
        map_chunks(
            texts_df,
            partial(_hash_lines, shortest=shortest_key),
            _VERDICT_SCHEMA,
            "text",
        )
    )
    is_unresolved = col("verdict") == _OPEN
    sorted_df = (
        hashed_df.where(is_unresolved)
        .select(*_OCCURRENCE_COLUMNS)
        .repartitionByRange(*_OCCURRENCE_COLUMNS)
        .sortWithinPartitions(*_OCCURRENCE_COLUMNS)
    )
    verdicts_df = materialize(
        map_partitions(sorted_df, _deduplicate_sorted_range, _VERDICT_SCHEMA)
    )
    doc_key = struct(*_HOLDER)
    boundaries_df = with_group_totals(
        verdicts_df.where(is_unresolved), _HASH, F.min(doc_key).alias("first")
    )
    boundary_duplicates_df = boundaries_df.where(doc_key > col("first")).drop("first")
    drops_df = (
        union_all(
            [
                hashed_df.where(~is_unresolved),
                verdicts_df.where(~is_unresolved),
                boundary_duplicates_df,
            ]
        )
        .groupBy(when(col("no_id") == 0, col("row_id")).alias("doc_id"), "row_hash")
        .agg(F.max("line").alias("n_lines"), collect_set("line").alias("marked"))
        .withColumn("dropped", array_remove("marked", col("n_lines")))
    )
    n_dropped = size("dropped").cast("long").alias("n_dropped")
    encoded_df = with_computed_columns(
        drops_df, _encode_bitmaps, ["n_lines", "dropped"], "keep binary"
    )
    return encoded_df.select("doc_id", "row_hash", "n_lines", n_dropped, "keep")


def _hash_lines(piece: pa.RecordBatch, shortest: int) -> np.ndarray:
    """Return the hashed line occurrences and document end markers of a batch.

    Only occurrences in a line's first document within the batch remain unresolved.
    """
    lines, offsets = flatten_lists(pc.split_pattern(piece["text"].fill_null(""), "\n"))
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
    line_idx = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= shortest)
    digests = map(
        xxhash.xxh3_128_digest,
        to_python_list(keys.take(line_idx).cast(pa.large_binary())),
    )
    hashes = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    no_id, row_id, row_hash = (piece[name].to_numpy() for name in ("no_id", *ROW_KEY))
    doc_idx = np.searchsorted(offsets, line_idx, "right") - 1
    occurrences = np.vstack(
        [
            hashes,
            no_id[doc_idx],
            row_id[doc_idx],
            line_idx - offsets[doc_idx],
            row_hash[doc_idx],
        ]
    )
    occurrences = occurrences[:, np.lexsort(occurrences[::-1])]
    occurrences = occurrences[:, _differs_from_previous(occurrences)]
    is_duplicate = _is_in_later_document(occurrences, _hash_group_starts(occurrences))
    zero_hashes = np.zeros((len(_HASH), len(piece)), np.int64)
    end_markers = np.vstack([zero_hashes, no_id, row_id, np.diff(offsets), row_hash])
    return np.hstack(
        [
            _append_verdicts(occurrences, np.where(is_duplicate, _DROPPED, _OPEN)),
            _append_verdicts(end_markers, _END),
        ]
    )


def _deduplicate_sorted_range(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Mark occurrences outside each line's first document in a sorted partition as dropped.

    The partition boundaries are left unresolved: the first line may also occur in an earlier
    partition, and the last line in a later one.
    """
    partition_first = group_first = None
    for batch in batches:
        occurrences = np.array([column.to_numpy() for column in batch.columns])
        if partition_first is None:
            partition_first = group_first = occurrences[:, :1]
        yield _append_verdicts(
            occurrences[:, (occurrences == partition_first)[_OF_HOLDER].all(axis=0)],
            _OPEN,
        )
        occurrences = np.hstack([group_first, occurrences])
        group_starts = _hash_group_starts(occurrences)
        yield _append_verdicts(
            occurrences[:, _is_in_later_document(occurrences, group_starts)], _DROPPED
        )
        group_first = occurrences[:, group_starts[-1:]]
    if group_first is not None:
        yield _append_verdicts(group_first, _OPEN)


def _differs_from_previous(columns: np.ndarray) -> np.ndarray:
    differs = np.ones(columns.shape[1], bool)
    differs[1:] = (columns[:, 1:] != columns[:, :-1]).any(axis=0)
    return differs


def _hash_group_starts(occurrences: np.ndarray) -> np.ndarray:
    """Return the start index of each occurrence's hash group. The input must be sorted."""
    is_group_start = _differs_from_previous(occurrences[_OF_HASH])
    return np.flatnonzero(is_group_start)[np.cumsum(is_group_start) - 1]


def _is_in_later_document(
    occurrences: np.ndarray, group_starts: np.ndarray
) -> np.ndarray:
    return (occurrences[_OF_HOLDER] != occurrences[_OF_HOLDER, group_starts]).any(
        axis=0
    )


def _append_verdicts(occurrences: np.ndarray, verdicts: int | np.ndarray) -> np.ndarray:
    return np.vstack([occurrences, np.broadcast_to(verdicts, occurrences.shape[1])])


def _encode_bitmaps(n_lines: pa.Array, dropped: pa.Array) -> list:
    dropped_lines, dropped_offsets = flatten_lists(dropped)
    offsets = lengths_to_offsets(n_lines.to_numpy())
    keep = np.ones(offsets[-1], bool)
    keep[
        dropped_lines.to_numpy() + np.repeat(offsets[:-1], np.diff(dropped_offsets))
    ] = False
    return [bitmaps.compress(keep, offsets)]


def _filter_lines(texts: pa.Array, compressed: pa.Array) -> list:
    keep, offsets = bitmaps.decompress(compressed)
    lines = pc.split_pattern(texts.cast(pa.large_binary()), "\n").flatten()
    kept_lines = to_list_array(lines.filter(keep), lengths_to_offsets(keep)[offsets])
    joined = pc.binary_join(kept_lines, pa.scalar(b"\n", pa.large_binary()))
    return [pc.if_else(compressed.is_valid(), joined, None)]
