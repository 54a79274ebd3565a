"""Read and write token ids, Huffman-coded by their corpus-wide frequencies.

Directory layout:

- ``documents/``: Parquet files sorted by ascending ``doc_id``. Each row has a document's encoded
  ``bits``, ``checkpoints``, ``n_tokens``, ``file`` and token ``offset`` within that file. They are
  written by Spark's native writer, so a lost executor leaves no partial files.
- ``manifest.json``: the code lengths (which determine the canonical code), the block size, and the
  global offset of each file's first token. It is written last and marks the directory as complete.

The ids are materialized once, so counting and sorting them does not repeat tokenization.
"""

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    length,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from tierwise.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    batch_slices,
)
from tierwise.llm.huffman import HuffmanCode, compute_code_lengths
from tierwise.llm.tasks import map_partitions, with_computed_columns
from tierwise.llm.tokenizing import unpack_ids
from tierwise.sources.files import SharedPath
from tierwise.sources.scratch import materialize, releasing_shuffles, scratch_scope

CODE_BITS = 18
BLOCK_IDS = 256

_DOCUMENTS_SCHEMA = "doc_id long, n_tokens long, file int, offset long, bits binary, checkpoints array<long>"
_IDS_PER_CHUNK = 1 << 16


def write_token_files(
    tokens: DataFrame,
    path: str,
    max_code_bits: int = CODE_BITS,
    block_size: int = BLOCK_IDS,
) -> None:
    """Write tokenized documents (``doc_id``, ``packed_ids``, ``n_tokens``) to a new directory.

    Codes are at most ``max_code_bits`` long, and each block of ``block_size`` ids in a document can
    be decoded independently. Rows are sorted by ``doc_id`` (nulls last), then by content hash.
    Duplicate rows are preserved and other columns are ignored. Empty input produces a directory
    that reads back as empty. Even a very long document is one row, encoded by a single task.
    """
    spark = tokens.sparkSession
    root = SharedPath(tokens.sparkSession, path)
    with scratch_scope(), releasing_shuffles(spark):
        staged_df = materialize(
            tokens.select(
                col("doc_id").cast("long"),
                coalesce("n_tokens", lit(0)).cast("long").alias("n_tokens"),
                "packed_ids",
                xxhash64("packed_ids").alias("content"),
                monotonically_increasing_id().alias("copy"),
            )
        )
        code = HuffmanCode(
            compute_code_lengths(_count_token_ids(staged_df), max_code_bits), block_size
        )
        sort_keys = [asc_nulls_last("doc_id"), "content", "copy"]
        sorted_df = staged_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        _encode_documents(sorted_df, code).write.parquet(
            str(root / "documents"), compression="none"
        )

    tokens_by_file = dict(
        _read_documents(root).groupBy("file").sum("n_tokens").collect()
    )
    file_sizes = [
        tokens_by_file.get(file, 0)
        for file in range(max(tokens_by_file, default=0) + 1)
    ]
    manifest = {
        "block_ids": block_size,
        "file_starts": lengths_to_offsets(np.array(file_sizes)).tolist(),
        "code_lengths": code.lengths.tolist(),
    }
    (root / "manifest.json").publish_text(json.dumps(manifest))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens``, ``packed_ids`` and ``coded_bytes``.

    ``start`` is the total token count of all preceding documents. Ids are packed as little-endian
    unsigned 32-bit integers.
    """
    root = SharedPath(spark, path)
    manifest = json.loads((root / "manifest.json").read_text())
    code = HuffmanCode(manifest["code_lengths"], manifest["block_ids"])
    metadata_bc = spark.sparkContext.broadcast(
        (code, np.array(manifest["file_starts"]))
    )

    def decode(
        counts: pa.Array, bits: pa.Array, checkpoints: pa.Array, files: pa.Array
    ) -> tuple:
        code, file_starts = metadata_bc.value
        (data, byte_offsets), counts = flatten_bytes(bits), counts.to_numpy()
        bit_offsets, block_offsets = flatten_lists(checkpoints)
        n_blocks = np.diff(block_offsets)
        bit_offsets = bit_offsets.to_numpy() + np.repeat(
            8 * byte_offsets[:-1], n_blocks
        )
        remaining = (
            np.repeat(counts, n_blocks)
            - concat_ranges(np.zeros_like(n_blocks), n_blocks) * code.block_ids
        )
        ids = code.decode_blocks(
            data, bit_offsets, np.minimum(remaining, code.block_ids)
        )
        return (
            to_binary_array(ids.astype("<u4"), lengths_to_offsets(counts)),
            file_starts[files.to_numpy()],
        )

    input_cols = ["n_tokens", "bits", "checkpoints", "file"]
    output_schema = "packed_ids binary, file_start long"
    return with_computed_columns(
        _read_documents(root), decode, input_cols, output_schema
    ).select(
        "doc_id",
        (col("file_start") + col("offset")).alias("start"),
        "n_tokens",
        "packed_ids",
        length("bits").cast("long").alias("coded_bytes"),
    )


def _read_documents(root: SharedPath) -> DataFrame:
    return root.spark.read.schema(_DOCUMENTS_SCHEMA).parquet(str(root / "documents"))


def _count_token_ids(tokens: DataFrame) -> np.ndarray:
    """Count each token id. Each task emits, and the driver collects, at most one row per id."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        counts = np.zeros(0, np.int64)
        for _, ids, _ in _unpack_batches(batches):
            updated_counts = np.bincount(ids, minlength=len(counts))
            updated_counts[: len(counts)] += counts
            counts = updated_counts
        yield np.flatnonzero(counts), counts[counts > 0]

    packed = tokens.select("packed_ids", "n_tokens")
    partial_counts = map_partitions(packed, count_partition, "id long, uses long")
    totals = partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    ids = totals["id"].to_numpy()
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals["uses"].to_numpy()
    return counts


def _encode_documents(sorted_df: DataFrame, code: HuffmanCode) -> DataFrame:
    """Huffman-encode documents into the storage schema. Each partition becomes one file."""
    code_bc = sorted_df.sparkSession.sparkContext.broadcast(code)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        tokens_written = 0
        for chunk, ids, offsets in _unpack_batches(batches):
            bits, checkpoints = code_bc.value.encode(ids, offsets)
            metadata = chunk.select(["doc_id", "n_tokens", "file"]).columns
            yield *metadata, tokens_written + offsets[:-1], to_binary_array(
                *bits
            ), to_list_array(*checkpoints)
            tokens_written += len(ids)

    file_id = spark_partition_id().alias("file")
    with_file_id = sorted_df.select("doc_id", "n_tokens", "packed_ids", file_id)
    return map_partitions(with_file_id, encode_partition, _DOCUMENTS_SCHEMA)


def _unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield small chunks of rows, each with its flattened token ids and per-row offsets."""
    for batch in batches:
        counts = batch["n_tokens"].to_numpy()
        for rows in batch_slices(counts, _IDS_PER_CHUNK):
            chunk = batch[rows]
            yield chunk, unpack_ids(
                chunk["packed_ids"], counts[rows]
            ), lengths_to_offsets(counts[rows])
