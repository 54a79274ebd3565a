"""Queries that run each operator over its full input table with production parameters.

The input folder contains the Parquet tables ``documents``, ``labels``, ``benchmark``,
``embeddings`` and ``conversations``. Large outputs, such as texts and id lists, are reported as
digests.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tierwise.llm import bpe, toxicity
from tierwise.llm.chat import render_per_speaker
from tierwise.llm.decontamination import decontaminate
from tierwise.llm.documents import read_table, text_column
from tierwise.llm.jaccard import jaccard_join
from tierwise.llm.lexical import rank_documents
from tierwise.llm.licenses import scan_licenses
from tierwise.llm.lines import drop_repeated_lines
from tierwise.llm.negatives import mine_hard_negatives
from tierwise.llm.search import top_k
from tierwise.llm.sharding import write_shards
from tierwise.llm.substrings import remove_repeated_passages
from tierwise.llm.token_files import read_token_files, write_token_files
from tierwise.llm.tokenizing import tokenize
from tierwise.llm.vectors import quantize
from tierwise.sources.scratch import new_scratch_path

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SHARDS = 256
QUERY_STRIDE = 20
NEIGHBOURS = 20
RANKED_DOCUMENTS = 20
ANCHOR_STRIDE = 100
MINING_SCALE = 256
FOLDS = 5


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    return bpe.encode_and_decode(
        _read_texts(spark, folder), load_byte_vocabulary(tokenizer_dir)
    ).select(
        "doc_id",
        "n_tokens",
        _sha256(array_join(col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate passages and return each document's word counts and cleaned text digest."""
    kept_text = coalesce("kept_text", lit(""))
    normalized_text = trim(
        regexp_replace(kept_text, r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(_read_texts(spark, folder)).select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines seen in lower-id documents and return line counts and cleaned text digests."""
    digest = _sha256(coalesce("kept_text", lit(""))).alias("kept_sha256")
    cleaned = drop_repeated_lines(_read_texts(spark, folder))
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items match."""
    return decontaminate(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_shards(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards, then read back each document's shard and size in bytes."""
    output_dir = output_dir or new_scratch_path(spark, "shards")
    sharded = write_shards(read_table(spark, folder, "documents"), output_dir, SHARDS)
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return sharded.select("doc_id", "shard", n_bytes.alias("n_bytes"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = quantize(read_table(spark, folder, "embeddings"))
    return top_k(vectors.where(col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 documents by lexical relevance for each benchmark item."""
    items = read_table(spark, folder, "benchmark")
    return rank_documents(_read_texts(spark, folder), items, RANKED_DOCUMENTS)


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Mine five positives with ten negatives each for every vector whose id is divisible by 100."""
    return build_training_triples(read_table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out of training."""
    scored = toxicity.score(
        _read_texts(spark, folder), train_toxicity_model(spark, folder)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_join(_read_texts(spark, folder))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license matches and the most restrictive license among them."""
    return scan_licenses(_read_texts(spark, folder)).select(
        "doc_id", "license", "category", size("matches").alias("n_matches"), "matches"
    )


def chat_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Render and mask each conversation once per participant."""
    return render_per_speaker(read_table(spark, folder, "conversations"))


def token_file_round_trip(
    spark: SparkSession,
    folder: str,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files, then read back each document's offset and checksum."""
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir, WORD_TOKENIZER_FILE)
    write_token_files(
        tokenize(_read_texts(spark, folder), tokenizer_path, END_ID, by_word=True),
        output_dir,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        "n_tokens",
        crc32("packed_ids").alias("ids_crc32"),
        "coded_bytes",
    )


QUERIES = (
    toxicity_scores,
    document_licenses,
    near_duplicate_classes,
    repeated_passages,
    repeated_lines,
    benchmark_overlap,
    ranked_documents,
    nearest_vectors,
    hard_negatives,
    chat_examples,
    bpe_round_trip,
    token_file_round_trip,
    document_shards,
)


def load_byte_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.read(_resolve_tokenizer_path(tokenizer_dir, BYTE_RANKS_FILE))


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train on the labelled documents in ``folder``, holding out one fifth for evaluation."""
    labels = read_table(spark, folder, "labels").where(~_is_held_out())
    return toxicity.train(_read_texts(spark, folder), labels)


def build_training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine hard negatives from labelled embeddings, using ids divisible by 100 as anchors."""
    vectors = quantize(embeddings, MINING_SCALE, keep=["label"])
    return mine_hard_negatives(
        vectors.where(col("vec_id") % ANCHOR_STRIDE == 0), vectors
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename)


def _is_held_out() -> Column:
    return (crc32(text_column("doc_id").cast("binary")) % FOLDS).eqNullSafe(0)


def _sha256(value: Column) -> Column:
    return sha2(value.cast("binary"), 256)
