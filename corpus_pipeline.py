"""Corpus pipeline from raw documents to token ids: four cleaning stages, then byte-level BPE.

Each stage takes a Spark session, the output of the previous stage, and the directory containing the
``labels`` and ``benchmark`` tables. The cleaning stages preserve the input columns. Documents that
need no cleaning pass through unchanged, including those with null or empty text. See each operator
for how it handles null or duplicate ids and empty tables.

Extra columns pass through every cleaning stage unchanged, even if their names collide with an
operator's output; only ``n_chars`` is recomputed when text is removed. Each text is processed in a
single task regardless of its length, so that task needs the memory documented by the operator.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tierwise.llm import bpe, toxicity
from tierwise.llm.decontamination import decontaminate
from tierwise.llm.documents import read_table, text_column
from tierwise.llm.jaccard import drop_near_duplicates
from tierwise.llm.queries import load_byte_vocabulary, train_toxicity_model
from tierwise.llm.substrings import remove_repeated_passages
from tierwise.sources.scratch import (
    delete_materialized,
    keeps_only_result,
    releasing_shuffles,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``."""
    scored_df = toxicity.score(
        _pack_extra_columns(docs), train_toxicity_model(spark, sf_dir)
    )
    return _restore_columns(scored_df.where(col("predicted") == 0), docs)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a repeated passage, dropping documents that lose all words."""
    return _apply_kept_text(
        remove_repeated_passages(_pack_extra_columns(docs)), "n_removed", docs
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, dropping documents that lose all words."""
    decontaminated_df = decontaminate(
        _pack_extra_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _apply_kept_text(decontaminated_df, "n_hit", docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``n_tokens``, ``ids`` and whether decoding is lossless."""
    text_bytes = coalesce(text_column(), lit("")).cast("binary")
    return bpe.encode_and_decode(docs, load_byte_vocabulary()).select(
        "doc_id", "n_tokens", "ids", (col("decoded") == text_bytes).alias("lossless")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared checkpoint directory, so losing an
    executor recomputes at most part of one stage. It is deleted once the next output is written.
    """
    docs = source_df = read_table(spark, sf_dir, "documents")
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            previous_df, docs = docs, keeps_only_result(stage)(spark, docs, sf_dir)
            if previous_df is not source_df:
                delete_materialized(previous_df)
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select id and text, packing the other columns into a struct to avoid name collisions."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))


def _restore_columns(
    df: DataFrame, original_df: DataFrame, **overrides: Column
) -> DataFrame:
    """Restore the columns of ``original_df``, replacing the values of those in ``overrides``."""
    columns = {name: col("others")[name] for name in original_df.columns} | {
        "text": col("text")
    }
    return df.select(
        *(overrides.get(name, column).alias(name) for name, column in columns.items())
    )


def _apply_kept_text(
    df: DataFrame, n_removed_col: str, original_df: DataFrame
) -> DataFrame:
    """Replace text with ``kept_text``, update any ``n_chars`` and drop fully removed documents."""
    is_unchanged = col(n_removed_col) == 0
    overrides = {"text": col("kept_text")}
    if "n_chars" in original_df.columns:
        length = F.length("kept_text").cast(original_df.schema["n_chars"].dataType)
        overrides["n_chars"] = when(is_unchanged, col("others.n_chars")).otherwise(
            length
        )
    return _restore_columns(
        df.where(is_unchanged | (col(n_removed_col) < col("n_words"))),
        original_df,
        **overrides
    )
