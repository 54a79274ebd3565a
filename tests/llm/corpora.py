"""Helpers and data for building small test corpora. All texts are synthetic."""

import hashlib
import os
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import create_dataframe, sample_export_path

TABLES = ("documents", "labels", "benchmark", "embeddings", "conversations")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Leading and   trailing\n\nspace  ",
    "it's we'LL 12345 3.14 !!! ... <|endoftext|>",
    "naïve Ångström ΟΔΟΣ İstanbul straße 日本語のテキスト 🙂👍🏽",
    "e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x",
    "no\xa0break\N{EM SPACE}em\x85next\x1cfile\x00nul\N{ZERO WIDTH NO-BREAK SPACE}mark",
]

# Names that collide with the operators' output or intermediate columns.
CLASHING_COLUMNS = """
    ids n_tokens decoded n_words n_removed kept_text n_hit item_ids shard slot class_id n_links node
    rank score predicted matches license packed_ids row row_id row_hash spans size count first
    others vector query part offset mask start n_lines n_dropped keep line rest item length window
""".split()


def tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def read_sample_rows(scale: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a generated sample table as row tuples."""
    arrow_table = pq.read_table(
        Path(sample_export_path(scale)) / f"{table}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Sample ``count`` synthetic words from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_dataframe(spark, rows, "doc_id long, text string").repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CLASHING_COLUMNS})


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
