"""Shared fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest

from tests.comparing import sample_export_path
from tests.llm.corpora import TABLES


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for table in TABLES:
        schema = pq.read_schema(f"{sample_export_path('sf0.001')}/{table}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{table}.parquet")
    return str(corpus_dir)
