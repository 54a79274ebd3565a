"""Tests that queries return the same rows after recovering from lost shuffle output."""

import pytest

from tests.comparing import sample_export_path
from tests.losing import MULTI_WAVE_CONF, assert_recovers_from_shuffle_loss
from tierwise.llm import queries

SHUFFLE_JOBS = [
    queries.near_duplicate_classes,
    queries.repeated_passages,
    queries.repeated_lines,
    queries.ranked_documents,
    queries.nearest_vectors,
    queries.hard_negatives,
    queries.token_file_round_trip,
    queries.document_shards,
]


@pytest.mark.parametrize("query", SHUFFLE_JOBS)
def test_query_recovers_from_shuffle_loss(spark, configure, query):
    configure(MULTI_WAVE_CONF)
    assert_recovers_from_shuffle_loss(
        spark, lambda: query(spark, sample_export_path("sf0.001"))
    )
