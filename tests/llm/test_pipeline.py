"""Tests that each pipeline stage drops or modifies only the documents it targets."""

import random

from pyspark.sql.functions import length

import corpus_pipeline
from tests.comparing import create_dataframe, collect_sorted_rows, sample_export_path
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    random_words,
    read_sample_rows,
    with_clashing_columns,
)
from tierwise.llm import bpe, queries
from tierwise.sources.scratch import materialize


def test_stages_catch_injected_cases_and_preserve_clean_documents(spark):
    rng = random.Random(11)
    data_dir = sample_export_path("sf0.01")
    clean = [" ".join(random_words(rng, 120)) for _ in range(8)]
    passage = " ".join(random_words(rng, 55))
    items = dict(read_sample_rows("sf0.01", "benchmark", "item_id", "text"))
    texts = {
        # Synthetic toxic text for this test.
        0: f"You stupid pathetic idiot, you worthless moron. {clean[0]}",
        **{1: clean[1], 2: clean[1], 3: f"{clean[1]} and more"},
        **{4: f"{clean[4]}\n{passage}", 5: f"{passage} {clean[5]}", 6: passage},
        **{7: f"{items[0]}\n{clean[7]}", 8: items[1]},
        **{
            9: None,
            10: "",
            11: " ".join(random_words(rng, 150_000)),
            None: f" {clean[2]}\n",
        },
    }
    documents_df = create_dataframe(
        spark, [*texts.items(), (1, clean[1])], "doc_id long, text string"
    )
    documents_df = with_clashing_columns(
        documents_df.withColumn("n_chars", length("text").cast("long"))
    )
    expected_changes = [
        ({0}, {}),
        ({2, 3}, {}),
        ({6}, {4: f"{clean[4]}\n", 5: clean[5]}),
        ({8}, {7: clean[7]}),
    ]
    for (name, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        input_df = documents_df
        documents_df = materialize(stage(spark, documents_df, data_dir))
        texts = {
            doc_id: text
            for doc_id, text in (texts | updated_texts).items()
            if doc_id not in dropped_ids
        }
        assert documents_df.dtypes == input_df.dtypes, name
        assert dict(collect_sorted_rows(documents_df, "doc_id", "text")) == texts, name
    for row in documents_df.collect():
        assert row.n_chars == (None if row.text is None else len(row.text))
        assert all(row[column] == f"own {column}" for column in CLASHING_COLUMNS)

    tokens_df = corpus_pipeline.STAGES[-1][1](spark, documents_df, data_dir)
    decoded = collect_sorted_rows(
        bpe.decode(tokens_df, queries.load_byte_vocabulary()), "doc_id", "decoded"
    )
    assert len(decoded) == len(texts)
    assert dict(decoded) == {
        doc_id: (text or "").encode() for doc_id, text in texts.items()
    }


def test_end_to_end_run_keeps_most_sample_documents(spark):
    input_count = len(read_sample_rows("sf0.001", "documents", "doc_id"))
    tokenized_rows = corpus_pipeline.run(spark, sample_export_path("sf0.001")).collect()
    assert 0.6 * input_count < len(tokenized_rows) < input_count
    assert all(row.n_tokens == len(row.ids) and row.lossless for row in tokenized_rows)


def test_empty_tables_pass_through_every_stage(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
