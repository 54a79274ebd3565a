"""Tests that the compression-based toxicity classifier is accurate on held-out documents."""

import math
import random
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from tests.comparing import create_dataframe, collect_sorted_rows, sample_export_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    read_sample_rows,
    with_clashing_columns,
)
from tierwise.llm import queries, toxicity
from tierwise.llm.documents import read_table
from tierwise.llm.toxic_strings import SelectionCriteria

# Insults made up for these tests.
INSULTS = ["blatherskite", "nincompoop", "fopdoodle", "rapscallion"]
CHINESE_INSULTS = ["榆木脑瓜", "呆头笨鹅"]


def create_labels_df(spark, rows):
    return create_dataframe(spark, rows, "doc_id long, toxic int")


def random_text(rng, size, is_toxic):
    words = random_words(rng, size, 300) + rng.choices(
        INSULTS, k=is_toxic * (2 + size // 30)
    )
    return " ".join(rng.sample(words, len(words)))


def random_chinese_text(rng, size):
    """Return ``size`` random Chinese characters with no whitespace."""
    return "".join(map(chr, rng.choices(range(0x4E00, 0x5000), k=size)))


def held_out_rates(spark, make_text, count=160):
    """Train on half the texts and return the true and false positive rates on the other half."""
    rows = [(n, make_text(n % 2)) for n in range(count)]
    labels = create_labels_df(spark, [(n, n % 2) for n in range(count // 2)])
    model = toxicity.train(create_documents_df(spark, rows[: count // 2]), labels)
    scored = toxicity.score(create_documents_df(spark, rows[count // 2 :]), model)
    rates = dict(scored.groupBy(col("doc_id") % 2).avg("predicted").collect())
    return rates[1], rates[0]


def reference_score(text, model):
    dictionaries = model.dictionaries
    calibration = model.calibration
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").lower().encode())
    normalized, (left_pad, right_pad) = (
        b" " + b"".join(word + b" " for word in words),
        toxicity.MARGINS,
    )
    non_toxic_compressor, toxic_compressor = map(
        toxicity.compressor_with, (dictionaries.ordinary, dictionaries.toxic)
    )
    total_savings = 0
    for start in range(0, len(normalized), dictionaries.stride):
        window = (
            bytes(left_pad)
            + normalized[start : start + toxicity.WINDOW_BYTES]
            + bytes(right_pad)
        )
        window_savings = len(non_toxic_compressor.compress(window)) - len(
            toxic_compressor.compress(window)
        )
        total_savings += max(window_savings - calibration.threshold, 0)
        if start + toxicity.WINDOW_BYTES >= len(normalized):
            break
    savings_rate = (
        total_savings
        * (100 + calibration.prior_bytes / 16)
        / (len(normalized) - 1 + calibration.prior_bytes)
    )
    return 1 / (
        1
        + math.exp(-calibration.intercept - calibration.slope * math.sqrt(savings_rate))
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    rows = [
        (n, random_text(rng, rng.randrange(20, 200), n % 4 == 0)) for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(205)] + [(0, 1), (None, 1), (1, None)]
    rows += [rows[0], (200, None), (201, ""), (None, "no id")]
    documents = create_documents_df(spark, rows)
    labels = create_labels_df(spark, labels)
    return toxicity.train(
        with_clashing_columns(documents), with_clashing_columns(labels), 100
    )


def test_held_out_recall_and_precision_exceed_thresholds(spark):
    labels = dict(read_sample_rows("sf0.1", "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, sample_export_path("sf0.1")).collect()
    assert len(rows) == len(read_sample_rows("sf0.1", "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    outcomes = [
        (r.predicted, labels[r.doc_id])
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.85
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.95


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    export_path = sample_export_path("sf0.01")
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    labels = read_table(spark, export_path, "labels").withColumn("toxic", flipped_label)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    documents = read_table(spark, export_path, "documents").repartition(5)
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.train_toxicity_model(
        spark, str(tmp_path)
    ) == queries.train_toxicity_model(spark, export_path)


def test_scores_full_texts_and_edge_case_rows(spark, model):
    rng = random.Random(7)
    clean = [
        *EDGE_CASE_TEXTS,
        "one",
        *(random_text(rng, size, False) for size in (5, 90, 300_000)),
    ]
    toxic = [
        random_text(rng, 90, True).upper(),
        clean[-2] + " " + random_text(rng, 9000, True),
    ]
    rows = [(None, text) for text in clean] + [(1, text) for text in toxic]
    scored = toxicity.score(
        with_clashing_columns(create_documents_df(spark, rows)), model
    )
    expected = [(None, 0)] * len(clean) + [(1, 1)] * len(toxic)
    assert collect_sorted_rows(scored, "doc_id", "predicted") == expected


def test_scores_match_reference_implementation(spark, model):
    rng = random.Random(9)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, size, size % 2) for size in range(80)),
    ]
    texts += [random_chinese_text(rng, size) + INSULTS[0] for size in range(40)]
    scored = toxicity.score(create_documents_df(spark, enumerate(texts)), model)
    expected = [reference_score(text, model) for text in texts]
    assert [row.score for row in sorted(scored.collect())] == pytest.approx(
        expected, rel=1e-12
    )
    assert len(set(expected)) > 50


@pytest.mark.parametrize("characters", [400, 40_000])
def test_learns_insult_near_end_of_text_without_spaces(spark, characters):
    rng = random.Random(characters)

    def make_text(is_toxic):
        return (
            random_chinese_text(rng, characters)
            + rng.choice(CHINESE_INSULTS) * is_toxic
            + random_chinese_text(rng, 30)
        )

    recall, false_positive_rate = held_out_rates(spark, make_text, count=280)
    assert recall >= 0.9 and false_positive_rate <= 0.05


@pytest.mark.parametrize("vocabulary", [0, 300])
def test_learns_toxic_phrase_of_benign_words(spark, vocabulary):
    rng = random.Random(vocabulary)
    phrase = "go eat your hat"
    benign_words = [*phrase.split(), *"the cat sat on my old red mat".split()]
    benign_words += random_words(rng, vocabulary)

    def make_text(is_toxic):
        words = rng.choices(benign_words, k=60) + [phrase] * (2 * is_toxic)
        return " ".join(rng.sample(words, len(words)))

    recall, false_positive_rate = held_out_rates(spark, make_text, count=400)
    assert recall >= 0.9 and false_positive_rate <= 0.05


def test_selection_criteria_limit_dictionary_size(spark):
    rng = random.Random(10)
    rows = [(n, random_text(rng, 60, n % 2)) for n in range(120)]
    labels = create_labels_df(spark, [(n, n % 2) for n, _ in rows])
    criteria = SelectionCriteria(entries=1)
    model = toxicity.train(create_documents_df(spark, rows), labels, selection=criteria)
    assert any(
        model.dictionaries.toxic.strip(b"\x01 ").decode() in insult
        for insult in INSULTS
    )


def test_toxic_near_duplicates_do_not_make_benign_words_toxic(spark):
    rng = random.Random(8)
    rows = [(n, random_text(rng, 100, n % 4 == 0)) for n in range(120)]
    duplicated_text = f"{rows[0][1]} gardening weather {rows[4][1]}"
    rows += [(4 * n, f"{duplicated_text} w{n}") for n in range(30, 70)]
    labels = create_labels_df(spark, [(n, int(n % 4 == 0)) for n, _ in rows])
    dictionaries = toxicity.train(create_documents_df(spark, rows), labels).dictionaries
    assert b"fopdoodle" in dictionaries.toxic and b"gardening" not in dictionaries.toxic


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_predicts_non_toxic_when_a_training_class_is_missing(spark, labels):
    documents = create_documents_df(spark, [(1, " ".join(INSULTS)), (2, "")])
    scored = toxicity.score(
        documents, toxicity.train(documents, create_labels_df(spark, labels))
    )
    assert collect_sorted_rows(scored, "predicted") == [(0,), (0,)]


def test_compresses_only_windows_with_potential_savings(monkeypatch):
    dictionaries = toxicity.Dictionaries.of(
        {insult.encode() for insult in INSULTS}, {b"doodle"}
    )
    window_counts = []
    original_fn = toxicity._compressed_sizes
    monkeypatch.setattr(
        toxicity,
        "_compressed_sizes",
        lambda *args: window_counts.append(len(args[0])) or original_fn(*args),
    )
    benign_text = "a doodle of a garden " * 2000
    savings, _ = dictionaries.savings(
        pa.array([benign_text, f"{benign_text} fopdoodle {benign_text}"])
    )
    assert savings[0, 0] == 0 < savings[1, 0]
    assert sum(window_counts) <= 4
