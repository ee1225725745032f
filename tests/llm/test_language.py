"""Tests for language identification on held-out texts, using synthetic languages."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rostermill.llm import jobs, language
from rostermill.llm.language import fit_languages, identify_languages
from tests.llm.corpus import (
    SYLLABLES,
    make_df,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows

LABELLED_SCHEMA = "text string, lang string"
PREDICTION_COLUMNS = ("lang_pred", "score", "rejected")


@pytest.fixture(scope="module")
def training(spark):
    """Build training data where one label covers two scripts and the other has 10% label noise."""
    rng = random.Random(1)
    lang_label_pairs = (
        [("north", "both")] * 60 + [("east", "both")] * 60 + [("south", "south")] * 135
    )
    rows = [
        (generate_text(rng, rng.randint(5, 200), lang), label)
        for lang, label in lang_label_pairs
    ]
    rows += [(generate_text(rng, 100, "north"), "south") for _ in range(15)]
    rows += [(None, "south"), ("123", "digits"), ("qqq", None), *[rows[0]] * 50]
    return make_df(spark, rows, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return fit_languages(training)


def predict_languages(spark, model, texts):
    return sorted(identify_languages(make_documents_df(spark, texts), model).collect())


def test_identifies_and_accepts_unseen_texts_of_any_length(spark, model):
    rng = random.Random(2)
    cases = [
        (lang, word_count)
        for lang in SYLLABLES
        for word_count in (4, 10, 100, 1000, 150_000)
    ]
    rows = predict_languages(
        spark,
        model,
        [generate_text(rng, word_count, lang).upper() for lang, word_count in cases],
    )
    assert [row.lang_pred for row in rows] == ["both"] * 5 + ["south"] * 5 + [
        "both"
    ] * 5
    assert all(0 < row.score <= 1 and not row.rejected for row in rows)
    assert (
        set(model.languages) == {"both", "south"} and model.languages.count("both") > 1
    )
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-3)


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    rng = random.Random(3)
    [row] = predict_languages(
        spark, model, [f"{generate_text(rng, 40, 'north')} {generate_text(rng, 5000)}"]
    )
    assert row.lang_pred == "south"


def test_rejects_unknown_languages_and_marks_texts_without_letters_undetermined(
    spark, model
):
    unknown_lang_texts = [
        "the weather this week is wet with high winds everywhere",
        "试验文字 " * 30,
    ]
    rows = predict_languages(
        spark, model, [*unknown_lang_texts, None, "", "12 + 3 = 15 ½!"]
    )
    assert all(row.rejected for row in rows)
    assert all(row.lang_pred in model.languages for row in rows[:2])
    assert [(row.lang_pred, row.score) for row in rows[2:]] == [("und", 0)] * 3


def test_sample_is_bounded_and_independent_of_partitioning(training, many_partitions):
    training_dfs = (training, training.repartition(7))
    baseline_model, repartitioned_model = (
        fit_languages(df, sample_per_language=20) for df in training_dfs
    )
    assert np.array_equal(baseline_model.centroids, repartitioned_model.centroids)
    assert baseline_model.idf.max() == pytest.approx(np.log(1 + 2 * 20) + 1)


def test_fit_raises_on_too_many_labels(training, monkeypatch):
    monkeypatch.setattr(language, "MAX_CENTROIDS", 4)
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_languages(training)


def test_empty_model_preserves_rows_and_predicts_undetermined(spark):
    empty_model = fit_languages(make_df(spark, [], LABELLED_SCHEMA))
    docs_df = make_df(
        spark, [("words", "old")] * 2 + [(None, "old")], "text string, score string"
    )
    expected = [("und", 0.0, False)] * 2 + [("und", 0.0, True)]
    assert_same_rows(
        identify_languages(docs_df, empty_model).select(*PREDICTION_COLUMNS), expected
    )
    assert identify_languages(make_documents_df(spark, []), empty_model).collect() == []


def test_predicts_held_out_documents_without_label_leakage(
    spark, sample_data, tmp_path
):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(sample_data, "documents")
    }
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    docs_df = jobs.read_corpus_table(spark, sample_data, "documents")
    masked_lang = F.when(F.col("doc_id").isin(held_out_ids), "leak").otherwise(
        F.col("lang")
    )
    docs_df.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    rows = jobs.document_languages(spark, str(tmp_path)).filter("held_out").collect()
    assert sorted(row.doc_id for row in rows) == held_out_ids
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in rows]) > 0.98
    assert np.mean([row.rejected for row in rows]) < 0.01
