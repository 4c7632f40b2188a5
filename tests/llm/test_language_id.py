"""Tests for hierarchical language identification (family, then language) on held-out texts."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, crc32, when

from spokehouse.llm import jobs
from spokehouse.llm.language_id import fit_language_model, identify_languages
from spokehouse.llm.language_model import features_of, fit_linear_svm
from tests.llm.corpus import DOCUMENTS_SCHEMA, SYLLABLES, documents, prose, write_table
from tests.support import row_multiset, make_dataframe

LABELLED_SCHEMA = f"{DOCUMENTS_SCHEMA}, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    languages = ["en"] * 200 + list(SYLLABLES) * 30
    rows = [
        (n, prose(n, 40, language), language) for n, language in enumerate(languages)
    ]
    return make_dataframe(
        spark,
        LABELLED_SCHEMA,
        [*rows, (-1, None, "zz"), (-2, "123", "zz"), (-3, "word", None)],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, texts_per_language=25)


def test_svm_reaches_unit_margin_on_separable_data():
    examples = [features_of(prose(n, 20, "fr" if n % 2 else "es")) for n in range(40)]
    is_positive = np.arange(40) % 2 == 1
    weights = fit_linear_svm(examples, is_positive, penalty=100, epochs=200)
    margins = np.array([weights[indices] @ values for indices, values in examples])
    assert np.where(is_positive, margins, -margins).min() == pytest.approx(1, abs=0.01)


def test_related_languages_share_family_and_unlisted_language_gets_its_own(model):
    languages_by_family = {
        family: classifier.names for family, classifier in model.languages.items()
    }
    assert languages_by_family == {
        "germanic": ["de", "en"],
        "romance": ["es", "fr"],
        "xq": ["xq"],
    }


@pytest.mark.parametrize("language", SYLLABLES)
def test_predicts_language_of_short_unseen_texts(model, language):
    predictions = [
        model.predict(prose(1000 + n, 8, language).upper())[1] for n in range(50)
    ]
    assert predictions.count(language) >= 49


def test_uses_full_text_and_scores_unknown_scripts_low(spark, model):
    mixed_language_text = prose(1, 3000) + prose(2, 90_000, "es")
    texts = [None, "", "12 + 3 = ½ 😀", "только кириллица", mixed_language_text]
    rows = sorted(identify_languages(documents(spark, texts), model).collect())
    assert {row[1:] for row in rows[:3]} == {("und", "und", 0.0)}
    assert rows[3].lang_pred in SYLLABLES and 0 < rows[3].score < 0.6
    assert rows[4][1:3] == ("romance", "es") and 0.9 < rows[4].score <= 1


def test_training_is_invariant_to_row_order_and_duplicates(labelled, model):
    retrained_model = fit_language_model(
        labelled.union(labelled).repartition(5), texts_per_language=25
    )
    assert retrained_model.predict(prose(1, 3, "fr")) == model.predict(
        prose(1, 3, "fr")
    )


def test_held_out_labels_do_not_leak_into_predictions(
    spark, labelled, tmp_path_factory
):
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    mislabelled_df = labelled.withColumn(
        "lang", when(is_held_out, "zz").otherwise(col("lang"))
    )
    dfs = (labelled, mislabelled_df)
    folders = (
        write_table(tmp_path_factory.mktemp("docs"), "documents", df) for df in dfs
    )
    expected, actual = (
        row_multiset(jobs.document_languages(spark, folder)) for folder in folders
    )
    assert expected == actual
    assert all(
        row[1] == (zlib.crc32(str(row[0]).encode()) % 4 == 2) for row in expected
    )


def test_held_out_accuracy_on_sample_data(spark, samples):
    folder = str(samples / "sf0.01")
    labels_df = jobs.read_table(spark, folder, "documents")
    eval_df = (
        jobs.document_languages(spark, folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        eval_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        >= 0.98
    )


def test_rejects_too_many_distinct_labels(spark):
    docs_df = make_dataframe(
        spark, LABELLED_SCHEMA, [(n, "word", f"label{n}") for n in range(64)]
    )
    with pytest.raises(ValueError, match="2016 machines"):
        fit_language_model(docs_df)


def test_handles_zero_or_one_language_column_collisions_and_empty_input(spark):
    docs_df = make_dataframe(
        spark, f"{LABELLED_SCHEMA}, score string", [(None, "word", "en", "s")] * 2
    )
    assert fit_language_model(docs_df.limit(0)).predict("word") == ("und", "und", 0.0)
    model = fit_language_model(docs_df)
    result_df = identify_languages(docs_df, model, keep=["doc_id", "score"])
    assert row_multiset(result_df) == {(None, "germanic", "en", 1.0): 2}
    assert identify_languages(docs_df.limit(0), model).collect() == []
