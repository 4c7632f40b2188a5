"""The packed sequences reflect the filtering and redaction of every pipeline stage."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from spokehouse.llm.jobs import BYTE_TOKENIZER
from tests.llm.corpus import DOCUMENTS_SCHEMA, edited, library, prose, write_table
from tests.support import row_multiset, make_dataframe

DOCUMENTS_WITH_METADATA_SCHEMA = (
    f"{DOCUMENTS_SCHEMA}, lang string, source string, n_chars long"
)


def test_keeps_clean_documents_and_drops_or_redacts_the_rest(spark, tmp_path):
    languages = ["en", "de", "fr", "es"] * 10
    clean_texts = {
        n: prose(n, 1500 if n == 7 else 120, language)
        for n, language in enumerate(languages)
    }
    # This is a fake password used only for testing.
    text_with_secret = f"{prose(50, 80)} password = 'q8Zr2Lx9Vb4N'"
    dirty_texts = [
        None,
        "",
        "12345 !!!",
        "только кириллица",
        clean_texts[0],
        edited(clean_texts[1], 1, 1),
        text_with_secret,
    ]
    rows = [
        (n, text, languages[n], "web", len(text)) for n, text in clean_texts.items()
    ]
    rows += [
        (100 + n, text, None, None, None) for n, text in enumerate(dirty_texts)
    ] + rows[2:3]
    docs_df = make_dataframe(spark, DOCUMENTS_WITH_METADATA_SCHEMA, rows).withColumns(
        {"score": lit("s"), "redacted": lit(1)}
    )
    stages_dir = tmp_path / "stages"
    chunks_df = corpus_pipeline.run(
        spark, write_table(tmp_path, "documents", docs_df), str(stages_dir)
    )

    doc_tokens = {}
    for row in chunks_df.orderBy("piece").collect():
        doc_tokens.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.token_ids, "<u4").tolist()
        )
    expected = clean_texts | {106: text_with_secret.replace("q8Zr2Lx9Vb4N", "<SECRET>")}
    assert {
        n: library(BYTE_TOKENIZER).decode(tokens[:-1])
        for n, tokens in doc_tokens.items()
    } == expected

    outputs = [
        spark.read.parquet(str(stages_dir / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [output.count() for output in outputs] == [44, 41, 41]
    assert all(output.dtypes == docs_df.dtypes for output in outputs)
    assert outputs[-1].filter("n_chars = length(text) AND score = 's'").count() == 41


@pytest.mark.parametrize(
    "name, staying",
    [
        ("language_id", [None, 3, 3, 4]),
        ("near_dedup", [None, 1, 3, 4]),
        ("secret_scan", [None, 1, 2, 3, 3, 4]),
        ("packing", [None, 1, 2, 3, 3, *[4] * 49]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, staying):
    rows = [
        (None, "word"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, " a" * 100_000),
    ]
    docs_df = make_dataframe(
        spark,
        DOCUMENTS_WITH_METADATA_SCHEMA,
        [(*row, None, None, None) for row in rows],
    )
    colliding_columns = (
        "value _0 lang_pred kept root secrets length offset token_ids a.b".split()
    )
    docs_df = docs_df.withColumns(dict.fromkeys(colliding_columns, lit(1)))

    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")

    assert row_multiset(result_df.select("doc_id")) == row_multiset(
        (doc_id,) for doc_id in staying
    )
    assert name == "packing" or (
        result_df.columns == docs_df.columns
        and row_multiset(result_df) <= row_multiset(docs_df)
    )


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    data_dir = write_table(
        tmp_path, "documents", make_dataframe(spark, DOCUMENTS_WITH_METADATA_SCHEMA, [])
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
