"""Per-section token counts match a reference loop over the tokenizer library's offsets."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spokehouse.llm import jobs
from spokehouse.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from spokehouse.llm.token_counts import (
    count_tokens_by_section,
    concat_fields,
    split_paragraphs,
)
from spokehouse.llm.vocabulary import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    library,
    encode_with_reference,
    prose,
    write_table,
)
from tests.support import row_multiset, make_dataframe, get_physical_plan

SECTIONED_DOCUMENTS_SCHEMA = (
    "doc_id long, text string, sections array<struct<name: string, length: long>>"
)


def count(df, sections=None, **options):
    sections = col("sections") if sections is None else sections
    return count_tokens_by_section(
        df, get_tokenizer_path(BYTE_TOKENIZER), sections, **options
    )


def reference_section_token_counts(text, lengths, rule):
    section_by_char = [
        index for index, length in enumerate(lengths) for _ in range(length)
    ]
    token_counts = Counter()
    crossing_counts = Counter()
    for start, end in (
        library(BYTE_TOKENIZER).encode(text, add_special_tokens=False).offsets
    ):
        overlaps = Counter(section_by_char[start:end])
        section_by_rule = {"first": min(overlaps), "last": max(overlaps)}
        assigned_section = section_by_rule.get(rule, overlaps.most_common(1)[0][0])
        token_counts[assigned_section] += 1
        crossing_counts[assigned_section] += len(overlaps) > 1
    return [
        (index, token_counts[index], crossing_counts[index])
        for index in range(len(lengths))
    ]


@pytest.mark.parametrize("rule", ["largest_overlap", "first", "last"])
def test_random_section_counts_match_reference(spark, rule):
    rng, rows, expected = random.Random(1), [], []
    for doc_id, text in enumerate(
        [*filter(None, EDGE_CASE_TEXTS), prose(1, 300, "de")]
    ):
        boundaries = sorted(rng.choices(range(len(text) + 1), k=len(text) // 3))
        lengths = [
            end - start
            for start, end in zip([0, *boundaries], [*boundaries, len(text)])
        ]
        rows.append((doc_id, text, [("part", length) for length in lengths]))
        expected += [
            (doc_id, *counts)
            for counts in reference_section_token_counts(text, lengths, rule)
        ]
    counts_df = count(
        make_dataframe(spark, SECTIONED_DOCUMENTS_SCHEMA, rows).coalesce(2), rule=rule
    )
    assert row_multiset(
        counts_df.select("doc_id", "section_no", "n_tokens", "n_crossing")
    ) == row_multiset(expected)


def test_handles_missing_invalid_and_mismatched_section_lengths(spark):
    rows = [
        (1, "one two", None),
        (2, "one two", [("a", 3)]),
        (3, "one two", [("a", None), None, ("b", -4), ("c", 2**62), ("d", 2**62)]),
        (None, None, []),
        (None, None, []),
    ]
    counts_df = count(
        make_dataframe(spark, SECTIONED_DOCUMENTS_SCHEMA, rows).coalesce(1)
    )
    assert [tuple(row)[:6] for row in counts_df.collect()] == [
        (1, 0, None, 0, 7, 2),
        (2, 0, "a", 0, 3, 1),
        (2, 1, None, 3, 7, 1),
        (3, 0, "a", 0, 0, 0),
        (3, 1, None, 0, 0, 0),
        (3, 2, "b", 0, 0, 0),
        (3, 3, "c", 0, 7, 2),
        (3, 4, "d", 7, 7, 0),
        (None, 0, None, 0, 0, 0),
        (None, 0, None, 0, 0, 0),
    ]


def test_token_spanning_two_fields_is_counted_once(spark):
    df = make_dataframe(
        spark, "doc_id long, start string, end string", [(1, "the inter", "net")]
    )
    text, sections = concat_fields(["start", "end"], separator="")
    counts_df = count(df.withColumn("text", text), sections, keep=df.columns).dropna()
    assert row_multiset(
        counts_df.select("section", "n_tokens", "n_crossing")
    ) == row_multiset([("start", 2, 1), ("end", 0, 0)])


def test_paragraph_counts_sum_to_document_total(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "One. Two\nthree\n\nfour",
        prose(1, 30_000).replace("ly ", ".\n"),
    ]
    counts_df = jobs.section_token_counts(
        spark, write_table(tmp_path, "documents", documents(spark, texts))
    )
    assert "Exchange" not in get_physical_plan(counts_df)
    totals_df = counts_df.groupBy("doc_id", "doc_tokens").agg(
        F.sum("n_tokens"), F.max("end")
    )
    expected_counts = [
        len(encode_with_reference(BYTE_TOKENIZER, text)) for text in texts
    ]
    assert row_multiset(totals_df) == row_multiset(
        (n, expected_counts[n], expected_counts[n], len(text or ""))
        for n, text in enumerate(texts)
    )
    short_doc_df = counts_df.filter(col("doc_id") == len(EDGE_CASE_TEXTS)).select(
        "section", "end"
    )
    assert row_multiset(short_doc_df) == row_multiset(
        [("lead", 5), ("body", 9), ("body", 15), ("body", 16), ("body", 20)]
    )


def test_handles_empty_input_and_rejects_invalid_options(spark):
    empty_df = documents(spark, [])
    assert count(empty_df, split_paragraphs()).collect() == []
    with pytest.raises(ValueError, match="rule must be"):
        count(empty_df, split_paragraphs(), rule="middle")
    with pytest.raises(ValueError, match="no exact spans"):
        count_tokens_by_section(
            empty_df, get_tokenizer_path(WORD_TOKENIZER), split_paragraphs()
        )
