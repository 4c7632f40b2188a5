"""Tests for secret detection, strength scoring and redaction. All credentials here are fake."""

import hashlib
import random
import re
from functools import cache

import pytest

from spokehouse.llm import jobs
from spokehouse.llm.guess_cost import GuessModel
from spokehouse.llm.secret_scan import scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    documents,
    prose,
    write_table,
)
from tests.support import row_multiset, make_dataframe

scanner = cache(jobs.production_scanner)


def reference_spans(text):
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    assignments = re.finditer(assignment_regex, text, re.I | re.A)
    spans = [(*m.span(), "assign", 8) for m in assignments if len(m[2]) >= 8]
    spans += [(*m.span(), "access", 16) for m in re.finditer("AKIA[A-Z0-9]+", text)]
    spans += [(*m.span(), "hex", 32) for m in re.finditer("[0-9a-f]+", text)]
    sorted_spans = sorted(spans, key=lambda span: span[0])
    return [
        f"{kind}:{start}:{end}"
        for start, end, kind, min_len in sorted_spans
        if end - start >= min_len
    ]


@pytest.mark.parametrize(
    "value, kinds",
    [
        ("Dragon", ["word"]),
        ("M0nk3y14.07.1989", ["word", "date"]),
        ("sunshine2019#", ["word", "date", "brute_force"]),
        ("zxcvbnm,./", ["keyboard_walk"]),
        ("x7Qx7Qx7Qx7Qadmin", ["repeat", "word"]),
        ("T9v#Lq2&Zp", ["brute_force"]),
        ("", []),
    ],
)
def test_segments_values_into_expected_patterns(value, kinds):
    assert [segment.kind for segment in GuessModel().guess(value).segments] == kinds


@pytest.mark.parametrize("seed", range(20))
def test_segmentation_has_minimum_cost(seed):
    parts = [
        "key",
        "1999",
        "aaaa",
        "asdf",
        "#",
        "Q7",
        "me",
        "root",
        "12",
        "pass",
        "word",
    ]
    value = "".join(random.Random(seed).choices(parts, k=4))
    model = GuessModel()
    patterns = list(model.patterns(value))

    @cache
    def min_cost(start):
        steps = [(end, end - start) for end in range(start + 1, len(value) + 1)]
        steps += [(match.end, match.cost) for match in patterns if match.start == start]
        return min((cost + 0.3 + min_cost(end) for end, cost in steps), default=-0.3)

    guess = model.guess(value)
    assert guess.cost == pytest.approx(min_cost(0))
    assert (
        "".join(value[segment.start : segment.end] for segment in guess.segments)
        == value
    )


@pytest.mark.parametrize(
    "text, found",
    [
        ("db_pwd = 'Summer2019!'", [("weak", "Summer2019!")]),
        ("the password is hunter2, sorry", [("weak", "hunter2")]),
        ("PASS: qwerty", [("weak", "qwerty")]),
        ("postgres://app:T9v!Lq2&Zp8w@db.invalid/x", [("strong", "T9v!Lq2&Zp8w")]),
        ("run --db-password k#8Rv!x2Lq9z now", [("strong", "k#8Rv!x2Lq9z")]),
        ("Authorization: Bearer q8Zr2Lx9Vb4Nw7Kp", [("strong", "q8Zr2Lx9Vb4Nw7Kp")]),
        (
            'secret: "q8Zr2Lx9#Vb4N"',
            [("assign", "q8Zr2Lx9"), ("strong", "q8Zr2Lx9#Vb4N")],
        ),
        ("The password is incorrect.", []),
        ("pwd=your_password_here pwd=xxxxxxxx pwd=********", []),
        ("pwd=${DB_PWD} pwd=<fill in> pwd = read_line()", []),
        ("a compass: north-north-east", []),
    ],
)
def test_guess_cost_distinguishes_passwords_from_placeholders(text, found):
    assert [
        (span.kind, text[span.start : span.end]) for span in scanner().scan(text)
    ] == found


def test_scores_very_long_value_without_truncation():
    guess = GuessModel().guess("a" * 3072 + "T9v#Lq2&Zp")
    assert [segment[:3] for segment in guess.segments[-2:]] == [
        ("repeat", 2048, 3072),
        ("brute_force", 3072, 3082),
    ]


def test_base_spans_match_reference_regexes(spark, tmp_path):
    parts = [
        "Token",
        "API_key",
        "paſſword",
        "to\u212aen",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
    ]
    parts += [
        "secret=",
        "AKIA",
        "AKIA0123",
        "ABCDEFGH",
        "0123456789abcdef",
        "abc",
        "x.y/z",
    ]
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *("".join(rng.choices(parts, k=60)) for _ in range(300))]
    texts.append(f"{prose(1, 200_000, 'fr')} token = '{'5e' * 20}'")
    rows = jobs.document_secrets(
        spark, write_table(tmp_path, "documents", documents(spark, texts))
    )
    rows = rows.collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected_spans = reference_spans(texts[row.doc_id] or "")
        joined_spans = ",".join(expected_spans)
        assert row[1:4] == tuple(map(joined_spans.count, ["assign", "access", "hex"]))
        assert row.base_sha256 == hashlib.sha256(joined_spans.encode()).hexdigest()
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == expected_spans


def test_assignment_span_starts_at_key(spark, tmp_path):
    texts = [f"😀 Token = '{'5e' * 16}'", f"api_key:AKIA{'Z' * 12}"]
    result_df = jobs.document_secrets(
        spark, write_table(tmp_path, "documents", documents(spark, texts))
    )
    assert dict(result_df.select("doc_id", "spans").collect()) == {
        0: "assign:2:43,hex:11:43",
        1: "assign:0:24,access:8:24",
    }


def test_redaction_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    text = f"é token={'ab12' * 8}.x and AKIA{'Z' * 16}!"
    rows = [(1, text, 0), (1, text, 0), (None, None, 0), (2, "clean", 0)]
    docs_df = make_dataframe(spark, f"{DOCUMENTS_SCHEMA}, secrets int", rows)
    result_df = scan_secrets(docs_df, keep=["doc_id", "secrets"]).drop("secrets")
    assert row_multiset(result_df) == {
        (1, "é token=<SECRET> and <SECRET>!"): 2,
        (None, None): 1,
        (2, None): 1,
    }
    assert scanner().scan("é token=<SECRET> and <SECRET>!") == []
    assert scan_secrets(docs_df.limit(0)).collect() == []
