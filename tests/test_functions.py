"""Edge-case tests for column expressions."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from spokehouse.functions import csv_text, dates, numbers, text
from spokehouse.session import session_settings
from tests.awkward_feeds import INVALID_DATES
from tests.support import make_dataframe


def apply_column_function(spark, function, values, sql_type="string"):
    df = make_dataframe(spark, f"value {sql_type}", [(value,) for value in values])
    return df.select(function(F.col("value"))).toArrow().column(0).to_pylist()


def assert_function_outputs(spark, function, cases, sql_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, sql_type)))
        == cases
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_accepts_only_valid_dates_in_feed_format(spark, ansi):
    cases = {
        "3/7/2023": date(2023, 3, 7),
        "03/07/2023": date(2023, 3, 7),
        "2/29/2024": date(2024, 2, 29),
        "2/29/1900": None,
        "1/1/0001": date(1, 1, 1),
        "10/10/1582": date(1582, 10, 10),
        **dict.fromkeys(INVALID_DATES),
    }
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_function_outputs(spark, dates.parse_date, cases)


def test_load_date_is_parsed_from_file_name_suffix(spark):
    cases = {
        "sales_raw_20240229.txt": date(2024, 2, 29),
        "a_20200101.txt_20210101.txt": date(2021, 1, 1),
        **dict.fromkeys(
            ["a_20230229.txt", "a_120240101.txt", "a_20240101.csv", "2024-01-01"]
        ),
    }
    assert_function_outputs(spark, dates.date_in_file_name, cases)


def test_base_product_truncates_at_first_ascii_space(spark):
    cases = {
        "Road-1 Red, 52": "Road-1",
        "Solo": "Solo",
        " Lead": "",
        "a\tb c": "a\tb",
        None: None,
    }
    assert_function_outputs(spark, text.base_product, cases)


def test_full_name_skips_nulls_but_keeps_empty_strings(spark):
    names = [(None, "Ana", "Bo"), ("", "Ana", "Bo"), (None, None, None)]
    names_df = make_dataframe(
        spark, "name_prefix string, first_name string, last_name string", names
    )
    assert names_df.select(text.full_name()).collect() == [
        ("Ana Bo",),
        (" Ana Bo",),
        ("",),
    ]


def test_is_safe_name_rejects_hidden_files_and_path_traversal(spark):
    unsafe = [None, "", "..", "../a", "a/b", "_a", ".a", "a~1", "é", "a\n", "a" * 101]
    safe = ["Sales 2023", "a..b-c_d.txt", "a" * 100]
    assert_function_outputs(
        spark,
        text.is_safe_name,
        dict.fromkeys(unsafe, False) | dict.fromkeys(safe, True),
    )


def test_income_bands(spark):
    cases = {
        "$70,000": 50_000,
        "24 999": 0,
        "25000": 25_000,
        "$45k": None,
        "1234567890": None,
    }
    assert_function_outputs(spark, text.income_band, cases)


def test_parse_number_rejects_malformed_and_out_of_range_values(spark):
    malformed = dict.fromkeys(["", "+1", " 1", "1\n", "1e3", "1.", ".5", "١"])
    integers = {"-007": -7, "2147483647": 2**31 - 1, "2147483648": None, "1.0": None}
    prices = {"1.2345": Decimal("1.2345"), "1.23456": None, "1" * 15: None}
    assert_function_outputs(
        spark, lambda col: numbers.parse_number(col, "int"), integers | malformed
    )
    assert_function_outputs(
        spark,
        lambda col: numbers.parse_number(col, numbers.PRICE_TYPE),
        prices | malformed,
    )


def test_whole_amount_rounds_to_cents_first(spark):
    cases = {
        Decimal("2.497"): 3,
        Decimal("2.494"): 2,
        Decimal("-2.497"): -3,
        10**30: 10**30,
    }
    assert_function_outputs(spark, numbers.whole_amount, cases, numbers.MONEY_TYPE)


def test_split_fields_removes_only_quoting_and_escapes(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        " a , b": [" a ", " b"],
        '"a,b",""': ["a,b", ""],
        '",","a"': [",", "a"],
        '"a",",",","': ["a", ",", ","],
        r'"20\"",c\\d,"e\\f\g"': ['20"', r"c\\d", r"e\f\g"],
        'stray"quote,"open': ['stray"quote', '"open'],
    }
    assert_function_outputs(spark, csv_text.split_fields, cases)


def test_split_fields_handles_field_with_many_escapes(spark):
    assert apply_column_function(
        spark, csv_text.split_fields, ['"' + r"a\"" * 200_000 + '"']
    ) == [['a"' * 200_000]]


_VALUES = st.text(alphabet=',"\\ a\r 🚲', max_size=4)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(_VALUES, min_size=1, max_size=4), min_size=40, max_size=60))
def test_values_round_trip_through_quoting_and_splitting(spark, records):
    def encode_field(value):
        if value and not {",", '"'} & set(value):
            return value
        return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'

    def quote_and_split(line):
        return csv_text.split_fields(
            csv_text.split_lines(csv_text.to_quoted_csv(array(line)))[0]
        )

    lines = [",".join(map(encode_field, values)) for values in records]
    assert apply_column_function(spark, csv_text.split_fields, lines) == records
    assert apply_column_function(spark, quote_and_split, lines) == records
