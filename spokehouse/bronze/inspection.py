"""Header drift detection and column type inference for bronze files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from spokehouse.bronze.files import header_names, record_fields
from spokehouse.bronze.manifests import TARGET_KEY_COLUMNS
from spokehouse.functions.dates import parse_date
from spokehouse.functions.numbers import parse_number
from spokehouse.functions.text import is_non_empty
from spokehouse.sources.datasets import DATASETS, Dataset


def detect_header_drift(
    file_summaries: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Return the files in ``datasets`` whose header differs from the expected header.

    Reading these files by position would load values into the wrong columns. ``drift`` is
    ``reordered`` if only the column order differs and ``changed`` otherwise. ``file_summaries``
    holds the ``header`` and ``record_count`` of each file or part.
    """
    folder = col("p_sink_folder")
    expected_header = coalesce(
        *(when(dataset.owns(folder), dataset.expected_header()) for dataset in datasets)
    )
    headers = (
        file_summaries.groupBy(*TARGET_KEY_COLUMNS, "header")
        .agg(F.sum("record_count").alias("records"))
        .withColumns({"found": header_names(), "expected": expected_header})
    )
    is_reordered = sort_array("found") == sort_array("expected")
    return headers.filter(col("found") != col("expected")).select(
        *TARGET_KEY_COLUMNS,
        when(is_reordered, "reordered").otherwise("changed").alias("drift"),
        _format_column_diff("expected", "found").alias("missing_columns"),
        _format_column_diff("found", "expected").alias("extra_columns"),
        "records",
    )


def infer_column_types(parts: DataFrame) -> DataFrame:
    """Count the values matching each type and infer a common type per folder and column name.

    All values are scanned, so even a single type mismatch is detected. Records with the wrong
    number of fields are skipped because their values cannot be mapped to columns.
    """
    # Append a null record so that columns with no values in any file still appear in the output.
    records = explode(array_append("records", lit(None).cast("string")))
    column_values = (
        parts.withColumn("names", header_names())
        .select("p_sink_folder", "names", records.alias("record"))
        .withColumn("fields", record_fields())
        .withColumn("values", when(size("fields") == size("names"), col("fields")))
        .select(
            "p_sink_folder", "values", posexplode("names").alias("place", "column_name")
        )
        .withColumn("value", get("values", col("place")))
    )
    value = col("value")
    type_counts = column_values.groupBy("p_sink_folder", "column_name").agg(
        count_if(is_non_empty(value)).alias("value_count"),
        count(parse_number(value, "bigint")).alias("integer_values"),
        count_if(value.rlike(r"\A-?[0-9]+\.[0-9]+\z")).alias("decimal_values"),
        count(parse_date(value)).alias("date_values"),
    )
    value_count = col("value_count")
    integer_count = col("integer_values")
    return type_counts.withColumn(
        "inferred_type",
        when(value_count == 0, "string")
        .when(integer_count == value_count, "integer")
        .when(integer_count + col("decimal_values") == value_count, "decimal")
        .when(col("date_values") == value_count, "date")
        .otherwise("string"),
    )


def _format_column_diff(left_col: str, right_col: str) -> Column:
    return array_join(sort_array(array_except(left_col, right_col)), ",")
