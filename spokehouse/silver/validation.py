"""Validate bronze records and cast the valid ones to the silver schema.

A record is rejected for the first of these reasons that applies:

- ``header``: the file header does not match the schema, so values could map to the wrong columns.
- ``field_count``: it has more or fewer fields than the header.
- ``bad_number``: a key, count or price cannot be parsed; ``bad_column`` names the first such field.

Empty fields and invalid dates become null and do not cause rejection. Unknown and duplicate keys
are also accepted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from spokehouse.bronze.files import (
    explode_records,
    header_names,
    record_fields,
    with_record_no,
)
from spokehouse.bronze.inspection import detect_header_drift
from spokehouse.bronze.manifests import TARGET_KEY_COLUMNS
from spokehouse.functions.numbers import parse_number
from spokehouse.silver.refine import refine
from spokehouse.sources.datasets import Dataset
from spokehouse.sources.tables import ScratchCopy


def has_wrong_header(dataset: Dataset) -> Column:
    """Check whether a part's header differs from the dataset's; null for an empty file."""
    # Unlike splitting the header, a regex match is compiled with the adjacent operators in
    # whole-stage codegen, which avoids copying the part's lines between them.
    pattern = ",".join(
        f'(?:{field.header}|"{field.header}")' for field in dataset.fields
    )
    return ~col("header").rlike(rf"(?i)\A{pattern}\z")


class CheckedRecords:
    """Validation results for a dataset's file parts, which are read and parsed only once.

    The results are materialized in scratch storage until ``release``. They hold the typed values of
    accepted records, the raw text of rejected records, and each part's header and record count on
    its first row.
    """

    def __init__(self, parts: DataFrame, dataset: Dataset) -> None:
        flagged_parts = parts.withColumns(
            {
                "reason": when(has_wrong_header(dataset), "header"),
                "size": size("records"),
            }
        )
        records = explode_records(
            flagged_parts,
            *TARGET_KEY_COLUMNS,
            "reason",
            "header",
            "size",
            keep_empty=True,
        )
        is_first_in_part = coalesce("place", lit(0)) == 0
        is_record = isnotnull("record")
        rejection = struct("place", "reason", "bad_column", "record")
        results = _validate_records(_with_fields(records), dataset).select(
            *TARGET_KEY_COLUMNS,
            "part_no",
            when(is_first_in_part, col("header")).alias("header"),
            when(is_first_in_part, col("size")).alias("record_count"),
            (is_record & isnull("reason")).alias("is_accepted"),
            when(is_record & isnotnull("reason"), rejection).alias("refusal"),
            *dataset.columns,
        )
        self._dataset = dataset
        self._copy = ScratchCopy(results, "checked")

    def accepted(self, *lineage_columns: str) -> DataFrame:
        """Return the valid records as silver rows, with any file ``lineage_columns`` appended."""
        return refine(
            self._copy.rows.filter("is_accepted"), self._dataset, *lineage_columns
        )

    def refused(self) -> DataFrame:
        """Return rejected records with their file, record number, reason, bad column and text."""
        rejected = self._copy.rows.filter(isnotnull("refusal.reason"))
        rejected = rejected.select(*TARGET_KEY_COLUMNS, "part_no", "refusal.*")
        numbered = with_record_no(rejected, self._outlines(), TARGET_KEY_COLUMNS)
        return numbered.select(
            *TARGET_KEY_COLUMNS, "record_no", "reason", "bad_column", "record"
        )

    def wrong_headers(self) -> DataFrame:
        """Return the files whose header does not match the dataset's, with the differences."""
        return detect_header_drift(self._outlines(), [self._dataset])

    def accepted_per_file(self) -> DataFrame:
        """Count the ``accepted`` records per file, including empty files."""
        return self._copy.rows.groupBy(*TARGET_KEY_COLUMNS).agg(
            count_if("is_accepted").alias("accepted")
        )

    def release(self) -> None:
        """Release the scratch storage."""
        self._copy.release()

    def _outlines(self) -> DataFrame:
        return self._copy.rows.filter(isnotnull("record_count"))


def recover_rejected_rows(parts: DataFrame, dataset: Dataset) -> DataFrame:
    """Recover silver rows from files with a rejected header by matching columns by name.

    A file is recoverable if its header has every expected name exactly once, regardless of order or
    extra columns. Records must still match their own header's field count and have valid numbers.
    """
    actual_names = col("names")
    expected_names = dataset.expected_header()
    matched_names = F.filter(
        actual_names, lambda name: array_contains(expected_names, name)
    )
    is_recoverable = (actual_names != expected_names) & (
        sort_array(matched_names) == sort_array(expected_names)
    )
    indices = transform(
        expected_names, lambda name: array_position(actual_names, name).cast("int") - 1
    )
    recoverable_parts = parts.withColumn("names", header_names()).filter(is_recoverable)
    records = explode_records(
        recoverable_parts.withColumn("places", indices), "names", "places"
    )
    ordered_fields = transform("places", lambda index: get("fields", index))
    reason = when(size("fields") != size(actual_names), "field_count")
    realigned = _with_fields(records).select(
        reason.alias("reason"), ordered_fields.alias("fields")
    )
    return refine(
        _validate_records(realigned, dataset).filter(isnull("reason")), dataset
    )


def _with_fields(records: DataFrame) -> DataFrame:
    return records.withColumn("fields", record_fields())


def _validate_records(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse ``fields`` into typed columns and set ``reason`` on invalid records that lack one."""
    raw_values = {
        field: nullif(get("fields", index), lit(""))
        for index, field in enumerate(dataset.fields)
    }
    typed_columns = [
        (parse_number(raw, field.sql_type) if field.is_number else raw).alias(
            field.name
        )
        for field, raw in raw_values.items()
    ]
    parse_failures = [
        when(raw.isNotNull() & isnull(field.name), field.header)
        for field, raw in raw_values.items()
        if field.is_number
    ]
    bad_column = coalesce(*parse_failures, lit(None).cast("string"))
    reason = (
        when(isnotnull("reason"), col("reason"))
        .when(size("fields") != len(dataset.fields), "field_count")
        .when(bad_column.isNotNull(), "bad_number")
    )
    return (
        # The generator stops predicate pushdown from repeating the parsing in later reason filters.
        records.select("*", inline(array(struct(*typed_columns))))
        .withColumn("reason", reason)
        .withColumn("bad_column", when(col("reason") == "bad_number", bad_column))
    )
