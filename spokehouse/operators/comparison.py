"""Table profiling and reconciliation. Tables are compared as multisets, so duplicates count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, greatest, lit, struct

from spokehouse.functions.numbers import total
from spokehouse.operators.grouping import row_hash, sum_by
from spokehouse.operators.sizing import estimate_parquet_rows

# A hot key can account for a third of all rows, so a table missing that many may not contain it.
_MIN_STORED_FRACTION = 2 / 3


def summarize_table(
    df: DataFrame, table_name: str, *extra_aggs: Column, columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row with ``table_name``, ``row_count``, ``column_count`` and ``null_cells``.

    Any ``extra_aggs`` are appended. If ``df`` has helper columns for them, pass the table's own
    columns as ``columns``.
    """
    columns = columns or df.columns
    column_count = len(columns)
    non_null_cells = sum(count(name) for name in columns)
    return df.agg(
        lit(table_name).alias("table_name"),
        count("*").alias("row_count"),
        lit(column_count).alias("column_count"),
        (count("*") * column_count - non_null_cells).alias("null_cells"),
        *extra_aggs,
    )


def reconcile(view: DataFrame, table: DataFrame) -> DataFrame:
    """Count the exact row differences between a stored table and its view, on the view's columns.

    Returns one row with ``view_rows``, ``table_rows``, ``missing_rows`` (only in the view) and
    ``extra_rows`` (only in the table). Comparison is null-safe, and duplicates match one to one.
    Both directions are computed in a single shuffle, with the partition count sized by row count.

    The view is computed once, since only the table is probed for skew. The view is also probed if
    the table has far fewer rows, or if the row counts cannot be estimated from their files.
    """
    flagged = _union_with_sign(view, table).select(
        *view.columns,
        (col("_sign") > 0).cast("int").alias("_in_view"),
        (col("_sign") < 0).cast("int").alias("_in_table"),
    )
    source_rows = estimate_parquet_rows(view)
    stored_rows = estimate_parquet_rows(table)
    if 0 < source_rows * _MIN_STORED_FRACTION < stored_rows:
        probe_fraction = stored_rows / (stored_rows + max(source_rows, stored_rows))
        counts = sum_by(
            flagged, view.columns, flagged.filter(col("_in_table") == 1), probe_fraction
        )
    else:
        counts = sum_by(flagged, view.columns)
    count_diff = col("_in_view") - col("_in_table")
    return counts.agg(
        total("_in_view").alias("view_rows"),
        total("_in_table").alias("table_rows"),
        total(greatest(count_diff, lit(0))).alias("missing_rows"),
        total(greatest(-count_diff, lit(0))).alias("extra_rows"),
    )


def fingerprint(columns: Sequence[str]) -> Column:
    """Build an aggregate of the row count and the sum of 64-bit row hashes over ``columns``."""
    hash_sum = total(row_hash(columns).cast("decimal(20,0)"))
    return struct(count("*").alias("rows"), hash_sum.alias("hashes")).alias(
        "fingerprint"
    )


def has_same_rows(
    view: DataFrame,
    table: DataFrame,
    table_fingerprint: Mapping[str, object] | None = None,
) -> bool:
    """Check whether the view and table match, using row counts and summed 64-bit row hashes.

    Scans each side once without shuffling rows, so it is cheap enough to run after every build.
    Pass the table's precomputed ``fingerprint`` over the view's columns to skip the table scan.
    """
    if table_fingerprint is not None:
        return (
            view.agg(fingerprint(view.columns)).first().fingerprint.asDict()
            == table_fingerprint
        )
    sign = col("_sign")
    signed_hash = sign * row_hash(view.columns).cast("decimal(20,0)")
    return not any(
        _union_with_sign(view, table).agg(total(sign), total(signed_hash)).first()
    )


def _union_with_sign(view: DataFrame, table: DataFrame) -> DataFrame:
    signed_table = table.select(*view.columns, lit(-1).alias("_sign"))
    return view.withColumn("_sign", lit(1)).unionByName(signed_table)
