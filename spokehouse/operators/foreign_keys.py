"""Referential integrity checks for multiple foreign keys in one pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date
from pyspark.sql.types import DateType

from spokehouse.operators.date_columns import type_dates
from spokehouse.operators.frames import union_by_name


def count_foreign_key_usage(
    df: DataFrame, targets: Mapping[str, DataFrame], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows per foreign key value and flag whether the value exists in the referenced table.

    Values are aggregated before the lookup, so neither hot keys nor duplicate target keys can
    inflate the join.

    Args:
        df: The referencing table. Its foreign keys must be integers, dates or date strings.
        targets: Maps each foreign key column to the table whose first column it references.
        group_cols: Additional columns of ``df`` to group by.

    Returns:
        The ``group_cols``, the foreign ``key_column``, its numeric ``key`` (null for nulls and
        invalid dates), the ``row_count`` and an ``is_known`` flag.
    """
    counts = union_by_name(
        _select_numeric_key(
            df.groupBy(*group_cols, column).count(),
            column,
            column,
            *group_cols,
            "count"
        )
        for column in targets
    )
    target_keys = union_by_name(
        _select_numeric_key(target, target.columns[0], column)
        for column, target in targets.items()
    )
    return (
        counts.groupBy(*group_cols, "key_column", "key")
        .agg(F.sum("count").alias("row_count"))
        .join(
            target_keys.distinct().withColumn("is_known", lit(True)),
            ["key_column", "key"],
            "left",
        )
        .fillna({"is_known": False})
    )


def _select_numeric_key(
    df: DataFrame, column: str, label: str, *extra_cols: str
) -> DataFrame:
    parsed_df = type_dates(df, column)
    is_date = isinstance(parsed_df.schema[column].dataType, DateType)
    key: Column = unix_date(column) if is_date else col(column)
    return parsed_df.select(
        *extra_cols, lit(label).alias("key_column"), key.cast("bigint").alias("key")
    )
