"""Common DataFrame helpers for unions, null filtering and ranking."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_last,
    isnotnull,
    row_number,
)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return df.filter(reduce(Column.__and__, map(isnotnull, columns)))


def top_k(df: DataFrame, measure: str, tie_breaker: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``measure``, nulls last, breaking ties deterministically."""
    return df.orderBy(*_build_rank_order(measure, tie_breaker)).limit(k)


def with_rank(
    df: DataFrame, measure: str, tie_breaker: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``position`` in its group by descending measure. Use on bounded groups only."""
    window = Window.partitionBy(*group_cols).orderBy(
        *_build_rank_order(measure, tie_breaker)
    )
    return df.withColumn("position", row_number().over(window))


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], measure: str, tie_breaker: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with their ``position``. Safe for groups of any size.

    Spark applies the limit in each task before the shuffle, so no task receives an entire group.
    """
    return with_rank(df, measure, tie_breaker, group_cols).filter(col("position") <= k)


def _build_rank_order(measure: str, tie_breaker: str) -> list[Column]:
    return [desc_nulls_last(measure), asc_nulls_first(tie_breaker)]
