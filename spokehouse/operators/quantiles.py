"""Exact quantiles for a small number of groups, each of which may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exists,
    floor,
    isnotnull,
    lit,
    log1p,
    signum,
    when,
)

# Log-scale buckets have a relative width of 0.1%, so all 38-digit numbers fit in 180,000 buckets.
_BUCKETS_PER_LOG_UNIT = 1000


def exact_percentiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles of ``value_col`` for each group.

    The result has the ``group_cols``, which must not be null, and one column ``p<percent>`` for
    each percent: the smallest value that at least that percentage of rows do not exceed. A
    fine-grained histogram first locates the buckets containing the percentiles, at most one per
    group and percent, and only the values in those buckets are shuffled.
    """
    bucketed = df.filter(isnotnull(value_col)).select(
        *group_cols, value_col, _band(col(value_col)).alias("_band")
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_count = F.sum("count").over(group_window.orderBy("_band"))
    histogram = (
        bucketed.groupBy(*group_cols, "_band")
        .count()
        .select(
            *group_cols,
            "_band",
            (cumulative_count - col("count")).alias("_before"),
            cumulative_count.alias("_through"),
            F.sum("count").over(group_window).alias("_size"),
        )
    )
    contains_percentile = exists(
        lit(list(percents)),
        lambda percent: _reaches_percentile(col("_through"), percent)
        & ~_reaches_percentile(col("_before"), percent),
    )
    bucket_window = Window.partitionBy(*group_cols, "_band").orderBy(value_col)
    ranked = (
        bucketed.join(
            broadcast(histogram.filter(contains_percentile)), [*group_cols, "_band"]
        )
        .groupBy(*group_cols, "_band", "_before", "_size", value_col)
        .count()
        .withColumn("_rank", col("_before") + F.sum("count").over(bucket_window))
    )
    return ranked.groupBy(*group_cols).agg(
        *(
            F.min(
                when(_reaches_percentile(col("_rank"), percent), col(value_col))
            ).alias(f"p{percent}")
            for percent in percents
        )
    )


def _reaches_percentile(rank: Column, percent: Column | int) -> Column:
    return rank * 100 >= col("_size") * percent


def _band(value: Column) -> Column:
    return floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
