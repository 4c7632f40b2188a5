"""Sum aggregation over high-cardinality keys, with bounded partition sizes.

A plain ``groupBy`` partially aggregates each input split in memory, and Spark sizes splits by
compressed bytes. When keys are mostly unique, that uses gigabytes without reducing the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, xxhash64

from spokehouse.operators import sizing
from spokehouse.operators.frames import union_by_name
from spokehouse.operators.joins import estimate_skew


def sum_by(
    df: DataFrame,
    keys: Sequence[str],
    keys_from: DataFrame | None = None,
    probe_fraction: float = 1.0,
) -> DataFrame:
    """Group by ``keys``, treating nulls as equal, and sum all other columns.

    Large inputs are first repartitioned by key, with the partition count sized by row count.

    Args:
        df: The DataFrame to aggregate.
        keys: The columns to group by.
        keys_from: A DataFrame with the same keys as ``df`` that is cheaper to probe for skew.
        probe_fraction: The row count of ``keys_from`` as a fraction of that of ``df``.
    """
    probed_rows, preaggregated = preaggregate_hot_keys(df, keys, keys_from)
    row_count = round(probed_rows / probe_fraction)
    if row_count <= sizing.ROWS_PER_TASK:
        return _group_and_sum(df, keys)
    num_partitions = sizing.estimate_tasks_for_rows(df.sparkSession, row_count)
    return _group_and_sum(preaggregated.repartition(num_partitions, *keys), keys)


def preaggregate_hot_keys(
    df: DataFrame, keys: Sequence[str], keys_from: DataFrame | None = None
) -> tuple[int, DataFrame]:
    """Return an estimated row count and ``df`` with its hot keys summed to avoid shuffle skew.

    The count and hot keys are estimated from ``keys_from``, if given. A DataFrame small enough to
    broadcast is not probed, and its row count is reported as 0.
    """
    if sizing.fits_broadcast(df):
        return 0, df
    row_count, hot_hashes = estimate_skew(
        df if keys_from is None else keys_from, row_hash(keys)
    )
    if not hot_hashes:
        return row_count, df
    is_hot = row_hash(keys).isin(hot_hashes)
    return row_count, union_by_name(
        [df.filter(~is_hot), _group_and_sum(df.filter(is_hot), keys)]
    )


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of ``columns``."""
    # xxhash64 skips nulls, so include null flags to distinguish which columns are null.
    return xxhash64(*columns, *map(isnull, columns))


def _group_and_sum(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in df.columns if name not in keys)
    return df.groupBy(*keys).agg(*sums)
