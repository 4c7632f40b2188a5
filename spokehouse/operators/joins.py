"""Skew-aware joins between a large DataFrame and a lookup table of any size.

Each lookup join checks the table's size and broadcasts it if it is small enough. Otherwise, the
large side is either pre-aggregated or split into hot and cold keys, so that no single task receives
all the rows of a hot key.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    desc,
    last,
    lit,
    struct,
    xxhash64,
)

from spokehouse.operators.frames import union_by_name
from spokehouse.operators.sizing import fits_broadcast

JoinType = Literal["inner", "left"]

# A key is hot if it has at least 1% of the rows. Other keys are left to Spark's own skew handling.
_MAX_HOT_KEYS = 100
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_HITS = 10
_MOST_BROADCAST_ROWS = 1_000_000


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: JoinType = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table that has few rows per key, with the same result as a regular join.

    If the table is too large to broadcast, the join keys are sampled to detect hot keys, including
    null. Hot rows are broadcast-joined to the matching subset of the table, provided a count shows
    that the subset is small enough. Only the remaining rows are shuffled.

    Args:
        df: The large side of the join.
        table: The lookup table.
        on: The join key columns, which must have the same names on both sides.
        how: The join type.
        keys_from: A DataFrame with the same keys as ``df`` that is cheaper to sample, such as
            ``df`` before an earlier join.
    """
    return union_by_name(lookup_join_split(df, table, on, how, keys_from))


def lookup_join_split(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: JoinType = "left",
    keys_from: DataFrame | None = None,
) -> list[DataFrame]:
    """Return the result of ``lookup_join`` as one or two DataFrames with disjoint keys.

    Each DataFrame retains its output partitioning, which would be lost in a union.
    """
    join_keys = list(on)
    if fits_broadcast(table):
        return [df.join(broadcast(table), join_keys, how)]

    key_hash = xxhash64(
        *(col(name).cast(df.schema[name].dataType) for name in join_keys)
    )
    _, hot_hashes = estimate_skew(df if keys_from is None else keys_from, key_hash)
    is_hot = key_hash.isin(hot_hashes)
    hot_table = table.filter(is_hot)
    if not hot_hashes or hot_table.count() > _MOST_BROADCAST_ROWS:
        return [df.join(table, join_keys, how)]
    return [
        df.filter(~is_hot).join(table, join_keys, how),
        df.filter(is_hot).join(broadcast(hot_table), join_keys, how),
    ]


def lookup_join_preaggregated(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    measure_cols: Sequence[str],
    how: JoinType = "left",
) -> DataFrame:
    """Join like ``lookup_join``, for callers that only sum ``measure_cols`` afterwards.

    If the table is too large to broadcast, the measures are summed before the join, grouped by all
    other columns. Those columns should be the join key and low-cardinality dimensions such as day
    and territory, so that even the hottest key is reduced to a few rows.
    """
    if fits_broadcast(table):
        return df.join(broadcast(table), list(on), how)
    group_cols = [name for name in df.columns if name not in measure_cols]
    aggregated = df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )
    return aggregated.join(table, list(on), how)


def as_of_join(
    df: DataFrame, events: DataFrame, on: Sequence[str], day: str, name: str
) -> DataFrame:
    """Join each row to the latest event for its key on or before ``day``, with unbounded lookback.

    The new struct column ``name`` holds the event's non-key columns, including its day, and is null
    if no event matches. ``events`` must have one row per key and day, and ``df`` only a few, so the
    size of each window partition is bounded by the date range. Both sides are unioned and sorted
    per key, which avoids a range join. Null keys and null days never match.
    """
    event_cols = [column for column in events.columns if column not in on]
    valid_events = events.dropna(subset=[*on, day]).select(
        *on, day, struct(*event_cols).alias(name)
    )
    timeline = union_by_name([df.withColumn("_is_row", lit(True)), valid_events])
    lookback_window = (
        Window.partitionBy(*on)
        .orderBy(asc_nulls_first(day), asc_nulls_first("_is_row"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_event = last(name, ignorenulls=True).over(lookback_window)
    return timeline.withColumn(name, latest_event).filter("_is_row").drop("_is_row")


def estimate_skew(df: DataFrame, key_hash: Column) -> tuple[int, list[int]]:
    """Estimate the row count and the hot values of ``key_hash`` from a sample.

    Both only guide the execution strategy, so a bad estimate affects performance, not correctness.
    """
    sample = df.select(key_hash.alias("value")).sample(_SAMPLE_FRACTION, seed=0)
    counts = dict(
        sample.rollup("value").count().orderBy(desc("count")).head(_MAX_HOT_KEYS + 1)
    )
    sample_size = counts.pop(None, 0)
    hot_threshold = max(sample_size / _MAX_HOT_KEYS, _MIN_SAMPLE_HITS)
    hot_hashes = [
        hash_value for hash_value, count in counts.items() if count >= hot_threshold
    ]
    return round(sample_size / _SAMPLE_FRACTION), hot_hashes
