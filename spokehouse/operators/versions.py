"""Operators for versioned records: deduplication, upserts and SCD Type 2 history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    lag,
    lead,
    max_by,
    row_number,
    struct,
)

from spokehouse.operators.frames import union_by_name
from spokehouse.operators.sizing import fits_broadcast

# Versions of a master data record are ordered by load date, then by write order within a day.
DELIVERY_ORDER = ("load_date", "update_id")


def get_latest_versions(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str] = DELIVERY_ORDER
) -> DataFrame:
    """Return the latest row for each key according to ``order``, treating nulls as oldest.

    Partial aggregation reduces the data to one row per key and task before the shuffle.
    """
    payload = struct(*(name for name in df.columns if name not in key_cols))
    latest = df.groupBy(*key_cols).agg(max_by(payload, struct(*order)).alias("newest"))
    return latest.select(*key_cols, "newest.*").select(*df.columns)


def upsert_versions(
    target: DataFrame, batch: DataFrame, key: str, order: Sequence[str] = DELIVERY_ORDER
) -> DataFrame:
    """Upsert ``batch`` into ``target``. An older version never replaces a newer one.

    Each key in the batch, including null, ends up with one row. Target rows with other keys are
    unchanged, and are not shuffled if the batch's keys can be broadcast. The result does not depend
    on the join strategy, on how versions are split into batches, or on how often a batch is merged.
    """
    batch_keys = batch.select(col(key).alias("_touched")).distinct()
    batch_keys = broadcast(batch_keys) if fits_broadcast(batch_keys) else batch_keys
    join_condition = col(key).eqNullSafe(col("_touched"))
    matched = target.join(batch_keys, join_condition, "left_semi")
    unmatched = target.join(batch_keys, join_condition, "left_anti")
    return union_by_name(
        [unmatched, get_latest_versions(union_by_name([matched, batch]), [key], order)]
    )


def get_daily_versions(
    updates: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return the end-of-day values of ``tracked_cols`` for each key and load date."""
    versions = updates.select(key, *tracked_cols, *DELIVERY_ORDER)
    return get_latest_versions(versions, [key, "load_date"], ["update_id"]).drop(
        "update_id"
    )


def build_scd2_history(
    initial_load: DataFrame, updates: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build the SCD Type 2 history of ``tracked_cols``, with one row per key and validity period.

    Periods are numbered by ``version_no``. ``valid_from`` is null for the initial load, and
    ``valid_to`` is exclusive and null for the current version. Updates that change no tracked
    column do not start a new period. Updates are first deduplicated to one per key and day, so the
    size of each window partition is bounded by the date range.
    """
    versions = union_by_name(
        [
            initial_load.select(key, *tracked_cols),
            get_daily_versions(updates, key, tracked_cols),
        ]
    )
    history_window = Window.partitionBy(key).orderBy(asc_nulls_first("load_date"))
    tracked_values = struct(*tracked_cols)
    flagged = versions.withColumn(
        "_is_change",
        ~tracked_values.eqNullSafe(lag(tracked_values).over(history_window)),
    )
    return flagged.filter("_is_change").select(
        key,
        row_number().over(history_window).alias("version_no"),
        col("load_date").alias("valid_from"),
        lead("load_date").over(history_window).alias("valid_to"),
        *tracked_cols,
    )
