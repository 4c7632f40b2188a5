"""Parse string date columns, so that jobs accept both raw feeds and silver tables.

Parsing a date costs several times as much as scanning it, so jobs that aggregate by day group by
the raw string first and parse only the group keys. Jobs that need the date of every order line pass
``bulk=True``, which resolves common dates through a small lookup table and parses only the rest.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    date_add,
    dayofmonth,
    explode,
    lit,
    month,
    when,
    xxhash64,
    year,
)
from pyspark.sql.types import StringType

from spokehouse.functions.dates import parse_date
from spokehouse.operators.frames import filter_not_null

_CALENDAR_START = date(2000, 1, 1)
_CALENDAR_END = date(2040, 1, 1)


def type_dates(rows: DataFrame, *columns: str, bulk: bool = False) -> DataFrame:
    """Parse the string columns among ``columns`` as dates, leaving other types unchanged."""
    return _convert_date_columns(rows, columns, bulk, lambda parsed: parsed)


def keep_dated(rows: DataFrame, *columns: str, bulk: bool = False) -> DataFrame:
    """Parse dates like ``type_dates``, keeping only rows where all of them are valid."""
    # The generator blocks predicate pushdown, which would make Spark parse each date twice.
    parsed_df = _convert_date_columns(
        rows, columns, bulk, lambda parsed: explode(array(parsed))
    )
    return filter_not_null(parsed_df, *columns)


def _convert_date_columns(
    rows: DataFrame,
    columns: Sequence[str],
    bulk: bool,
    wrap: Callable[[Column], Column],
) -> DataFrame:
    string_cols = [
        name for name in columns if isinstance(rows.schema[name].dataType, StringType)
    ]
    date_lookup = (
        _build_date_lookup(rows.sparkSession) if bulk and string_cols else None
    )
    for name in string_cols:
        parsed = parse_date(name)
        if date_lookup is not None:
            rows = rows.join(date_lookup, xxhash64(name) == col("_text_hash"), "left")
            parsed = when(col(name) == col("_text"), col("_day")).otherwise(parsed)
        rows = rows.withColumn(name, wrap(parsed)).drop("_text_hash", "_text", "_day")
    return rows


def _build_date_lookup(spark: SparkSession) -> DataFrame:
    """Build a broadcast lookup for a fixed date range, keyed by the hash of the M/d/yyyy string.

    Numeric join keys are faster than strings.
    """
    day = date_add(lit(_CALENDAR_START), col("id").cast("int"))
    date_str = concat_ws("/", month("_day"), dayofmonth("_day"), year("_day"))
    days = spark.range((_CALENDAR_END - _CALENDAR_START).days, numPartitions=1)
    # Grouping tells the optimizer the key is unique, so it can drop the join if the date is unused.
    by_hash = days.select(day.alias("_day")).groupBy(
        xxhash64(date_str).alias("_text_hash")
    )
    return broadcast(
        by_hash.agg(F.max("_day").alias("_day")).withColumn("_text", date_str)
    )
