"""Date expressions that are independent of the session's time zone, locale and ANSI mode."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    floor,
    lit,
    month,
    regexp_replace,
    replace,
    rlike,
    substring_index,
    trunc,
    when,
)

Period = Literal["year", "quarter", "month"]

_MONTHS_PER_PERIOD = {"year": 12, "quarter": 3, "month": 1}
_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_DATED_FILE_NAME_PATTERN = r"\A.*_((?!0000)[0-9]{4})([0-9]{2})([0-9]{2})\.txt\z"


def parse_date(text: Column | str) -> Column:
    """Parse an ``M/d/yyyy`` string, returning null for other formats and invalid dates."""
    year = substring_index(text, "/", -1)
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    # Casting a year-month-day string is about a third faster than a pattern-based parser.
    parsed_date = concat_ws("-", year, month_and_day).try_cast("date")
    return when(rlike(text, lit(_DATE_PATTERN)), parsed_date)


def date_in_file_name(name: Column | str) -> Column:
    """Extract the date from a ``_yyyyMMdd.txt`` file name suffix, or null if absent or invalid."""
    parsed_date = regexp_replace(name, _DATED_FILE_NAME_PATTERN, "$1-$2-$3").try_cast(
        "date"
    )
    return when(rlike(name, lit(_DATED_FILE_NAME_PATTERN)), parsed_date)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def period_number(date_col: Column | str, period: Period) -> Column:
    """Return a year, quarter or month index that is consecutive across year boundaries."""
    return floor(
        (F.year(date_col) * 12 + month(date_col) - 1) / _MONTHS_PER_PERIOD[period]
    ).cast("int")


def period_columns(period_index: Column, period: Period) -> list[Column]:
    """Convert a period index to ``year``, plus ``quarter`` or ``month`` for shorter periods."""
    periods_per_year = 12 // _MONTHS_PER_PERIOD[period]
    year = floor(period_index / periods_per_year).cast("int").alias("year")
    return (
        [year]
        if period == "year"
        else [year, (period_index % periods_per_year + 1).alias(period)]
    )
