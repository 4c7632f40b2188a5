"""Top-down forecast of weekly units per subcategory.

Total sales show a smooth yearly seasonality and a clear growth rate. Individual subcategories are
noisier, but each has its own seasonality. The weekly total is therefore forecast first, then
allocated by each subcategory's share of the same calendar month in previous years.
All history is used, with exponentially decaying weights.
"""

import math
from collections import Counter
from collections.abc import Mapping
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    datediff,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from spokehouse.functions.numbers import total
from spokehouse.operators.date_columns import keep_dated
from spokehouse.operators.frames import filter_not_null
from spokehouse.operators.joins import lookup_join_preaggregated
from spokehouse.sources.tables import materialize

_SUBCATEGORY_KEY = "product_subcategory_key"
_WEEKS_PER_YEAR = 52
_SMOOTHING_WEEKS = 2
# Weight of each year of history relative to the following year.
YEARLY_DECAY = 0.7
# Weight of each week relative to the following week, used with less than a year of history.
_WEEKLY_DECAY = 0.9
# Typical yearly change in log sales. Growth estimates with a larger uncertainty are damped.
_GROWTH_PRIOR_SCALE = 0.25
# Monthly shares are smoothed towards the full-year shares, with a prior weight of this many units.
_PRIOR_UNITS = 300


def demand_forecast(
    sales: DataFrame,
    products: DataFrame,
    cutoff: date,
    weeks: int = 13,
    fade: float = YEARLY_DECAY,
) -> DataFrame:
    """Return weekly forecast and actual units from the cutoff for each subcategory sold before it.

    ``forecast_units`` uses only order lines before the cutoff. ``actual_units`` is the quantity in
    ``sales`` for the week beginning on ``week_start``. ``fade`` is the yearly decay factor: the
    weight of each year of history relative to the following year.
    """
    demand = materialize(aggregate_daily_demand(sales, products), "demand")
    is_past = col("order_date") < cutoff
    week_start = date_sub("order_date", datediff("order_date", lit(cutoff)) % 7)
    actuals = (
        demand.filter(~is_past)
        .groupBy(_SUBCATEGORY_KEY, week_start.alias("week_start"))
        .sum("units")
    )
    return (
        forecast_weeks(demand.filter(is_past), cutoff, weeks, fade)
        .join(actuals, [_SUBCATEGORY_KEY, "week_start"], "left")
        .select(
            _SUBCATEGORY_KEY,
            "week_start",
            coalesce("sum(units)", lit(0)).alias("actual_units"),
            "forecast_units",
        )
    )


def aggregate_daily_demand(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sum ``units`` by subcategory key and ``order_date``, dropping invalid dates."""
    lines = sales.select("order_date", "product_key", "order_quantity")
    product_lookup = filter_not_null(products, _SUBCATEGORY_KEY).select(
        "product_key", _SUBCATEGORY_KEY
    )
    joined = lookup_join_preaggregated(
        lines, product_lookup, ["product_key"], ["order_quantity"], "inner"
    )
    subtotals = joined.groupBy(_SUBCATEGORY_KEY, "order_date").agg(
        total("order_quantity").alias("units")
    )
    return keep_dated(subtotals, "order_date")


def forecast_weeks(
    history: DataFrame, cutoff: date, weeks: int, fade: float
) -> DataFrame:
    """Compute ``forecast_units`` per subcategory and ``week_start`` from pre-cutoff demand."""
    units_sold = greatest("units", lit(0))
    # Safe to collect: there is one row per day, regardless of the size of the history.
    by_day = dict(
        sorted(history.groupBy("order_date").agg(F.sum(units_sold)).collect())
    )
    last_day = max(by_day, default=cutoff)
    by_week, by_month = Counter(), Counter()
    for day, units in by_day.items():
        by_week[(day - cutoff).days // 7] += units
        by_month[day.month] += units * fade ** ((last_day - day).days / 365)
    # A decimal weight keeps the sums exact, so they do not depend on row order.
    weight = F.pow(lit(fade), datediff(lit(last_day), "order_date") / 365)
    weighted_units = units_sold * weight.cast("decimal(13,12)")

    def compute_share(month: int) -> Column:
        annual_share = col("all_year").cast("double") / max(by_month.total(), 1)
        month_units = col("monthly")[month - 1].cast("double")
        return (month_units + _PRIOR_UNITS * annual_share) / (
            by_month[month] + _PRIOR_UNITS
        )

    def allocate_week(week: int, week_total: float) -> Column:
        start = cutoff + timedelta(weeks=week)
        days_by_month = Counter(
            (start + timedelta(days=offset)).month for offset in range(7)
        )
        forecast = sum(
            compute_share(month) * (week_total * days / 7)
            for month, days in days_by_month.items()
        )
        return struct(lit(start).alias("week_start"), forecast.alias("forecast_units"))

    monthly_sums = (
        total(when(F.month("order_date") == month, weighted_units))
        for month in range(1, 13)
    )
    forecasts = (
        allocate_week(*pair)
        for pair in enumerate(forecast_totals(by_week, weeks, fade))
    )
    return (
        history.groupBy(_SUBCATEGORY_KEY)
        .agg(
            total(weighted_units).alias("all_year"),
            array(*monthly_sums).alias("monthly"),
        )
        .select(_SUBCATEGORY_KEY, inline(array(*forecasts)))
    )


def forecast_totals(
    weekly_units: Mapping[int, float], weeks: int, fade: float = YEARLY_DECAY
) -> list[float]:
    """Forecast total units for weeks 0, 1, ... from the totals of weeks -1, -2, ...

    Each forecast is a weighted average of the surrounding weeks in all previous years, scaled by
    yearly growth. Without enough seasonal history, it falls back to a recency-weighted average.
    """
    history = get_trading_weeks(weekly_units)
    last_week = max(history)
    growth = _estimate_yearly_growth(history, fade)
    # Growth compounds only over trading weeks, so it is never applied across a long gap in sales.
    trend = {
        week: growth ** ((i - len(history)) / _WEEKS_PER_YEAR)
        for i, week in enumerate(history)
    }

    def forecast(week: int) -> float:
        weights = {
            past_week: fade ** ((last_week - past_week) / _WEEKS_PER_YEAR)
            for past_week in history
            if week - past_week > _SMOOTHING_WEEKS
            and (week - past_week + _SMOOTHING_WEEKS) % _WEEKS_PER_YEAR
            <= 2 * _SMOOTHING_WEEKS
        }
        if sum(weights.values()) < fade**2:
            weights = {
                past_week: _WEEKLY_DECAY ** (last_week - past_week)
                for past_week in history
            }
        level = sum(
            weight * history[past_week] for past_week, weight in weights.items()
        )
        scale = sum(weight * trend[past_week] for past_week, weight in weights.items())
        return level / scale * growth ** (week / _WEEKS_PER_YEAR)

    return [forecast(week) for week in range(weeks)]


def get_trading_weeks(weekly_units: Mapping[int, float]) -> dict[int, float]:
    """Return the units for every trading week, in chronological order.

    Weeks without sales are zero-filled unless the gap is longer than a year. This avoids inflating
    sparse demand, and stops an outlier date such as 1/1/1900 from adding a century of empty weeks.
    """
    filled = {}
    for week, next_week in pairwise([*sorted(weekly_units), 0]):
        end = next_week if next_week - week <= _WEEKS_PER_YEAR else week + 1
        filled |= dict.fromkeys(range(week, end), 0) | {week: weekly_units[week]}
    # Drop the first week, which may be partial.
    return dict(list(filled.items())[1:]) or filled or {-1: 0}


def _estimate_yearly_growth(history: Mapping[int, float], fade: float) -> float:
    """Estimate the year-over-year growth factor, shrunk towards 1 as its variance increases."""
    last_week = max(history)
    pairs = [
        (
            fade ** ((last_week - week) / _WEEKS_PER_YEAR),
            history[week - _WEEKS_PER_YEAR],
            units,
        )
        for week, units in history.items()
        if week - _WEEKS_PER_YEAR in history
    ]
    prev_total = sum(weight * prev for weight, prev, _ in pairs)
    curr_total = sum(weight * curr for weight, _, curr in pairs)
    if len(pairs) < 2 or not prev_total or not curr_total:
        return 1.0
    log_growth = math.log(curr_total / prev_total)
    variance = sum(
        (weight * (curr / curr_total - prev / prev_total)) ** 2
        for weight, prev, curr in pairs
    )
    return math.exp(
        log_growth * _GROWTH_PRIOR_SCALE**2 / (_GROWTH_PRIOR_SCALE**2 + variance)
    )
