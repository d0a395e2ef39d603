"""Weekly sales forecasts per category.

Each forecast is the median of the category's recent weeks, which is robust to outliers such as
mispriced lines, extrapolated at the recent market-wide growth rate. The lookback windows for the
level and the rate are selected by backtesting, and range from one week to the full history.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from statistics import fmean, linear_regression

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    map_from_arrays,
    median,
    posexplode,
    sequence,
)

from cartlens.operators.timeseries import DAYS_PER_WEEK
from cartlens.plans.sales.report import WEEKLY
from cartlens.plans.sales.trends import category_values
from cartlens.sources.scratch import snapshot

LAST_KNOWN_WEEK = date(2018, 7, 6)

_FRIDAY = 4


def _doubling_sequence(start: int, limit: int) -> list[int]:
    """Return `start` and its successive doublings, ending at the first value >= `limit`."""
    return [start] + (_doubling_sequence(2 * start, limit) if start < limit else [])


def _compute_market_growth(
    market_sales: Mapping[int, float], origin: int, span: int
) -> float:
    """Return the weekly slope of total sales over `span` weeks, relative to their mean."""
    recent = {
        week: value
        for week, value in market_sales.items()
        if origin - span < week <= origin
    }
    if len(recent) < 2 or (mean := fmean(recent.values())) <= 0:
        return 0.0
    return linear_regression(list(recent), list(recent.values())).slope / mean


def _build_candidate_forecasts(
    weekly_sales: DataFrame,
    rates: Mapping[int, list[float]],
    horizon: int,
    windows: Sequence[int],
) -> DataFrame:
    """Build a `forecast` for the weeks after each origin, per `window` and candidate growth rate.

    `trend` is the index of the rate. Each forecast uses only data available at its origin.
    """
    window = col("window")
    weeks_ahead = col("week") - col("origin")
    with_origin = weekly_sales.withColumn("origin", explode(lit(list(rates))))
    levels = (
        with_origin.withColumn("window", explode(lit(list(windows))))
        .filter((weeks_ahead <= 0) & (weeks_ahead > -window))
        .groupBy("category", "origin", "window")
        .agg(median("value").alias("level"), avg("week").alias("centre"))
    )
    origin_rates = map_from_arrays(lit(list(rates)), lit(list(rates.values())))[
        col("origin")
    ]
    growth_factor = 1 + col("rate") * (col("week") - col("centre"))
    return (
        with_origin.filter(weeks_ahead.between(1, horizon))
        .join(levels, ["category", "origin"])
        .select("*", posexplode(origin_rates).alias("trend", "rate"))
        .withColumn("forecast", greatest(col("level") * growth_factor, lit(0.0)))
    )


def forecast_category_sales(
    report: DataFrame, last_known_week: date = LAST_KNOWN_WEEK, horizon: int = 8
) -> DataFrame:
    """Return forecast and actual weekly sales after a given Friday for categories seen by then."""
    if last_known_week.weekday() != _FRIDAY:
        raise ValueError(f"Sales weeks end on Fridays, not on {last_known_week}")
    week = (datediff("period_end_date", lit(last_known_week)) / DAYS_PER_WEEK).cast(
        "int"
    )
    sales = category_values(report, WEEKLY).select("category", week, "total_value")
    sales = snapshot(sales.toDF("category", "week", "value"))
    weekly_sales = snapshot(
        sales.filter("week <= 0")
        .groupBy("category")
        .agg(sequence(F.min("week"), lit(horizon)).alias("weeks"))
        .select("category", explode("weeks").alias("week"))
        .join(sales, ["category", "week"], "left")
        .fillna(0)
    )
    # Safe to collect to the driver: there is only one row per week.
    totals = (
        weekly_sales.filter("week <= 0").groupBy("week").agg(F.round(F.sum("value"), 2))
    )
    market_sales = dict(sorted(totals.collect()))
    spans = _doubling_sequence(1, len(market_sales))
    origins = [
        -offset for offset in _doubling_sequence(horizon, len(market_sales) // 2)
    ]
    rates = {
        origin: [_compute_market_growth(market_sales, origin, span) for span in spans]
        for origin in origins
    }
    errors = (
        _build_candidate_forecasts(weekly_sales, rates, horizon, spans)
        .groupBy("window", "trend")
        .agg(F.round(F.sum(F.abs(col("forecast") - col("value"))), 2).alias("error"))
    )
    window, trend, _ = errors.orderBy("error", "trend", "window").first() or (
        1,
        0,
        None,
    )
    rate = _compute_market_growth(market_sales, 0, spans[trend])
    return _build_candidate_forecasts(
        weekly_sales, {0: [rate]}, horizon, [window]
    ).select(
        "category",
        date_add(lit(last_known_week), col("week") * DAYS_PER_WEEK).alias(
            "period_end_date"
        ),
        col("value").alias("actual_value"),
        col("forecast").alias("forecast_value"),
    )
