"""Date and state dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    date_format,
    date_sub,
    dayofmonth,
    dayofweek,
    dayofyear,
    extract,
    floor,
    format_string,
    last_day,
    lit,
    make_date,
    month,
    next_day,
    quarter,
    trunc,
    weekday,
    weekofyear,
    year,
)

from cartlens.functions.dates import purchase_date
from cartlens.functions.labels import surrogate_key
from cartlens.operators.cleaning import merge_by_key
from cartlens.operators.timeseries import build_date_spine
from cartlens.sources.schemas import STATE_LOOKUP
from cartlens.sources.scratch import snapshot

# Date dimension range: start inclusive, end exclusive.
CALENDAR_START = date(2016, 1, 1)
CALENDAR_END = date(2018, 8, 31)


def _week_bounds(prefix: str, day: Column, last_weekday: str) -> dict[str, Column]:
    end = next_day(date_sub(day, 1), last_weekday)
    return {f"{prefix}_start_date": date_sub(end, 6), f"{prefix}_end_date": end}


def _month_bounds(prefix: str, day: Column) -> dict[str, Column]:
    return {
        f"{prefix}_start_date": trunc(day, "month"),
        f"{prefix}_end_date": last_day(day),
    }


def _sunday_week_number(day: Column) -> Column:
    """Return the Sunday-based week number. Days before the year's first Sunday are in week 0."""
    return floor((dayofyear(day) + 7 - dayofweek(day)) / 7)


def calendar_attributes(dates: DataFrame) -> DataFrame:
    """Add week, month, quarter, year and prior-year attributes for each `date_day`.

    Non-ISO weeks run from Sunday to Saturday and ISO weeks from Monday to Sunday. Prior-year weeks
    use the same weekday 52 weeks earlier; prior-year months use the same date a year earlier.
    """
    day = col("date_day")
    prior_year_date = add_months(day, -12)
    prior_year_weekday = date_sub(day, 364)
    quarter_start = trunc(day, "quarter")
    iso_year = extract(lit("YEAROFWEEK"), day)
    attributes = {
        "prior_date_day": date_sub(day, 1),
        "next_date_day": date_add(day, 1),
        "prior_year_date_day": prior_year_date,
        "prior_year_over_year_date_day": prior_year_weekday,
        "day_of_week": dayofweek(day),
        "day_of_week_iso": weekday(day) + 1,
        "day_of_week_name": date_format(day, "EEEE"),
        "day_of_week_name_short": date_format(day, "EEE"),
        "day_of_month": dayofmonth(day),
        "day_of_year": dayofyear(day),
        **_week_bounds("week", day, "SAT"),
        **_week_bounds("prior_year_week", prior_year_weekday, "SAT"),
        "week_of_year": _sunday_week_number(day),
        **_week_bounds("iso_week", day, "SUN"),
        **_week_bounds("prior_year_iso_week", prior_year_weekday, "SUN"),
        "iso_week_of_year": weekofyear(day),
        "iso_year_week": format_string("%d-W%02d", iso_year, weekofyear(day)),
        "prior_year_week_of_year": _sunday_week_number(prior_year_weekday),
        "prior_year_iso_week_of_year": weekofyear(prior_year_weekday),
        "month_of_year": month(day),
        "month_name": date_format(day, "MMMM"),
        "month_name_short": date_format(day, "MMM"),
        **_month_bounds("month", day),
        **_month_bounds("prior_year_month", prior_year_date),
        "quarter_of_year": quarter(day),
        "quarter_start_date": quarter_start,
        "quarter_end_date": last_day(add_months(quarter_start, 2)),
        "year_number": year(day),
        "year_start_date": trunc(day, "year"),
        "year_end_date": make_date(year(day), lit(12), lit(31)),
        "date_id": surrogate_key(day),
    }
    calendar = dates.withColumns(attributes)
    int_cols = [
        name for name, dtype in calendar.dtypes if dtype == "int" and name in attributes
    ]
    return calendar.withColumns({name: col(name).cast("long") for name in int_cols})


def dim_dates(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the date dimension: one row per day from `start` (inclusive) to `end` (exclusive)."""
    if end < start:
        raise ValueError(
            f"The calendar cannot end on {end}, before its start on {start}"
        )
    offsets = spark.range((end - start).days, numPartitions=1)
    day = date_add(lit(start), col("id").cast("int"))
    return calendar_attributes(offsets.select(day.alias("date_day")))


def purchase_calendar(orders: DataFrame) -> DataFrame:
    """Build a calendar from the first purchase date through the last, with a daily `order_count`.

    The range is derived from the data, so it reveals dates outside the mart's fixed calendar and
    gaps caused by missing exports. Each order counts once, on its earliest purchase date.
    """
    purchases = orders.select("order_id", purchase_date().alias("date_day")).dropna()
    daily_counts = snapshot(
        merge_by_key(purchases, "order_id").groupBy("date_day").count()
    )
    calendar = calendar_attributes(
        build_date_spine(daily_counts, [], "date_day", step_days=1)
    )
    calendar_with_counts = calendar.join(
        daily_counts.withColumnRenamed("count", "order_count"), "date_day", "left"
    )
    return calendar_with_counts.fillna({"order_count": 0})


def dim_states(state_lookup: DataFrame) -> DataFrame:
    """Build the state dimension: one row per state, with its code and region."""
    return state_lookup.select(STATE_LOOKUP.names)
