"""Gap filling and window functions for time series.

Windows run over one row per series and period, so their size is bounded by the date range
regardless of how many events a series contains.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    inline,
    last,
    lead,
    lit,
    nullif,
    sequence,
    struct,
    unix_date,
    when,
)

from cartlens.functions import ColumnOrName, as_column
from cartlens.functions.dates import month_end, calendar_months_between
from cartlens.functions.money import from_cents, rounded_quotient, to_cents
from cartlens.operators.cleaning import union_all

DAYS_PER_WEEK = 7


def period_bounds(
    df: DataFrame, keys: Sequence[str], date_col: str, *measures: Column
) -> DataFrame:
    """Return each series' first and last week as `start_week` and `end_week`, plus any `measures`."""
    bounds = F.min(date_col).alias("start_week"), F.max(date_col).alias("end_week")
    return df.filter(col(date_col).isNotNull()).groupBy(*keys).agg(*bounds, *measures)


def build_date_spine(
    df: DataFrame, keys: Sequence[str], date_col: str, step_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Generate one row per period for each series, from its first period through its last."""
    offsets = sequence(lit(0), datediff("end_week", "start_week"), lit(step_days))
    return (
        period_bounds(df, keys, date_col)
        .select(*keys, "start_week", explode(offsets).alias("_offset"))
        .select(*keys, date_add("start_week", "_offset").alias(date_col))
    )


def add_empty_periods(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    unit: Literal["week", "month"] = "week",
) -> DataFrame:
    """Add a row for each missing period. The input must have at most one row per series and period.

    Added rows have null measures and `is_interpolated` set to true. Each row generates the gap
    that follows it, so the input is read once and no join is needed. Months use month-end dates.
    """
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    step = col("_step")
    if unit == "month":
        span = calendar_months_between(date_col, next_date)
        period = month_end(add_months(date_col, step))
    else:
        span = (datediff(next_date, date_col) / DAYS_PER_WEEK).cast("int")
        period = date_add(date_col, step * DAYS_PER_WEEK)
    measures = [name for name in df.columns if name not in (*keys, date_col)]
    return (
        df.withColumn("_span", coalesce(span, lit(1)))
        .withColumn("_step", explode(sequence(lit(0), col("_span") - 1)))
        .select(
            *keys,
            period.alias(date_col),
            (step > 0).alias("is_interpolated"),
            *[when(step == 0, col(name)).alias(name) for name in measures],
        )
    )


def fill_gaps(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Add a flagged placeholder row for each missing week in each series.

    Placeholders have `is_interpolated` set to true and null measures. Rows with a null key match
    no week, so such a series is replaced entirely by placeholders. Rows with a null date are
    dropped.

    Input rows are never shuffled by series key, since series may be few and large. Gaps are
    computed from the distinct weeks and appended, so `df` is read twice.
    """
    has_key = reduce(operator.and_, [col(key).isNotNull() for key in keys])
    dated_df = df.filter(col(date_col).isNotNull())
    date_spine = add_empty_periods(
        dated_df.select(*keys, date_col).distinct(), keys, date_col
    )
    gaps = date_spine.filter(col("is_interpolated") | ~has_key)
    return union_all(
        [
            dated_df.filter(has_key).withColumn("is_interpolated", lit(False)),
            gaps.withColumn("is_interpolated", lit(True)),
        ]
    )


def expand_frequencies(
    df: DataFrame, period_ends: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Repeat each row per reporting `frequency`, with that frequency's `period_end_date`."""
    period_structs = [
        struct(
            lit(frequency).alias("frequency"), as_column(end).alias("period_end_date")
        )
        for frequency, end in period_ends.items()
    ]
    return df.select("*", inline(array(*period_structs)))


def forward_fill(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    date_col: str,
    zero_is_missing: bool = True,
) -> DataFrame:
    """Add `<column>_filled`: the series' last non-missing value, or null if there is none yet."""
    value = nullif(col(column), lit(0)) if zero_is_missing else col(column)
    window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumn(f"{column}_filled", last(value, ignorenulls=True).over(window))


def rolling_average(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    date_col: str,
    lookback_days: int = 22,
) -> DataFrame:
    """Add `<column>_rolled`: the mean amount over the current row and the prior `lookback_days`.

    The default covers four weekly data points. The mean is computed exactly, then rounded to cents.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(unix_date(date_col))
        .rangeBetween(-lookback_days, 0)
    )
    mean = rounded_quotient(
        F.sum(to_cents(column)).over(window), count(column).over(window)
    )
    return df.withColumn(f"{column}_rolled", from_cents(mean))
