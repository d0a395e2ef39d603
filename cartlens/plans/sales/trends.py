"""Sales time series and trend analysis by category and seller."""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    inline,
    lag,
    lead,
    lit,
    rank,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cartlens.functions.dates import month_end, sales_week
from cartlens.functions.money import (
    cents_or_zero,
    from_cents,
    line_cents,
    rounded_quotient,
    to_cents,
)
from cartlens.operators.ranking import first_n, top_k_groups, top_k_series
from cartlens.operators.timeseries import (
    DAYS_PER_WEEK,
    add_empty_periods,
    forward_fill,
    period_bounds,
    rolling_average,
)
from cartlens.plans.entities import (
    get_dated_delivered_orders,
    join_distinct_lines,
    product_categories,
    with_category,
)
from cartlens.plans.sales.report import (
    MONTHLY,
    REPORT_KEY,
    WEEKLY,
    select_observations,
    filter_report,
)

_SERIES_KEY = ("frequency", "category", "seller")


def _sales_weeks(facts: DataFrame) -> DataFrame:
    return (
        select_observations(facts)
        .select("category", "observation_week")
        .dropna()
        .distinct()
    )


def category_week_coverage(facts: DataFrame) -> DataFrame:
    """Return each category's first and last sales week and the count of empty weeks in between."""
    sold_weeks = count("*").alias("sold_weeks")
    bounds = period_bounds(
        _sales_weeks(facts), ["category"], "observation_week", sold_weeks
    )
    week_count = (datediff("end_week", "start_week") / DAYS_PER_WEEK).cast("long") + 1
    return bounds.select(
        "category",
        "start_week",
        "end_week",
        week_count.alias("week_count"),
        (week_count - col("sold_weeks")).alias("gap_weeks"),
    )


def active_months(facts: DataFrame) -> DataFrame:
    """Return the reporting months in which each category had sales, numbered chronologically."""
    month = month_end("observation_week").alias("observation_month")
    month_number = row_number().over(
        Window.partitionBy("category").orderBy("observation_month")
    )
    months = _sales_weeks(facts).select("category", month).distinct()
    return months.withColumn("month_number", month_number)


def category_values(report: DataFrame, frequency: str) -> DataFrame:
    """Return each category's `total_value` per period."""
    category_rows = filter_report(report, frequency, "category")
    return category_rows.select("category", "period_end_date", "total_value")


def category_first_weeks(report: DataFrame, num_weeks: int = 20) -> DataFrame:
    """Return the first `num_weeks` weekly rows for each category, including empty weeks."""
    category_rows = filter_report(report, WEEKLY, "category")
    return first_n(category_rows, ["period_end_date"], num_weeks, per=["category"])


def top_categories(report: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` categories ranked by total sales value."""
    ranked = top_k_groups(
        category_values(report, MONTHLY), "category", "total_value", k
    )
    return ranked.withColumnRenamed("rank", "category_rank")


def top_category_series(report: DataFrame, k: int = 20) -> DataFrame:
    """Return monthly sales of the top `k` categories, for a trend chart."""
    series = top_k_series(
        category_values(report, MONTHLY), "category", "total_value", k
    )
    return series.select("period_end_date", "category", "total_value")


def sales_forward_fill(report: DataFrame) -> DataFrame:
    """Forward-fill each series' empty periods with its last observed sales value."""
    values = report.select(*REPORT_KEY, "total_value")
    return forward_fill(values, "total_value", _SERIES_KEY, "period_end_date")


def sales_rolling_average(report: DataFrame) -> DataFrame:
    """Compute a four-week rolling average over the rows present in each weekly series."""
    values = report.where(col("frequency") == WEEKLY).select(*REPORT_KEY, "total_value")
    return rolling_average(values, "total_value", _SERIES_KEY, "period_end_date")


def seller_weekly_series(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return gap-filled weekly sales per seller, with forward fill and a rolling average."""
    series_key = ["seller_id"]
    week_col = "week_end_date"
    weekly_sales = (
        join_distinct_lines(
            get_dated_delivered_orders(orders), items.where("seller_id IS NOT NULL")
        )
        .groupBy(*series_key, sales_week().alias(week_col))
        .agg(
            count("*").alias("line_count"),
            from_cents(F.sum(line_cents())).alias("total_value"),
        )
    )
    gap_filled = add_empty_periods(weekly_sales, series_key, week_col).fillna(0)
    forward_filled = forward_fill(gap_filled, "total_value", series_key, week_col)
    return rolling_average(forward_filled, "total_value", series_key, week_col)


def _monthly_lines(
    orders: DataFrame, items: DataFrame, products: DataFrame, category_names: DataFrame
) -> DataFrame:
    """Return distinct lines of delivered orders with their `category` and purchase month."""
    lines = join_distinct_lines(get_dated_delivered_orders(orders), items).withColumn(
        "month_end_date", month_end()
    )
    return with_category(
        lines, product_categories(products, category_names), raw_items=items
    )


def sales_change_drivers(
    orders: DataFrame, items: DataFrame, products: DataFrame, category_names: DataFrame
) -> DataFrame:
    """Decompose each category's month-over-month change in value into five additive effects.

    For a product sold in both months, the volume effect is the change in units at the previous mean
    price, rounded to the cent; the remainder is the price effect. Other products count towards the
    started or stopped effect. Freight is a separate effect. Null product IDs count as one product.
    """
    month_col = "month_end_date"

    def build_period_struct(period: Column, field: str) -> Column:
        fields = [
            when(lit(x == field), col("sold")).alias(x) for x in ("now", "before")
        ]
        return struct(period.alias(month_col), *fields)

    sales_metrics = struct(
        count("*").alias("units"),
        F.sum(cents_or_zero("price")).alias("revenue"),
        F.sum(cents_or_zero("freight_value")).alias("freight"),
    )
    next_month = month_end(date_add(month_col, 1))
    both_months = array(
        build_period_struct(col(month_col), "now"),
        build_period_struct(next_month, "before"),
    )
    current, previous = col("now"), col("before")
    volume_numerator = (current.units - previous.units).cast(
        "decimal(12, 0)"
    ) * previous.revenue
    volume_effect = rounded_quotient(volume_numerator, previous.units).cast("long")
    effects = {
        "volume_effect": volume_effect,
        "price_effect": current.revenue - previous.revenue - volume_effect,
        "started_effect": when(previous.isNull(), current.revenue),
        "stopped_effect": when(current.isNull(), -previous.revenue),
        "freight_effect": zeroifnull(current.freight) - zeroifnull(previous.freight),
    }
    changes = (
        _monthly_lines(orders, items, products, category_names)
        .groupBy("category", "product_id", month_col)
        .agg(sales_metrics.alias("sold"))
        .select("category", "product_id", inline(both_months))
        .groupBy("category", "product_id", month_col)
        .agg(F.max(current).alias("now"), F.max(previous).alias("before"))
        .groupBy("category", month_col)
        .agg(*[F.sum(cents).alias(name) for name, cents in effects.items()])
    )
    # Drop each category's last row, which is the month after its last sale.
    lead_month = lead(month_col).over(Window.partitionBy("category").orderBy(month_col))
    return (
        add_empty_periods(changes, ["category"], month_col, "month")
        .withColumn("following", lead_month)
        .where("following IS NOT NULL")
        .fillna(0)
        .select(
            "category",
            month_col,
            from_cents(sum(map(col, effects))).alias("value_change"),
            *[from_cents(name).alias(name) for name in effects],
        )
    )


def monthly_sales_trend(
    orders: DataFrame, items: DataFrame, products: DataFrame, category_names: DataFrame
) -> DataFrame:
    """Return order count, value, running total, growth and rank by category and purchase month."""
    monthly_sales = (
        _monthly_lines(orders, items, products, category_names)
        .groupBy("category", "month_end_date")
        .agg(
            count_distinct("order_id").alias("order_count"),
            F.sum(line_cents()).alias("cents"),
        )
    )
    category_window = Window.partitionBy("category").orderBy("month_end_date")
    rank_window = Window.partitionBy("month_end_date").orderBy(desc("cents"))

    def compute_growth(lag_months: int) -> Column:
        return try_divide("cents", lag("cents", lag_months).over(category_window)) - 1

    return (
        add_empty_periods(monthly_sales, ["category"], "month_end_date", "month")
        .fillna(0)
        .select(
            "category",
            "month_end_date",
            "order_count",
            from_cents("cents").alias("total_value"),
            from_cents(F.sum("cents").over(category_window)).alias("running_value"),
            compute_growth(1).alias("month_growth"),
            compute_growth(12).alias("year_growth"),
            rank().over(rank_window).alias("value_rank"),
        )
    )


def weekly_sales_anomalies(
    report: DataFrame, baseline_weeks: int = 8, threshold: float = 3
) -> DataFrame:
    """Return weeks where a category's absolute z-score against prior weeks exceeds `threshold`."""
    baseline_window = (
        Window.partitionBy("category")
        .orderBy("period_end_date")
        .rowsBetween(-baseline_weeks, -1)
    )
    cents = to_cents("total_value")
    has_valid_baseline = (count("*").over(baseline_window) == baseline_weeks) & (
        F.min(cents).over(baseline_window) < F.max(cents).over(baseline_window)
    )
    baselines = category_values(report, WEEKLY).select(
        "*",
        from_cents(avg(cents).over(baseline_window)).alias("baseline_mean"),
        when(
            has_valid_baseline, from_cents(stddev_samp(cents).over(baseline_window))
        ).alias("baseline_stddev"),
    )
    z_score = try_divide(col("total_value") - col("baseline_mean"), "baseline_stddev")
    # Round so that floating-point error does not flag a week that is exactly at the threshold.
    return baselines.withColumn("z_score", z_score).where(
        F.round(F.abs("z_score"), 10) > threshold
    )


def category_sales_smoothing(
    report: DataFrame, level_weight: float = 0.3, trend_weight: float = 0.1
) -> DataFrame:
    """Apply Holt's linear exponential smoothing to each category's weekly sales.

    Each week depends on the previous week's result, which window functions cannot express. Each
    pandas group holds one category's weekly totals, so its size is bounded by the number of weeks.
    """

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("period_end_date")
        first_value, *remaining_values = pdf["total_value"]
        states = [(None, first_value, 0.0)]
        for value in remaining_values:
            _, prev_level, prev_trend = states[-1]
            forecast = prev_level + prev_trend
            level = level_weight * value + (1 - level_weight) * forecast
            trend = (
                trend_weight * (level - prev_level) + (1 - trend_weight) * prev_trend
            )
            states.append((forecast, level, trend))
        forecast, levels, trends = zip(*states)
        return pdf.assign(
            expected_value=forecast, smoothed_level=levels, smoothed_trend=trends
        )

    schema = (
        "category string, period_end_date date, total_value double, "
        "expected_value double, smoothed_level double, smoothed_trend double"
    )
    return (
        category_values(report, WEEKLY)
        .groupBy("category")
        .applyInPandas(smooth, schema)
    )
