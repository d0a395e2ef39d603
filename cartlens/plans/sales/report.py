"""Weekly and monthly sales overall, by category and by seller, with missing weeks gap-filled.

A sales week is dated by its Friday and belongs to the month of that Friday. Some column names
are misleading but kept because dashboards depend on them: `number_of_orders` and
`number_of_customers` count order lines, and `item_inventory` sums line numbers (`order_item_id`).
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
)

from cartlens.functions.dates import month_end
from cartlens.functions.labels import ALL
from cartlens.functions.money import cents_or_zero, from_cents, to_cents, rounded_mean
from cartlens.operators import cleaning
from cartlens.operators.timeseries import expand_frequencies, fill_gaps
from cartlens.sources.scratch import snapshot

WEEKLY = "WEEKLY"
MONTHLY = "MONTHLY"
REPORT_KEY = ("period_end_date", "frequency", "category", "seller")

_LINE_COLUMNS = (
    "seller_id",
    "customer_id",
    "delivery_time_in_days",
    "order_id",
    "order_item_id",
    "freight_value",
    "total_price",
)
LINE_MEASURES = (
    "delivery_time_in_days",
    "order_item_id",
    "freight_value",
    "total_price",
)
_WEEKLY_KEY = ("observation_week", "category", "seller")


def select_observations(facts: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the columns identifying a sold line, aliased for the report, plus `extra_columns`."""
    return facts.select(
        col("week_end_date").alias("observation_week"),
        col("product_category_name").alias("category"),
        *_LINE_COLUMNS,
        *extra_columns,
    )


def _distinct_lines(facts: DataFrame) -> DataFrame:
    return select_observations(facts).filter("observation_week IS NOT NULL").distinct()


def gap_filled_lines(facts: DataFrame) -> DataFrame:
    """Deduplicate sold lines and add a flagged row for each missing week in a category's range.

    Lines whose category has no English name are dropped, and all of its weeks count as missing.
    """
    return fill_gaps(
        snapshot(_distinct_lines(facts)), ["category"], "observation_week"
    ).select(
        "observation_week",
        month_end("observation_week").alias("observation_month"),
        "category",
        "is_interpolated",
        *_LINE_COLUMNS,
    )


def expand_report_frequencies(weekly: DataFrame) -> DataFrame:
    """Emit each row twice: once for its `observation_week` and once for that week's month."""
    periods = {MONTHLY: month_end("observation_week"), WEEKLY: "observation_week"}
    return expand_frequencies(weekly, periods)


def _additive_aggregates() -> dict[str, Column]:
    """Return additive line aggregates, which can be rolled up, unlike means or rounded amounts."""
    return {
        "customers": count("customer_id"),
        "orders": count("order_id"),
        "timed_lines": count("delivery_time_in_days"),
        "days": F.sum("delivery_time_in_days"),
        "positions": F.sum("order_item_id"),
        "freight_cents": F.sum(to_cents("freight_value")),
        "total_cents": F.sum(to_cents("total_price")),
    }


def _sum_totals(grouped: GroupedData) -> DataFrame:
    return grouped.agg(*[F.sum(name).alias(name) for name in _additive_aggregates()])


def _to_report_schema(totals: DataFrame) -> DataFrame:
    return totals.select(
        *REPORT_KEY,
        coalesce("customers", lit(0)).alias("number_of_customers"),
        rounded_mean("days", "timed_lines").alias("average_delivery_time_in_days"),
        coalesce("orders", lit(0)).alias("number_of_orders"),
        col("positions").alias("item_inventory"),
        from_cents("freight_cents").alias("total_transport_price"),
        from_cents("total_cents").alias("total_value"),
    )


def _collapse_named_sellers(df: DataFrame) -> DataFrame:
    """Replace every seller with one placeholder, except those reported as 'All' (null or 'All')."""
    seller = col("seller")
    return df.withColumn("seller", when(seller != ALL, "named").otherwise(seller))


def _weekly_totals(facts: DataFrame, zero_fill: bool, by_seller: bool) -> DataFrame:
    """Materialize weekly totals in one fact table scan. All report rows derive from them."""
    lines = _distinct_lines(facts).withColumnRenamed("seller_id", "seller")
    if zero_fill:
        lines = cleaning.zero_fill(lines, LINE_MEASURES)
    if not by_seller:
        lines = _collapse_named_sellers(lines)
    agg_exprs = [expr.alias(name) for name, expr in _additive_aggregates().items()]
    return snapshot(lines.groupBy(*_WEEKLY_KEY).agg(*agg_exprs))


def _seller_rows(weekly: DataFrame) -> DataFrame:
    seller_totals = weekly.filter(col("category").isNotNull() & (col("seller") != ALL))
    weekly_totals = seller_totals.withColumnRenamed(
        "observation_week", "period_end_date"
    )
    month = month_end("observation_week").alias("period_end_date")
    monthly_totals = _sum_totals(seller_totals.groupBy(month, "category", "seller"))
    return _to_report_schema(
        cleaning.union_all(
            df.withColumn("frequency", lit(frequency))
            for frequency, df in {
                WEEKLY: weekly_totals,
                MONTHLY: monthly_totals,
            }.items()
        )
    )


def _subtotals(weekly: DataFrame, zero_fill: bool) -> DataFrame:
    """Return aggregates whose seller label is 'All': rolled up, null or literally named 'All'.

    Other sellers are collapsed first, so gap filling and the grouping sets run on a few rows per
    category and week instead of on six copies of every line.
    """
    weeks = _sum_totals(_collapse_named_sellers(weekly).groupBy(*_WEEKLY_KEY))
    weeks = fill_gaps(weeks, ["category"], "observation_week")
    if zero_fill:
        # Treat an empty week as one line with null IDs and all measures set to 0.
        weeks = cleaning.zero_fill(
            weeks.fillna({"timed_lines": 1}), list(_additive_aggregates())
        )
    period_key = ["period_end_date", "frequency"]
    grouping_sets = [
        period_key,
        [*period_key, "category"],
        [*period_key, "category", "seller"],
    ]
    totals = _sum_totals(
        expand_report_frequencies(weeks).groupingSets(grouping_sets, *REPORT_KEY)
    )
    labelled = totals.fillna(ALL, subset=["category", "seller"])
    return _to_report_schema(labelled.filter(col("seller") == ALL))


def sales_rollup(facts: DataFrame, zero_fill: bool = False) -> DataFrame:
    """Roll up gap-filled lines per week and month: overall, by category and by category and seller.

    Both rolled-up and null dimensions are labelled 'All', so keys may not be unique.
    """
    weekly = _weekly_totals(facts, zero_fill, by_seller=True)
    return _seller_rows(weekly).unionByName(_subtotals(weekly, zero_fill))


def merge_subtotals(rollup: DataFrame) -> DataFrame:
    """Merge to one row per key, taking the max of the counts and mean and summing the totals.

    Identical rows are deduplicated first. Lines with a null seller are therefore double-counted
    in category sums when other sellers are present, which matches existing dashboard figures.
    """
    return (
        rollup.repartition(*REPORT_KEY)
        .distinct()
        .groupBy(*REPORT_KEY)
        .agg(
            F.max("number_of_customers").alias("number_of_customers"),
            F.max("average_delivery_time_in_days").alias(
                "average_delivery_time_in_days"
            ),
            F.max("number_of_orders").alias("number_of_orders"),
            F.sum("item_inventory").alias("item_inventory"),
            from_cents(F.sum(to_cents("total_transport_price"))).alias(
                "total_transport_price"
            ),
            from_cents(F.sum(to_cents("total_value"))).alias("total_value"),
        )
    )


def sales_analysis(
    facts: DataFrame, zero_fill: bool = False, by_seller: bool = True
) -> DataFrame:
    """Build the sales report with one row per period, frequency, category and seller.

    An empty week has counts of 0 and null measures. With `zero_fill`, null measures count as 0
    instead, which suits charts but lowers the mean delivery time of periods with gaps. With
    `by_seller=False`, only the overall and category rows are returned, a tiny share of the report.

    Equivalent to `merge_subtotals(sales_rollup(...))`. Only rows labelled 'All' can share a key,
    so seller rows skip the merge and its shuffle.
    """
    weekly = _weekly_totals(facts, zero_fill, by_seller)
    subtotals = merge_subtotals(_subtotals(weekly, zero_fill))
    return _seller_rows(weekly).unionByName(subtotals) if by_seller else subtotals


def sales_month_bridge(facts: DataFrame) -> DataFrame:
    """Reconcile sales by purchase month with the report, which uses the month of each Friday.

    `purchased_value - moved_out + moved_in` equals `reported_value`, the report's overall total
    for that month. The exception is a category named 'All', which the report would double-count.
    """
    month_totals = (
        select_observations(facts, "month_end_date")
        .dropna(subset=["observation_week", "category"])
        .groupBy("observation_week", "category", *_LINE_COLUMNS)
        .agg(F.min("month_end_date").alias("bought"))
        .groupBy("bought", month_end("observation_week").alias("reported"))
        .agg(F.sum(cents_or_zero("total_price")).alias("cents"))
        .withColumn(
            "month_end_date", explode(array_distinct(array("bought", "reported")))
        )
    )
    is_purchase_month = col("bought") == col("month_end_date")
    is_report_month = col("reported") == col("month_end_date")

    def sum_value_if(condition: Column) -> Column:
        return from_cents(F.sum(when(condition, col("cents")).otherwise(0)))

    return month_totals.groupBy("month_end_date").agg(
        sum_value_if(is_purchase_month).alias("purchased_value"),
        sum_value_if(~is_report_month).alias("moved_out"),
        sum_value_if(~is_purchase_month).alias("moved_in"),
        sum_value_if(is_report_month).alias("reported_value"),
    )


def filter_report(
    report: DataFrame,
    frequency: str,
    level: Literal["total", "category", "seller"],
    category: str | None = None,
) -> DataFrame:
    """Filter the report by frequency, aggregation level and, optionally, category."""
    all_categories = col("category") == ALL
    all_sellers = col("seller") == ALL
    level_filters = {
        "total": all_sellers & all_categories,
        "category": all_sellers & ~all_categories,
        "seller": ~all_sellers,
    }
    filtered = report.filter((col("frequency") == frequency) & level_filters[level])
    return (
        filtered if category is None else filtered.filter(col("category") == category)
    )
