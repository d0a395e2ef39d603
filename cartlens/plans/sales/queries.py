"""Queries for the sales tables and trends of a source location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators.profiling import distinct_values
from cartlens.plans.sales import facts, jobs, report, trends
from cartlens.sources.scratch import new_scratch_path
from cartlens.sources.tables import read_raw_tables, table_path


def sold_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return sold lines without payment details, the input to most reports."""
    return facts.sold_lines(*read_raw_tables(spark, source, *facts.SALES_SOURCES))


def order_line_facts(spark: SparkSession, source: str) -> DataFrame:
    """Write the denormalized sales fact table to scratch space and return it."""
    return jobs.build_line_facts(
        spark, source, new_scratch_path(spark, "order_line_facts")
    )


def sales_analysis(spark: SparkSession, source: str) -> DataFrame:
    """Write the sales fact table and report to scratch space and return the report."""
    target = new_scratch_path(spark, "sales")
    fact_table = table_path(target, "order_line_facts")
    jobs.build_line_facts(spark, source, fact_table)
    return jobs.build_sales_report(
        spark, fact_table, table_path(target, "sales_analysis")
    )


def sales_analysis_zero_filled(spark: SparkSession, source: str) -> DataFrame:
    """Return the sales report with null measures filled with 0, for charts and trends."""
    return report.sales_analysis(sold_lines(spark, source), zero_fill=True)


def category_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return the zero-filled report's overall and category rows, without seller-level rows."""
    return report.sales_analysis(
        sold_lines(spark, source), zero_fill=True, by_seller=False
    )


def distinct_line_facts(spark: SparkSession, source: str) -> DataFrame:
    """Return the sales fact table with exact duplicates removed."""
    return facts.distinct_line_facts(
        *read_raw_tables(spark, source, *facts.SALES_SOURCES)
    )


def fact_value_domains(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct statuses, payment types and categories in the sales fact table."""
    columns = ["order_status", "payment_type", "product_category_name"]
    tables = read_raw_tables(spark, source, *facts.SALES_SOURCES)
    return distinct_values(facts.distinct_line_facts(*tables, columns), columns)


def sales_exclusion_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return order line counts and values by reason for exclusion from the sales fact table."""
    return facts.sales_exclusion_audit(
        *read_raw_tables(spark, source, *facts.SALES_SOURCES)
    )


def gap_filled_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return sold lines with placeholder rows for each category's missing weeks."""
    return report.gap_filled_lines(sold_lines(spark, source))


def sales_month_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile sales by purchase month with sales by reporting month."""
    return report.sales_month_bridge(sold_lines(spark, source))


def category_week_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Return each category's range of sales weeks and its number of missing weeks."""
    return trends.category_week_coverage(sold_lines(spark, source))


def category_active_months(spark: SparkSession, source: str) -> DataFrame:
    """Return the months in which each category had sales."""
    return trends.active_months(sold_lines(spark, source))


def category_first_weeks(spark: SparkSession, source: str) -> DataFrame:
    """Return the first 20 weekly report rows for each category."""
    return trends.category_first_weeks(category_sales(spark, source))


def top_categories(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 20 categories by sales value."""
    return trends.top_categories(category_sales(spark, source))


def top_category_series(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly sales for the top 20 categories."""
    return trends.top_category_series(category_sales(spark, source))


def sales_forward_fill(spark: SparkSession, source: str) -> DataFrame:
    """Return every sales series with empty periods forward-filled."""
    return trends.sales_forward_fill(sales_analysis_zero_filled(spark, source))


def sales_rolling_average(spark: SparkSession, source: str) -> DataFrame:
    """Return every weekly sales series with its four-week rolling average."""
    return trends.sales_rolling_average(sales_analysis_zero_filled(spark, source))


def weekly_sales_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Return the weeks in which a category's sales are anomalously high or low."""
    return trends.weekly_sales_anomalies(category_sales(spark, source))


def category_sales_smoothing(spark: SparkSession, source: str) -> DataFrame:
    """Return the smoothed level and trend of each category's weekly sales."""
    return trends.category_sales_smoothing(category_sales(spark, source))


def seller_weekly_series(spark: SparkSession, source: str) -> DataFrame:
    """Return a gap-filled weekly sales series for every seller."""
    return trends.seller_weekly_series(
        *read_raw_tables(spark, source, "market_orders", "order_items")
    )


def monthly_sales_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return each category's order count, value, growth and rank by purchase month."""
    tables = read_raw_tables(
        spark, source, "market_orders", "order_items", "products", "category_names"
    )
    return trends.monthly_sales_trend(*tables)


def sales_change_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Decompose each category's monthly sales change into volume, price, assortment and freight."""
    tables = read_raw_tables(
        spark, source, "market_orders", "order_items", "products", "category_names"
    )
    return trends.sales_change_drivers(*tables)
