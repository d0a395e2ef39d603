"""Intermediate tables between the raw data and the sales report, for tracing a figure's lineage.

Each function runs the same transformations as the jobs on a source location, up to that step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import cleaning, timeseries
from cartlens.plans import entities
from cartlens.plans.sales import facts, queries, report
from cartlens.sources.tables import read_raw_tables

_TIMELINE_SPEC = (["category"], "observation_week")


def priced_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return raw order lines with their total price."""
    return facts.add_total_price(*read_raw_tables(spark, source, "order_items"))


def delivered_order_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return raw order rows with a delivered status."""
    return entities.filter_status(*read_raw_tables(spark, source, "market_orders"))


def enriched_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return delivered order rows with purchase date, delivery time, sales week and month."""
    return facts.enrich_orders(*read_raw_tables(spark, source, "market_orders"))


def translated_products(spark: SparkSession, source: str) -> DataFrame:
    """Return product rows with their original and English category names."""
    return entities.translate_categories(
        *read_raw_tables(spark, source, "products", "category_names")
    )


def observations(spark: SparkSession, source: str) -> DataFrame:
    """Return the report's input before deduplication, with lines still repeated per payment."""
    line_facts = facts.order_line_facts(
        *read_raw_tables(spark, source, *facts.SALES_SOURCES)
    )
    return report.select_observations(line_facts, "payment_type", "price")


def category_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Return the first and last sales week of each category, including the null category."""
    lines = report.select_observations(queries.sold_lines(spark, source))
    return timeseries.period_bounds(lines, *_TIMELINE_SPEC)


def category_timelines(spark: SparkSession, source: str) -> DataFrame:
    """Return a weekly date spine covering each category's date range."""
    lines = report.select_observations(queries.sold_lines(spark, source))
    return timeseries.build_date_spine(lines, *_TIMELINE_SPEC)


def zero_filled_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return gap-filled lines with null measures replaced by 0."""
    return cleaning.zero_fill(
        queries.gap_filled_lines(spark, source), report.LINE_MEASURES
    )


def lines_by_frequency(spark: SparkSession, source: str) -> DataFrame:
    """Return gap-filled lines, each expanded into a weekly and a monthly row."""
    return report.expand_report_frequencies(queries.gap_filled_lines(spark, source))


def unmerged_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Return the report's aggregates before rows with duplicate keys are merged."""
    return report.sales_rollup(queries.sold_lines(spark, source))


def monthly_category_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return the zero-filled report's monthly category rows, used by rankings and charts."""
    return report.filter_report(
        queries.category_sales(spark, source), report.MONTHLY, "category"
    )
