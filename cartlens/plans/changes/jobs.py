"""Jobs that apply order changes to the tables in a target location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.plans.changes import orders, sales
from cartlens.plans.changes.feed import split_into_batches
from cartlens.plans.changes.history import order_status_history
from cartlens.plans.sales.facts import (
    SALES_SOURCES,
    measure_sales_keys,
    order_line_facts,
)
from cartlens.plans.sales.report import sales_analysis
from cartlens.sources.partitions import PartitionedTable
from cartlens.sources.tables import (
    read_raw_tables,
    read_raw_table,
    table_path,
    write_table,
)


def open_orders(spark: SparkSession, source: str, target: str) -> PartitionedTable:
    """Return the target orders table, initializing it from the source export if missing."""
    table = orders.orders_table(spark, table_path(target, "current_orders"))
    if not table.exists():
        orders.initialize_orders_table(
            table, read_raw_table(spark, source, "market_orders")
        )
    return table


def open_line_facts(spark: SparkSession, source: str, target: str) -> PartitionedTable:
    """Return the target sales fact table, building it from deduplicated source orders if missing."""
    table = sales.fact_table(spark, table_path(target, "order_line_facts"))
    if not table.exists():
        raw_orders, *other_sources, category_names = read_raw_tables(
            spark, source, *SALES_SOURCES
        )
        layouts = order_layout, _ = measure_sales_keys(raw_orders, *other_sources)
        distinct_orders = order_layout.distinct(raw_orders)
        table.create(
            order_line_facts(distinct_orders, *other_sources, category_names, layouts)
        )
    return table


def open_sales_report(facts: PartitionedTable, target: str) -> PartitionedTable:
    """Return the target sales report table, initializing it from the fact table if missing."""
    table = sales.report_table(facts.spark, table_path(target, "sales_analysis"))
    if not table.exists():
        table.create(sales_analysis(facts.read()))
    if not (sold_weeks := sales.sold_weeks_table(table)).exists():
        sold_weeks.create(sales.sold_weeks(facts.read()))
    return table


def read_static_sources(spark: SparkSession, source: str) -> list[DataFrame]:
    """Read all sources of the sales fact table except orders."""
    return read_raw_tables(spark, source, *SALES_SOURCES[1:])


def apply_order_updates(
    spark: SparkSession,
    source: str,
    target: str,
    updates: DataFrame,
    num_batches: int = 1,
) -> None:
    """Merge updates into the target orders table and propagate the changes to the sales tables.

    To recover from an interruption at any point, rerun the job with the same updates.
    """
    stored_orders = open_orders(spark, source, target)
    facts = open_line_facts(spark, source, target)
    report = open_sales_report(facts, target)
    other_sources = read_static_sources(spark, source)
    for batch in split_into_batches(updates, num_batches):
        changes = orders.merge_updates(stored_orders, batch)
        sales.refresh_sales_report(report, facts, changes, other_sources)


def build_status_history(
    spark: SparkSession, source: str, output_table: str
) -> DataFrame:
    """Rebuild the status history from the full source change feed and overwrite `output_table`."""
    updates = read_raw_table(spark, source, "order_updates")
    return write_table(order_status_history(updates), output_table)
