"""Tables initialized from a source location's export and then updated from its change feed.

All tables are written to scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.plans.changes import jobs, orders, sales
from cartlens.plans.changes.feed import split_into_batches, get_latest_updates
from cartlens.sources.scratch import new_scratch_path, snapshot
from cartlens.sources.tables import read_raw_table


def _read_changed_orders(spark: SparkSession, source: str) -> DataFrame:
    return snapshot(get_latest_updates(read_raw_table(spark, source, "order_updates")))


def orders_upsert(spark: SparkSession, source: str, batches: int = 2) -> DataFrame:
    """Merge the entire change feed in batches and return the current orders."""
    table = jobs.open_orders(spark, source, new_scratch_path(spark, "changes"))
    for batch in split_into_batches(
        read_raw_table(spark, source, "order_updates"), batches
    ):
        orders.merge_updates(table, batch)
    return orders.current_orders(table)


def order_status_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each order's status history with validity intervals."""
    return jobs.build_status_history(
        spark, source, new_scratch_path(spark, "order_status_history")
    )


def line_facts_incremental(spark: SparkSession, source: str) -> DataFrame:
    """Rewrite the month partitions affected by the change feed and return the sales fact table."""
    facts = jobs.open_line_facts(spark, source, new_scratch_path(spark, "changes"))
    changes = _read_changed_orders(spark, source)
    static_sources = jobs.read_static_sources(spark, source)
    sales.refresh_line_facts(facts, changes, static_sources)
    return facts.read()


def sales_analysis_incremental(spark: SparkSession, source: str) -> DataFrame:
    """Recompute the periods affected by the change feed and return the sales report."""
    target = new_scratch_path(spark, "changes")
    facts = jobs.open_line_facts(spark, source, target)
    report = jobs.open_sales_report(facts, target)
    changes = _read_changed_orders(spark, source)
    static_sources = jobs.read_static_sources(spark, source)
    sales.refresh_sales_report(report, facts, changes, static_sources)
    return report.read()
