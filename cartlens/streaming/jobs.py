"""Entry points that connect each streaming job to the raw tables in a source location."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from cartlens.sources.tables import read_raw_tables
from cartlens.streaming import orders, reviews, sales
from cartlens.streaming.runtime import StreamTarget, read_raw_stream

Job = Callable[[StreamTarget, str], list[StreamingQuery]]


def weekly_sales(target: StreamTarget, source: str) -> list[StreamingQuery]:
    """Maintain weekly sales per category."""
    static_dfs = read_raw_tables(
        target.spark, source, "market_orders", "products", "category_names"
    )
    items_df = read_raw_stream(target.spark, source, "order_items")
    return sales.start_weekly_sales(target, items_df, *static_dfs)


def order_validation(target: StreamTarget, source: str) -> list[StreamingQuery]:
    """Stage valid order updates and quarantine invalid ones."""
    static_dfs = read_raw_tables(target.spark, source, "customers")
    updates_df = read_raw_stream(target.spark, source, "order_updates")
    return orders.start_order_validation(target, updates_df, *static_dfs)


def hourly_updates(target: StreamTarget, source: str) -> list[StreamingQuery]:
    """Count order updates per hour and status."""
    updates_df = read_raw_stream(target.spark, source, "order_updates")
    return orders.start_hourly_updates(target, updates_df)


def overdue_orders(target: StreamTarget, source: str) -> list[StreamingQuery]:
    """Maintain the table of overdue orders."""
    updates_df = read_raw_stream(target.spark, source, "order_updates")
    return orders.start_overdue_orders(target, updates_df)


def delivery_reviews(target: StreamTarget, source: str) -> list[StreamingQuery]:
    """Join deliveries with review responses."""
    updates_df = read_raw_stream(target.spark, source, "order_updates")
    reviews_df = read_raw_stream(target.spark, source, "order_reviews")
    return reviews.start_delivery_reviews(target, updates_df, reviews_df)


def review_score_trend(target: StreamTarget, source: str) -> list[StreamingQuery]:
    """Maintain review score metrics over four-week sliding windows."""
    reviews_df = read_raw_stream(target.spark, source, "order_reviews")
    return reviews.start_review_score_trend(target, reviews_df)


# For `csv_ingest`, the source is the landing directory for order item files.
JOBS: dict[str, Job] = {
    "csv_ingest": sales.start_csv_ingest,
    "weekly_sales": weekly_sales,
    "order_validation": order_validation,
    "hourly_updates": hourly_updates,
    "overdue_orders": overdue_orders,
    "delivery_reviews": delivery_reviews,
    "review_score_trend": review_score_trend,
}
