"""Run each streaming job over all available source data and return its output table.

The jobs write to scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators.cleaning import union_all
from cartlens.sources.landing import stage_table
from cartlens.sources.scratch import new_scratch_path
from cartlens.streaming import jobs, orders, reviews, sales
from cartlens.streaming.runtime import StreamTarget, await_queries


def _run_job(spark: SparkSession, source: str, job: jobs.Job) -> StreamTarget:
    target = StreamTarget(spark, new_scratch_path(spark, "stream"))
    await_queries(job(target, source))
    return target


def stream_csv_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Return the order items ingested from the landing CSV files."""
    staging_dir = stage_table(spark, source, "order_items")
    return _run_job(spark, staging_dir, sales.start_csv_ingest).read("order_items")


def stream_weekly_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return weekly sales per category."""
    return _run_job(spark, source, jobs.weekly_sales).read(sales.WEEKLY_SALES)


def stream_order_validation(spark: SparkSession, source: str) -> DataFrame:
    """Return the validation result for each update in the staging and quarantine tables."""
    target = _run_job(spark, source, jobs.order_validation)
    updates_df = union_all(
        map(target.read, (orders.STAGED_UPDATES, orders.QUARANTINED_UPDATES))
    )
    results_df = updates_df.select("update_id", "order_id", "changed_at", "verdict")
    return results_df.fillna({"verdict": orders.VERDICT_OK})


def stream_hourly_updates(spark: SparkSession, source: str) -> DataFrame:
    """Return on-time and late update counts per hour and status."""
    return _run_job(spark, source, jobs.hourly_updates).read(orders.HOURLY_UPDATES)


def stream_overdue_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return undelivered orders that are past their estimated delivery date."""
    return _run_job(spark, source, jobs.overdue_orders).read(orders.OVERDUE_ORDERS)


def stream_delivery_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Return each review response joined with its order's delivery delay."""
    return _run_job(spark, source, jobs.delivery_reviews).read(reviews.DELIVERY_REVIEWS)


def stream_review_score_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return review score metrics over four-week sliding windows."""
    return _run_job(spark, source, jobs.review_score_trend).read(
        reviews.REVIEW_SCORE_TREND
    )
