"""Intermediate results between staging and the fact tables, for tracing a metric's lineage.

Each function runs the mart's own transformations on a source location, up to that step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators.checks import check_not_empty, check_relationship
from cartlens.operators.cleaning import filter_period
from cartlens.operators.quantiles import median_by_group
from cartlens.plans.mart import facts, jobs
from cartlens.plans.mart.dimensions import dim_dates


def orders_with_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Left join staged orders of any status to their reviews."""
    models = jobs.build_staging_models(spark, source, "stg_orders", "stg_reviews")
    return facts.attach_reviews(models["stg_orders"], models["stg_reviews"])


def orders_in_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Inner join staged orders to the date dimension on purchase date."""
    orders = jobs.build_staging_models(spark, source, "stg_orders")["stg_orders"]
    return facts.attach_calendar(orders, dim_dates(spark))


def orders_in_reporting_period(spark: SparkSession, source: str) -> DataFrame:
    """Return staged orders in the mart's reporting period."""
    orders = orders_in_calendar(spark, source)
    return filter_period(orders, "month_end_date", facts.FIRST_MONTH, facts.LAST_MONTH)


def reviewed_facts(spark: SparkSession, source: str) -> DataFrame:
    """Return `fct_reviews` rows that have a review, even if its score is invalid."""
    return facts.filter_reviewed(jobs.build_review_facts(spark, source))


def orders_of_unknown_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return the full staged order rows that fail the customer relationship check."""
    orders, customers = jobs.build_staging_models(
        spark, source, "stg_orders", "stg_customers"
    ).values()
    return check_relationship(orders, "customer_id", customers, "customer_id")


def reviewed_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Return the rows counted in `fct_orders_reviews`, with their customer and delivery status."""
    review_facts, *customer_args = jobs.load_summary_inputs(spark, source)
    return facts.with_delivery_status(
        facts.attach_customers(facts.filter_reviewed(review_facts), *customer_args)
    )


def deliveries_by_state(spark: SparkSession, source: str) -> DataFrame:
    """Return the rows counted in `fct_state_distribution`, with their state and delivery days."""
    return facts.attach_geography(*jobs.load_geography_inputs(spark, source))


def recounted_state_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Recompute the state distribution from unweighted rows to validate the weighted counts."""
    deliveries = deliveries_by_state(spark, source)
    keys = facts.STATE_MONTH_KEY
    medians = median_by_group(
        deliveries, keys, "delivery_length_days", "order_id", exact=True
    )
    return medians.toDF(*keys, "number_of_orders", "median_delivery_days")


def empty_satisfaction_fact(spark: SparkSession, source: str) -> DataFrame:
    """Return one row if `fct_orders_reviews` is empty, and no rows otherwise."""
    return check_not_empty(
        facts.fct_orders_reviews(*jobs.load_summary_inputs(spark, source))
    )
