"""Queries that build and validate the review mart's models from a source location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.plans.changes.queries import orders_upsert
from cartlens.plans.mart import audit, dimensions, facts, jobs, quality
from cartlens.sources.scratch import new_scratch_path
from cartlens.sources.tables import (
    copy_raw_tables,
    read_raw_table,
    table_path,
    write_table,
)


def _publish_to_scratch(spark: SparkSession, model: str, df: DataFrame) -> DataFrame:
    return jobs.publish(spark, new_scratch_path(spark, "mart"), {model: df})[model]


def _publish_staging_view(spark: SparkSession, source: str, model: str) -> DataFrame:
    return _publish_to_scratch(
        spark, model, jobs.build_staging_models(spark, source, model)[model]
    )


def stg_orders(spark: SparkSession, source: str) -> DataFrame:
    """Publish the orders staging view, with exact duplicates removed."""
    return _publish_staging_view(spark, source, "stg_orders")


def stg_customers(spark: SparkSession, source: str) -> DataFrame:
    """Publish the customers staging view, with one row per (customer_id, customer_unique_id)."""
    return _publish_staging_view(spark, source, "stg_customers")


def stg_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Publish the reviews staging view, with a numeric score and its label."""
    return _publish_staging_view(spark, source, "stg_reviews")


def dim_states(spark: SparkSession, source: str) -> DataFrame:
    """Write the state dimension to scratch space and return it."""
    return _publish_to_scratch(spark, "dim_states", jobs.read_states(spark, source))


def purchase_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Return a daily calendar from the first purchase through the last, with order counts."""
    return dimensions.purchase_calendar(read_raw_table(spark, source, "market_orders"))


def fct_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Write the fact table of delivered orders and their reviews to scratch space and return it."""
    return _publish_to_scratch(
        spark, "fct_reviews", jobs.build_review_facts(spark, source)
    )


def fct_orders_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Write monthly satisfaction by score and delay to scratch space and return it."""
    satisfaction = facts.fct_orders_reviews(*jobs.load_summary_inputs(spark, source))
    return _publish_to_scratch(spark, "fct_orders_reviews", satisfaction)


def fct_state_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Write monthly orders and median delivery days per state to scratch space and return them."""
    distribution = facts.fct_state_distribution(
        *jobs.load_geography_inputs(spark, source)
    )
    return _publish_to_scratch(spark, "fct_state_distribution", distribution)


def state_delivery_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact median, 90th and 99th percentiles of delivery days per month and state."""
    return facts.state_delivery_percentiles(*jobs.load_geography_inputs(spark, source))


def review_mart_build(spark: SparkSession, source: str) -> DataFrame:
    """Build and validate the full mart in scratch space and return its model inventory."""
    models, _ = jobs.build_review_mart(spark, source, new_scratch_path(spark, "mart"))
    return jobs.model_inventory(models)


def published_mart_audit(spark: SparkSession, source: str) -> DataFrame:
    """Publish a mart, upsert the change feed into its source orders, then audit the stale mart.

    The mart and its copies of the source tables are written to scratch space.
    """
    source_copy_path = new_scratch_path(spark, "sources")
    mart_path = new_scratch_path(spark, "mart")
    copy_raw_tables(spark, source, source_copy_path, jobs.MART_SOURCES)
    jobs.build_review_mart(spark, source_copy_path, mart_path)
    updated_orders = orders_upsert(spark, source, batches=1).drop("last_update_id")
    write_table(updated_orders, table_path(source_copy_path, "market_orders"))
    return audit.audit_review_mart(spark, mart_path)


def quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Return the failure count and status of every mart quality check."""
    return jobs.check_review_mart(spark, source)


def check_unique_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return values that fail a uniqueness check."""
    return quality.repeated_keys(jobs.build_staging_models(spark, source))


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Return staged rows with a null in a required column."""
    return quality.find_missing_values(jobs.build_staging_models(spark, source))


def check_review_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return staged reviews whose score is not an accepted value."""
    return quality.find_invalid_scores(
        jobs.build_staging_models(spark, source, "stg_reviews")
    )


def check_relationships(spark: SparkSession, source: str) -> DataFrame:
    """Return foreign key values in the staging models that have no parent row."""
    models = jobs.build_staging_models(spark, source) | {
        "dim_states": jobs.read_states(spark, source)
    }
    return quality.find_foreign_key_violations(models)


def orphan_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Return reviews with no matching order."""
    return quality.orphan_reviews(
        jobs.build_staging_models(spark, source, "stg_reviews", "stg_orders")
    )


def delivered_before_purchase(spark: SparkSession, source: str) -> DataFrame:
    """Return orders whose delivery timestamp precedes their purchase timestamp."""
    return quality.delivered_before_purchase(
        jobs.build_staging_models(spark, source, "stg_orders")
    )
