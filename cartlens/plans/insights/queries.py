"""Entry points that run this package's analyses on the raw tables at a source location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.plans.insights import (
    buyers,
    delivery,
    estimates,
    geography,
    lateness,
    payments,
    products,
    satisfaction,
    sellers,
)
from cartlens.plans.sales.facts import SALES_SOURCES, sold_lines
from cartlens.sources.tables import read_raw_tables

_PRODUCT_TABLES = ("products", "category_names")
_SHIPPING_TABLES = (
    "market_orders",
    "order_items",
    "sellers",
    "customers",
    "geolocation",
)


def payment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each order's line total against its payments."""
    tables = read_raw_tables(spark, source, "order_items", "order_payments")
    return payments.payment_reconciliation(*tables)


def payment_mix(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate monthly paid value by payment type."""
    return payments.payment_mix(
        *read_raw_tables(spark, source, "market_orders", "order_payments")
    )


def product_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes."""
    return products.product_abc_classes(
        *read_raw_tables(spark, source, "market_orders", "order_items")
    )


def products_bought_together(spark: SparkSession, source: str) -> DataFrame:
    """Find co-purchased product pairs for cross-selling."""
    return products.products_bought_together(
        *read_raw_tables(spark, source, "order_items")
    )


def product_pagerank(spark: SparkSession, source: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return products.product_pagerank(*read_raw_tables(spark, source, "order_items"))


def frequent_category_sets(spark: SparkSession, source: str) -> DataFrame:
    """Find sets of categories that are frequently bought in the same order."""
    return products.frequent_category_sets(
        *read_raw_tables(spark, source, "order_items", *_PRODUCT_TABLES)
    )


def buyer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly buyer retention by first-purchase cohort."""
    return buyers.buyer_cohort_retention(
        *read_raw_tables(spark, source, "market_orders", "customers")
    )


def buyer_rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each buyer on recency, frequency and monetary value (RFM)."""
    tables = read_raw_tables(spark, source, "market_orders", "customers", "order_items")
    return buyers.buyer_rfm_scores(*tables)


def buyer_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster buyer IDs that belong to the same person."""
    return buyers.buyer_identity_clusters(*read_raw_tables(spark, source, "customers"))


def seller_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate sales, delivery performance and review scores per seller."""
    tables = read_raw_tables(
        spark, source, "market_orders", "order_items", "order_reviews"
    )
    return sellers.seller_scorecard(*tables)


def seller_rating_at_purchase(spark: SparkSession, source: str) -> DataFrame:
    """Compute each seller's point-in-time rating for every purchase."""
    tables = read_raw_tables(
        spark, source, "market_orders", "order_items", "order_reviews"
    )
    return sellers.seller_rating_at_purchase(*tables)


def fulfilment_stage_times(spark: SparkSession, source: str) -> DataFrame:
    """Report approval, carrier handover and transit durations in hours, by month."""
    return delivery.fulfilment_stage_times(
        *read_raw_tables(spark, source, "market_orders")
    )


def delivery_survival(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the share of orders delivered by elapsed days, accounting for open orders."""
    return delivery.delivery_survival(
        *read_raw_tables(spark, source, "market_orders", "customers")
    )


def open_order_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Count open and overdue orders per day and state."""
    return delivery.open_order_backlog(
        *read_raw_tables(spark, source, "market_orders", "customers")
    )


def delivery_time_effects(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the effect of each seller and destination state on delivery days."""
    tables = read_raw_tables(spark, source, "market_orders", "order_items", "customers")
    return delivery.delivery_time_effects(*tables)


def late_delivery_causes(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each month's late orders to the seller or the carrier."""
    tables = read_raw_tables(
        spark, source, "market_orders", "order_items", "order_reviews"
    )
    return lateness.late_delivery_causes(*tables)


def delivery_promise_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Compare promised and actual delivery days per state, and suggest a reliable estimate."""
    tables = read_raw_tables(spark, source, "market_orders", "customers")
    return lateness.delivery_promise_accuracy(*tables)


def repurchase_after_first_order(spark: SparkSession, source: str) -> DataFrame:
    """Compute the repurchase rate by the first order's delivery status and review score."""
    tables = read_raw_tables(
        spark, source, "market_orders", "customers", "order_reviews"
    )
    return lateness.repurchase_after_first_order(*tables)


def zip_centroids(spark: SparkSession, source: str) -> DataFrame:
    """Compute the median coordinates of each zip prefix."""
    return geography.zip_centroids(*read_raw_tables(spark, source, "geolocation"))


def shipping_lanes(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate volume, distance, freight and delivery time by seller state and customer state."""
    return geography.shipping_lanes(
        geography.build_shipped_lines(
            *read_raw_tables(spark, source, *_SHIPPING_TABLES)
        )
    )


def freight_cost_model(spark: SparkSession, source: str) -> DataFrame:
    """Fit freight cost per category as a base fee plus per-kg and per-km rates."""
    *shipping_tables, raw_products, category_names = read_raw_tables(
        spark, source, *_SHIPPING_TABLES, *_PRODUCT_TABLES
    )
    lines = geography.build_shipped_lines(*shipping_tables)
    return geography.freight_cost_model(lines, raw_products, category_names)


def delay_score_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Correlate review scores with delivery time and delay."""
    tables = read_raw_tables(
        spark, source, "market_orders", "order_reviews", "customers"
    )
    return satisfaction.delay_score_correlation(*tables)


def category_satisfaction(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate review scores by category and delivery status."""
    tables = read_raw_tables(
        spark, source, "market_orders", "order_items", *_PRODUCT_TABLES, "order_reviews"
    )
    return satisfaction.category_satisfaction(*tables)


def complaint_terms(spark: SparkSession, source: str) -> DataFrame:
    """Find review comment terms associated with low scores."""
    return satisfaction.complaint_terms(
        *read_raw_tables(spark, source, "order_reviews")
    )


def approx_distinct_buyers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distinct buyer count per period and category."""
    orders, *other_tables, customers = read_raw_tables(
        spark, source, *SALES_SOURCES, "customers"
    )
    return estimates.approx_distinct_buyers(
        sold_lines(orders, *other_tables), customers, orders
    )


def approx_price_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate price and freight quantiles per category."""
    return estimates.approx_price_quantiles(
        *read_raw_tables(spark, source, "order_items", *_PRODUCT_TABLES)
    )


def approx_best_sellers(spark: SparkSession, source: str) -> DataFrame:
    """Find heavy hitters: sellers and products with a large share of all order lines."""
    return estimates.approx_best_sellers(*read_raw_tables(spark, source, "order_items"))
