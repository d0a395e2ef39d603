"""Queries that train each model on a source location and apply it to held-out rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.functions.dates import delay_days, delivery_days, purchase_date
from cartlens.learning import (
    DEFAULT_CUTOFF,
    categories,
    comments,
    delivery,
    forecast,
    hubs,
    recommendations,
    satisfaction,
)
from cartlens.learning.jobs import load_delivered_purchases
from cartlens.learning.linear import LinearModel
from cartlens.plans.sales.queries import category_sales
from cartlens.sources.scratch import new_scratch_path, snapshot
from cartlens.sources.tables import read_raw_tables


def _save_and_reload(spark: SparkSession, model: LinearModel) -> LinearModel:
    """Round-trip a model through scratch storage, so the backtest uses the model as served."""
    path = new_scratch_path(spark, "model")
    model.save(path)
    return LinearModel.load(spark, path)


def predict_delivery_days(spark: SparkSession, source: str) -> DataFrame:
    """Return predicted and actual delivery days for orders placed since the cutoff."""
    purchases = snapshot(load_delivered_purchases(spark, source))
    model = _save_and_reload(spark, delivery.train_delivery_days(purchases))
    test_df = purchases.filter(purchase_date() >= DEFAULT_CUTOFF)
    test_df = test_df.withColumn("actual_days", delivery_days())
    return delivery.score_delivery_days(model, test_df, "actual_days")


def predict_late_delivery(spark: SparkSession, source: str) -> DataFrame:
    """Return the late-delivery risk and actual outcome for orders placed since the cutoff."""
    purchases = snapshot(
        load_delivered_purchases(spark, source).filter(delay_days().isNotNull())
    )
    model = _save_and_reload(spark, delivery.train_late_delivery(purchases))
    test_df = purchases.filter(purchase_date() >= DEFAULT_CUTOFF)
    test_df = test_df.withColumn("is_late", delay_days() > 0)
    return delivery.score_late_delivery(model, test_df, "is_late")


def predict_low_review(spark: SparkSession, source: str) -> DataFrame:
    """Return the low-review risk and actual outcome for orders placed since the cutoff."""
    tables = read_raw_tables(
        spark, source, "market_orders", "order_reviews", "order_items", "products"
    )
    return satisfaction.predict_low_review(*tables)


def late_delivery_effect(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the unadjusted and adjusted drop in review score due to late delivery."""
    purchases = load_delivered_purchases(spark, source)
    return satisfaction.estimate_late_delivery_effect(
        purchases, *read_raw_tables(spark, source, "order_reviews")
    )


def review_text_sentiment(spark: SparkSession, source: str) -> DataFrame:
    """Return predicted negative sentiment and the actual score for comments since the cutoff."""
    return comments.review_text_sentiment(
        *read_raw_tables(spark, source, "order_reviews")
    )


def complaint_topics(spark: SparkSession, source: str) -> DataFrame:
    """Return the themes of negative reviews, with their share by month and delivery delay."""
    return comments.complaint_topics(
        *read_raw_tables(spark, source, "order_reviews", "market_orders")
    )


def forecast_category_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return eight weeks of forecast and actual sales for each category."""
    return forecast.forecast_category_sales(category_sales(spark, source))


def impute_product_category(spark: SparkSession, source: str) -> DataFrame:
    """Predict a category for every product."""
    return categories.impute_product_category(
        *read_raw_tables(spark, source, "products")
    )


def recommend_products(spark: SparkSession, source: str) -> DataFrame:
    """Recommend ten products to each buyer with a purchase before the cutoff."""
    tables = read_raw_tables(spark, source, "market_orders", "customers", "order_items")
    return recommendations.recommend_products(
        recommendations.get_purchase_history(*tables)
    )


def delivery_hub_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Return twelve delivery hubs and the zip prefixes that each serves."""
    points = hubs.build_demand_points(
        *read_raw_tables(spark, source, "customers", "geolocation")
    )
    return hubs.delivery_hub_clusters(points)
