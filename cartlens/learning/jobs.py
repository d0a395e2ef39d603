"""Jobs that train the two delivery models and score new orders with them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartlens.functions.dates import purchase_date
from cartlens.learning import DEFAULT_CUTOFF, delivery
from cartlens.learning.linear import LinearModel
from cartlens.operators.cleaning import merge_by_key
from cartlens.plans.entities import get_dated_delivered_orders
from cartlens.sources.scratch import snapshot
from cartlens.sources.tables import read_raw_tables, write_table

_DAYS_MODEL = "delivery_days"
_LATE_MODEL = "late_delivery"


def load_delivered_purchases(spark: SparkSession, source: str) -> DataFrame:
    """Load delivered orders that have purchase and delivery timestamps, with model features."""
    orders, *other_tables = read_raw_tables(spark, source, *delivery.PURCHASE_SOURCES)
    delivered = get_dated_delivered_orders(orders).filter(
        "order_delivered_customer_date IS NOT NULL"
    )
    return delivery.build_purchase_features(delivered, orders, *other_tables)


def train_delivery_models(
    spark: SparkSession, source: str, model_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> None:
    """Train both models on orders delivered before `cutoff` and save them."""
    purchases = snapshot(load_delivered_purchases(spark, source))
    delivery.train_delivery_days(purchases, cutoff).save(f"{model_dir}/{_DAYS_MODEL}")
    delivery.train_late_delivery(purchases, cutoff).save(f"{model_dir}/{_LATE_MODEL}")


def score_new_orders(
    spark: SparkSession, source: str, model_dir: str, output_table: str, since: date
) -> DataFrame:
    """Write predicted delivery days and late-delivery risk for orders placed on or after `since`."""
    days_model = LinearModel.load(spark, f"{model_dir}/{_DAYS_MODEL}")
    late_model = LinearModel.load(spark, f"{model_dir}/{_LATE_MODEL}")
    orders, *other_tables = read_raw_tables(spark, source, *delivery.PURCHASE_SOURCES)
    new_orders = merge_by_key(orders, "order_id").filter(purchase_date() >= since)
    purchases = snapshot(
        delivery.build_purchase_features(new_orders, orders, *other_tables)
    )
    days_predictions = delivery.score_delivery_days(days_model, purchases)
    late_predictions = delivery.score_late_delivery(late_model, purchases)
    return write_table(
        days_predictions.join(late_predictions, "order_id"), output_table
    )
