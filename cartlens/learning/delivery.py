"""Predict delivery time and late delivery risk at the time of purchase."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_format,
    datediff,
    expm1,
    greatest,
    least,
    lit,
    sqrt,
)

from cartlens.functions.dates import delay_days, delivery_days, purchase_date
from cartlens.learning import DEFAULT_CUTOFF
from cartlens.learning.contents import log_scale, with_parcels
from cartlens.learning.linear import ModelSpec, LinearModel
from cartlens.operators.layout import salted_join
from cartlens.plans.insights.geography import locate, with_route, zip_centroids
from cartlens.sources.scratch import snapshot

# Raw input tables for `build_purchase_features`.
PURCHASE_SOURCES = (
    "market_orders",
    "order_items",
    "customers",
    "sellers",
    "products",
    "geolocation",
)

_ID_COLUMNS = ["seller_id", "customer_state", "purchase_month"]
# Also encoding distance and promised lead time lets the model tell slow sellers from remote ones.
_MEAN_ENCODED_COLUMNS = ["log_days", "root_distance", "log_promise"]
_NUMERIC_FEATURES = [
    "log_promise",
    "root_distance",
    "same_state",
    "log_lines",
    "log_freight",
    "log_weight",
]
# exp() overflows a double for larger integer exponents.
_MAX_EXPONENT = 709


def build_purchase_features(
    merged_orders: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Build the features known at purchase time for each order's parcels, keeping unmatched rows."""
    centroids = snapshot(zip_centroids(geolocation))
    destinations = locate(customers, "customer", centroids)
    origins = locate(sellers, "seller", centroids)
    parcels = with_parcels(merged_orders, items, products)
    with_destination = salted_join(parcels, destinations, "customer_id", "left", orders)
    promised_days = datediff(
        "order_estimated_delivery_date", "order_purchase_timestamp"
    )
    return with_route(
        with_destination.drop("customer_id", "product_id"), origins, items
    ).withColumns(
        {
            "purchase_month": date_format(purchase_date(), "yyyy-MM"),
            "log_promise": log_scale(promised_days),
            "root_distance": sqrt("distance_km"),
            "same_state": (col("seller_state") == col("customer_state")).cast("int"),
        }
    )


def _build_training_set(purchases: DataFrame, cutoff: date) -> DataFrame:
    delivery_date = col("order_delivered_customer_date").cast("date")
    training = purchases.filter((purchase_date() < cutoff) & (delivery_date < cutoff))
    return training.withColumn("log_days", log_scale(delivery_days()))


def train_delivery_days(
    purchases: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> LinearModel:
    """Train the delivery time model on orders delivered before `cutoff`.

    The target is log-transformed, so the model estimates the typical time rather than the mean.
    """
    spec = ModelSpec(
        "log_days",
        False,
        _NUMERIC_FEATURES,
        _ID_COLUMNS,
        _MEAN_ENCODED_COLUMNS,
        key="order_id",
    )
    return LinearModel.fit(spec, _build_training_set(purchases, cutoff))


def score_delivery_days(
    model: LinearModel, purchases: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the order ID, any `extra_cols` and `predicted_days` for each order."""
    log_days = least(greatest("predicted_days", lit(0)), lit(_MAX_EXPONENT))
    scored = model.predict(purchases, "predicted_days", *extra_cols)
    return scored.withColumn("predicted_days", expm1(log_days))


def train_late_delivery(
    purchases: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> LinearModel:
    """Train the late delivery classifier on orders delivered before `cutoff`."""
    training = _build_training_set(purchases, cutoff).withColumn(
        "late", (delay_days() > 0).cast("int")
    )
    spec = ModelSpec(
        "late",
        True,
        _NUMERIC_FEATURES,
        _ID_COLUMNS,
        _MEAN_ENCODED_COLUMNS,
        key="order_id",
    )
    return LinearModel.fit(spec, training.filter("late IS NOT NULL"))


def score_late_delivery(
    model: LinearModel, purchases: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the order ID, any `extra_cols` and `late_probability` for each order."""
    return model.predict(purchases, "late_probability", *extra_cols)
