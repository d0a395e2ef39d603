"""Model features derived from order line items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, log1p, try_divide, when

from cartlens.functions import ColumnOrName, as_column
from cartlens.functions.money import from_cents, to_cents
from cartlens.operators.cleaning import merge_by_key
from cartlens.operators.layout import KeyLayout, measure_keys


def log_scale(amount: ColumnOrName) -> Column:
    """Apply log1p to a long-tailed amount, clamping negatives to 0 and preserving nulls."""
    amount = as_column(amount)
    return when(amount < 0, 0.0).otherwise(log1p(amount))


def with_parcels(
    merged_orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per order and *parcel* (the order's lines that share a seller and category).

    Each row has the parcel weight plus order-level size and value features. All lines are included,
    regardless of their position in the order. An order with no lines gets one row with nulls.
    """
    lines = items.filter("order_id IS NOT NULL")
    keys = {"order_id": [lines], "product_id": [lines]}
    order_layout, product_layout = measure_keys(keys, with_nulls=True)
    product_attrs = products.select(
        "product_id", "product_category_name", "product_weight_g"
    )
    enriched = product_layout.join(
        order_layout.thin_out(lines), merge_by_key(product_attrs, "product_id"), "left"
    )
    parcel_key = ["order_id", "seller_id", "product_category_name"]
    aggs = {
        "lines": count("*"),
        "price": F.sum(to_cents("price")),
        "freight": F.sum(to_cents("freight_value")),
        "freighted": count("freight_value"),
    }
    parcels = (
        order_layout.distinct(enriched)
        .groupBy(*parcel_key)
        .agg(
            F.sum("product_weight_g").alias("grams"),
            *[expr.alias(name) for name, expr in aggs.items()],
        )
    )
    with_totals = order_layout.with_totals(
        parcels, **{f"all_{name}": F.sum(name) for name in aggs}
    )
    features = with_totals.select(
        *parcel_key,
        log_scale("grams").alias("log_weight"),
        log_scale("all_lines").alias("log_lines"),
        log_scale(from_cents("all_price")).alias("log_price"),
        log_scale(try_divide(from_cents("all_freight"), "all_freighted")).alias(
            "log_freight"
        ),
    )
    return KeyLayout("order_id", order_layout.is_even).left_join_many(
        merged_orders, features
    )
