"""Denormalized fact table of delivered order lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, lit, when

from cartlens.functions.dates import delivery_days, month_end, purchase_date, sales_week
from cartlens.functions.money import from_cents, line_cents
from cartlens.operators.cleaning import union_all
from cartlens.operators.joins import skew_join
from cartlens.operators.layout import KeyLayout, measure_keys
from cartlens.plans.entities import DELIVERED, filter_status, translate_categories

# Source tables for the fact table, in the parameter order of the functions below.
SALES_SOURCES = (
    "market_orders",
    "order_items",
    "order_payments",
    "products",
    "category_names",
)

_ORDER_COLUMNS = (
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_purchase_date",
    "delivery_time_in_days",
    "week_end_date",
    "month_end_date",
)
_FACT_COLUMNS = (
    "order_id",
    "product_id",
    *_ORDER_COLUMNS,
    "order_item_id",
    "seller_id",
    "price",
    "freight_value",
    "total_price",
    "product_category_name",
    "payment_sequential",
    "payment_type",
    "payment_value",
)


def add_total_price(items: DataFrame) -> DataFrame:
    """Add `total_price` as price plus freight, or null if either is null."""
    return items.withColumn("total_price", col("price") + col("freight_value"))


def enrich_orders(orders: DataFrame) -> DataFrame:
    """Filter to delivered orders and add purchase date, delivery time and reporting periods."""
    derived_columns = {
        "order_purchase_date": purchase_date(),
        "delivery_time_in_days": delivery_days(),
        "week_end_date": sales_week(),
        "month_end_date": month_end(),
    }
    return (
        filter_status(orders)
        .withColumns(derived_columns)
        .select("order_id", *_ORDER_COLUMNS)
    )


def _english_categories(products: DataFrame, category_names: DataFrame) -> DataFrame:
    english_name = col("product_category_name_english").alias("product_category_name")
    return translate_categories(products, category_names).select(
        "product_id", english_name
    )


def _join_distinct_categories(
    items: DataFrame,
    products: DataFrame,
    category_names: DataFrame,
    by_product: KeyLayout,
) -> DataFrame:
    """Add `total_price` to order lines and join them to their product's distinct categories."""
    categories = _english_categories(products, category_names).distinct()
    return by_product.join(add_total_price(items), categories)


def measure_sales_keys(
    orders: DataFrame, items: DataFrame, payments: DataFrame, products: DataFrame
) -> list[KeyLayout]:
    """Profile the `order_id` and `product_id` join keys and return a `KeyLayout` for each."""
    return measure_keys(
        {"order_id": [items, orders, payments], "product_id": [items, products]}
    )


def join_order_lines(
    orders: DataFrame, lines: DataFrame, payments: DataFrame, by_order: KeyLayout
) -> DataFrame:
    """Join enriched orders, categorized lines and payments into one row per matching combination.

    Lines are already joined to products, so both joins here use `order_id` as the join key.
    """
    paid_orders = by_order.without_first().join(orders, payments)
    return by_order.join(by_order.gather(lines), paid_orders).select(*_FACT_COLUMNS)


def order_line_facts(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    products: DataFrame,
    category_names: DataFrame,
    layouts: Sequence[KeyLayout] = (),
) -> DataFrame:
    """Return one row per delivered order line and payment, with the English category name.

    Nothing is deduplicated: lines fan out over multiple payments and duplicate input rows, so
    summing this table overstates amounts. Lines without a payment or a translated category are
    dropped; `sales_exclusion_audit` reports them. Pass `layouts` to reuse precomputed key layouts.
    """
    by_order, by_product = layouts or measure_sales_keys(
        orders, items, payments, products
    )
    lines = by_product.join(
        add_total_price(items), _english_categories(products, category_names)
    )
    return join_order_lines(enrich_orders(orders), lines, payments, by_order)


def distinct_line_facts(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    products: DataFrame,
    category_names: DataFrame,
    columns: Sequence[str] = _FACT_COLUMNS,
) -> DataFrame:
    """Return distinct fact rows projected to `order_id` and `columns` (all columns by default).

    Inputs are deduplicated before joining to avoid fan-out from duplicate rows.
    """
    by_order, by_product = measure_sales_keys(orders, items, payments, products)
    projection = list(dict.fromkeys(["order_id", *columns]))
    lines = _join_distinct_categories(
        by_order.thin_out(items), products, category_names, by_product
    )
    orders, lines, payments = (
        by_order.distinct(
            df.select([name for name in projection if name in df.columns])
        )
        for df in (enrich_orders(orders), lines, payments)
    )
    return by_order.join(lines, by_order.without_first().join(orders, payments)).select(
        projection
    )


def sold_lines(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    products: DataFrame,
    category_names: DataFrame,
) -> DataFrame:
    """Return the fact columns used by the sales report, for consumers that ignore duplicates.

    The distinct rows match the fact table's, but there is no fan-out from multiple payments or
    duplicate orders and products.
    """
    by_order, by_product = measure_keys(
        {"order_id": [items, orders], "product_id": [items]}
    )
    order_versions = enrich_orders(orders).select(
        "order_id",
        "customer_id",
        "delivery_time_in_days",
        "week_end_date",
        "month_end_date",
    )
    paid_ids = payments.select("order_id").distinct()
    paid_orders = by_order.without_first().join(
        by_order.distinct(order_versions), paid_ids, "left_semi"
    )
    lines = _join_distinct_categories(
        by_order.thin_out(items), products, category_names, by_product
    )
    return by_order.join(by_order.gather(lines), paid_orders).drop(
        "shipping_limit_date"
    )


def sales_exclusion_audit(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    products: DataFrame,
    category_names: DataFrame,
) -> DataFrame:
    """Count and total all raw lines by their first reason for exclusion from the fact table."""
    order_indicators = union_all(
        [
            orders.select(
                "order_id", col("order_status").eqNullSafe(DELIVERED).alias("sent")
            ),
            payments.select("order_id", lit(True).alias("paid")),
        ]
    )
    order_flags = order_indicators.groupBy("order_id").agg(
        bool_or("sent").alias("is_delivered"), bool_or("paid").alias("is_paid")
    )
    category_lookup = category_names.select(
        "product_category_name", lit(True).alias("listed")
    )
    product_flags = (
        skew_join(products, category_lookup.distinct(), "product_category_name", "left")
        .groupBy("product_id")
        .agg(
            bool_or(col("product_category_name").isNotNull()).alias("has_category"),
            bool_or("listed").alias("is_translated"),
        )
    )
    reason = (
        when(col("is_delivered").isNull(), "unknown_order")
        .when(~col("is_delivered"), "not_delivered")
        .when(col("has_category").isNull(), "unknown_product")
        .when(~col("has_category"), "no_category")
        .when(col("is_translated").isNull(), "untranslated")
        .when(col("is_paid").isNull(), "no_payment")
        .otherwise("kept")
    )
    tables_by_key = {"order_id": [items], "product_id": [items]}
    by_order, by_product = measure_keys(tables_by_key, with_nulls=True)
    return (
        by_order.join(
            by_product.join(items, product_flags, "left"), order_flags, "left"
        )
        .groupBy(reason.alias("reason"))
        .agg(
            count("*").alias("line_count"),
            count_distinct("order_id").alias("order_count"),
            from_cents(F.sum(line_cents())).alias("total_value"),
        )
    )
