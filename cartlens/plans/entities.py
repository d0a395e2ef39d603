"""Deduplicated orders, order lines, products and customers.

Raw tables may hold several conflicting rows per id. Analyses that must count each entity once merge
them by taking each column's minimum non-null value, which does not depend on row order and is
pre-aggregated before the shuffle. Columns that an analysis does not use are pruned by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartlens.functions.labels import SCORE_LABELS, fill_unknown
from cartlens.operators.cleaning import merge_by_key
from cartlens.operators.joins import skew_join
from cartlens.operators.layout import KeyLayout, salted_join
from cartlens.plans.mart.staging import stg_reviews

DELIVERED = "delivered"
CANCELED_STATUSES = ("canceled", "unavailable")


def filter_status(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Filter orders by status, using an exact, case-sensitive match."""
    return orders.filter(col("order_status") == status)


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Return one row per delivered order."""
    return merge_by_key(filter_status(orders), "order_id")


def get_dated_delivered_orders(orders: DataFrame) -> DataFrame:
    """Return one row per delivered order with a non-null purchase timestamp."""
    return delivered_orders(orders).filter("order_purchase_timestamp IS NOT NULL")


def join_distinct_lines(deduped_orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Deduplicate item or payment lines and join them to the given orders."""
    order_layout = KeyLayout.measure("order_id", lines)
    return order_layout.join(order_layout.distinct(lines), deduped_orders)


def translate_categories(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Join products to their English category names, dropping unmatched products."""
    return skew_join(products, category_names, "product_category_name").select(
        "product_id", "product_category_name", "product_category_name_english"
    )


def product_categories(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Return one English `category` per product, omitting products without one."""
    translated = translate_categories(products, category_names).select(
        "product_id", col("product_category_name_english").alias("category")
    )
    return merge_by_key(translated.filter("category IS NOT NULL"), "product_id")


def with_category(
    lines: DataFrame, categories: DataFrame, raw_items: DataFrame | None = None
) -> DataFrame:
    """Add each line's `category` from `product_categories`, defaulting to 'N/A'.

    If given, `raw_items` (the source of the lines) is scanned for hot product keys to salt.
    """
    product_layout = KeyLayout("product_id")
    if raw_items is not None:
        product_layout = KeyLayout.measure("product_id", raw_items, with_nulls=True)
    joined = product_layout.join(lines, categories, "left")
    return joined.withColumn("category", fill_unknown("category"))


def with_customer_state(
    orders: DataFrame, customers: DataFrame, raw_orders: DataFrame
) -> DataFrame:
    """Add each order's `customer_state` without normalizing it, defaulting to 'N/A'.

    `raw_orders` (the source of the orders) is scanned for hot customer keys to salt.
    """
    states = merge_by_key(
        customers.select("customer_id", "customer_state"), "customer_id"
    )
    joined = salted_join(orders, states, "customer_id", "left", raw_orders)
    return joined.withColumn("customer_state", fill_unknown("customer_state"))


def with_buyer(
    orders: DataFrame, customers: DataFrame, raw_orders: DataFrame
) -> DataFrame:
    """Add the person behind each order, `customer_unique_id`. Orders without one drop out."""
    id_pairs = customers.select("customer_id", "customer_unique_id").dropna()
    buyer_lookup = merge_by_key(id_pairs, "customer_id")
    return salted_join(orders, buyer_lookup, "customer_id", scan=raw_orders)


def filter_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Return the staged reviews whose score is on the rating scale."""
    staged = stg_reviews(KeyLayout.measure("order_id", reviews).gather(reviews))
    return staged.filter(col("review_score").isin(list(SCORE_LABELS)))


def order_scores(reviews: DataFrame) -> DataFrame:
    """Return the lowest valid `review_score` for each reviewed order."""
    return merge_by_key(
        filter_valid_reviews(reviews).select("order_id", "review_score"), "order_id"
    )


def with_review_score(
    deduped_orders: DataFrame, reviews: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each order's lowest valid `review_score`. Only a 'left' join keeps unscored orders.

    Both sides have one row per order, so a plain join is safe and reuses their partitioning.
    """
    return deduped_orders.join(order_scores(reviews), "order_id", how)
