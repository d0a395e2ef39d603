"""Factors associated with high and low review scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_format,
    explode,
    lit,
    sqrt,
    try_divide,
)

from cartlens.functions.dates import delay_days, delivery_days, purchase_date
from cartlens.functions.labels import ALL, bucket_delivery_delay, is_low_score
from cartlens.functions.parsing import is_clean_score
from cartlens.functions.text import distinct_terms
from cartlens.operators.layout import KeyLayout
from cartlens.plans.entities import (
    delivered_orders,
    product_categories,
    with_category,
    with_customer_state,
    with_review_score,
)


def _correlation(x_col: str, y_col: str) -> Column:
    """Aggregate two integer columns into Pearson's r via exact sums; null if either is constant."""

    def exact_sum(values: Column) -> Column:
        return F.sum(values).cast("decimal(19,0)")

    def comoment(a: str, b: str) -> Column:
        left = col(a).cast("long")
        right = col(b).cast("long")
        return (
            exact_sum(lit(1)) * exact_sum(left * right)
            - exact_sum(left) * exact_sum(right)
        ).cast("double")

    denominator = sqrt(comoment(x_col, x_col) * comoment(y_col, y_col))
    return F.round(try_divide(comoment(x_col, y_col), denominator), 6)


def delay_score_correlation(
    orders: DataFrame, reviews: DataFrame, customers: DataFrame
) -> DataFrame:
    """Correlate review scores with delivery time and delay: overall, by month and by state."""
    orders_with_durations = (
        delivered_orders(orders)
        .withColumns({"days": delivery_days(), "delay": delay_days()})
        .filter("days IS NOT NULL AND delay IS NOT NULL")
    )
    scored_orders = with_customer_state(
        with_review_score(orders_with_durations, reviews), customers, orders
    )
    dimensions = {
        "all": lit(ALL),
        "month": date_format(purchase_date(), "yyyy-MM"),
        "state": col("customer_state"),
    }
    return (
        scored_orders.withColumns(dimensions)
        .unpivot(
            ["review_score", "days", "delay"], list(dimensions), "dimension", "label"
        )
        .groupBy("dimension", "label")
        .agg(
            count("*").alias("order_count"),
            avg("review_score").alias("avg_review_score"),
            _correlation("review_score", "days").alias("days_correlation"),
            _correlation("review_score", "delay").alias("delay_correlation"),
        )
    )


def category_satisfaction(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    category_names: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Aggregate review scores by category and delivery status. Orders count once per category."""
    order_layout = KeyLayout.measure("order_id", items)
    categories = product_categories(products, category_names)
    lines = with_category(order_layout.thin_out(items), categories, raw_items=items)
    delivery_status = bucket_delivery_delay(delay_days()).alias("delivery_status")
    deliveries = delivered_orders(orders).select("order_id", delivery_status)
    scored_orders = with_review_score(deliveries, reviews, "left")
    return (
        order_layout.join(
            order_layout.distinct(lines.select("order_id", "category")), scored_orders
        )
        .groupBy("category", "delivery_status")
        .agg(
            count("*").alias("order_count"),
            count("review_score").alias("scored_orders"),
            count_if(is_low_score("review_score")).alias("low_score_orders"),
            avg("review_score").alias("avg_review_score"),
        )
    )


def complaint_terms(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Compute each comment term's `lift`: its low-score rate relative to that of all comments."""
    comments = (
        reviews.filter(
            is_clean_score("review_score") & col("review_comment_message").isNotNull()
        )
        .select("review_id", "order_id", "review_score", "review_comment_message")
        .distinct()
        .withColumn("score", col("review_score").try_cast("int"))
    )
    low_count = count_if(is_low_score("score"))
    low_share = try_divide(low_count, count("*"))
    return (
        comments.select(
            "score", explode(distinct_terms("review_comment_message")).alias("term")
        )
        .groupBy("term")
        .agg(
            count("*").alias("review_count"),
            low_count.alias("low_count"),
            avg("score").alias("avg_score"),
            low_share.alias("low_share"),
        )
        .filter(col("review_count") >= min_reviews)
        .withColumn("lift", try_divide("low_share", comments.agg(low_share).scalar()))
        .drop("low_share")
    )
