"""Seller performance metrics and point-in-time ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    inline,
    lit,
    make_dt_interval,
    struct,
    try_divide,
    zeroifnull,
)

from cartlens.functions.dates import delay_days, delivery_days
from cartlens.functions.money import cents_or_zero, from_cents
from cartlens.operators.cleaning import merge_by_key, union_all
from cartlens.operators.joins import skew_join
from cartlens.operators.layout import KeyLayout
from cartlens.operators.running import running_totals
from cartlens.plans.entities import (
    delivered_orders,
    filter_valid_reviews,
    with_review_score,
)
from cartlens.sources.scratch import snapshot

# Orders with at most this many ratings always have them replicated to each of their sellers.
_RATING_FANOUT_THRESHOLD = 16
_RATING_TOTALS = ("reviews", "points", "recent_reviews", "recent_points")


def seller_scorecard(
    orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Aggregate sales, delivery and review metrics per seller. Averages count each order once."""
    order_layout = KeyLayout.measure("order_id", items)
    order_seller_totals = (
        order_layout.distinct(items.filter("seller_id IS NOT NULL"))
        .groupBy("order_id", "seller_id")
        .agg(count("*").alias("lines"), F.sum(cents_or_zero("price")).alias("cents"))
    )
    deliveries = delivered_orders(orders).select(
        "order_id",
        delivery_days().alias("days"),
        (delay_days() > 0).cast("int").alias("late"),
    )
    scored_orders = with_review_score(deliveries, reviews, "left")
    return (
        order_layout.join(order_seller_totals, scored_orders)
        .groupBy("seller_id")
        .agg(
            F.sum("lines").alias("line_count"),
            from_cents(F.sum("cents")).alias("revenue"),
            count("*").alias("order_count"),
            avg("days").alias("avg_delivery_days"),
            avg("late").alias("late_share"),
            avg("review_score").alias("avg_review_score"),
        )
    )


def _find_high_fanout_orders(
    order_sellers: DataFrame,
    ratings: DataFrame,
    purchases: DataFrame,
    order_layout: KeyLayout,
) -> DataFrame | None:
    """Return orders whose ratings cost more to replicate per seller than to look up, or None."""
    rating_counts = ratings.groupBy("order_id").agg(count("*").alias("ratings"))
    rating_counts = snapshot(
        rating_counts.filter(col("ratings") > _RATING_FANOUT_THRESHOLD)
    )
    if rating_counts.isEmpty():
        return None
    purchase_counts = purchases.groupBy("seller_id").count()
    fanout_orders = snapshot(
        skew_join(
            order_layout.join(order_sellers, rating_counts),
            purchase_counts,
            "seller_id",
            "left",
        )
        .groupBy("order_id", "ratings")
        .agg(count("*").alias("sellers"), zeroifnull(F.sum("count")).alias("lookups"))
        .filter("sellers * ratings > ratings + lookups")
        .select("order_id")
    )
    return None if fanout_orders.isEmpty() else fanout_orders


def _build_rating_deltas(
    ratings: DataFrame, partition_col: str, recent_days: int
) -> DataFrame:
    """Build delta events that add ratings when answered and expire them from the recent totals."""

    def build_delta(event_time: Column, overall_sign: int, recent_sign: int) -> Column:
        return struct(
            event_time.alias("time"),
            (overall_sign * col("reviews")).alias("reviews"),
            (overall_sign * col("points")).alias("points"),
            (recent_sign * col("reviews")).alias("recent_reviews"),
            (recent_sign * col("points")).alias("recent_points"),
        )

    answered_at = col("review_answer_timestamp")
    add_delta = build_delta(answered_at, 1, 1)
    expiry_delta = build_delta(answered_at + make_dt_interval(lit(recent_days)), 0, -1)
    return (
        ratings.groupBy(partition_col, answered_at)
        .agg(count("*").alias("reviews"), F.sum("review_score").alias("points"))
        .select(partition_col, inline(array(add_delta, expiry_delta)))
    )


def _totals_as_of_purchase(
    purchases: DataFrame, deltas: DataFrame, partition_col: str
) -> DataFrame:
    """Return each purchase with its partition's running rating totals as of the purchase time.

    Purchases sort before deltas on timestamp ties, so a rating counts only strictly after it is
    answered, and still counts as recent at its exact expiry time.
    """
    events = union_all([purchases, deltas]).fillna(0)
    sort_cols = ["time", asc_nulls_last("order_id")]
    total_cols = [col(f"running_{name}").alias(name) for name in _RATING_TOTALS]
    return (
        running_totals(events, [partition_col], sort_cols, _RATING_TOTALS)
        .filter("order_id IS NOT NULL")
        .select("order_id", "seller_id", "time", *total_cols)
    )


def seller_rating_at_purchase(
    orders: DataFrame, items: DataFrame, reviews: DataFrame, recent_days: int = 90
) -> DataFrame:
    """Compute each seller's rating as of each purchase, from the reviews answered before it.

    Joining purchases to earlier ratings would be quadratic for high-volume sellers. Instead, both
    are unioned into per-seller events, and each purchase takes the running totals. To limit
    fan-out, an order with many sellers and many ratings gets its own running totals, which are
    looked up and added for each of its sellers' purchases.
    """
    order_layout = KeyLayout.measure("order_id", items, reviews)
    order_sellers = order_layout.distinct(
        items.select("order_id", "seller_id").dropna()
    )
    purchase_times = orders.select(
        "order_id", col("order_purchase_timestamp").alias("time")
    ).dropna()
    purchases = order_layout.join(
        order_sellers, merge_by_key(purchase_times, "order_id")
    )
    ratings = filter_valid_reviews(reviews).select(
        "order_id", "review_answer_timestamp", "review_score"
    )
    ratings = snapshot(ratings.dropna())

    fanout_orders = _find_high_fanout_orders(
        order_sellers, ratings, purchases, order_layout
    )
    regular_pairs = (
        order_sellers
        if fanout_orders is None
        else order_layout.join(order_sellers, fanout_orders, "left_anti")
    )
    deltas = _build_rating_deltas(
        order_layout.join(regular_pairs, ratings), "seller_id", recent_days
    )
    totals = _totals_as_of_purchase(purchases, deltas, "seller_id")
    if fanout_orders is not None:
        fanout_sellers, fanout_ratings = (
            layout.join(df, fanout_orders, "left_semi").withColumnRenamed(
                "order_id", "crowd"
            )
            for layout, df in (
                (order_layout, order_sellers),
                (order_layout.without_first(), ratings),
            )
        )
        lookups = skew_join(purchases, fanout_sellers, "seller_id")
        fanout_totals = _totals_as_of_purchase(
            lookups, _build_rating_deltas(fanout_ratings, "crowd", recent_days), "crowd"
        )
        sum_aggs = [F.sum(name).alias(name) for name in _RATING_TOTALS]
        totals = (
            totals.union(fanout_totals)
            .groupBy("order_id", "seller_id", "time")
            .agg(*sum_aggs)
        )
    return totals.select(
        "order_id",
        "seller_id",
        col("time").alias("purchased_at"),
        col("reviews").alias("prior_reviews"),
        try_divide("points", "reviews").alias("prior_avg_score"),
        try_divide("recent_points", "recent_reviews").alias("recent_avg_score"),
    )
