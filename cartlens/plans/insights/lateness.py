"""Late delivery causes, delivery estimate accuracy, and repurchase rates by delivery delay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    lead,
    row_number,
    when,
)

from cartlens.functions.dates import delay_days, delivery_days, month_end, purchase_date
from cartlens.functions.labels import bucket_delivery_delay, label_review_score
from cartlens.operators.quantiles import percentile_of, value_distribution
from cartlens.plans.entities import (
    get_dated_delivered_orders,
    with_buyer,
    with_customer_state,
    with_review_score,
)
from cartlens.sources.scratch import snapshot


def _get_orders_with_delay(orders: DataFrame) -> DataFrame:
    """Return delivered orders that have purchase, delivery and estimated dates, adding `delay`."""
    return (
        get_dated_delivered_orders(orders)
        .withColumn("delay", delay_days())
        .filter("delay IS NOT NULL")
    )


def late_delivery_causes(
    orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Break down each purchase month's orders into on-time orders and late orders by cause.

    The `cause` of a late order is 'seller' if it reached the carrier after the latest shipping
    limit of its lines, 'carrier' if it met that limit, and 'unknown' if either timestamp is null.
    """
    shipping_limits = items.groupBy("order_id").agg(
        F.max("shipping_limit_date").alias("shipping_limit")
    )
    missed_limit = col("order_delivered_carrier_date") > col("shipping_limit")
    cause = (
        when(col("delay") <= 0, "on time")
        .when(missed_limit, "seller")
        .when(~missed_limit, "carrier")
        .otherwise("unknown")
    )
    month_total = F.sum("order_count").over(Window.partitionBy("month_end_date"))
    return (
        with_review_score(_get_orders_with_delay(orders), reviews, "left")
        .join(shipping_limits, "order_id", "left")
        .groupBy(month_end().alias("month_end_date"), cause.alias("cause"))
        .agg(
            count("*").alias("order_count"),
            avg("delay").alias("avg_delay_days"),
            avg("review_score").alias("avg_review_score"),
        )
        .withColumn("order_share", col("order_count") / month_total)
    )


def delivery_promise_accuracy(
    orders: DataFrame, customers: DataFrame, on_time_percent: int = 95
) -> DataFrame:
    """Compare promised and actual delivery days per customer state.

    `safe_promise_days` is the fewest days within which `on_time_percent` % of orders arrived.
    """
    orders_with_durations = _get_orders_with_delay(orders).withColumn(
        "days", delivery_days()
    )
    orders_with_state = with_customer_state(orders_with_durations, customers, orders)
    delay_aggs = F.sum("delay").alias("delay"), count_if(col("delay") > 0).alias("late")
    total_days = col("days") * col("frequency")

    def avg_per_order(total: Column) -> Column:
        return F.sum(total) / F.sum("frequency")

    return (
        value_distribution(
            orders_with_state, ["customer_state"], "days", *delay_aggs, few_values=True
        )
        .groupBy("customer_state")
        .agg(
            F.sum("frequency").alias("order_count"),
            avg_per_order(total_days - col("delay")).alias("avg_promised_days"),
            avg_per_order(total_days).alias("avg_delivery_days"),
            avg_per_order(col("late")).alias("late_share"),
            percentile_of("days", on_time_percent).alias("safe_promise_days"),
        )
    )


def repurchase_after_first_order(
    orders: DataFrame, customers: DataFrame, reviews: DataFrame, within_days: int = 180
) -> DataFrame:
    """Compute the repurchase rate by the first order's delivery status and review score.

    A buyer's same-day orders count as one, with their maximum delay and minimum score. Buyers
    acquired less than `within_days` before the latest first purchase are excluded, because their
    observation window is incomplete.
    """
    buyer_window = Window.partitionBy("customer_unique_id").orderBy("day")
    has_repurchased = datediff(lead("day").over(buyer_window), "day") <= within_days
    daily_cohorts = snapshot(
        with_buyer(
            with_review_score(get_dated_delivered_orders(orders), reviews, "left"),
            customers,
            orders,
        )
        .groupBy("customer_unique_id", purchase_date().alias("day"))
        .agg(F.max(delay_days()).alias("delay"), F.min("review_score").alias("score"))
        .withColumns(
            {"visit": row_number().over(buyer_window), "came_back": has_repurchased}
        )
        .filter("visit = 1")
        .groupBy(
            "day",
            bucket_delivery_delay("delay").alias("delivery_status"),
            label_review_score("score").alias("review_score_desc"),
        )
        .agg(count("*").alias("buyers"), count_if("came_back").alias("returned"))
    )
    latest_cohort_date = daily_cohorts.agg(F.max("day")).scalar()
    return (
        daily_cohorts.filter(datediff(latest_cohort_date, "day") >= within_days)
        .groupBy("delivery_status", "review_score_desc")
        .agg(
            F.sum("buyers").alias("buyer_count"),
            F.sum("returned").alias("returning_buyers"),
        )
        .withColumn("repurchase_rate", col("returning_buyers") / col("buyer_count"))
    )
