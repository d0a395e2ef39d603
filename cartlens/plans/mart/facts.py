"""Fact tables relating delivery performance to customer satisfaction.

`number_of_orders` counts joined rows: an order counts once per combination of review and matching
staged customer row. Functions that join detect hot keys in their inputs unless a precomputed
`by_order` or `by_customer` layout is provided.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    grouping,
    lit,
    struct,
    when,
)

from cartlens.functions.dates import delay_days, delivery_days
from cartlens.functions.labels import ALL, bucket_delivery_delay, fill_unknown
from cartlens.functions.money import rounded_mean
from cartlens.operators.cleaning import filter_period
from cartlens.operators.joins import skew_join
from cartlens.operators.layout import KeyLayout, broadcast_if_small
from cartlens.operators.quantiles import percentile_of, value_distribution
from cartlens.plans.entities import filter_status

# Default reporting period (inclusive month-end dates) and the country shown on the map.
FIRST_MONTH = date(2017, 1, 31)
LAST_MONTH = date(2018, 8, 31)
COUNTRY = "Brazil"

STATE_MONTH_KEY = ("month_end_date", "state", "iso_code")
_DELIVERY_DAYS_COLUMN = "delivery_length_days"


def _resolve_customer_layout(
    layout: KeyLayout | None, facts: DataFrame, customers: DataFrame
) -> KeyLayout:
    return layout or KeyLayout.measure("customer_id", facts, customers, with_nulls=True)


def attach_calendar(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Add the purchase date key and period end dates, dropping orders outside the date dimension.

    The dimension is broadcast because it has one row per day regardless of order volume.
    """
    date_lookup = dates.select(
        col("date_day").alias("order_purchase_date"),
        col("date_id").alias("purchase_date_id"),
        "week_end_date",
        "month_end_date",
    )
    return orders.join(broadcast(date_lookup), "order_purchase_date")


def attach_reviews(
    orders: DataFrame, reviews: DataFrame, by_order: KeyLayout | None = None
) -> DataFrame:
    """Left join orders to reviews. An unreviewed order appears once, with null review columns."""
    by_order = by_order or KeyLayout.measure(
        "order_id", orders, reviews, with_nulls=True
    )
    return by_order.left_join_many(orders, reviews)


def get_reporting_orders(
    orders: DataFrame, dates: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return staged, delivered orders in the reporting period, with their calendar columns."""
    reporting_dates = filter_period(dates, "month_end_date", first_month, last_month)
    return attach_calendar(filter_status(orders), reporting_dates)


def fct_reviews(
    orders: DataFrame,
    reviews: DataFrame,
    dates: DataFrame,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
    by_order: KeyLayout | None = None,
) -> DataFrame:
    """Join staged, delivered orders in the reporting period to reviews and the date dimension.

    `week_end_date` is a Saturday, as in the date dimension; the sales tables use Friday.
    """
    reporting_orders = get_reporting_orders(orders, dates, first_month, last_month)
    leading_columns = ["order_id", "customer_id", "order_status"]
    return attach_reviews(reporting_orders, reviews, by_order).select(
        *leading_columns,
        "purchase_date_id",
        *[
            name
            for name in (*orders.columns, *reviews.columns)
            if name not in leading_columns
        ],
        "week_end_date",
        "month_end_date",
    )


def filter_reviewed(facts: DataFrame) -> DataFrame:
    """Keep rows that have a review, even if its score is invalid."""
    return facts.filter(col("review_score_desc").isNotNull())


def attach_customers(
    facts: DataFrame, customers: DataFrame, by_customer: KeyLayout | None = None
) -> DataFrame:
    """Left join facts to all matching staged customer rows. An unmatched fact appears once."""
    return _resolve_customer_layout(by_customer, facts, customers).left_join_many(
        facts, customers
    )


def with_delivery_status(facts: DataFrame) -> DataFrame:
    """Add the delivery delay bucket as `delivery_status`."""
    return facts.withColumn("delivery_status", bucket_delivery_delay(delay_days()))


def _compute_customer_weights(customers: DataFrame, *details: str) -> DataFrame:
    """Count staged rows per customer ID and `details` columns, as `weight`.

    The summaries weight each fact row by this count to avoid join fan-out. An ID with many orders
    and many customer rows then costs the sum of the two counts rather than their product.
    """
    return customers.groupBy("customer_id", *details).agg(count("*").alias("weight"))


def review_rollup(facts: DataFrame, weight: Column | None = None) -> DataFrame:
    """Compute monthly counts and mean scores: overall, by score label and by `delivery_status`.

    `weight` is the number of rows each input row represents.
    """
    month_col = "month_end_date"
    score_desc_col = "review_score_desc"
    status_col = "delivery_status"
    weight = lit(1) if weight is None else weight

    def build_group_label(name: str) -> Column:
        return when(grouping(name) == 1, ALL).otherwise(fill_unknown(name)).alias(name)

    # Scores are unvalidated 64-bit integers, so sum them as decimals to avoid overflow.
    score_sum = F.sum(col("review_score").cast("decimal(19,0)") * col("rows"))
    score_count = F.sum(when(col("review_score").isNotNull(), col("rows")))
    grouping_sets = [[month_col], [month_col, score_desc_col], [month_col, status_col]]
    return (
        facts.groupBy(month_col, score_desc_col, status_col, "review_score")
        .agg(F.sum(weight).alias("rows"))
        .groupingSets(grouping_sets, month_col, score_desc_col, status_col)
        .agg(
            struct(
                build_group_label(score_desc_col), build_group_label(status_col)
            ).alias("labels"),
            F.sum("rows").alias("number_of_orders"),
            rounded_mean(score_sum, score_count).alias("avg_review_score"),
        )
        .select(month_col, "labels.*", "number_of_orders", "avg_review_score")
    )


def fct_orders_reviews(
    facts: DataFrame, customers: DataFrame, by_customer: KeyLayout | None = None
) -> DataFrame:
    """Aggregate monthly satisfaction of reviewed orders: overall, by score and by delay bucket."""
    reviewed = with_delivery_status(filter_reviewed(facts))
    layout = _resolve_customer_layout(by_customer, facts, customers)
    weighted_facts = layout.join(reviewed, _compute_customer_weights(customers), "left")
    return review_rollup(weighted_facts, coalesce("weight", lit(1)))


def attach_geography(
    facts: DataFrame,
    customers: DataFrame,
    states: DataFrame,
    by_customer: KeyLayout | None = None,
    details: Sequence[str] = (),
    country: str = COUNTRY,
) -> DataFrame:
    """Return facts with their state, `delivery_length_days` and the customer columns in `details`.

    Rows without a matching customer or state are dropped.
    """
    customer_states = customers.select(
        "customer_id", col("customer_state").alias("iso_code"), *details
    )
    deliveries = facts.withColumn(_DELIVERY_DAYS_COLUMN, delivery_days().cast("long"))
    joined = _resolve_customer_layout(by_customer, facts, customers).join(
        deliveries, customer_states
    )
    return skew_join(joined, broadcast_if_small(states), "iso_code").select(
        "order_id",
        "month_end_date",
        "customer_id",
        lit(country).alias("country"),
        "state",
        "iso_code",
        "region",
        _DELIVERY_DAYS_COLUMN,
        *details,
    )


def _delivery_day_counts(
    facts: DataFrame,
    customers: DataFrame,
    states: DataFrame,
    by_customer: KeyLayout | None,
    keys: Sequence[str],
) -> GroupedData:
    """Build a histogram of delivery days per group. The date range bounds each group's size."""
    layout = _resolve_customer_layout(by_customer, facts, customers)
    customer_weights = _compute_customer_weights(customers, "customer_state")
    deliveries = attach_geography(
        facts, customer_weights, states, layout, details=["weight"]
    )
    order_count = F.sum(
        when(col("order_id").isNull(), 0).otherwise(col("weight"))
    ).alias("orders")
    counts = value_distribution(
        deliveries,
        keys,
        _DELIVERY_DAYS_COLUMN,
        order_count,
        weight="weight",
        few_values=True,
    )
    return counts.groupBy(*keys)


def fct_state_distribution(
    facts: DataFrame,
    customers: DataFrame,
    states: DataFrame,
    by_customer: KeyLayout | None = None,
) -> DataFrame:
    """Compute the monthly order count and lower median of delivery days per state.

    The median is exact: delivery days have low cardinality, so counting is cheaper than a sketch.
    """
    return _delivery_day_counts(
        facts, customers, states, by_customer, STATE_MONTH_KEY
    ).agg(
        F.sum("orders").alias("number_of_orders"),
        percentile_of(_DELIVERY_DAYS_COLUMN, 50).alias("median_delivery_days"),
    )


def state_delivery_percentiles(
    facts: DataFrame,
    customers: DataFrame,
    states: DataFrame,
    by_customer: KeyLayout | None = None,
) -> DataFrame:
    """Compute the exact median, 90th and 99th percentiles of delivery days per month and state."""
    keys = ["month_end_date", "iso_code", "region"]
    return _delivery_day_counts(facts, customers, states, by_customer, keys).agg(
        F.sum("frequency").alias("measured_rows"),
        percentile_of(_DELIVERY_DAYS_COLUMN, 50).alias("median_days"),
        percentile_of(_DELIVERY_DAYS_COLUMN, 90).alias("p90_days"),
        percentile_of(_DELIVERY_DAYS_COLUMN, 99).alias("p99_days"),
    )
