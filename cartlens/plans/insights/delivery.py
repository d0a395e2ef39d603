"""Analyses of fulfilment stage durations, delivery times and order backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    product,
    sequence,
    struct,
    try_divide,
    when,
)

from cartlens.functions.dates import (
    delivery_days,
    elapsed_seconds,
    month_end,
    purchase_date,
)
from cartlens.operators.cleaning import union_all
from cartlens.operators.quantiles import percentile_of, value_distribution
from cartlens.operators.regression import fit_additive_effects
from cartlens.plans.entities import (
    CANCELED_STATUSES,
    get_dated_delivered_orders,
    delivered_orders,
    join_distinct_lines,
    with_customer_state,
)
from cartlens.sources.scratch import snapshot

_SECONDS_PER_HOUR = 3600

# The start and end timestamp columns of each fulfilment stage.
STAGES = {
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "handover": ("order_approved_at", "order_delivered_carrier_date"),
    "transit": ("order_delivered_carrier_date", "order_delivered_customer_date"),
}


def fulfilment_stage_times(orders: DataFrame) -> DataFrame:
    """Compute each stage's mean and exact 90th percentile duration in hours, per purchase month.

    Orders with missing or reversed stage timestamps are counted separately.
    """
    durations = [
        struct(
            lit(stage).alias("stage"), elapsed_seconds(*timestamp_cols).alias("elapsed")
        )
        for stage, timestamp_cols in STAGES.items()
    ]
    elapsed = col("elapsed")
    group_keys = ["month_end_date", "stage"]
    stages = (
        get_dated_delivered_orders(orders)
        .select(month_end().alias("month_end_date"), inline(array(*durations)))
        .withColumn(
            "hours", when(elapsed >= 0, elapsed.cast("double") / _SECONDS_PER_HOUR)
        )
    )
    invalid_counts = (
        count_if(elapsed.isNull()).alias("missing"),
        count_if(elapsed < 0).alias("reversed"),
    )
    total_hours = F.sum(col("hours") * col("frequency"))
    return (
        value_distribution(stages, group_keys, "hours", *invalid_counts)
        .groupBy(*group_keys)
        .agg(
            F.sum("frequency").alias("measured_orders"),
            F.sum("missing").alias("missing_orders"),
            F.sum("reversed").alias("reversed_orders"),
            try_divide(total_hours, F.sum("frequency")).alias("avg_hours"),
            percentile_of("hours", 90).alias("p90_hours"),
        )
    )


def _get_open_intervals(orders: DataFrame) -> DataFrame:
    """Return the `opened`, `promised` and `closed` dates of each non-canceled order."""
    return (
        orders.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min(purchase_date()).alias("opened"),
            F.min("order_estimated_delivery_date").cast("date").alias("promised"),
            F.min("order_delivered_customer_date").cast("date").alias("closed"),
            count_if(col("order_status").isin(*CANCELED_STATUSES)).alias("called_off"),
        )
        .filter("opened IS NOT NULL AND called_off = 0")
    )


def delivery_survival(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate the cumulative share of orders delivered by elapsed day, per purchase month and state.

    Medians over delivered orders are biased low for recent months, whose slow orders are still
    open. Here, orders not delivered by the latest purchase date are right-censored at that date.
    `delivered_share` is the Kaplan-Meier estimate. Negative durations are excluded.
    """
    intervals = with_customer_state(_get_open_intervals(orders), customers, orders)
    counts = snapshot(intervals.groupBy("customer_state", "opened", "closed").count())
    count = col("count")
    is_delivered = col("closed") <= col("cutoff")
    delivered = col("delivered_orders")
    censored = col("waiting_orders")
    group_keys = ["month_end_date", "customer_state"]
    asc_window = Window.partitionBy(*group_keys).orderBy("elapsed_days")
    desc_window = Window.partitionBy(*group_keys).orderBy(desc("elapsed_days"))
    at_risk = F.sum(delivered + censored).over(desc_window)
    survival_probability = product(1 - delivered / col("orders_at_risk")).over(
        asc_window
    )
    return (
        counts.withColumn("cutoff", counts.agg(F.max("opened")).scalar())
        .withColumn("elapsed_days", datediff(least("closed", "cutoff"), "opened"))
        .filter("elapsed_days >= 0")
        .groupBy(
            month_end("opened").alias("month_end_date"),
            "customer_state",
            "elapsed_days",
        )
        .agg(
            F.sum(when(is_delivered, count).otherwise(0)).alias("delivered_orders"),
            F.sum(when(is_delivered, 0).otherwise(count)).alias("waiting_orders"),
        )
        .select(
            *group_keys,
            "elapsed_days",
            at_risk.alias("orders_at_risk"),
            delivered,
            censored,
        )
        .withColumn("delivered_share", 1 - survival_probability)
    )


def open_order_backlog(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count open and overdue orders per day and state, up to the latest purchase date.

    To avoid exploding orders into one row per day, each order emits +1 when it opens or becomes
    overdue and -1 when it closes. The counts are running totals of the net daily deltas.
    """
    opened, closed = col("opened"), col("closed")
    overdue_date = greatest(opened, date_add("promised", 1))

    def is_open_on(day: Column) -> Column:
        return closed.isNull() | (day < closed)

    def build_delta(day: Column, open_delta: Column, overdue_delta: Column) -> Column:
        return struct(
            day.alias("day"), open_delta.alias("open"), overdue_delta.alias("late")
        )

    ever_open = is_open_on(opened).cast("int")
    ever_overdue = (col("promised").isNotNull() & is_open_on(overdue_date)).cast("int")
    deltas = array(
        build_delta(opened, ever_open, lit(0)),
        build_delta(overdue_date, lit(0), ever_overdue),
        build_delta(closed, -ever_open, -ever_overdue),
    )
    daily_deltas = snapshot(
        with_customer_state(_get_open_intervals(orders), customers, orders)
        .select("customer_state", "opened", inline(deltas))
        .filter("day IS NOT NULL")
        .groupBy("customer_state", "day")
        .agg(
            F.sum("open").alias("open"),
            F.sum("late").alias("late"),
            F.max(opened).alias("latest"),
        )
    )

    end_date_exclusive = daily_deltas.agg(date_add(F.max("latest"), 1)).scalar()
    state_window = Window.partitionBy("customer_state").orderBy("day")
    unchanged_days = datediff(least(lead("day").over(state_window), "horizon"), "day")
    return (
        daily_deltas.withColumn("horizon", end_date_exclusive)
        .select(
            "customer_state",
            "day",
            unchanged_days.alias("days"),
            F.sum("open").over(state_window).alias("open_orders"),
            F.sum("late").over(state_window).alias("overdue_orders"),
        )
        .filter("open_orders > 0 AND days > 0")
        .withColumn("offset", explode(sequence(lit(0), col("days") - 1)))
        .select(
            date_add("day", "offset").alias("backlog_date"),
            "customer_state",
            "open_orders",
            "overdue_orders",
        )
    )


def delivery_time_effects(
    orders: DataFrame, items: DataFrame, customers: DataFrame, iterations: int = 10
) -> DataFrame:
    """Estimate additive seller and destination state effects, in days, relative to mean delivery time."""
    orders_with_days = (
        delivered_orders(orders)
        .withColumn("days", delivery_days())
        .filter("days IS NOT NULL")
    )
    order_sellers = items.select("order_id", "seller_id").dropna()
    observations = join_distinct_lines(
        with_customer_state(orders_with_days, customers, orders), order_sellers
    )
    fit = fit_additive_effects(
        observations, "days", "seller_id", "customer_state", iterations
    )
    return union_all(
        effects.toDF("label", "observation_count", "effect_days").select(
            lit(factor).alias("factor"), "*"
        )
        for factor, effects in {"seller": fit.first, "state": fit.second}.items()
    )
