"""Payment reconciliation and payment type breakdowns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, try_divide, when

from cartlens.functions.dates import month_end
from cartlens.functions.labels import fill_unknown
from cartlens.functions.money import cents_or_zero, from_cents, line_cents
from cartlens.operators.layout import KeyLayout
from cartlens.plans.entities import get_dated_delivered_orders, join_distinct_lines


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile each order's line total against its payments.

    Both sides are aggregated per order before the join to avoid fan-out.
    """
    order_layout = KeyLayout.measure("order_id", items, payments)

    def aggregate_by_order(df: DataFrame, cents: Column) -> DataFrame:
        deduplicated = order_layout.distinct(df.filter("order_id IS NOT NULL"))
        return deduplicated.groupBy("order_id").agg(count("*"), F.sum(cents))

    line_totals = aggregate_by_order(items, line_cents()).toDF(
        "order_id", "line_count", "due"
    )
    payment_totals = aggregate_by_order(payments, cents_or_zero("payment_value"))
    payment_totals = payment_totals.toDF("order_id", "payment_count", "paid")
    outcome = (
        when(col("line_count") == 0, "no_lines")
        .when(col("payment_count") == 0, "no_payment")
        .when(col("difference") > 0, "overpaid")
        .when(col("difference") < 0, "underpaid")
        .otherwise("balanced")
    )
    return (
        line_totals.join(payment_totals, "order_id", "full")
        .fillna(0)
        .select(
            "order_id",
            "line_count",
            "payment_count",
            from_cents("due").alias("amount_due"),
            from_cents("paid").alias("amount_paid"),
            from_cents(col("paid") - col("due")).alias("difference"),
        )
        .withColumn("outcome", outcome)
    )


def payment_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate paid value and average installments by purchase month and payment type."""
    month_total = F.sum("cents").over(Window.partitionBy("month_end_date"))
    return (
        join_distinct_lines(get_dated_delivered_orders(orders), payments)
        .groupBy(
            month_end().alias("month_end_date"),
            fill_unknown("payment_type").alias("payment_type"),
        )
        .agg(
            count("*").alias("payment_count"),
            count_distinct("order_id").alias("order_count"),
            F.sum(cents_or_zero("payment_value")).alias("cents"),
            avg("payment_installments").alias("avg_installments"),
        )
        .select(
            "month_end_date",
            "payment_type",
            "payment_count",
            "order_count",
            from_cents("cents").alias("paid_value"),
            "avg_installments",
            try_divide("cents", month_total).alias("value_share"),
        )
    )
