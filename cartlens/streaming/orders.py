"""Streaming jobs for order updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    lit,
    make_dt_interval,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from cartlens.functions.labels import fill_unknown
from cartlens.operators.cleaning import union_all
from cartlens.operators.layout import left_anti_join, salted_join
from cartlens.plans.changes.feed import UPDATE_ORDER, update_status
from cartlens.plans.entities import CANCELED_STATUSES, DELIVERED
from cartlens.streaming.runtime import StreamTarget, deduplicate_stream

STAGED_UPDATES = "staged_updates"
QUARANTINED_UPDATES = "quarantined_updates"
HOURLY_UPDATES = "hourly_updates"
LATE_UPDATES = "late_updates"
OVERDUE_ORDERS = "overdue_orders"

VERDICT_OK = "ok"
_VALIDATION_QUERY_NAME = "order_validation"


def _find_unknown_customers(
    updates_df: DataFrame, known_ids_df: DataFrame
) -> DataFrame:
    """Return the customer IDs in `updates_df` that are missing from the distinct `known_ids_df`.

    Known IDs are first semi-joined to the updates, so a small batch scans them without a shuffle.
    """
    batch_ids_df = updates_df.select("customer_id").distinct()
    matched_ids_df = known_ids_df.join(batch_ids_df, "customer_id", "left_semi")
    return batch_ids_df.join(matched_ids_df, "customer_id", "left_anti")


def _add_validation_result(
    updates_df: DataFrame, unknown_customers_df: DataFrame
) -> DataFrame:
    is_delivered_before_purchase = col("order_delivered_customer_date") < col(
        "order_purchase_timestamp"
    )
    validation_result = (
        when(col("customer_id").isNull(), "null_customer")
        .when(col("is_unknown"), "unknown_customer")
        .when(is_delivered_before_purchase, "delivered_before_purchase")
        .otherwise(VERDICT_OK)
    )
    unknown_flags_df = unknown_customers_df.withColumn("is_unknown", lit(True))
    flagged_df = salted_join(updates_df, unknown_flags_df, "customer_id", "left")
    return flagged_df.select(*updates_df.columns, validation_result.alias("verdict"))


def start_order_validation(
    target: StreamTarget, updates_df: DataFrame, customers_df: DataFrame
) -> list[StreamingQuery]:
    """Deduplicate updates, stage the valid ones and quarantine the rest with a failure reason.

    `customers_df` is static; its distinct IDs are materialized once at startup.
    """
    known_ids_df = target.stash(
        f"{_VALIDATION_QUERY_NAME}/known", customers_df.select("customer_id").distinct()
    )

    def validate_and_split(batch_df: DataFrame) -> dict[str, DataFrame]:
        incoming_df = target.stash(f"{_VALIDATION_QUERY_NAME}/batch", batch_df)
        unknown_customers_df = target.stash(
            f"{_VALIDATION_QUERY_NAME}/unknown",
            _find_unknown_customers(incoming_df, known_ids_df),
        )
        validated_df = _add_validation_result(incoming_df, unknown_customers_df)
        is_valid = col("verdict") == VERDICT_OK
        return {
            STAGED_UPDATES: validated_df.filter(is_valid).drop("verdict"),
            QUARANTINED_UPDATES: validated_df.filter(~is_valid),
        }

    return [
        target.append(
            _VALIDATION_QUERY_NAME,
            deduplicate_stream(updates_df, "update_id"),
            validate_and_split,
        )
    ]


def start_hourly_updates(
    target: StreamTarget, updates_df: DataFrame, allowed_lateness_hours: int = 24
) -> list[StreamingQuery]:
    """Count updates per hour and status, and copy late-arriving updates to a separate table.

    Lateness compares `received_at` with `changed_at`, so it does not depend on processing time.
    """
    deadline = col("changed_at") + make_dt_interval(hours=lit(allowed_lateness_hours))
    is_late = col("received_at") > deadline
    status = fill_unknown(update_status()).alias("status")
    changes_df = updates_df.select(
        "update_id", "changed_at", status, is_late.alias("is_late")
    )
    hourly_counts_df = (
        deduplicate_stream(changes_df, "update_id")
        .groupBy(window("changed_at", "1 hour").alias("hour_start"), "status")
        .agg(
            count_if(~col("is_late")).alias("on_time_updates"),
            count_if("is_late").alias("late_updates"),
        )
        .withColumn("hour_start", col("hour_start.start"))
    )
    late_updates_df = deduplicate_stream(updates_df.filter(is_late), "update_id")
    return [
        target.keep_current(HOURLY_UPDATES, hourly_counts_df),
        target.append(
            LATE_UPDATES, late_updates_df, lambda batch_df: {LATE_UPDATES: batch_df}
        ),
    ]


def _get_latest_states(updates_df: DataFrame) -> DataFrame:
    """Return the latest state of each order. `estimated_date` is set only for open orders."""
    is_open = (
        ~col("is_deleted")
        & col("order_delivered_customer_date").isNull()
        & ~coalesce(col("order_status").isin(DELIVERED, *CANCELED_STATUSES), lit(False))
    )
    estimated_date = when(is_open, col("order_estimated_delivery_date").cast("date"))
    state = struct(
        *UPDATE_ORDER, "order_status", estimated_date.alias("estimated_date")
    )
    return (
        updates_df.groupBy("order_id")
        .agg(F.max(state).alias("state"))
        .select(
            "order_id",
            "state.order_status",
            col("state.changed_at").alias("last_changed_at"),
            "state.estimated_date",
        )
    )


def _upsert_order_states(so_far: DataFrame, touched: DataFrame) -> DataFrame:
    """Upsert the changed orders into the existing state and evict previously closed orders.

    The maximum event time is preserved in a sentinel row with a null `order_id`.
    """
    unchanged_open_df = left_anti_join(
        so_far.filter("estimated_date IS NOT NULL"), touched, "order_id"
    )
    max_event_time_df = so_far.agg(F.max("last_changed_at").alias("last_changed_at"))
    return union_all([touched, unchanged_open_df, max_event_time_df])


def _filter_overdue_orders(states: DataFrame) -> DataFrame:
    as_of_date = states.agg(F.max("last_changed_at").cast("date")).scalar()
    open_orders_df = states.filter("estimated_date IS NOT NULL")
    return open_orders_df.withColumn(
        "days_overdue", datediff(as_of_date, "estimated_date")
    ).filter("days_overdue > 0")


def start_overdue_orders(
    target: StreamTarget, updates_df: DataFrame
) -> list[StreamingQuery]:
    """Maintain a table of undelivered orders that are past their estimated delivery date.

    The as-of date is the latest event date seen, so an order can become overdue without being
    updated. The state store holds each order's latest update, and each micro-batch emits only the
    orders it updated. These are merged with the existing open orders.
    """
    return [
        target.accumulate(
            OVERDUE_ORDERS,
            _get_latest_states(updates_df),
            _upsert_order_states,
            _filter_overdue_orders,
        )
    ]
