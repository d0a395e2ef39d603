"""Order status history as validity periods (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from cartlens.operators.running import SLICE_COLUMN, slice_hot_groups
from cartlens.plans.changes.feed import UPDATE_ORDER, update_status

_ORDER_SLICE_KEY = ("order_id", SLICE_COLUMN)


def _runs_within_slices(df: DataFrame) -> DataFrame:
    """Return the first row of each run of consecutive equal statuses, per order and slice."""
    window = Window.partitionBy(*_ORDER_SLICE_KEY).orderBy(*UPDATE_ORDER)
    position = row_number().over(window)
    starts_run = (position == 1) | ~col("status").eqNullSafe(lag("status").over(window))
    run_cols = {
        "position": position,
        "starts_run": starts_run,
        "updates": count("*").over(Window.partitionBy(*_ORDER_SLICE_KEY)),
    }
    return df.withColumns(run_cols).filter("starts_run")


def _link_slice_boundaries(runs: DataFrame) -> DataFrame:
    """Compute the offsets and boundary metadata needed to merge an order's runs across slices.

    Only a slice's first and last orders can span slices, so the result has at most two rows per
    slice, regardless of how many updates an order has.
    """
    run_start = struct("position", "changed_at")
    slice_stats = runs.groupBy(*_ORDER_SLICE_KEY).agg(
        count("*").alias("runs"),
        F.max("updates").alias("updates"),
        min_by("status", "position").alias("first_status"),
        max_by("status", "position").alias("last_status"),
        F.min(run_start).alias("first_run"),
        F.min(when(col("position") > 1, run_start)).alias("second_run"),
    )
    order_window = Window.partitionBy("order_id")
    sorted_window = order_window.orderBy(SLICE_COLUMN)
    preceding_window = sorted_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = sorted_window.rowsBetween(1, Window.unboundedFollowing)
    continues_run = (row_number().over(sorted_window) > 1) & col(
        "first_status"
    ).eqNullSafe(lag("last_status").over(sorted_window))
    updates_before = coalesce(F.sum("updates").over(preceding_window), lit(0))
    first_new_run = when(col("continues"), col("second_run")).otherwise(
        col("first_run")
    )
    first_new_run = first_new_run.withField(
        "position", col("updates_before") + first_new_run["position"]
    )
    period_count = col("runs") - col("continues").cast("int")
    return (
        slice_stats.withColumns(
            {"continues": continues_run, "updates_before": updates_before}
        )
        .select(
            *_ORDER_SLICE_KEY,
            "continues",
            "updates_before",
            F.sum(period_count).over(preceding_window).alias("periods_before"),
            F.min(first_new_run).over(following_window).alias("next_period"),
            F.sum("updates").over(order_window).alias("all_updates"),
            count("*").over(order_window).alias("slices"),
        )
        .filter("slices > 1")
    )


def order_status_history(updates: DataFrame) -> DataFrame:
    """Return one row per order and status period. The last period is open-ended and current.

    Orders with very many updates are split into slices to distribute them across tasks. Runs that
    cross a slice boundary are merged.
    """
    statuses = updates.select(
        "order_id", *UPDATE_ORDER, update_status().alias("status")
    )
    sliced_df, hot_slices = slice_hot_groups(
        statuses.distinct(), ["order_id"], UPDATE_ORDER
    )
    boundaries = _link_slice_boundaries(_runs_within_slices(hot_slices))
    periods = (
        _runs_within_slices(sliced_df)
        .join(broadcast(boundaries), list(_ORDER_SLICE_KEY), "left")
        .filter("position > 1 OR continues IS NOT TRUE")
        .withColumn("start", coalesce("updates_before", lit(0)) + col("position"))
    )
    window = Window.partitionBy(*_ORDER_SLICE_KEY).orderBy(*UPDATE_ORDER)
    version = coalesce("periods_before", lit(0)) + row_number().over(window)
    valid_to = coalesce(lead("changed_at").over(window), "next_period.changed_at")
    past_last_update = coalesce("all_updates", "updates") + 1
    end_position = coalesce(
        lead("start").over(window), "next_period.position", past_last_update
    )
    return periods.select(
        "order_id",
        version.cast("int").alias("version_number"),
        "status",
        col("changed_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        (end_position - col("start")).alias("update_count"),
    )
