"""The order change feed. Each update contains the full order record after the change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit, when

from cartlens.functions.dates import elapsed_seconds
from cartlens.operators.ranking import first_n

DELETED = "deleted"

# Updates are applied in event-time order, regardless of arrival time.
UPDATE_ORDER = ("changed_at", "update_id")


def update_status() -> Column:
    """Return 'deleted' for a delete, otherwise the update's unmodified order status."""
    return when(col("is_deleted"), DELETED).otherwise(col("order_status"))


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each order, including deletes."""
    return first_n(updates, [desc(name) for name in UPDATE_ORDER], 1, per=["order_id"])


def split_into_batches(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a backlog of updates into `num_batches` batches of similar size, by arrival time."""
    if num_batches == 1:
        return [updates]
    arrival_time = elapsed_seconds(
        expr("TIMESTAMP_NTZ '1970-01-01'"), "received_at"
    ).cast("long")
    probabilities = [i / num_batches for i in range(1, num_batches)]
    bounds = updates.select(arrival_time.alias("second")).approxQuantile(
        "second", probabilities, 0.01
    )
    batch_id = sum(((arrival_time > bound).cast("int") for bound in bounds), lit(0))
    return [updates.filter(batch_id == i) for i in range(len(bounds) + 1)]
