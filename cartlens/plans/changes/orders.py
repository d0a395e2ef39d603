"""The stored orders table, partitioned by purchase month, and its CDC merge.

Each row records the update that wrote it, and deleted orders are kept as tombstones. Batches can
therefore arrive out of order or be replayed: an older update never overwrites a newer row or
restores a deleted order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartlens.functions.dates import month_end
from cartlens.operators.layout import KeyLayout
from cartlens.plans.changes.feed import UPDATE_ORDER, get_latest_updates
from cartlens.sources.partitions import PartitionedTable, build_date_filter
from cartlens.sources.schemas import ORDERS
from cartlens.sources.scratch import snapshot

_PARTITION_COLUMN = "purchase_month"


def orders_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the partitioned orders table at `path`."""
    return PartitionedTable(spark, path, _PARTITION_COLUMN, key="order_id")


def _to_stored_schema(df: DataFrame) -> DataFrame:
    return df.select(
        *ORDERS.names, *UPDATE_ORDER, "is_deleted", month_end().alias(_PARTITION_COLUMN)
    )


def initialize_orders_table(table: PartitionedTable, orders: DataFrame) -> None:
    """Create the table from the distinct rows of an orders export."""
    cdc_defaults = {
        "changed_at": lit(None).cast("timestamp_ntz"),
        "update_id": lit(None).cast("long"),
        "is_deleted": lit(False),
    }
    table.create(_to_stored_schema(orders.distinct().withColumns(cdc_defaults)))


def merge_updates(table: PartitionedTable, updates: DataFrame) -> DataFrame:
    """Apply a batch of inserts, updates and deletes, reading only the affected month partitions.

    Returns the latest state of the batch's orders, including tombstones, for downstream tables.
    """
    incoming = snapshot(_to_stored_schema(get_latest_updates(updates)))
    months = table.locate(incoming, incoming)
    existing = table.read().filter(build_date_filter(_PARTITION_COLUMN, months))
    order_layout = KeyLayout.measure("order_id", existing, with_nulls=True)
    matched, unmatched = (
        order_layout.join(existing, incoming, how) for how in ("semi", "anti")
    )
    changes = snapshot(get_latest_updates(matched.unionByName(incoming)))
    table.replace(months, unmatched.unionByName(changes))
    return changes


def current_orders(table: PartitionedTable) -> DataFrame:
    """Return non-deleted orders with their `last_update_id`, which is null if never updated."""
    active_orders = table.read().filter("NOT is_deleted")
    return active_orders.select(*ORDERS.names, col("update_id").alias("last_update_id"))
