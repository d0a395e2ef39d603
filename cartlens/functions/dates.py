"""Date arithmetic on wall-clock timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, datediff, last_day, month, next_day, year

from cartlens.functions import ColumnOrName, as_column


def purchase_date(timestamp: ColumnOrName = "order_purchase_timestamp") -> Column:
    """Return the date part of the purchase timestamp."""
    return as_column(timestamp).cast("date")


def delivery_days(
    purchased: ColumnOrName = "order_purchase_timestamp",
    delivered: ColumnOrName = "order_delivered_customer_date",
) -> Column:
    """Return calendar days from purchase to delivery (23:00 to 01:00 is 1). Can be negative."""
    return datediff(delivered, purchased)


def delay_days(
    estimated: ColumnOrName = "order_estimated_delivery_date",
    delivered: ColumnOrName = "order_delivered_customer_date",
) -> Column:
    """Return days from the estimated to the actual delivery date; negative if delivered early."""
    return datediff(delivered, estimated)


def sales_week(timestamp: ColumnOrName = "order_purchase_timestamp") -> Column:
    """Return the Friday of the Sunday-to-Saturday week, so Saturday maps to the previous day."""
    return next_day(date_sub(timestamp, 2), "FRI")


def month_end(timestamp: ColumnOrName = "order_purchase_timestamp") -> Column:
    """Return the last day of the month."""
    return last_day(timestamp)


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact wall-clock seconds between two timestamps, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")
