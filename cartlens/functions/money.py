"""Exact money arithmetic.

Amounts are stored as doubles with cent precision. Floating-point sums depend on how rows are
partitioned, so every sum is computed in integer cents and converted back at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, rint, when

from cartlens.functions import ColumnOrName, as_column


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents, preserving nulls."""
    return rint(as_column(amount) * 100).cast("long")


def cents_or_zero(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents, treating null as 0."""
    return coalesce(to_cents(amount), lit(0))


def line_cents() -> Column:
    """Return an order line's price plus freight in cents, treating nulls as 0."""
    return cents_or_zero("price") + cents_or_zero("freight_value")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to an amount."""
    return as_column(cents) / 100


def rounded_quotient(dividend: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide an integer by a count, rounding half away from zero; null if the count is 0."""
    dividend = as_column(dividend)
    count = as_column(count)
    numerator = dividend * 2 + when(dividend < 0, -count).otherwise(count)
    return when(count > 0, (numerator - numerator % (count * 2)) / (count * 2)).cast(
        "double"
    )


def rounded_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Compute the mean from an integer total and count, rounded exactly to two decimal places."""
    return rounded_quotient(as_column(total) * 100, count) / 100
