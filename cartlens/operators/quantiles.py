"""Medians and percentiles by group.

Spark's exact percentile collects a group's values in one aggregation buffer. The exact operators
here do that only for groups known to be small enough. Otherwise they compute value frequencies and
derive percentiles from the cumulative counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    percentile_approx,
    sort_array,
    when,
)

from cartlens.operators.layout import split_hot_groups
from cartlens.operators.running import running_totals

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


def value_distribution(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    *measures: Column,
    weight: str | None = None,
    few_values: bool = False,
) -> DataFrame:
    """Compute `frequency`, `running_frequency` and `total_frequency` per group and value.

    Null gets a row with frequency 0 so that no group is dropped. `measures` are additional
    aggregates per value, and `weight` names a frequency weight column. Set `few_values` for a
    low-cardinality column, such as a number of days, where a plain window is sufficient.
    """
    row_weight = when(col(column).isNull(), 0).otherwise(col(weight) if weight else 1)
    counts = df.groupBy(*keys, column).agg(
        F.sum(row_weight).alias("frequency"), *measures
    )
    if not few_values:
        return running_totals(counts, keys, [column], ["frequency"])
    window = Window.partitionBy(*keys)
    return counts.select(
        "*",
        F.sum("frequency").over(window.orderBy(column)).alias("running_frequency"),
        F.sum("frequency").over(window).alias("total_frequency"),
    )


def percentile_of(column: str, percent: int) -> Column:
    """Aggregate a distribution to the smallest value whose cumulative share reaches `percent` %."""
    reaches_percentile = (
        col("running_frequency") * 100 >= col("total_frequency") * percent
    )
    return F.min(when(reaches_percentile, col(column)))


def midpoint_median_of(column: str) -> Column:
    """Aggregate a distribution to its median, averaging the two middle values for an even count."""
    exceeds_half = col("running_frequency") * 2 > col("total_frequency")
    return (percentile_of(column, 50) + F.min(when(exceeds_half, col(column)))) / 2


def median_by_group(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    count_col: str = "*",
    exact: bool = False,
) -> DataFrame:
    """Return each group's `row_count` (rows where `count_col` is not null) and lower `median`.

    The median is always an input value: 1, 2, 3, 10 gives 2. By default it is approximated with a
    mergeable sketch in a single shuffle.
    """
    row_count = count(count_col).alias("row_count")
    if not exact:
        median = percentile_approx(column, 0.5, SKETCH_ACCURACY)
        return df.groupBy(*keys).agg(row_count, median.alias("median"))
    return (
        value_distribution(df, keys, column, row_count)
        .groupBy(*keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            percentile_of(column, 50).alias("median"),
        )
    )


def _medians_from_arrays(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    sorted_arrays = [sort_array(collect_list(name)).alias(name) for name in columns]
    groups = (
        df.repartition(key)
        .distinct()
        .groupBy(key)
        .agg(count("*").alias("rows"), *sorted_arrays)
    )
    lower = floor((col("rows") - 1) / 2)
    upper = floor(col("rows") / 2)
    medians = [
        ((col(name)[lower] + col(name)[upper]) / 2).alias(name) for name in columns
    ]
    return groups.select(key, col("rows").alias("row_count"), *medians)


def _medians_from_frequencies(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    long_df = df.distinct().unpivot(key, list(columns), "column", "value")
    group_keys = [key, "column"]
    medians = [F.max(when(col("column") == c, col("median"))).alias(c) for c in columns]
    return (
        value_distribution(long_df, group_keys, "value")
        .groupBy(*group_keys)
        .agg(
            F.sum("frequency").alias("rows"),
            midpoint_median_of("value").alias("median"),
        )
        .groupBy(key)
        .agg(F.max("rows").alias("row_count"), *medians)
    )


def distinct_row_medians(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows, then compute `row_count` and each non-key column's midpoint median per key.

    `df` must not contain nulls. Regular keys need a single shuffle; only hot keys incur the cost
    of being distributed across many tasks.
    """
    columns = [name for name in df.columns if name != key]
    regular_df, hot_df = split_hot_groups(df, [key])
    medians = _medians_from_arrays(regular_df, key, columns)
    return (
        medians
        if hot_df is None
        else medians.unionByName(_medians_from_frequencies(hot_df, key, columns))
    )
