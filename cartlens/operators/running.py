"""Running totals over groups of any size.

A window function processes an entire group in one task. This module instead range-partitions large
groups into slices of similar size, sums each slice independently, and propagates only the slice
totals as offsets to later slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    map_from_arrays,
    row_number,
    spark_partition_id,
    struct,
)

from cartlens.functions import ColumnOrName
from cartlens.operators.layout import split_hot_groups
from cartlens.sources.scratch import snapshot

SLICE_COLUMN = "_slice"


def assign_range_slices(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add a slice ID that is non-decreasing in `order_by`, with one slice per shuffle partition.

    Spark picks range boundaries by random sampling, so the result is materialized. This keeps the
    slices consistent across readers and across retries after executor loss.
    """
    return snapshot(
        df.repartitionByRange(*order_by).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def slice_hot_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with a slice ID, and the subset whose groups may span multiple slices.

    Only hot groups are range-partitioned. All other groups are assigned to slice 0.
    """
    regular_df, hot_df = split_hot_groups(snapshot(df), keys)
    unsplit_df = regular_df.withColumn(SLICE_COLUMN, lit(0))
    hot_slices = (
        unsplit_df.limit(0)
        if hot_df is None
        else assign_range_slices(hot_df, [*keys, *order_by])
    )
    return unsplit_df.unionByName(hot_slices), hot_slices


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Sequence[str],
) -> DataFrame:
    """Add `running_<measure>` and `total_<measure>` within each group, for non-null measures.

    Running totals include the current row. Null keys are grouped together.
    """
    sliced_df, hot_slices = slice_hot_groups(df, keys, order_by)
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    join_key = struct(*keys, SLICE_COLUMN).alias("_place")

    def sum_measures(window: WindowSpec) -> Column:
        return struct(*[F.sum(name).over(window).alias(name) for name in measures])

    slice_offsets = (
        hot_slices.groupBy(*keys, SLICE_COLUMN)
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select(
            join_key,
            count("*").over(group_window).alias("_slices"),
            sum_measures(preceding_window).alias("_before"),
            sum_measures(group_window).alias("_whole"),
        )
        .filter("_slices > 1")
    )

    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = []
    for name in measures:
        offset = coalesce(f"_before.{name}", lit(0))
        totals.append(
            (offset + F.sum(name).over(running_window)).alias(f"running_{name}")
        )
        totals.append(
            coalesce(f"_whole.{name}", F.sum(name).over(full_window)).alias(
                f"total_{name}"
            )
        )
    # Only a slice's first and last groups can span slices, so at most two rows per slice are broadcast.
    joined_df = sliced_df.select("*", join_key).join(
        broadcast(slice_offsets), "_place", "left"
    )
    return joined_df.select(*df.columns, *totals)


def cumulative_ranking(
    df: DataFrame, order_by: Sequence[ColumnOrName], measure: str
) -> DataFrame:
    """Add `rank`, `running_<measure>` and `total_<measure>` over the entire table.

    `order_by` must not produce ties, and `measure` must contain non-null integers.
    """
    sliced_df = assign_range_slices(df, order_by)
    slice_stats = sorted(
        sliced_df.groupBy(SLICE_COLUMN).agg(count("*"), F.sum(measure)).collect()
    )
    slice_ids, counts, sums = zip(*slice_stats) if slice_stats else ((0,), (0,), (0,))

    def get_slice_offset(values: Sequence[int]) -> Column:
        offsets = [0, *accumulate(values)][:-1]
        return map_from_arrays(lit(list(slice_ids)), lit(offsets))[
            col(SLICE_COLUMN)
        ].cast("long")

    window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced_df.select(
        *df.columns,
        (get_slice_offset(counts) + row_number().over(window)).alias("rank"),
        (get_slice_offset(sums) + F.sum(measure).over(window)).alias(
            f"running_{measure}"
        ),
        lit(sum(sums)).cast("long").alias(f"total_{measure}"),
    )
