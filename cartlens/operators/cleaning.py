"""Casting, filtering and deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, row_number
from pyspark.sql.types import DataType


def safe_cast_columns(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Cast the given columns, returning null for invalid values instead of raising an error."""
    return df.withColumns(
        {name: col(name).try_cast(dtype) for name, dtype in types.items()}
    )


def filter_period(
    df: DataFrame, column: str, start_date: date, end_date: date
) -> DataFrame:
    """Return rows where `column` is between `start_date` and `end_date`, inclusive."""
    return df.filter(col(column).between(start_date, end_date))


def zero_fill(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with 0 in the given numeric columns."""
    return df.fillna(0, subset=list(columns))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicates. Map-side deduplication limits how many are shuffled."""
    return df.distinct()


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None
) -> DataFrame:
    """Keep the first row per key, ordered by `order_by` ascending with nulls last.

    `order_by` defaults to all non-key columns, so the result is independent of input order. Null
    keys are grouped together. Spark also applies the window group limit before the shuffle, so a
    hot key shuffles only one row per task.
    """
    order_by = order_by or [name for name in df.columns if name not in keys] or keys
    window = Window.partitionBy(*keys).orderBy(*map(asc_nulls_last, order_by))
    return (
        df.withColumn("_rank", row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def merge_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per non-null key with the minimum non-null value of each column."""
    min_exprs = [F.min(name).alias(name) for name in df.columns if name != key]
    return df.filter(col(key).isNotNull()).groupBy(key).agg(*min_exprs)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
