"""Column profiling. Each table is scanned once, regardless of its number of columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    stddev_samp,
    struct,
)
from pyspark.sql.types import NumericType, StringType, StructField

from cartlens.functions.sketches import distinct_sketch
from cartlens.operators.cleaning import union_all

Measures = Callable[[StructField], Mapping[str, Column]]


def profile_columns(
    df: DataFrame, measures: Measures, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per column with its `column_name` and the aggregates defined by `measures`."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            *[expr.alias(label) for label, expr in measures(df.schema[name]).items()],
        )
        for name in columns or df.columns
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def union_profiles(profiles: Mapping[str, DataFrame]) -> DataFrame:
    """Union the profiles of several tables, adding a `table_name` column."""
    return union_all(
        df.select(lit(name).alias("table_name"), "*") for name, df in profiles.items()
    )


def profile_tables(
    tables: Mapping[str, DataFrame], profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `profile_fn` to each table and union the results."""
    return union_profiles({name: profile_fn(df) for name, df in tables.items()})


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row with the table's `row_count` and `column_count`."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Count the nulls in each column."""
    return profile_columns(
        df, lambda field: {"nulls_count": count("*") - count(field.name)}
    )


def describe_table(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute count, min and max, plus mean and sample standard deviation for numeric columns."""
    null_double = lit(None).cast("double")
    null_string = lit(None).cast("string")

    def build_stats(field: StructField) -> dict[str, Column]:
        is_string = isinstance(field.dataType, StringType)
        numeric_col = col(field.name).cast("double")
        return {
            "value_count": count(field.name),
            "mean_value": null_double if is_string else avg(numeric_col),
            "stddev_value": null_double if is_string else stddev_samp(numeric_col),
            "min_value": null_double if is_string else F.min(numeric_col),
            "max_value": null_double if is_string else F.max(numeric_col),
            "min_text": F.min(field.name) if is_string else null_string,
            "max_text": F.max(field.name) if is_string else null_string,
        }

    default_cols = [
        f.name for f in df.schema if isinstance(f.dataType, (NumericType, StringType))
    ]
    return profile_columns(df, build_stats, columns or default_cols)


def column_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's exact `value_count` and approximate distinct count."""

    def build_counts(field: StructField) -> dict[str, Column]:
        value_count = count(field.name)
        estimate = hll_sketch_estimate(distinct_sketch(field.name))
        return {
            "value_count": value_count,
            "distinct_estimate": least(estimate, value_count),
        }

    return profile_columns(df, build_counts)


def unpivot_columns(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with its `column_name` and its `column_value` as a string."""
    # Adding 0 normalizes -0.0 to 0.0; they are numerically equal but cast to different strings.
    values = [
        col(name) + 0 if dtype == "double" else col(name) for name, dtype in df.dtypes
    ]
    string_df = df.select(*[value.cast("string") for value in values]).toDF(*df.columns)
    return string_df.unpivot([], df.columns, "column_name", "column_value")


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of each given column as strings, including null."""
    return unpivot_columns(df.select(*columns)).distinct()


def count_key_conflicts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the keys with conflicting values in each non-key column.

    Returns `key_count`, `repeated_keys` and `conflicting_keys`. Null conflicts with any non-null
    value, and rows with a null in any key column are excluded.
    """
    columns = [name for name in df.columns if name not in keys]

    def has_conflict(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return (is_partly_null | (F.min(name) < F.max(name))).alias(name)

    def build_counts(field: StructField) -> dict[str, Column]:
        return {
            "key_count": count("*"),
            "repeated_keys": count_if(col("_rows") > 1),
            "conflicting_keys": count_if(field.name),
        }

    groups = df.dropna(subset=list(keys)).groupBy(*keys)
    conflict_flags = groups.agg(count("*").alias("_rows"), *map(has_conflict, columns))
    return profile_columns(conflict_flags, build_counts, columns)
