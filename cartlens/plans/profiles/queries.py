"""Queries that profile the sales source tables as stored, without cleaning or casting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import profiling
from cartlens.plans.sales.facts import SALES_SOURCES
from cartlens.session import map_concurrently
from cartlens.sources.tables import read_table, table_path

# Expected primary key of each table.
_EXPECTED_KEYS = {
    "market_orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "products": ["product_id"],
    "category_names": ["product_category_name"],
}


def _read_sales_sources(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    paths = [table_path(source, name) for name in SALES_SOURCES]
    tables = map_concurrently(spark, lambda path: read_table(spark, path), paths)
    return dict(zip(SALES_SOURCES, tables))


def table_shapes(spark: SparkSession, source: str) -> DataFrame:
    """Return the row and column counts of each table."""
    return profiling.profile_tables(
        _read_sales_sources(spark, source), profiling.table_shape
    )


def null_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the missing values in each column."""
    return profiling.profile_tables(
        _read_sales_sources(spark, source), profiling.null_counts
    )


def column_statistics(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count, mean, standard deviation and range of each numeric and string column."""
    return profiling.profile_tables(
        _read_sales_sources(spark, source), profiling.describe_table
    )


def approx_column_cardinality(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each column's distinct count to distinguish keys from categorical columns."""
    return profiling.profile_tables(
        _read_sales_sources(spark, source), profiling.column_cardinality
    )


def key_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Report the columns that differ within a key, to tell exact duplicates from corrections."""
    profiles = {
        name: profiling.count_key_conflicts(df, _EXPECTED_KEYS[name])
        for name, df in _read_sales_sources(spark, source).items()
    }
    return profiling.union_profiles(profiles)
