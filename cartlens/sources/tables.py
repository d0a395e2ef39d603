"""Helpers for reading, overwriting and publishing tables.

A table is identified by a path (any string with a slash) or a catalog name. A *location* is either
a directory of Parquet tables, stored as `<location>/<name>.parquet`, or a catalog schema, written
as `catalog:<schema>`, whose tables may have any format.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlens.operators.cleaning import safe_cast_columns
from cartlens.session import map_concurrently
from cartlens.sources import files
from cartlens.sources.schemas import RAW_SCHEMAS

Materialization = Literal["view", "cached_view", "table"]

CATALOG = "catalog:"


class MissingTableError(FileNotFoundError):
    """Raised when a required input table does not exist."""


def is_catalog_location(location: str) -> bool:
    """Return whether a location refers to the catalog rather than a directory."""
    return str(location).startswith(CATALOG)


def table_path(location: str, name: str) -> str:
    """Return the path or catalog name of the table `name` within a location."""
    if is_catalog_location(location):
        return f"{location.removeprefix(CATALOG)}.{name}"
    return f"{str(location).rstrip('/')}/{name}.parquet"


def layer_location(target: str, layer: str) -> str:
    """Return a layer's location: a subdirectory of `target`, or a schema prefixed with it.

    For example, the `core` layer uses schema `core` in `catalog:` and `test_core` in `catalog:test_`.
    """
    return f"{target}{layer}" if is_catalog_location(target) else f"{target}/{layer}"


def prepare_location(
    spark: SparkSession, location: str, storage_path: str | None = None
) -> None:
    """Create a catalog location's schema if it does not exist, optionally at `storage_path`."""
    if is_catalog_location(location):
        location_clause = f" LOCATION {storage_path!r}" if storage_path else ""
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote_table_identifier(location.removeprefix(CATALOG))}{location_clause}"
        )


def quote_table_identifier(table: str) -> str:
    """Quote a catalog name or Parquet path for use in a SQL statement."""
    parts = ["parquet", table] if _is_path(table) else table.split(".")
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _is_path(table: str) -> bool:
    return "/" in table


def table_exists(spark: SparkSession, table: str) -> bool:
    """Return whether a path or catalog table exists."""
    return (
        files.exists(spark, table)
        if _is_path(table)
        else spark.catalog.tableExists(table)
    )


def require_tables(spark: SparkSession, tables: Iterable[str]) -> None:
    """Raise a single `MissingTableError` listing all missing tables, if there are any."""
    if missing_tables := [table for table in tables if not table_exists(spark, table)]:
        raise MissingTableError(f"Missing input tables: {', '.join(missing_tables)}")


def read_table(
    spark: SparkSession,
    table: str,
    format: str = "parquet",
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read a catalog table, or a path in any format that Spark supports."""
    require_tables(spark, [table])
    if _is_path(table):
        return spark.read.load(table, format=format, schema=schema, **options)
    return spark.read.options(**options).table(table)


def write_table(
    df: DataFrame, table: str, format: str = "parquet", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or overwrite a table, so reruns are idempotent, and return the written data."""
    spark = df.sparkSession
    # Rebalancing avoids small files while still splitting large partitions across tasks.
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = (
        output_df.write.format(format)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if _is_path(table):
        writer.save(table)
        written_df = spark.read.load(table, format=format, schema=df.schema)
    else:
        writer.saveAsTable(table)
        written_df = spark.table(table)
    return written_df.select(df.columns) if partition_by else written_df


def materialize(
    df: DataFrame, name: str, materialization: Materialization
) -> DataFrame:
    """Publish `df` as a temporary view, cached view or table, and return the published data."""
    if materialization == "table":
        return write_table(df, name)
    if materialization not in ("view", "cached_view"):
        raise ValueError(f"Unknown materialization {materialization!r}")
    df.createOrReplaceTempView(name)
    if materialization == "cached_view":
        df.sparkSession.catalog.cacheTable(name)
    return df.sparkSession.table(name)


def publish_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace a persistent catalog view and return it as a DataFrame."""
    spark.sql(f"CREATE OR REPLACE VIEW {quote_table_identifier(name)} AS {query}")
    return spark.table(name)


def read_raw_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a raw table and conform it to its declared schema, casting columns where needed."""
    df, expected_schema = (
        read_table(spark, table_path(location, name)),
        RAW_SCHEMAS[name],
    )
    actual_types = {field.name: field.dataType for field in df.schema}
    if missing_columns := [
        column for column in expected_schema.names if column not in actual_types
    ]:
        raise ValueError(f"Table {name} lacks the columns {', '.join(missing_columns)}")
    if required_casts := {
        f.name: f.dataType
        for f in expected_schema
        if actual_types[f.name] != f.dataType
    }:
        df = safe_cast_columns(df, required_casts)
    return (
        df if df.columns == expected_schema.names else df.select(expected_schema.names)
    )


def read_raw_tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    """Return raw tables in the requested order, checking that all exist before reading any."""
    require_tables(spark, [table_path(location, name) for name in names])
    return map_concurrently(
        spark, lambda name: read_raw_table(spark, location, name), names
    )


def copy_raw_tables(
    spark: SparkSession, source: str, target: str, names: Sequence[str]
) -> None:
    """Copy the named raw tables from `source` to `target`, overwriting existing copies."""
    tables = dict(zip(names, read_raw_tables(spark, source, *names)))
    map_concurrently(
        spark, lambda name: write_table(tables[name], table_path(target, name)), names
    )
