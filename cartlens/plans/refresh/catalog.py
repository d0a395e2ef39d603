"""Publish the sales tables and review mart to the catalog and build a data dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, lit, struct

from cartlens.operators.cleaning import union_all
from cartlens.plans.mart.jobs import MART_SOURCES, ReportingPeriod, build_review_mart
from cartlens.plans.refresh.jobs import SALES_TABLES
from cartlens.plans.sales.facts import SALES_SOURCES
from cartlens.plans.sales.jobs import build_line_facts, build_sales_report
from cartlens.session import map_concurrently
from cartlens.sources import files
from cartlens.sources.tables import (
    CATALOG,
    layer_location,
    prepare_location,
    require_tables,
    table_path,
)

WAREHOUSE_SOURCES = tuple(dict.fromkeys([*SALES_SOURCES, *MART_SOURCES]))
MODEL_LAYERS = ("staging", "core", "sales")


def register_sources(spark: SparkSession, source_dir: str, location: str) -> None:
    """Register a directory's source tables as external tables, without copying data.

    The tables must not already exist in the catalog schema.
    """
    require_tables(spark, [table_path(source_dir, name) for name in WAREHOUSE_SOURCES])
    prepare_location(spark, location)

    def register_table(name: str) -> None:
        path = files.qualify_path(spark, table_path(source_dir, name))
        spark.catalog.createTable(table_path(location, name), path, "parquet")

    map_concurrently(spark, register_table, WAREHOUSE_SOURCES)


def publish_warehouse(
    spark: SparkSession,
    source: str,
    target: str,
    period: ReportingPeriod = ReportingPeriod(),
) -> DataFrame:
    """Create or replace the two sales tables and the mart, and return the mart's quality report.

    Nothing is replaced unless every source table exists.
    """
    require_tables(spark, [table_path(source, name) for name in WAREHOUSE_SOURCES])
    sales_location = layer_location(target, "sales")
    fact_table, report_table = (
        table_path(sales_location, name) for name in SALES_TABLES
    )

    def build_sales() -> None:
        prepare_location(spark, sales_location)
        build_line_facts(spark, source, fact_table)
        build_sales_report(spark, fact_table, report_table)

    def build_mart() -> DataFrame:
        return build_review_mart(spark, source, target, period=period)[1]

    return map_concurrently(spark, lambda build: build(), [build_mart, build_sales])[0]


def build_data_dictionary(spark: SparkSession, target: str) -> DataFrame:
    """List every table and view column in a catalog target's layers, with row and null counts."""

    def describe_model(
        layer: str, schema: str, model: str, table_type: str
    ) -> DataFrame:
        df = spark.table(f"{schema}.{model}")
        column_stats = [
            struct(
                lit(name).alias("column_name"),
                lit(position).alias("column_position"),
                lit(data_type).alias("data_type"),
                count("*").alias("row_count"),
                count_if(df[name].isNull()).alias("null_values"),
            )
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        ]
        return df.agg(array(*column_stats).alias("columns")).select(
            lit(layer).alias("layer"),
            lit(model).alias("model"),
            lit("view" if table_type == "VIEW" else "table").alias("materialization"),
            inline("columns"),
        )

    schemas = {
        layer: layer_location(target, layer).removeprefix(CATALOG)
        for layer in MODEL_LAYERS
    }
    return union_all(
        describe_model(layer, schema, table.name, table.tableType)
        for layer, schema in schemas.items()
        for table in spark.catalog.listTables(schema)
        if not table.isTemporary
    )
