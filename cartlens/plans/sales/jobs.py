"""Jobs that write the sales fact table and report. Reruns and retries overwrite the output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartlens.plans.sales.facts import SALES_SOURCES, order_line_facts
from cartlens.plans.sales.report import sales_analysis
from cartlens.sources.tables import read_raw_tables, read_table, write_table


def build_line_facts(
    spark: SparkSession,
    source: str,
    output_table: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Build and write the sales fact table. Nothing is written if a source table is missing."""
    facts = order_line_facts(*read_raw_tables(spark, source, *SALES_SOURCES))
    return write_table(facts, output_table, partition_by=partition_by)


def build_sales_report(
    spark: SparkSession, fact_table: str, output_table: str, zero_fill: bool = False
) -> DataFrame:
    """Build and write the sales report. Nothing is written if `fact_table` is missing."""
    return write_table(
        sales_analysis(read_table(spark, fact_table), zero_fill), output_table
    )
