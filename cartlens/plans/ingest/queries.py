"""Load and audit queries for a source location's landing table. Loads write to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.plans.ingest import audit, jobs
from cartlens.sources import csv_files, landing
from cartlens.sources.schemas import EXPORT_SCHEMAS
from cartlens.sources.scratch import new_scratch_path
from cartlens.sources.tables import read_raw_table


def ingest_raw_tables(spark: SparkSession, source: str) -> DataFrame:
    """Load all landed files into raw tables and return per-column load statistics."""
    raw_folder = landing.stage_tables(spark, source, EXPORT_SCHEMAS)
    target = new_scratch_path(spark, "loaded")
    return jobs.summarize_load(
        spark, jobs.ingest_folder(spark, raw_folder, target), target
    )


def csv_infer_schemas(spark: SparkSession, source: str) -> DataFrame:
    """Load the landed files with schema inference and return the inferred column types."""
    tables = [
        table for table in EXPORT_SCHEMAS if table not in jobs.DECLARED_SCHEMA_TABLES
    ]
    raw_folder = landing.stage_tables(spark, source, tables)
    loaded = jobs.ingest_folder(
        spark, raw_folder, new_scratch_path(spark, "loaded"), infer=True
    )
    return jobs.summarize_schemas(spark, loaded)


def csv_read_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Read well-formed records from the landed review files, preserving their free text."""
    schema = EXPORT_SCHEMAS["order_reviews"]
    folder = landing.stage_table(spark, source, "order_reviews")
    records = csv_files.validate_headers(
        csv_files.scan_csv(spark, folder, schema.names), folder
    )
    return csv_files.parse_valid_records(records, schema, csv_files.FILE_ID)


def declared_customers(spark: SparkSession, source: str) -> DataFrame:
    """Read the landed customers with their declared schema, which preserves leading zeros."""
    folder = landing.stage_table(spark, source, "customers")
    return csv_files.read_csv_typed(spark, folder, EXPORT_SCHEMAS["customers"])


def inferred_customers(spark: SparkSession, source: str) -> DataFrame:
    """Read the landed customers with an inferred schema, to show the data lost by inference."""
    folder = landing.stage_table(spark, source, "customers")
    return csv_files.read_csv_inferred(spark, folder)


def csv_file_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the valid and malformed records in each landed file."""
    return audit.audit_landing_files(read_raw_table(spark, source, "landing_files"))
