"""The job that loads a raw folder of CSV files into raw tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from cartlens.operators.cleaning import union_all
from cartlens.operators.profiling import unpivot_columns, union_profiles
from cartlens.session import cached, map_concurrently
from cartlens.sources import csv_files, files
from cartlens.sources.landing import get_staging_path
from cartlens.sources.schemas import EXPORT_SCHEMAS
from cartlens.sources.tables import table_path, write_table

logger = logging.getLogger(__name__)

# Both columns of this table are strings, so schema inference is unnecessary.
DECLARED_SCHEMA_TABLES = ("category_names",)

_TYPE_NAMES = {
    LongType(): "integer",
    DoubleType(): "double",
    TimestampNTZType(): "timestamp",
    StringType(): "string",
}


@dataclass(frozen=True)
class CsvSource:
    """A table's input path (a file, folder or glob pattern) and schema, which is inferred if None.

    Set `line_breaks` to False if no field is multiline, so large files can be split across tasks.
    """

    path: str
    schema: StructType | None
    line_breaks: bool = True


Manifest = Mapping[str, CsvSource]


class LoadError(RuntimeError):
    """Raised when some tables fail to load. The rest were loaded, so only `failures` need a retry."""

    def __init__(self, failures: Mapping[str, Exception]):
        super().__init__(f"Could not load: {', '.join(failures)}")
        self.failures = dict(failures)


def build_manifest(
    spark: SparkSession, raw_folder: str, infer: bool = False
) -> Manifest:
    """Map each known table that has files in a raw folder to those files and its schema.

    A table's files are staged landing files, a folder named after it, or `<table>*.csv`. For
    exports with other names, a `_manifest.json` in the folder maps tables to file patterns. An
    entry may also be an object with the pattern as `files`, and with `"line_breaks": false`.
    """
    manifest_path = f"{raw_folder}/_manifest.json"
    entries = (
        files.read_metadata(spark, manifest_path)
        if files.exists(spark, manifest_path)
        else {}
    )
    if not isinstance(entries, dict) or not entries.keys() <= EXPORT_SCHEMAS.keys():
        raise ValueError(
            f"{manifest_path} must map some of {', '.join(EXPORT_SCHEMAS)} to file patterns"
        )

    def resolve_source(table: str) -> CsvSource | None:
        entry = entries.get(table, {})
        base_path = f"{raw_folder}/{table}"
        entry = {"files": entry} if isinstance(entry, str) else entry
        default_paths = (
            get_staging_path(raw_folder, table),
            base_path,
            f"{base_path}*.csv",
        )
        existing_paths = (path for path in default_paths if files.exists(spark, path))
        path = (
            f"{raw_folder}/{entry['files']}"
            if "files" in entry
            else next(existing_paths, None)
        )
        schema = (
            None
            if infer and table not in DECLARED_SCHEMA_TABLES
            else EXPORT_SCHEMAS[table]
        )
        return path and CsvSource(path, schema, entry.get("line_breaks", True))

    return {
        table: source for table in EXPORT_SCHEMAS if (source := resolve_source(table))
    }


def rejects_path(target: str, table: str) -> str:
    """Return the path of a table's rejected records."""
    return table_path(f"{target}/rejected", table)


def load_table(
    spark: SparkSession, table: str, source: CsvSource, target: str
) -> DataFrame:
    """Create or replace one raw table and its rejected records table.

    The files are parsed once, and cached while headers, types and both outputs are derived from
    them. Headers are validated before the raw table is replaced.
    """
    columns = (
        source.schema.names
        if source.schema
        else csv_files.read_header(spark, source.path)
    )
    raw_df = csv_files.scan_csv(
        spark, source.path, columns, multiLine=str(source.line_breaks)
    )
    with cached(raw_df):
        records = csv_files.validate_headers(raw_df, source.path)
        schema = source.schema or csv_files.infer_schema(records)
        rejected = write_table(
            csv_files.get_rejected_records(records), rejects_path(target, table)
        )
        loaded = write_table(
            csv_files.parse_valid_records(records, schema), table_path(target, table)
        )
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "%s: %d rows loaded, %d rejected", table, loaded.count(), rejected.count()
        )
    return loaded


def ingest_tables(
    spark: SparkSession, manifest: Manifest, target: str
) -> dict[str, DataFrame]:
    """Load all tables in a manifest concurrently and return the stored tables.

    Tables are independent: a failure does not stop the others, and is reported in a `LoadError`.
    """

    def try_load_table(table: str) -> DataFrame | Exception:
        try:
            return load_table(spark, table, manifest[table], target)
        except Exception as error:
            return error

    results = dict(zip(manifest, map_concurrently(spark, try_load_table, manifest)))
    failures = {
        name: error for name, error in results.items() if isinstance(error, Exception)
    }
    if failures:
        raise LoadError(failures) from next(iter(failures.values()))
    return results


def ingest_folder(
    spark: SparkSession,
    raw_folder: str,
    target: str,
    tables: list[str] | None = None,
    infer: bool = False,
    required: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Load a raw folder into a target folder, optionally limited to `tables` (e.g. for a retry).

    Nothing is loaded unless every table in `tables` and `required` has files.
    """
    if not files.exists(spark, raw_folder):
        raise FileNotFoundError(f"No raw folder at {raw_folder}")
    manifest = build_manifest(spark, raw_folder, infer)

    def has_files(table: str) -> bool:
        return (
            table in manifest
            and files.find_data_file(spark, manifest[table].path) is not None
        )

    if missing := [
        table for table in (*(tables or ()), *required) if not has_files(table)
    ]:
        raise FileNotFoundError(f"No files in {raw_folder} for: {', '.join(missing)}")
    return ingest_tables(
        spark, {table: manifest[table] for table in tables or manifest}, target
    )


def summarize_load(
    spark: SparkSession, loaded: Mapping[str, DataFrame], target: str
) -> DataFrame:
    """Return null and distinct counts per column, with loaded and rejected row counts per table."""
    if not loaded:
        return spark.createDataFrame(
            [],
            "table_name string, column_name string, rows_loaded long, rows_rejected long, "
            "null_values long, distinct_values long",
        )

    def build_profile_rows(table: str) -> DataFrame:
        rejects = spark.read.schema(StructType()).parquet(rejects_path(target, table))
        column_names = explode(lit(loaded[table].columns)).alias("column_name")
        reject_counts = rejects.agg(count("*").alias("rejected")).select(
            column_names, "rejected"
        )
        return union_all(
            [unpivot_columns(loaded[table]).withColumn("rows", lit(1)), reject_counts]
        )

    group_keys = ["table_name", "column_name"]
    row_count = col("rows")
    return (
        union_profiles({table: build_profile_rows(table) for table in loaded})
        .groupBy(*group_keys, "column_value")
        .agg(count(row_count).alias("rows"), F.sum("rejected").alias("rejected"))
        .groupBy(*group_keys)
        .agg(
            F.sum(row_count).alias("rows_loaded"),
            F.sum("rejected").alias("rows_rejected"),
            F.sum(when(col("column_value").isNull(), row_count).otherwise(0)).alias(
                "null_values"
            ),
            count("column_value").alias("distinct_values"),
        )
    )


def summarize_schemas(
    spark: SparkSession, loaded: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each column's position and type for tables loaded with schema inference."""
    columns = [
        (table, field.name, position, _TYPE_NAMES[field.dataType])
        for table, df in loaded.items()
        for position, field in enumerate(df.schema, start=1)
    ]
    return spark.createDataFrame(
        columns,
        "table_name string, column_name string, column_position int, inferred_type string",
    )
