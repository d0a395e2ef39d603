"""Stage files from the landing table, which stores one CSV file per row, to a raw directory."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, concat, lit, when

from cartlens.functions.records import has_unclosed_quote, split_records
from cartlens.operators.layout import ensure_min_parallelism
from cartlens.sources import files
from cartlens.sources.csv_files import BUNDLED_COLUMN, FILE_ID
from cartlens.sources.scratch import new_scratch_path
from cartlens.sources.tables import read_raw_table


def get_staging_path(raw_dir: str, table: str) -> str:
    """Return the path of a table's staged files under `raw_dir`."""
    return f"{raw_dir}/{BUNDLED_COLUMN}={table}"


def stage_landing_files(landing_df: DataFrame, raw_dir: str) -> None:
    """Write the landing files to a new raw directory, as one CSV bundle per task and table.

    Writing many small files would overload the file system and slow the file listing at the start
    of every load, so they are concatenated and each record is prefixed with its `file_id`. A file
    with an unclosed quote is written separately, or the next file would be parsed as quoted text.

    `raw_dir` must not exist yet: staging never overwrites existing files.
    """
    record_separator = concat(lit("\n"), col(FILE_ID).cast("string"), lit(","))
    records = call_function("array_join", split_records("content"), record_separator)
    isolated_file_id = when(has_unclosed_quote("content"), col(FILE_ID).cast("string"))
    (
        ensure_min_parallelism(landing_df, FILE_ID)
        .select(
            col("table_name").alias(BUNDLED_COLUMN),
            isolated_file_id.otherwise("many").alias("files"),
            concat(lit(f"{FILE_ID},"), records).alias("content"),
        )
        .write.partitionBy(BUNDLED_COLUMN, "files")
        .text(raw_dir)
    )


def stage_tables(spark: SparkSession, source: str, tables: Collection[str]) -> str:
    """Stage the landing files for `tables` in a new raw directory and return its path."""
    raw_dir = new_scratch_path(spark, "raw")
    landing_df = read_raw_table(spark, source, "landing_files")
    stage_landing_files(landing_df.filter(col("table_name").isin(*tables)), raw_dir)
    return raw_dir


def stage_table(spark: SparkSession, source: str, table: str) -> str:
    """Stage one table's landing files and return their directory (empty if there are no files)."""
    staging_dir = get_staging_path(stage_tables(spark, source, [table]), table)
    files.make_folder(spark, staging_dir)
    return staging_dir
