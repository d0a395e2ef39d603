"""Readers for CSV exports with headers. Quoted fields may contain commas, quotes and newlines.

Fields are read as strings and parsed afterwards. This distinguishes a record with the wrong field
count, which is rejected, from a single invalid value, which becomes null. Quoted newlines make a
file unsplittable, so unless multiline parsing is disabled, reads are parallelized by file. Each
file is streamed in bounded memory.

A directory named `bundled=<table>` contains *bundles*: many small files concatenated with their
headers, plus a leading `file_id` column. All readers here treat bundles like the original files.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    every,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cartlens.functions.parsing import parse_value
from cartlens.sources import files
from cartlens.sources.scratch import snapshot

SOURCE_FILE = "source_file"
FILE_ID = "file_id"
REJECTED_RECORD = "rejected_record"
BUNDLED_COLUMN = "bundled"
_POSITION_IN_FILE = "place_in_file"

# Doubled quotes are the only escape sequence. Records end at LF, and the CR of a CRLF is stripped
# later, because line ending auto-detection would also rewrite newlines inside quoted fields.
_SCAN_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "multiLine": "true",
    "recursiveFileLookup": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": REJECTED_RECORD,
    "columnPruning": "false",
}

# Candidate types for schema inference, narrowest first.
_INFERABLE_TYPES = (LongType(), DoubleType(), TimestampNTZType())


class HeaderError(ValueError):
    """Raised when a file's header does not match the expected column names and order."""


def _is_bundled_path(path: str) -> bool:
    return f"/{BUNDLED_COLUMN}=" in path


def _value_columns(records_df: DataFrame) -> list[str]:
    metadata_columns = (SOURCE_FILE, FILE_ID, REJECTED_RECORD, _POSITION_IN_FILE)
    return [name for name in records_df.columns if name not in metadata_columns]


def scan_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    streaming: bool = False,
    **options: str,
) -> DataFrame:
    """Read `path` recursively as string columns. Empty fields are null; blank lines are skipped.

    `source_file` and `file_id` identify each record's origin. Outside a bundle, a file has an ID
    only if its directory is named `file_id=<id>`. `rejected_record` contains the raw text of a
    record with too few or too many fields, and is null otherwise.

    Header rows are included so that `validate_headers` can check them.
    """
    id_columns = [FILE_ID] if _is_bundled_path(path) else []
    fields = [
        StructField(name, StringType())
        for name in (*id_columns, *columns, REJECTED_RECORD)
    ]
    reader = spark.readStream if streaming else spark.read
    records_df = (
        reader.schema(StructType(fields)).options(**_SCAN_OPTIONS | options).csv(path)
    )

    source_file = col("_metadata.file_path")
    rejected_record = col(REJECTED_RECORD)
    if id_columns:
        file_id, is_record = col(FILE_ID), lit(True)
        rejected_record = regexp_replace(rejected_record, r"\A-?[0-9]+,", "")
    else:
        file_id = regexp_extract(source_file, rf"/{FILE_ID}=(-?[0-9]+)/[^/]+\z", 1)
        is_record = ~rejected_record.eqNullSafe("") & ~rejected_record.eqNullSafe("\r")
    return records_df.filter(is_record).select(
        source_file.alias(SOURCE_FILE),
        file_id.try_cast("long").alias(FILE_ID),
        *columns[:-1],
        nullif(regexp_replace(columns[-1], r"\r\z", ""), lit("")).alias(columns[-1]),
        rejected_record.alias(REJECTED_RECORD),
        col("_metadata.file_block_start").alias(_POSITION_IN_FILE),
    )


def validate_headers(
    records_df: DataFrame,
    path: str,
    checkpoint_fn: Callable[[DataFrame], DataFrame] = snapshot,
) -> DataFrame:
    """Validate each file's header in a scan of `path` and return the records without headers.

    Columns are mapped by position, so a file with a different column order would load incorrect
    values. A mismatch raises `HeaderError`. Case, padding and a byte order mark are ignored.

    Streams validate each micro-batch and can pass a `checkpoint_fn` that reuses one location for
    the header results (one row per file).
    """
    columns = _value_columns(records_df)

    def matches_column_name(column: str) -> Column:
        return lower(btrim(column, lit("\ufeff "))).eqNullSafe(column.strip().lower())

    def raise_on_invalid_headers(invalid_headers_df: DataFrame) -> None:
        if (
            first_invalid := invalid_headers_df.select(SOURCE_FILE)
            .orderBy(SOURCE_FILE)
            .first()
        ):
            raise HeaderError(
                f"The header is not {','.join(columns)} in {first_invalid[0]}"
            )

    matches_header = (
        reduce(operator.and_, map(matches_column_name, columns))
        & col(REJECTED_RECORD).isNull()
    )
    if _is_bundled_path(path):
        is_header = col(FILE_ID).isNull()
        is_blank = coalesce(*columns).isNull()
        raise_on_invalid_headers(
            records_df.filter(is_header & ~matches_header & ~is_blank)
        )
        return records_df.filter(~is_header).drop(_POSITION_IN_FILE)

    records_df = records_df.withColumn(
        _POSITION_IN_FILE, struct(_POSITION_IN_FILE, monotonically_increasing_id())
    )
    first_record_aggs = F.min(_POSITION_IN_FILE).alias(_POSITION_IN_FILE), min_by(
        matches_header, _POSITION_IN_FILE
    ).alias("fits")
    headers_df = checkpoint_fn(records_df.groupBy(SOURCE_FILE).agg(*first_record_aggs))
    raise_on_invalid_headers(headers_df.filter("NOT fits"))
    # Only records that match the header need to go through the anti join.
    header_like_df = records_df.filter(matches_header).join(
        headers_df, [SOURCE_FILE, _POSITION_IN_FILE], "left_anti"
    )
    return (
        records_df.filter(~matches_header)
        .unionByName(header_like_df)
        .drop(_POSITION_IN_FILE)
    )


def parse_valid_records(
    records_df: DataFrame, schema: StructType, *leading_columns: str
) -> DataFrame:
    """Parse well-formed records into the types in `schema`. Unparseable values become null."""
    parsed_columns = [
        parse_value(field.name, field.dataType).alias(field.name) for field in schema
    ]
    return records_df.filter(col(REJECTED_RECORD).isNull()).select(
        *leading_columns, *parsed_columns
    )


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the source file, file ID, first field and raw text of each malformed record."""
    first_field = col(_value_columns(records_df)[0]).alias("first_field")
    rejected_df = records_df.filter(col(REJECTED_RECORD).isNotNull())
    return rejected_df.select(SOURCE_FILE, FILE_ID, first_field, REJECTED_RECORD)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from one of the CSV files at or under `path`."""
    sample_file = files.find_data_file(spark, path)
    if sample_file is None:
        raise FileNotFoundError(f"No CSV file at {path}")
    columns = spark.read.csv(sample_file, header=True, escape='"').columns
    return columns[1:] if _is_bundled_path(path) else columns


def infer_schema(records_df: DataFrame) -> StructType:
    """Infer the narrowest type for each column from all of its values across all files.

    Malformed records are ignored, and all-null columns default to string.
    """
    columns = _value_columns(records_df)

    def all_values_parse_as(name: str, data_type: DataType) -> Column:
        return every(
            when(col(name).isNotNull(), parse_value(name, data_type).isNotNull())
        )

    type_checks = [
        array(*[all_values_parse_as(name, data_type) for data_type in _INFERABLE_TYPES])
        for name in columns
    ]
    check_results = (
        records_df.filter(col(REJECTED_RECORD).isNull()).agg(*type_checks).first()
    )
    schema = StructType()
    for name, type_matches in zip(columns, check_results):
        compatible_types = [
            data_type
            for data_type, is_match in zip(_INFERABLE_TYPES, type_matches)
            if is_match
        ]
        schema.add(name, compatible_types[0] if compatible_types else StringType())
    return schema


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with an explicit schema, dropping malformed records."""
    return parse_valid_records(
        validate_headers(scan_csv(spark, path, schema.names), path), schema
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with an inferred schema, which requires an extra pass over the data.

    Digit strings become numbers, so zip prefixes lose leading zeros. Prefer an explicit schema.
    """
    records_df = validate_headers(scan_csv(spark, path, read_header(spark, path)), path)
    return parse_valid_records(records_df, infer_schema(records_df))


def load_seed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a manually maintained UTF-8 lookup file, failing on a bad header or malformed record."""
    strict_options = {"mode": "FAILFAST", "enforceSchema": False}
    return spark.read.csv(
        path,
        schema,
        header=True,
        multiLine=True,
        escape='"',
        encoding="UTF-8",
        **strict_options,
    )
