"""Validation of CSV files directly in the landing table, before they are staged."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    when,
)
from pyspark.sql.types import StringType

from cartlens.functions.parsing import parse_value
from cartlens.functions.records import split_fields, split_records
from cartlens.operators.layout import ensure_min_parallelism
from cartlens.sources.schemas import EXPORT_SCHEMAS


def _has_mistyped_value(table_name: Column, fields: Column) -> Column:
    """Check whether any non-empty field fails to parse as the type in its table's schema."""
    tables_by_position_and_type = defaultdict(list)
    for name, schema in EXPORT_SCHEMAS.items():
        for position, field in enumerate(schema):
            if not isinstance(field.dataType, StringType):
                tables_by_position_and_type[position, field.dataType].append(name)

    is_mistyped = lit(False)
    for (position, data_type), names in tables_by_position_and_type.items():
        text = regexp_replace(get(fields, position), r'(?s)\A"(.*)"\z', "$1")
        is_mistyped |= (
            table_name.isin(names)
            & (text != "")
            & parse_value(text, data_type).isNull()
        )
    return is_mistyped


def audit_landing_files(landing_files: DataFrame) -> DataFrame:
    """Count each file's valid records and those with missing, extra or mistyped fields.

    Records are classified as they would be during a load, but nothing is staged or written. Each
    file is split and counted within one partition, so its records are never shuffled.
    """
    records = (
        ensure_min_parallelism(landing_files, "file_id")
        .select("file_id", "table_name", split_records("content").alias("records"))
        .withColumn("header_fields", size(split_fields(get("records", 0))))
        .select("*", posexplode_outer("records").alias("position", "record"))
        .withColumn("fields", split_fields("record"))
    )
    field_count_diff = size("fields") - col("header_fields")
    record_status = (
        when(field_count_diff < 0, "short")
        .when(field_count_diff > 0, "long")
        .when(_has_mistyped_value(col("table_name"), col("fields")), "mistyped")
        .otherwise("good")
    )
    counts = [
        count_if(col("verdict") == status).alias(f"{status}_records")
        for status in ("short", "long", "mistyped", "good")
    ]
    return (
        records.withColumn("verdict", when(col("position") > 0, record_status))
        .groupBy("file_id", "table_name")
        .agg(count("verdict").alias("record_count"), *counts)
    )
