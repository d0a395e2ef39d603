"""End-to-end batch runs for a source location."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cartlens.plans.mart.jobs import REPORT_LAYER
from cartlens.plans.refresh import catalog
from cartlens.plans.refresh.jobs import refresh_all
from cartlens.sources.landing import stage_tables
from cartlens.sources.schemas import EXPORT_SCHEMAS
from cartlens.sources.scratch import new_scratch_path
from cartlens.sources.tables import (
    CATALOG,
    layer_location,
    prepare_location,
    read_table,
    write_table,
)


def full_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Build the warehouse from landed files in scratch space and return the monthly overview."""
    raw_folder = stage_tables(spark, source, EXPORT_SCHEMAS)
    return refresh_all(spark, raw_folder, source, new_scratch_path(spark, "warehouse"))


def warehouse_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Publish the warehouse to the catalog and build its data dictionary from a new session.

    Schemas use a unique prefix and scratch storage so that no existing schema is overwritten.
    """
    target = f"{CATALOG}trial_{uuid.uuid4().hex}_"
    for layer in ("sources", *catalog.MODEL_LAYERS, REPORT_LAYER):
        prepare_location(
            spark, layer_location(target, layer), new_scratch_path(spark, layer)
        )
    sources = layer_location(target, "sources")
    output_path = new_scratch_path(spark, "dictionary")
    catalog.register_sources(spark, source, sources)
    catalog.publish_warehouse(spark, sources, target)
    write_table(catalog.build_data_dictionary(spark.newSession(), target), output_path)
    return read_table(spark, output_path)
