"""Resumable pipeline that runs ingestion, the sales jobs and the mart build in order.

Under the target, raw tables are stored in `raw`, sales tables in `sales` and the mart in `mart`.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartlens.functions.labels import ALL
from cartlens.operators.checks import get_failed_checks
from cartlens.plans.ingest.jobs import ingest_folder, rejects_path
from cartlens.plans.mart.jobs import (
    MODEL_CONFIGS,
    STAGING_MODELS,
    ReportingPeriod,
    build_review_mart,
    model_path,
    report_path,
    build_staging_models,
)
from cartlens.plans.sales.facts import SALES_SOURCES
from cartlens.plans.sales.jobs import build_line_facts, build_sales_report
from cartlens.plans.sales.report import MONTHLY, filter_report
from cartlens.session import map_concurrently
from cartlens.sources import files
from cartlens.sources.schemas import EXPORT_SCHEMAS
from cartlens.sources.tables import read_table, table_exists, table_path

Stage = Callable[[], object]

SALES_TABLES = ("order_line_facts", "sales_analysis")
# Source tables required to build the sales tables and the mart.
REQUIRED_TABLES = sorted(
    {*SALES_SOURCES, *(table for table, _ in STAGING_MODELS.values())}
)

logger = logging.getLogger(__name__)


def monthly_overview(sales_report: DataFrame, review_report: DataFrame) -> DataFrame:
    """Join monthly sales totals with the overall review score for each month."""
    sales = filter_report(sales_report, MONTHLY, "total").select(
        col("period_end_date").alias("month_end_date"),
        col("number_of_orders").alias("sold_lines"),
        "total_value",
    )
    is_total = (col("review_score_desc") == ALL) & (col("delivery_status") == ALL)
    reviews = review_report.filter(is_total).select(
        "month_end_date",
        col("number_of_orders").alias("reviewed_orders"),
        "avg_review_score",
    )
    return sales.join(reviews, "month_end_date", "full")


def _run_stages(
    spark: SparkSession,
    stages: Mapping[str, Stage],
    note: str,
    inputs: list[str],
    restart: bool,
) -> None:
    """Run stages in order, skipping those completed by an interrupted run with the same inputs."""
    checkpoint = files.read_metadata(spark, note)
    should_resume = checkpoint and checkpoint["inputs"] == inputs and not restart
    completed_stages = checkpoint["finished"] if should_resume else []
    for name, run_stage in stages.items():
        if name in completed_stages:
            logger.info("Stage %s is already finished", name)
            continue
        files.write_note(spark, note, {"inputs": inputs, "finished": completed_stages})
        logger.info("Running stage %s", name)
        run_stage()
        completed_stages.append(name)
    files.write_note(spark, note, None)


def refresh_all(
    spark: SparkSession,
    raw_folder: str,
    state_lookup: str,
    target: str,
    restart: bool = False,
    period: ReportingPeriod = ReportingPeriod(),
) -> DataFrame:
    """Ingest a raw folder, rebuild all downstream tables and return the monthly overview.

    An export missing a required table is rejected before anything is overwritten, since its other
    tables would be joined with stale data from a previous export.

    An interrupted run resumes at its first incomplete stage, unless `restart` is set or the inputs
    have changed. After a completed run, the next one starts from the beginning. Stages are
    idempotent: each checks that its input tables exist and overwrites its outputs.
    Failed data quality checks are logged and stored with the mart; they do not fail the run.
    """
    raw, mart = f"{target}/raw", f"{target}/mart"
    fact_table, report_table = (
        table_path(f"{target}/sales", name) for name in SALES_TABLES
    )

    def build_mart() -> None:
        _, quality_report = build_review_mart(spark, raw, mart, state_lookup, period)
        for check in get_failed_checks(quality_report):
            logger.warning("Check failed: %s", check)

    stages: dict[str, Stage] = {
        "raw_tables": lambda: ingest_folder(
            spark, raw_folder, raw, required=REQUIRED_TABLES
        ),
        "sales_fact": lambda: build_line_facts(spark, raw, fact_table),
        "sales_report": lambda: build_sales_report(spark, fact_table, report_table),
        "review_mart": build_mart,
    }
    inputs = [raw_folder, state_lookup, repr(period)]
    _run_stages(spark, stages, f"{target}/_progress.json", inputs, restart)

    review_report = read_table(spark, model_path(mart, "fct_orders_reviews"))
    return monthly_overview(read_table(spark, report_table), review_report)


def open_warehouse(spark: SparkSession, target: str) -> list[str]:
    """Register the outputs of `refresh_all` as temp views and return the view names."""
    raw, mart = f"{target}/raw", f"{target}/mart"
    paths = {
        **{name: table_path(raw, name) for name in EXPORT_SCHEMAS},
        **{f"{name}_rejected": rejects_path(raw, name) for name in EXPORT_SCHEMAS},
        **{name: table_path(f"{target}/sales", name) for name in SALES_TABLES},
        **{name: model_path(mart, name) for name in MODEL_CONFIGS},
        "quality_report": report_path(mart),
    }
    existing_names = [name for name, path in paths.items() if table_exists(spark, path)]
    tables = map_concurrently(
        spark, lambda name: read_table(spark, paths[name]), existing_names
    )
    views = dict(zip(existing_names, tables)) | build_staging_models(spark, raw)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
