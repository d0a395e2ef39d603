"""Command-line entry points for the jobs. Run `python -m cartlens --help` for the list."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartlens.learning import DEFAULT_CUTOFF
from cartlens.learning import jobs as learning
from cartlens.operators.checks import get_failed_checks
from cartlens.plans.changes import jobs as changes
from cartlens.plans.ingest import jobs as ingest
from cartlens.plans.mart import jobs as mart
from cartlens.plans.mart.audit import audit_review_mart
from cartlens.plans.refresh.catalog import publish_warehouse
from cartlens.plans.refresh.jobs import open_warehouse, refresh_all
from cartlens.plans.sales import jobs as sales
from cartlens.registry import get_all_queries
from cartlens.session import build_session
from cartlens.sources.landing import stage_landing_files
from cartlens.sources.schemas import EXPORT_SCHEMAS
from cartlens.sources.scratch import snapshot, temporary_scratch
from cartlens.sources.tables import (
    is_catalog_location,
    read_raw_table,
    read_table,
    write_table,
)
from cartlens.streaming import jobs as streaming
from cartlens.streaming.runtime import StreamTarget, await_queries

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], int | None]

logger = logging.getLogger(__name__)

_ARGUMENTS = {
    "source": "folder that holds the raw tables, each as <name>.parquet, or catalog:<schema>",
    "target": "folder to write the tables to",
    "destination": "folder to publish to, or catalog: and an optional prefix for the schemas",
    "location": "a published mart, the target of a refresh, or a source of raw tables",
    "raw_folder": "folder that holds the CSV files",
    "state_lookup": "CSV file of the states, or a folder that holds state_lookup.parquet",
    "fact_table": "path or catalog name of the stored sales fact",
    "output_table": "path or catalog name of the table to create or replace",
    "updates_table": "path or catalog name of the order updates to apply",
    "model_folder": "folder of the trained models",
    "warehouse": "target folder of an earlier refresh",
    "statement": "a Spark SQL query",
}


def _stage(spark: SparkSession, options: Options) -> None:
    """Write the rows of the landing table to a new raw folder as CSV files."""
    stage_landing_files(
        read_raw_table(spark, options.source, "landing_files"), options.raw_folder
    )


def _ingest(spark: SparkSession, options: Options) -> None:
    """Load a raw folder into raw tables, quarantining malformed records."""
    ingest.ingest_folder(
        spark, options.raw_folder, options.target, options.tables, options.infer
    )


def _line_facts(spark: SparkSession, options: Options) -> None:
    """Build the denormalized sales fact table."""
    sales.build_line_facts(
        spark, options.source, options.output_table, options.partition_by
    )


def _sales_report(spark: SparkSession, options: Options) -> None:
    """Build the weekly and monthly sales report from the stored fact table."""
    sales.build_sales_report(
        spark, options.fact_table, options.output_table, options.zero_fill
    )


def _resolve_period(
    options: Options, default: mart.ReportingPeriod | None = None
) -> mart.ReportingPeriod:
    default = default or mart.ReportingPeriod()
    overrides = {field.name: getattr(options, field.name) for field in fields(default)}
    return replace(default, **{name: day for name, day in overrides.items() if day})


def _log_failed_checks(report: DataFrame) -> None:
    for check in get_failed_checks(report):
        logger.warning("Check failed: %s", check)


def _review_mart(spark: SparkSession, options: Options) -> None:
    """Build the review and delivery mart and write its data quality report."""
    _, report = mart.build_review_mart(
        spark,
        options.source,
        options.destination,
        options.state_lookup,
        _resolve_period(options),
    )
    _log_failed_checks(report)


def _publish(spark: SparkSession, options: Options) -> None:
    """Build the sales tables and mart from ingested tables into sales, staging and core layers."""
    report = publish_warehouse(
        spark, options.source, options.destination, _resolve_period(options)
    )
    _log_failed_checks(report)


def _check(spark: SparkSession, options: Options) -> int:
    """Validate a published mart, or one computed from raw tables. Exit with 1 on any error."""
    location = options.location
    lookup = options.state_lookup
    candidates = (
        [location] if is_catalog_location(location) else [location, f"{location}/mart"]
    )
    if target := next((path for path in candidates if mart.is_mart(spark, path)), None):
        period = _resolve_period(options, mart.read_published_period(spark, target))
        report = snapshot(audit_review_mart(spark, target, period, lookup))
    else:
        report = snapshot(
            mart.check_review_mart(spark, location, lookup, _resolve_period(options))
        )
    report.orderBy("status", "check_name").show(report.count(), truncate=False)
    return 1 if get_failed_checks(report) else 0


def _refresh(spark: SparkSession, options: Options) -> None:
    """Run or resume the full pipeline, from CSV files to sales and satisfaction tables."""
    inputs = options.raw_folder, options.state_lookup
    refresh_all(
        spark, *inputs, options.target, options.restart, _resolve_period(options)
    )


def _apply_updates(spark: SparkSession, options: Options) -> None:
    """Merge order changes into the stored orders, sales fact table and sales report."""
    updates = read_table(spark, options.updates_table)
    changes.apply_order_updates(
        spark, options.source, options.target, updates, options.batches
    )


def _status_history(spark: SparkSession, options: Options) -> None:
    """Build the order status history table, with one row per status period."""
    changes.build_status_history(spark, options.source, options.output_table)


def _stream(spark: SparkSession, options: Options) -> None:
    """Start or resume a streaming job. For csv_ingest, the source is a folder of CSV files."""
    target = StreamTarget(spark, options.target, options.interval)
    await_queries(streaming.JOBS[options.job](target, options.source))


def _train(spark: SparkSession, options: Options) -> None:
    """Train and save the delivery time and late delivery models."""
    learning.train_delivery_models(
        spark, options.source, options.model_folder, options.cutoff
    )


def _score(spark: SparkSession, options: Options) -> None:
    """Predict delivery time and late delivery risk for new orders with the saved models."""
    learning.score_new_orders(
        spark, options.source, options.model_folder, options.output_table, options.since
    )


def _write_or_show(result: DataFrame, output_table: str | None) -> None:
    if output_table:
        write_table(result, output_table)
    else:
        result.show(truncate=False)


def _query(spark: SparkSession, options: Options) -> None:
    """Run a registered query on a source location, and write the result or show its first rows."""
    _write_or_show(
        get_all_queries()[options.name](spark, options.source), options.output_table
    )


def _sql(spark: SparkSession, options: Options) -> None:
    """Run SQL on the warehouse tables and views, and write the result or show its first rows."""
    open_warehouse(spark, options.warehouse)
    _write_or_show(spark.sql(options.statement), options.output_table)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cartlens", description="Marketplace analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)

    def add_command(
        name: str, handler: Command, /, *arguments: str, **choices: Sequence[str]
    ) -> Callable:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for argument, values in choices.items():
            command.add_argument(
                argument, choices=values, metavar=argument, help=", ".join(values)
            )
        for argument in arguments:
            command.add_argument(
                argument, help=_ARGUMENTS[argument.lstrip("-").replace("-", "_")]
            )
        return command.add_argument

    def add_period_options(add_option: Callable) -> Callable:
        for field in fields(mart.ReportingPeriod):
            flag = "--" + field.name.replace("_", "-")
            add_option(flag, type=date.fromisoformat, help=f"default {field.default}")
        return add_option

    add_command("stage", _stage, "source", "raw_folder")

    add_option = add_command("ingest", _ingest, "raw_folder", "target")
    add_option(
        "--tables",
        nargs="+",
        choices=EXPORT_SCHEMAS,
        metavar="TABLE",
        help="load only these",
    )
    add_option(
        "--infer",
        action="store_true",
        help="detect column types instead of declaring them",
    )

    add_option = add_command("line-facts", _line_facts, "source", "output_table")
    add_option("--partition-by", nargs="+", default=(), metavar="COLUMN")

    add_option = add_command(
        "sales-report", _sales_report, "fact_table", "output_table"
    )
    add_option("--zero-fill", action="store_true", help="read missing measures as 0")

    add_period_options(
        add_command(
            "review-mart", _review_mart, "source", "destination", "--state-lookup"
        )
    )

    add_period_options(add_command("publish", _publish, "source", "destination"))

    add_period_options(add_command("check", _check, "location", "--state-lookup"))

    add_option = add_period_options(
        add_command("refresh", _refresh, "raw_folder", "state_lookup", "target")
    )
    add_option(
        "--restart",
        action="store_true",
        help="redo the finished stages of a stopped run too",
    )

    add_option = add_command(
        "apply-updates", _apply_updates, "source", "updates_table", "target"
    )
    add_option(
        "--batches",
        type=int,
        default=1,
        help="work off the updates in this many batches",
    )

    add_command("status-history", _status_history, "source", "output_table")

    add_option = add_command(
        "stream", _stream, "source", "target", job=list(streaming.JOBS)
    )
    add_option(
        "--interval", help="keep running, with a batch this often, such as '1 minute'"
    )

    add_option = add_command("train", _train, "source", "model_folder")
    add_option(
        "--cutoff",
        type=date.fromisoformat,
        default=DEFAULT_CUTOFF,
        help="default %(default)s",
    )

    add_option = add_command("score", _score, "source", "model_folder", "output_table")
    add_option(
        "--since",
        type=date.fromisoformat,
        required=True,
        help="first purchase day to score",
    )

    add_command(
        "query", _query, "source", "--output-table", name=sorted(get_all_queries())
    )

    add_command("sql", _sql, "warehouse", "statement", "--output-table")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 for failed checks and 2 for a missing input."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartlens").setLevel(logging.INFO)
    spark = build_session()
    try:
        with temporary_scratch(spark):
            return options.run(spark, options) or 0
    except FileNotFoundError as exc:
        logger.error("%s", exc)
        return 2
