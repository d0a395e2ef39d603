"""Streaming jobs for order lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from cartlens.functions.dates import sales_week
from cartlens.functions.money import cents_or_zero, from_cents, line_cents
from cartlens.operators.layout import salted_join
from cartlens.plans.entities import (
    get_dated_delivered_orders,
    product_categories,
    with_category,
)
from cartlens.session import map_concurrently
from cartlens.sources import csv_files
from cartlens.sources.schemas import EXPORT_SCHEMAS
from cartlens.streaming.runtime import MAX_BATCH_BYTES, StreamTarget, deduplicate_stream

WEEKLY_SALES = "weekly_category_sales"

_GROUP_KEYS = ("week_end_date", "category")
_SUM_COLUMNS = ("line_count", "freight_cents", "total_cents")


def start_csv_ingest(
    target: StreamTarget,
    folder: str,
    table: str = "order_items",
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> list[StreamingQuery]:
    """Append each CSV file that lands in `folder` to a raw table, exactly once.

    Malformed records go to the table `<table>_rejected`. An invalid header fails the job before
    its micro-batch is written; once the file is corrected, a restart loads that batch.
    """
    schema = EXPORT_SCHEMAS[table]
    read_options = {"maxBytesPerTrigger": str(max_batch_bytes)}
    stage_headers = partial(target.stash, f"{table}/headers")

    def route_records(batch: DataFrame) -> dict[str, DataFrame]:
        records = csv_files.validate_headers(batch, folder, stage_headers)
        return {
            table: csv_files.parse_valid_records(records, schema, csv_files.FILE_ID),
            f"{table}_rejected": csv_files.get_rejected_records(records),
        }

    csv_stream = csv_files.scan_csv(
        target.spark, folder, schema.names, streaming=True, **read_options
    )
    return [target.append(f"{table}_ingest", csv_stream, route_records, cache=True)]


def _aggregate_totals(df: DataFrame) -> DataFrame:
    return df.groupBy(*_GROUP_KEYS).agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
    )


def _convert_cents_to_amounts(totals: DataFrame) -> DataFrame:
    return totals.select(
        *_GROUP_KEYS,
        "line_count",
        from_cents("freight_cents").alias("total_transport_price"),
        from_cents("total_cents").alias("total_value"),
    )


def start_weekly_sales(
    target: StreamTarget,
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    category_names: DataFrame,
) -> list[StreamingQuery]:
    """Incrementally aggregate weekly sales per category from the `items` stream.

    The other tables are static. They are reduced to two narrow lookup tables once at startup rather
    than in every micro-batch. Each batch's new order lines are added to the running totals.
    """
    lookups = {
        "order_weeks": get_dated_delivered_orders(orders).select(
            "order_id", sales_week().alias("week_end_date")
        ),
        "product_categories": product_categories(products, category_names),
    }
    order_weeks, categories = map_concurrently(
        target.spark,
        lambda name: target.stash(f"{WEEKLY_SALES}/{name}", lookups[name]),
        lookups,
    )
    new_lines = deduplicate_stream(items).select(
        "order_id",
        "product_id",
        lit(1).alias("line_count"),
        cents_or_zero("freight_value").alias("freight_cents"),
        line_cents().alias("total_cents"),
    )

    def aggregate_batch(lines: DataFrame) -> DataFrame:
        return _aggregate_totals(
            with_category(
                salted_join(lines, order_weeks, "order_id"), categories, lines
            )
        )

    def merge_totals(running_totals: DataFrame, batch_totals: DataFrame) -> DataFrame:
        return _aggregate_totals(running_totals.unionByName(batch_totals))

    return [
        target.accumulate(
            WEEKLY_SALES,
            new_lines,
            merge_totals,
            _convert_cents_to_amounts,
            aggregate_batch,
        )
    ]
