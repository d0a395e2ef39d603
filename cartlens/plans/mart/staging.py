"""Staging models that deduplicate raw tables and cast columns to their expected types."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartlens.functions.dates import purchase_date
from cartlens.functions.labels import label_review_score, add_code_prefix
from cartlens.functions.parsing import parse_score
from cartlens.operators.cleaning import (
    dedupe_by_key,
    drop_duplicate_rows,
    safe_cast_columns,
)
from cartlens.sources.schemas import EXPORT_SCHEMAS, ORDERS

_REVIEW_TIMESTAMP_COLUMNS = ("review_creation_date", "review_answer_timestamp")


def stg_orders(orders: DataFrame) -> DataFrame:
    """Drop exact duplicates and add the purchase date. Distinct versions of an order are kept."""
    deduped = drop_duplicate_rows(orders.select(ORDERS.names))
    typed = safe_cast_columns(deduped, {field.name: field.dataType for field in ORDERS})
    leading_columns = ["order_id", "customer_id", "order_status"]
    timestamp_columns = [name for name in ORDERS.names if name not in leading_columns]
    return typed.select(
        *leading_columns,
        purchase_date().alias("order_purchase_date"),
        *timestamp_columns,
    )


def stg_customers(customers: DataFrame) -> DataFrame:
    """Deduplicate by (customer_id, customer_unique_id) and prefix states to match `dim_states`."""
    columns = EXPORT_SCHEMAS["customers"].names
    deduped = dedupe_by_key(
        customers.select(columns), ["customer_id", "customer_unique_id"]
    )
    typed = safe_cast_columns(deduped, dict.fromkeys(columns, "string"))
    return typed.withColumn("customer_state", add_code_prefix("customer_state"))


def stg_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate by (review_id, order_id), parse the score and add its label.

    Non-integer scores become null. Integers outside the rating scale are kept so that the
    quality checks can report them.
    """
    key_columns = ["review_id", "order_id"]
    deduped = dedupe_by_key(
        reviews.select(*key_columns, "review_score", *_REVIEW_TIMESTAMP_COLUMNS),
        key_columns,
    )
    types = dict.fromkeys(key_columns, "string") | dict.fromkeys(
        _REVIEW_TIMESTAMP_COLUMNS, "timestamp_ntz"
    )
    typed = safe_cast_columns(deduped, types).withColumn(
        "review_score", parse_score("review_score")
    )
    score_label = label_review_score("review_score").alias("review_score_desc")
    return typed.select(
        *key_columns, "review_score", score_label, *_REVIEW_TIMESTAMP_COLUMNS
    )
