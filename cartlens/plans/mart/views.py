"""Spark SQL versions of the staging models, since the catalog only persists views as SQL text.

Each query returns the same rows as the function of the same name in `staging`; a test checks parity.
"""

from __future__ import annotations

from collections.abc import Sequence

from cartlens.functions.labels import NO_REVIEW, SCORE_LABELS, STATE_CODE_PREFIX
from cartlens.functions.parsing import PADDED_INTEGER_PATTERN
from cartlens.sources.schemas import RAW_SCHEMAS
from cartlens.sources.tables import quote_table_identifier, table_path


def _build_cast_sql(source: str, table: str) -> str:
    types = {field.name: field.dataType.simpleString() for field in RAW_SCHEMAS[table]}
    casts = (
        f"try_cast({name} AS {data_type}) AS {name}"
        for name, data_type in types.items()
    )
    return f"(SELECT {', '.join(casts)} FROM {quote_table_identifier(table_path(source, table))})"


def _build_dedupe_sql(subquery: str, partition_by: str, order_by: Sequence[str]) -> str:
    order_clause = ", ".join(f"{name} NULLS LAST" for name in order_by)
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_clause})"
    )
    return f"(SELECT *, {row_number_expr} AS place FROM {subquery}) WHERE place = 1"


def build_staging_sql(source: str) -> dict[str, str]:
    """Build each staging model's SQL query over the raw tables in a source location."""
    customers_sql = _build_cast_sql(source, "customers")
    reviews_sql = _build_cast_sql(source, "order_reviews")
    address_columns = ["customer_zip_code_prefix", "customer_city", "customer_state"]
    review_columns = ["review_score", "review_creation_date", "review_answer_timestamp"]
    score_expr = f"if(review_score RLIKE r'{PADDED_INTEGER_PATTERN}', try_cast(review_score AS bigint), NULL)"
    when_clauses = " ".join(
        f"WHEN {score} THEN '{label}'" for score, label in SCORE_LABELS.items()
    )
    return {
        "stg_orders": f"""
            SELECT DISTINCT order_id, customer_id, order_status,
                date(order_purchase_timestamp) AS order_purchase_date,
                order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                order_delivered_customer_date, order_estimated_delivery_date
            FROM {_build_cast_sql(source, "market_orders")}""",
        "stg_customers": f"""
            SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city,
                '{STATE_CODE_PREFIX}' || customer_state AS customer_state
            FROM {_build_dedupe_sql(customers_sql, "customer_id, customer_unique_id", address_columns)}""",
        "stg_reviews": f"""
            SELECT review_id, order_id, {score_expr} AS review_score,
                CASE {score_expr} {when_clauses} ELSE '{NO_REVIEW}' END AS review_score_desc,
                review_creation_date, review_answer_timestamp
            FROM {_build_dedupe_sql(reviews_sql, "review_id, order_id", review_columns)}""",
    }
