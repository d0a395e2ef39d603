"""Data quality checks for the mart, and queries that return their violations.

The queries take a mapping of model name to DataFrame.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cartlens.functions.labels import SCORE_LABELS
from cartlens.operators import checks
from cartlens.operators.checks import Check, RowCheck, Severity, Tables
from cartlens.operators.cleaning import union_all


class ForeignKey(NamedTuple):
    """A foreign key constraint from a model's column to a column of its parent model."""

    model: str
    column: str
    parent: str
    parent_column: str
    severity: Severity

    def dead_ends(self, models: Tables) -> DataFrame:
        """Return each `key_value` with no match in the parent model, and its `row_count`."""
        child = models[self.model]
        parent = models[self.parent]
        return checks.find_unmatched_keys(
            child, self.column, parent, self.parent_column
        )

    def as_check(self) -> Check:
        """Build a check that counts one failure per row with an unmatched foreign key."""
        name = f"{self.model}.{self.column}.relationship"
        return Check(name, self.severity, self.dead_ends, weight="row_count")


# `customer_state` is not unique across customers, so its check always warns. It is retained
# because report consumers expect to see it.
UNIQUE_COLUMNS = (
    ("stg_reviews", "review_id"),
    ("stg_orders", "order_id"),
    ("stg_customers", "customer_unique_id"),
    ("stg_customers", "customer_state"),
)
REQUIRED_COLUMNS = (
    *UNIQUE_COLUMNS,
    ("stg_reviews", "review_score"),
    ("stg_orders", "customer_id"),
)
_REVIEW_ORDER_FOREIGN_KEY = ForeignKey(
    "stg_reviews", "order_id", "stg_orders", "order_id", "error"
)
FOREIGN_KEYS = (
    _REVIEW_ORDER_FOREIGN_KEY,
    ForeignKey("stg_orders", "customer_id", "stg_customers", "customer_id", "error"),
    ForeignKey("stg_customers", "customer_state", "dim_states", "iso_code", "warn"),
)

_TIME_ORDER_COLUMNS = ("order_purchase_timestamp", "order_delivered_customer_date")

# The two columns that identify a failing row in each model.
_ROW_ID_COLUMNS = {
    "stg_reviews": ("review_id", "order_id"),
    "stg_orders": ("order_id", "customer_id"),
    "stg_customers": ("customer_id", "customer_unique_id"),
}


def _label_violations(model: str, column: str, violations: DataFrame) -> DataFrame:
    return violations.select(
        lit(model).alias("model"), lit(column).alias("column_name"), "*"
    )


def repeated_keys(models: Tables) -> DataFrame:
    """Return duplicate values in columns that should be unique."""
    return union_all(
        _label_violations(model, column, checks.check_unique(models[model], column))
        for model, column in UNIQUE_COLUMNS
    )


def find_missing_values(models: Tables) -> DataFrame:
    """Return one row per null value in a required column of a staging model."""

    def find_null_rows(model: str, column: str) -> DataFrame:
        null_rows = checks.check_not_null(models[model], column).select(
            *_ROW_ID_COLUMNS[model]
        )
        return _label_violations(model, column, null_rows.toDF("row_id", "related_id"))

    return union_all(
        find_null_rows(model, column) for model, column in REQUIRED_COLUMNS
    )


def find_foreign_key_violations(models: Tables) -> DataFrame:
    """Return foreign key values with no parent row, and the row count for each."""
    return union_all(
        _label_violations(fk.model, fk.column, fk.dead_ends(models))
        for fk in FOREIGN_KEYS
    )


def find_invalid_scores(models: Tables) -> DataFrame:
    """Return reviews with a numeric score outside the rating scale."""
    violations = checks.check_accepted_values(
        models["stg_reviews"], "review_score", list(SCORE_LABELS)
    )
    return violations.select("review_id", "order_id", "review_score")


def orphan_reviews(models: Tables) -> DataFrame:
    """Return reviews with no matching order, including those with a null `order_id`."""
    reviews = models["stg_reviews"].select("review_id", "order_id")
    return checks.check_no_orphans(
        reviews, "order_id", models["stg_orders"], "order_id"
    )


def delivered_before_purchase(models: Tables) -> DataFrame:
    """Return orders whose delivery timestamp precedes their purchase timestamp."""
    violations = checks.check_time_order(models["stg_orders"], *_TIME_ORDER_COLUMNS)
    return violations.select("order_id", *_TIME_ORDER_COLUMNS)


def _count_orphan_reviews(models: Tables) -> DataFrame:
    """Return `orphan_reviews` as counts, so Spark can reuse the relationship check's shuffles."""
    null_key_reviews = checks.check_not_null(models["stg_reviews"], "order_id")
    unmatched_keys = _REVIEW_ORDER_FOREIGN_KEY.dead_ends(models)
    return union_all(
        [unmatched_keys, null_key_reviews.select(lit(1).alias("row_count"))]
    )


def _check_satisfaction_not_empty(models: Tables) -> DataFrame:
    return checks.check_not_empty(models["fct_orders_reviews"])


def _make_unique_check(model: str, column: str) -> Check:
    name = f"{model}.{column}.unique"
    return Check(
        name, "warn", lambda models: checks.check_unique(models[model], column)
    )


def _make_not_null_check(model: str, column: str) -> RowCheck:
    return RowCheck(
        f"{model}.{column}.not_null", "warn", model, partial(checks.is_missing, column)
    )


MART_CHECKS = (
    *[_make_unique_check(*model_column) for model_column in UNIQUE_COLUMNS],
    *[_make_not_null_check(*model_column) for model_column in REQUIRED_COLUMNS],
    *[fk.as_check() for fk in FOREIGN_KEYS],
    RowCheck(
        "stg_reviews.review_score.accepted_values",
        "warn",
        "stg_reviews",
        partial(checks.is_unaccepted, "review_score", list(SCORE_LABELS)),
    ),
    Check(
        "stg_reviews.order_id.no_orphan",
        "error",
        _count_orphan_reviews,
        weight="row_count",
    ),
    RowCheck(
        "stg_orders.order_delivered_customer_date.after_purchase",
        "error",
        "stg_orders",
        partial(checks.is_out_of_order, *_TIME_ORDER_COLUMNS),
    ),
    Check("fct_orders_reviews.all.not_empty", "error", _check_satisfaction_not_empty),
)
