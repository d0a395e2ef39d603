"""Labels, codes and keys shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    explode,
    lit,
    map_from_arrays,
    md5,
    try_element_at,
    when,
)

from cartlens.functions import ColumnOrName, as_column

# Report placeholders for a rolled-up dimension and for a missing value.
ALL = "All"
UNKNOWN = "N/A"

# Rating scale labels, and the fallback for out-of-range scores.
SCORE_LABELS = {
    1: "Very Dissatisfied",
    2: "Dissatisfied",
    3: "Neutral",
    4: "Satisfied",
    5: "Very Satisfied",
}
NO_REVIEW = "no review"
MAX_LOW_SCORE = 2

# Delivery delay bucket labels used by dashboards.
ON_TIME = "ahead of time delivery"
SHORT_DELAY = "delay 1-6 days"
LONG_DELAY = "delay >= 7 days"

# ISO 3166-2 prefix of the marketplace's state codes.
STATE_CODE_PREFIX = "BR-"

_NULL_KEY_PART = "<null>"


def fill_unknown(label: ColumnOrName) -> Column:
    """Replace a null label with 'N/A'."""
    return coalesce(label, lit(UNKNOWN))


def explode_with_all_label(label: ColumnOrName) -> Column:
    """Explode each row into one for its own label and one for the 'All' rollup."""
    return explode(array_distinct(array(label, lit(ALL))))


def label_review_score(score: ColumnOrName) -> Column:
    """Map a score from 1 to 5 to its label, and anything else, including null, to 'no review'."""
    number = as_column(score).try_cast("long")
    labels = map_from_arrays(lit(list(SCORE_LABELS)), lit(list(SCORE_LABELS.values())))
    return coalesce(
        try_element_at(labels.cast("map<long,string>"), number), lit(NO_REVIEW)
    )


def is_low_score(score: ColumnOrName) -> Column:
    """Return whether a valid review score indicates a dissatisfied customer."""
    return as_column(score) <= MAX_LOW_SCORE


def bucket_delivery_delay(days: ColumnOrName) -> Column:
    """Map a delivery delay in days to its bucket label.

    The boundaries match existing reports rather than the label text: exactly seven days is a
    short delay, and a null delay is a long one.
    """
    days = as_column(days)
    return when(days <= 0, ON_TIME).when(days <= 7, SHORT_DELAY).otherwise(LONG_DELAY)


def add_code_prefix(code: ColumnOrName, prefix: str = STATE_CODE_PREFIX) -> Column:
    """Prefix a two-letter state code to form its lookup key, preserving nulls."""
    return concat(lit(prefix), code)


def surrogate_key(*columns: ColumnOrName) -> Column:
    """Build a deterministic key: the MD5 of the '-'-joined values, with a sentinel for nulls."""
    parts = [
        coalesce(as_column(col).cast("string"), lit(_NULL_KEY_PART)) for col in columns
    ]
    return md5(concat_ws("-", *parts))
