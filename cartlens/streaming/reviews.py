"""Streaming jobs for order reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    make_dt_interval,
    pmod,
    unix_date,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from cartlens.functions.dates import delay_days
from cartlens.functions.labels import is_low_score
from cartlens.functions.parsing import is_clean_score
from cartlens.plans.entities import filter_status
from cartlens.streaming.runtime import StreamTarget, deduplicate_stream

DELIVERY_REVIEWS = "delivery_reviews"
REVIEW_SCORE_TREND = "review_score_trend"

# Spark aligns windows to 1970-01-01, a Thursday.
_SUNDAY_WINDOW_OFFSET = "3 days"


def _clean_reviews(reviews: DataFrame) -> DataFrame:
    """Return deduplicated reviews that have an answer timestamp and a valid score."""
    is_valid = (
        is_clean_score("review_score") & col("review_answer_timestamp").isNotNull()
    )
    return deduplicate_stream(
        reviews.filter(is_valid).select(
            "order_id",
            "review_id",
            col("review_answer_timestamp").alias("answered_at"),
            col("review_score").try_cast("long").alias("review_score"),
        )
    )


def _extract_deliveries(updates: DataFrame) -> DataFrame:
    """Return deduplicated delivery events that have a delivery timestamp."""
    return deduplicate_stream(
        filter_status(updates)
        .filter("NOT is_deleted AND order_delivered_customer_date IS NOT NULL")
        .select(
            "order_id", "order_delivered_customer_date", "order_estimated_delivery_date"
        )
        .toDF("order_id", "delivered_at", "promised")
    )


def start_delivery_reviews(
    target: StreamTarget,
    updates: DataFrame,
    reviews: DataFrame,
    within_days: int = 30,
    num_salts: int = 4,
) -> list[StreamingQuery]:
    """Start a stream-stream join of reviews to deliveries, which may arrive in either order.

    The join key includes the review's time bucket, which is `within_days` wide. Each delivery is
    replicated to its own bucket and the next, so rows far apart in time are never compared.

    Hot keys are not known in advance, so each side hashes its rows into `num_salts` salt values
    and replicates them across all salts of the other side. Each state key then holds only one
    salt's share of an order's rows, at the cost of `num_salts` times the state. `num_salts` must
    not change across restarts.
    """

    def time_bucket(time_col: str) -> Column:
        return floor(unix_date(col(time_col).cast("date")) / within_days)

    def add_salts(df: DataFrame, hashed_col: str, exploded_col: str) -> DataFrame:
        salted = df.withColumn(hashed_col, pmod(F.hash(*df.columns), lit(num_salts)))
        return salted.withColumn(exploded_col, explode(lit(list(range(num_salts)))))

    salt_cols = ["delivery_salt", "answer_salt"]
    delivered_at = col("delivered_at")
    answered_at = col("answered_at")
    delivery_buckets = array(
        time_bucket("delivered_at"), time_bucket("delivered_at") + 1
    )
    salted_deliveries = add_salts(_extract_deliveries(updates), *salt_cols).withColumn(
        "span", explode(delivery_buckets)
    )
    salted_reviews = add_salts(_clean_reviews(reviews), *salt_cols[::-1]).withColumn(
        "span", time_bucket("answered_at")
    )
    review_cutoff = delivered_at + make_dt_interval(lit(within_days))
    joined = (
        salted_deliveries.join(salted_reviews, ["order_id", "span", *salt_cols])
        .filter(answered_at.between(delivered_at, review_cutoff))
        .select(
            "order_id",
            "review_id",
            delivered_at,
            answered_at,
            "review_score",
            delay_days("promised", delivered_at).alias("delay_days"),
        )
    )
    return [
        target.append(DELIVERY_REVIEWS, joined, lambda batch: {DELIVERY_REVIEWS: batch})
    ]


def start_review_score_trend(
    target: StreamTarget, reviews: DataFrame
) -> list[StreamingQuery]:
    """Aggregate review scores over four-week sliding windows that start every Sunday."""
    windowed_scores = (
        _clean_reviews(reviews)
        .groupBy(window("answered_at", "28 days", "7 days", _SUNDAY_WINDOW_OFFSET))
        .agg(
            count("*").alias("review_count"),
            count_if(is_low_score("review_score")).alias("low_count"),
            avg("review_score").alias("avg_review_score"),
        )
        .select(
            col("window.start").cast("date").alias("window_start"),
            col("window.end").cast("date").alias("window_end"),
            "review_count",
            "low_count",
            "avg_review_score",
        )
    )
    return [target.keep_current(REVIEW_SCORE_TREND, windowed_scores)]
