"""Sentiment classification and topic modeling on the full text of review comments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    lit,
    log,
    monotonically_increasing_id,
    sqrt,
    try_divide,
)

from cartlens.functions.dates import delay_days, month_end
from cartlens.functions.labels import bucket_delivery_delay, is_low_score, fill_unknown
from cartlens.functions.parsing import is_clean_score
from cartlens.functions.text import distinct_terms
from cartlens.learning import DEFAULT_CUTOFF
from cartlens.learning.themes import NO_THEME, fit_themes
from cartlens.operators.cleaning import dedupe_by_key
from cartlens.operators.layout import salted_join
from cartlens.plans.entities import delivered_orders
from cartlens.plans.insights.satisfaction import complaint_terms
from cartlens.sources.scratch import snapshot

_REVIEW_KEY = ("review_id", "order_id")
_MESSAGE_COLUMN = "review_comment_message"
_NEUTRAL_SCORE = "3"

# Per-term pseudo-count that smooths rare terms toward the overall negative rate.
_PRIOR_REVIEWS = 10
# Log-odds are summed as scaled integers so that results do not depend on summation order.
_LOGIT_SCALE = 10**9

# Minimum lift and z-score for a term to count as associated with low scores.
_MIN_LIFT = 1.25
_MIN_Z_SCORE = 3.5


def _prepare_comments(reviews: DataFrame) -> DataFrame:
    """Tokenize reviews that have a message and a valid score, deduplicated by review and order."""
    valid = reviews.filter(
        is_clean_score("review_score") & col(_MESSAGE_COLUMN).isNotNull()
    )
    comments = valid.select(
        *_REVIEW_KEY, "review_score", "review_creation_date", _MESSAGE_COLUMN
    )
    return dedupe_by_key(comments, _REVIEW_KEY).select(
        *_REVIEW_KEY,
        col("review_creation_date").cast("date").alias("created"),
        is_low_score(col("review_score").try_cast("int")).alias("is_negative"),
        distinct_terms(_MESSAGE_COLUMN).alias("terms"),
    )


def review_text_sentiment(
    reviews: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability of a low score for each comment created on or after `cutoff`.

    Uses naive Bayes, with per-term log-odds learned from comments before the cutoff. The term
    weights are joined as a DataFrame, so there is no limit on vocabulary size.
    """
    non_neutral = reviews.filter(col("review_score") != _NEUTRAL_SCORE)
    comments = snapshot(
        _prepare_comments(
            non_neutral.dropna(subset=[*_REVIEW_KEY, "review_creation_date"])
        )
    )
    training = comments.filter(col("created") < cutoff)
    neg_count = count_if("is_negative")
    pos_count = count_if(~col("is_negative"))
    neg_total, pos_total = training.agg(neg_count + 1, pos_count + 1).first()
    prior = neg_total / (neg_total + pos_total)
    prior_odds = neg_total / pos_total

    term_odds = (neg_count + _PRIOR_REVIEWS * prior) / (
        pos_count + _PRIOR_REVIEWS * (1 - prior)
    )
    weights = (
        training.select("is_negative", explode("terms").alias("term"))
        .groupBy("term")
        .agg((log(term_odds / prior_odds) * _LOGIT_SCALE).cast("long").alias("weight"))
    )
    terms = comments.filter(col("created") >= cutoff).withColumn(
        "term", explode_outer("terms")
    )
    log_likelihood_ratio = coalesce(F.sum("weight"), lit(0)) / _LOGIT_SCALE
    return (
        salted_join(terms, weights, "term", "left")
        .groupBy(*_REVIEW_KEY, "is_negative")
        .agg(
            (1 / (1 + exp(-log_likelihood_ratio) / prior_odds)).alias(
                "negative_probability"
            )
        )
    )


def complaint_topics(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Cluster negative review comments into themes and compute each theme's share.

    Shares are per review month and delivery delay bucket, which is 'N/A' for undelivered orders.
    Themes are fitted on all terms significantly associated with low scores, which filters out
    stop words in any language. Comments with no such terms are assigned theme 0.
    """
    expected = try_divide("low_count", "lift")
    is_significant = col("low_count") - expected >= _MIN_Z_SCORE * sqrt(expected)
    vocabulary = complaint_terms(reviews).filter(
        (col("lift") >= _MIN_LIFT) & is_significant
    )
    negative = _prepare_comments(reviews).filter("is_negative")
    complaints = snapshot(negative.withColumn("text", monotonically_increasing_id()))
    terms = complaints.select("text", explode("terms").alias("term"))
    terms = snapshot(salted_join(terms, vocabulary.select("term"), "term", "left_semi"))
    model = fit_themes(terms)

    delay_bucket = bucket_delivery_delay(delay_days()).alias("delivery_status")
    delivery_statuses = delivered_orders(orders).select("order_id", delay_bucket)
    with_theme = complaints.join(model.assign(terms), "text", "left").fillna(
        {"theme_id": NO_THEME}
    )
    partition_cols = ["month_end_date", "delivery_status"]
    share = col("review_count") / F.sum("review_count").over(
        Window.partitionBy(*partition_cols)
    )
    return (
        salted_join(with_theme, delivery_statuses, "order_id", "left", complaints)
        .groupBy(
            month_end("created").alias("month_end_date"),
            fill_unknown("delivery_status").alias("delivery_status"),
            "theme_id",
        )
        .agg(count("*").alias("review_count"))
        .join(model.descriptions(), "theme_id", "left")
        .select(
            *partition_cols,
            "theme_id",
            "theme_terms",
            "review_count",
            share.alias("share"),
        )
    )
