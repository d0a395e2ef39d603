"""Approximate aggregations using mergeable sketches, which shuffle summaries instead of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
)

from cartlens.functions.labels import explode_with_all_label
from cartlens.functions.sketches import distinct_sketch
from cartlens.operators.cleaning import union_all
from cartlens.operators.quantiles import SKETCH_ACCURACY
from cartlens.operators.ranking import heavy_hitters
from cartlens.plans.entities import product_categories, with_buyer, with_category
from cartlens.plans.sales.report import expand_report_frequencies, select_observations


def approx_distinct_buyers(
    facts: DataFrame, customers: DataFrame, orders: DataFrame
) -> DataFrame:
    """Estimate distinct buyer counts per week and month, overall and by category.

    HLL sketches are built once per category and week, then merged for months and totals. The
    raw `orders` are used only to detect hot customer keys.
    """
    lines = select_observations(facts).dropna(subset=["category", "observation_week"])
    weekly_sketches = (
        with_buyer(lines, customers, orders)
        .groupBy("category", "observation_week")
        .agg(distinct_sketch("customer_unique_id").alias("buyers"))
        .withColumn("category", explode_with_all_label("category"))
    )
    return (
        expand_report_frequencies(weekly_sketches)
        .groupBy("period_end_date", "frequency", "category")
        .agg(hll_sketch_estimate(hll_union_agg("buyers")).alias("buyer_estimate"))
    )


def approx_price_quantiles(
    items: DataFrame,
    products: DataFrame,
    category_names: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate price and freight percentiles over all raw order lines, overall and by category."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = [
        struct(
            lit(measure).alias("measure"),
            count(measure).alias("value_count"),
            percentile_approx(measure, probabilities, SKETCH_ACCURACY).alias(
                "estimates"
            ),
        )
        for measure in ("price", "freight_value")
    ]
    estimates_by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        with_category(
            items, product_categories(products, category_names), raw_items=items
        )
        .withColumn("category", explode_with_all_label("category"))
        .groupBy("category")
        .agg(array(*summaries).alias("summaries"))
        .select("category", inline("summaries"))
        .select("*", explode(estimates_by_percentile).alias("percentile", "estimate"))
        .select("category", "measure", "percentile", "value_count", "estimate")
    )


def approx_best_sellers(items: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Estimate which sellers and products account for at least `min_share` of all order lines."""
    return union_all(
        heavy_hitters(items, f"{dimension}_id", min_share)
        .toDF("entity_id", "line_estimate", "total_lines")
        .select(lit(dimension).alias("dimension"), "*")
        for dimension in ("seller", "product")
    )
