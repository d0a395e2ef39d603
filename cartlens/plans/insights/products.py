"""Product ABC classification and market basket analysis."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    desc,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from cartlens.functions.money import cents_or_zero, from_cents
from cartlens.operators.baskets import (
    Baskets,
    count_neighbours,
    pagerank,
    find_repeated_pairs,
)
from cartlens.operators.joins import skew_join
from cartlens.operators.layout import KeyLayout
from cartlens.operators.running import cumulative_ranking
from cartlens.plans.entities import (
    delivered_orders,
    join_distinct_lines,
    product_categories,
)
from cartlens.sources.scratch import snapshot


def product_abc_classes(
    orders: DataFrame, items: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by revenue and classify each by the revenue share of those ranked above it."""
    revenues = (
        join_distinct_lines(
            delivered_orders(orders), items.filter("product_id IS NOT NULL")
        )
        .groupBy("product_id")
        .agg(F.sum(cents_or_zero("price")).alias("cents"))
        .filter("cents > 0")
    )

    def is_prior_share_below(percent: int) -> Column:
        prior_cents = (col("running_cents") - col("cents")).cast("decimal(20,0)")
        return prior_cents * 100 < col("total_cents").cast("decimal(20,0)") * percent

    abc_class = (
        when(is_prior_share_below(a_percent), "A")
        .when(is_prior_share_below(b_percent), "B")
        .otherwise("C")
    )
    return cumulative_ranking(revenues, [desc("cents"), "product_id"], "cents").select(
        "product_id",
        from_cents("cents").alias("revenue"),
        col("rank").alias("revenue_rank"),
        try_divide("running_cents", "total_cents").alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def products_bought_together(items: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with confidence and lift."""
    baskets = Baskets.of(items, "order_id", "product_id")
    products = baskets.items.select("item", struct("name", "basket_count"))
    pairs = find_repeated_pairs(baskets)
    for side in ("one", "other"):
        pairs = skew_join(pairs, products.toDF(side, f"{side}_product"), side)
    product_a = least("one_product", "other_product")
    product_b = greatest("one_product", "other_product")
    confidence = col("shared") / product_a["basket_count"]
    return pairs.select(
        product_a["name"].alias("product_a"),
        product_b["name"].alias("product_b"),
        col("shared").alias("pair_orders"),
        product_a["basket_count"].alias("orders_a"),
        product_b["basket_count"].alias("orders_b"),
        confidence.alias("confidence"),
        (confidence * baskets.count / product_b["basket_count"]).alias("lift"),
    )


def product_pagerank(
    items: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the co-purchase graph to identify the most central products."""
    baskets = Baskets.of(items, "order_id", "product_id")
    scores = skew_join(
        count_neighbours(baskets), pagerank(baskets, iterations, damping), "item"
    )
    return scores.select(col("name").alias("product_id"), "neighbour_count", "score")


def frequent_category_sets(
    items: DataFrame,
    products: DataFrame,
    category_names: DataFrame,
    min_orders: int = 5,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Mine frequent category itemsets with parallel FP-growth.

    Each basket holds distinct categories, so its size is bounded by the number of categories.
    """
    categories = product_categories(products, category_names)
    lines = items.select("order_id", "product_id").dropna()
    baskets = snapshot(
        KeyLayout.measure("product_id", lines)
        .join(lines, categories)
        .groupBy("order_id")
        .agg(collect_set("category").alias("items"))
        .select("items")
    )
    basket_count = baskets.count()
    min_count = max(min_orders, math.ceil(basket_count * min_support))
    if min_count > basket_count:
        itemsets = baskets.limit(0).withColumn("freq", lit(0).cast("long"))
    else:
        # FP-growth rounds its minimum count up; subtract 0.5 to guard against floating-point error.
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / basket_count)
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.select(
        array_join(sort_array("items"), "|").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("order_count"),
        try_divide("freq", lit(basket_count)).alias("support"),
    )
