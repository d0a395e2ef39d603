"""Item co-occurrence operators for market basket analysis.

Generating all item pairs is quadratic in basket size, so each operator avoids it for large baskets.
The remaining pair generation is distributed across tasks with block joins, and all results are
exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count_if,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sqrt,
    struct,
    xxhash64,
    zeroifnull,
)

from cartlens.operators.cleaning import union_all
from cartlens.operators.joins import skew_join
from cartlens.operators.layout import KeyLayout, block_join, salted_join
from cartlens.sources.scratch import make_iteration_checkpointer, snapshot

_BASKET_PAIR_KEY = ["first", "second"]


@dataclass(frozen=True)
class Baskets:
    """Baskets and items indexed by numeric surrogate keys, which are cheaper to shuffle.

    - `rows`: each distinct `basket_name` and item `name`, with the basket's ID and `size`.
    - `items`: each `name` with its ID (`item`), `basket_count`, `home` (the largest basket that
      contains it) and `strength` (its total co-occurrence count across all baskets).
    - `members`: each `item` in a `basket` of two or more, with the basket `size` and item stats.
    """

    rows: DataFrame
    items: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, df: DataFrame, basket_col: str, item_col: str) -> Baskets:
        """Index the distinct (`basket_col`, `item_col`) pairs, ignoring pairs with a null."""
        pairs = df.select(basket_col, item_col).toDF("basket_name", "name").dropna()
        layout = KeyLayout.measure("basket_name", pairs)
        indexed = layout.distinct(pairs).withColumn(
            "row", monotonically_increasing_id()
        )
        indexed = indexed if layout.is_even else snapshot(indexed)
        rows = snapshot(
            layout.with_totals(indexed, size=F.count("*"), basket=F.min("row"))
        )
        items = snapshot(
            rows.groupBy("name").agg(
                F.min("row").alias("item"),
                F.count("*").alias("basket_count"),
                F.max(struct("size", "basket")).alias("home"),
                F.sum(col("size") - 1).alias("strength"),
            )
        )
        multi_item_rows = salted_join(rows.filter("size > 1"), items, "name")
        members = snapshot(multi_item_rows.drop("name", "basket_name", "row"))
        return cls(rows, items, members)

    @property
    def count(self) -> Column:
        """The number of baskets, as a scalar subquery."""
        return self.rows.agg(count_if(col("row") == col("basket"))).scalar()


def _find_pairs_by_prefix_filter(members: DataFrame) -> DataFrame:
    """Find the repeated pairs in which at least one item is not flagged `by_baskets`.

    Uses prefix filtering (Chaudhuri et al., 2006). A repeated pair shares at least two baskets, and
    only one can be an item's largest (`home`). Candidates are therefore generated from its other
    baskets, and a single lookup checks whether the pair also co-occurs in the largest.
    """
    prefix_rows = members.filter("NOT by_baskets AND basket != home.basket").select(
        "basket", col("item").alias("one"), col("home.basket").alias("home")
    )
    other_items = members.select("basket", col("item").alias("other"), "by_baskets")
    candidate_pairs = (
        block_join(prefix_rows, other_items, ["basket"])
        .filter("one < other OR by_baskets")
        .groupBy("one", "other", col("home").alias("basket"))
        .count()
    )
    membership_lookup = other_items.select("basket", "other", lit(1).alias("at_home"))
    return (
        skew_join(candidate_pairs, membership_lookup, ["basket", "other"], "left")
        .select(
            least("one", "other").alias("one"),
            greatest("one", "other").alias("other"),
            (col("count") + zeroifnull("at_home")).alias("shared"),
        )
        .filter("shared > 1")
    )


def _build_basket_pairs(candidates: DataFrame) -> DataFrame:
    """Return (`first`, `second`) basket pairs for items with under `reach` matches on them."""
    sides = (candidates.withColumnRenamed("basket", side) for side in _BASKET_PAIR_KEY)
    basket_pairs = snapshot(
        block_join(*sides, ["item", "reach"]).filter("first < second")
    )
    eligible_items = (
        skew_join(
            basket_pairs,
            basket_pairs.groupBy(*_BASKET_PAIR_KEY).count(),
            _BASKET_PAIR_KEY,
        )
        .groupBy("item", "reach")
        .agg(F.sum("count").alias("met"))
        .filter("met < reach")
    )
    return snapshot(
        skew_join(basket_pairs, eligible_items, "item", "left_semi").drop("reach")
    )


def find_repeated_pairs(baskets: Baskets, size_threshold: int = 64) -> DataFrame:
    """Return item ID pairs (`one` < `other`) in at least two baskets, with their `shared` count.

    By default, an item is joined to the other items in all but its largest basket. If those baskets
    average more than `size_threshold` items, it is joined on basket pairs instead when that is
    cheaper. Only items that share both baskets then match, so every match belongs in the result.
    """
    basket_count = col("basket_count")
    fanout = col("strength") - col("home.size") + 1
    members = baskets.members.filter(fanout > 0)
    is_high_fanout = fanout > (basket_count - 1) * greatest(
        basket_count / 2, lit(size_threshold)
    )
    candidates = members.filter(is_high_fanout).select(
        "item", fanout.alias("reach"), "basket"
    )
    if candidates.isEmpty():
        return _find_pairs_by_prefix_filter(
            members.withColumn("by_baskets", lit(False))
        )

    basket_pairs = _build_basket_pairs(candidates)
    sides = (basket_pairs.withColumnRenamed("item", side) for side in ("one", "other"))
    # Two items that share `s` baskets match on `s * (s - 1) / 2` basket pairs. Solve for `s`.
    shared_count = (
        F.round((1 + sqrt(1 + 8 * F.count("*"))) / 2).cast("long").alias("shared")
    )
    item_pairs = (
        block_join(*sides, _BASKET_PAIR_KEY)
        .filter("one < other")
        .groupBy("one", "other")
        .agg(shared_count)
    )
    strategy_flags = basket_pairs.select(
        "item", lit(True).alias("by_baskets")
    ).distinct()
    flagged_members = snapshot(
        skew_join(members, strategy_flags, "item", "left").fillna(False)
    )
    return item_pairs.unionByName(_find_pairs_by_prefix_filter(flagged_members))


def _meetings(members: DataFrame) -> DataFrame:
    """Self-join (basket, member) rows on basket and return the distinct (`one`, `other`) pairs."""
    left = members.toDF("basket", "one")
    right = members.toDF("basket", "other")
    return block_join(left, right, ["basket"]).drop("basket").distinct()


def count_neighbours(baskets: Baskets, size_threshold: int = 64) -> DataFrame:
    """Count distinct co-occurring items as `neighbour_count`, omitting items that have none.

    Only baskets of up to `size_threshold` items are expanded into item pairs. Items in the same set
    of larger baskets form an equivalence class. Classes are paired instead of their items and
    weighted by class size.
    """
    small_baskets = baskets.members.filter(col("size") <= size_threshold).select(
        "basket", "item"
    )
    large_baskets = baskets.members.filter(col("size") > size_threshold).select(
        "basket", "item"
    )
    fingerprint = [bit_xor(xxhash64("basket", lit(seed))).alias(seed) for seed in "ab"]
    classes = snapshot(
        large_baskets.groupBy("item").agg(struct(*fingerprint).alias("class"))
    )
    class_members = (
        skew_join(large_baskets, classes, "item").select("basket", "class").distinct()
    )
    class_pairs = snapshot(
        _meetings(snapshot(class_members)).toDF("one_class", "other_class")
    )

    class_sizes = classes.groupBy(col("class").alias("other_class")).count()
    class_neighbour_counts = (
        skew_join(class_pairs, class_sizes, "other_class")
        .groupBy(col("one_class").alias("class"))
        .agg((F.sum("count") - 1).alias("met"))
    )
    item_pairs = _meetings(small_baskets).filter("one != other")
    for side in ("one", "other"):
        item_pairs = skew_join(
            item_pairs, classes.toDF(side, f"{side}_class"), side, "left"
        )
    item_pairs = item_pairs.groupBy("one", *class_pairs.columns).agg(
        F.count("*").alias("met")
    )
    small_only_counts = skew_join(
        item_pairs, class_pairs, class_pairs.columns, "left_anti"
    )

    partial_counts = [
        skew_join(classes, class_neighbour_counts, "class"),
        small_only_counts.withColumnRenamed("one", "item"),
    ]
    counts = (
        union_all(partial_counts)
        .groupBy("item")
        .agg(F.sum("met").alias("neighbour_count"))
    )
    return counts.join(baskets.items, "item").select("item", "name", "neighbour_count")


def pagerank(baskets: Baskets, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """Compute each `item`'s PageRank `score`, with edges weighted by shared basket count.

    The item graph is never materialized. Each iteration sums item contributions per basket, and
    each item then receives its baskets' totals minus its own contributions.
    """
    items = baskets.items.filter("strength > 0")
    uniform_score = 1 / max(items.count(), 1)
    members = baskets.members
    item_layout = KeyLayout.measure("item", members)
    basket_layout = KeyLayout.measure("basket", members)

    scores = items.select("item", lit(uniform_score).alias("score"))
    contribution = (col("score") / col("strength")).alias("paid")
    updated_score = (1 - damping) * uniform_score + damping * F.sum(
        col("pot") - col("paid")
    )
    checkpoint = make_iteration_checkpointer(members.sparkSession)
    for _ in range(steps):
        contributions = item_layout.join(members, scores).select(
            "basket", "item", contribution
        )
        with_basket_totals = basket_layout.with_totals(contributions, pot=F.sum("paid"))
        scores = checkpoint(
            with_basket_totals.groupBy("item").agg(updated_score.alias("score"))
        )
    return scores
