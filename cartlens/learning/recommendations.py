"""Product recommendations based on purchase history.

Buyers with similar histories are grouped by MinHash (Das et al., "Google News Personalization",
2007), and are recommended what their groups bought. No product pairs are generated, so the cost
is linear in the history size even if one buyer accounts for a third of it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    inline,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from cartlens.functions.dates import purchase_date
from cartlens.learning import DEFAULT_CUTOFF
from cartlens.operators.joins import skew_join
from cartlens.operators.layout import KeyLayout, salted_join
from cartlens.operators.running import running_totals
from cartlens.plans.entities import (
    get_dated_delivered_orders,
    join_distinct_lines,
    with_buyer,
)
from cartlens.sources.scratch import snapshot

_BUYER_KEY = "customer_unique_id"
# Maximum number of MinHash groups per buyer. Tuned only on purchases before the default cutoff.
NUM_HASHES = 16
# The group containing every buyer, which ranks products by overall popularity.
GLOBAL_GROUP = 0
# Smoothing pseudo-count added to the size of every other group, to shrink small groups' scores.
_PRIOR_MEMBERS = 5
# Rankings are looked up in pages of this many products. Most buyers need only one page.
_PAGE_SIZE = 16


def get_purchase_history(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return the buyer and products of every delivered order placed before `cutoff`."""
    past_orders = with_buyer(
        get_dated_delivered_orders(orders).filter(purchase_date() < cutoff),
        customers,
        orders,
    )
    return join_distinct_lines(
        past_orders, items.select("order_id", "product_id")
    ).select(_BUYER_KEY, "product_id")


def assign_buyer_groups(
    purchases: DataFrame, num_hashes: int = NUM_HASHES
) -> DataFrame:
    """Return each buyer's history `size` and MinHash `groups`, given deduplicated purchases.

    Each hash function selects one of the buyer's products as a group id. Two buyers collide with
    probability equal to the Jaccard similarity of their histories.
    """
    product_hash = xxhash64("product_id")
    minhashes = [
        min_by(product_hash, xxhash64(product_hash, lit(seed)))
        for seed in range(num_hashes)
    ]
    groups = array_distinct(array(lit(GLOBAL_GROUP), *minhashes))
    return purchases.groupBy(_BUYER_KEY).agg(
        count("*").alias("size"), groups.alias("groups")
    )


def _explode_groups(buyers: DataFrame) -> DataFrame:
    return buyers.withColumn("group", explode("groups")).drop("groups")


def _page_key(page_number: Column) -> Column:
    return concat_ws("/", "group", page_number)


def _build_ranked_pages(
    purchases: DataFrame, buyers: DataFrame, buyer_layout: KeyLayout
) -> DataFrame:
    """Rank each group's products by the share of members who bought them, and paginate."""
    is_global_group = col("group") == GLOBAL_GROUP
    purchase_counts = (
        _explode_groups(buyer_layout.join(purchases, buyers))
        .groupBy("group", "product_id")
        .agg(count("*").alias("bought"))
        .filter(is_global_group | (col("bought") > 1))
    )
    smoothed_size = count("*") + when(is_global_group, 0).otherwise(_PRIOR_MEMBERS)
    group_sizes = (
        _explode_groups(buyers).groupBy("group").agg(smoothed_size.alias("members"))
    )
    scores = skew_join(purchase_counts, group_sizes, "group").select(
        "group", "product_id", (col("bought") / col("members")).alias("score")
    )
    entries = scores.withColumn("entries", lit(1))
    ranked = running_totals(
        entries, ["group"], [desc("score"), "product_id"], ["entries"]
    )
    rank = col("running_entries")
    return ranked.groupBy(_page_key(ceil(rank / _PAGE_SIZE)).alias("page")).agg(
        collect_list(struct(rank.alias("place"), "product_id", "score")).alias(
            "entries"
        )
    )


def recommend_products(
    history: DataFrame, top_k: int = 10, num_hashes: int = NUM_HASHES
) -> DataFrame:
    """Return each buyer's `top_k` products, excluding those already purchased.

    A product's score is its highest purchase rate in any of the buyer's groups, or among all
    buyers. Within a MinHash group, a product needs at least two buyers to count.

    The result is exact without scoring any buyer against the whole catalogue. A recommendation is
    among the first `top_k` unpurchased products of the ranking that gives it its score, so each
    ranking is read only to a depth of `top_k` plus the size of the buyer's history.
    """
    purchases = snapshot(history.select(_BUYER_KEY, "product_id").dropna().distinct())
    buyers = snapshot(assign_buyer_groups(purchases, num_hashes))
    buyer_layout = KeyLayout.measure(_BUYER_KEY, purchases)
    max_rank = col("size") + top_k
    page_numbers = explode(sequence(lit(1), ceil(max_rank / _PAGE_SIZE)))
    lookups = _explode_groups(buyers).withColumn("page", page_numbers)
    lookups = lookups.withColumn("page", _page_key(col("page")))
    pages = snapshot(_build_ranked_pages(purchases, buyers, buyer_layout))
    # Broadcast the first global page: every buyer joins to it, and it is one row of bounded size.
    is_hot_page = col("page") == f"{GLOBAL_GROUP}/1"
    hot_matches = lookups.filter(is_hot_page).join(
        broadcast(pages.filter(is_hot_page)), "page"
    )
    matches = hot_matches.unionByName(
        salted_join(lookups.filter(~is_hot_page), pages, "page")
    )

    # Union in purchased products with an infinite sentinel score, which marks them for removal.
    candidates = matches.select("*", inline("entries")).filter(col("place") <= max_rank)
    exclusions = purchases.withColumn("score", lit(float("inf")))
    rank = row_number().over(
        Window.partitionBy(_BUYER_KEY).orderBy(desc("score"), "product_id")
    )
    return (
        buyer_layout.gather(
            candidates.select(exclusions.columns).unionByName(exclusions)
        )
        .groupBy(_BUYER_KEY, "product_id")
        .agg(F.max("score").alias("score"))
        .filter("score <= 1")
        .select(_BUYER_KEY, rank.alias("offer_rank"), "product_id", "score")
        .filter(col("offer_rank") <= top_k)
    )
