"""Who buys, and whether they come back. A buyer is a `customer_unique_id`."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, lit, unix_date

from cartlens.functions.dates import month_end, calendar_months_between, purchase_date
from cartlens.functions.money import from_cents, line_cents
from cartlens.operators.cleaning import union_all
from cartlens.operators.graph import connected_components
from cartlens.operators.joins import skew_join
from cartlens.operators.layout import KeyLayout, salted_join
from cartlens.operators.quantiles import percentile_of, value_distribution
from cartlens.plans.entities import get_dated_delivered_orders, with_buyer
from cartlens.sources.scratch import snapshot

BUYER_KEY = "customer_unique_id"
_QUINTILE_UPPER_BOUNDS = (20, 40, 60, 80, 100)


def buyer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first purchase month."""
    cohort_month = F.min("month").over(Window.partitionBy(BUYER_KEY))
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort_month"))
    return (
        with_buyer(get_dated_delivered_orders(orders), customers, orders)
        .groupBy(BUYER_KEY, month_end().alias("month"))
        .count()
        .withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(count("*").alias("active_buyers"), F.sum("count").alias("order_count"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_buyers") / col("cohort_size"))
    )


def buyer_rfm_scores(
    orders: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Score each buyer from 1 to 5 by quintile of recency, frequency and monetary value.

    A buyer outranks an entire quintile if and only if their value exceeds its upper bound, so
    scores are derived from the exact quintile bounds without sorting the buyers.
    """
    lines = KeyLayout.measure("order_id", items).distinct(items)
    order_totals = lines.groupBy("order_id").agg(F.sum(line_cents()).alias("cents"))
    buyers = snapshot(
        with_buyer(
            get_dated_delivered_orders(orders).join(order_totals, "order_id", "left"),
            customers,
            orders,
        )
        .groupBy(BUYER_KEY)
        .agg(
            F.max(unix_date(purchase_date())).cast("long").alias("last_day"),
            count("*").alias("order_count"),
            coalesce(F.sum("cents"), lit(0)).alias("cents"),
        )
    )
    values = buyers.unpivot(
        [], ["last_day", "order_count", "cents"], "measure", "value"
    )
    bounds = array(
        *[percentile_of("value", percent) for percent in _QUINTILE_UPPER_BOUNDS]
    )
    quintile_rows = (
        value_distribution(values, ["measure"], "value")
        .groupBy("measure")
        .agg(bounds)
        .collect()
    )
    quintiles = defaultdict(lambda: [0], quintile_rows)

    def score_measure(measure: str) -> Column:
        return sum(
            ((col(measure) > bound).cast("int") for bound in quintiles[measure]), lit(1)
        )

    return buyers.select(
        BUYER_KEY,
        (quintiles["last_day"][-1] - col("last_day")).cast("int").alias("recency_days"),
        "order_count",
        from_cents("cents").alias("total_value"),
        score_measure("last_day").alias("recency_score"),
        score_measure("order_count").alias("frequency_score"),
        score_measure("cents").alias("monetary_score"),
    )


def buyer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster buyer ids that share a `customer_id`, directly or transitively, under one `person_id`.

    Each buyer id is linked only to the minimum buyer id for its `customer_id`, which yields the
    same connected components as linking all pairs.
    """
    customer_layout = KeyLayout.measure("customer_id", customers)
    id_pairs = customers.select("customer_id", BUYER_KEY).filter(
        col(BUYER_KEY).isNotNull()
    )
    pairs_with_owner = customer_layout.with_totals(
        customer_layout.distinct(id_pairs.dropna()), owner=F.min(BUYER_KEY)
    )
    edges = snapshot(
        union_all([pairs_with_owner, id_pairs.filter("customer_id IS NULL")]).drop(
            "customer_id"
        )
    )
    components = connected_components(edges, BUYER_KEY, "owner").toDF(BUYER_KEY, "root")

    # Each customer_id is in exactly one cluster, so count it once, at its owner (minimum buyer id).
    buyers = edges.groupBy(BUYER_KEY).agg(
        count_if(col(BUYER_KEY) == col("owner")).alias("records")
    )
    members = skew_join(buyers, components, BUYER_KEY, "left").select(
        BUYER_KEY, coalesce("root", BUYER_KEY).alias("person_id"), "records"
    )
    cluster_counts = members.groupBy("person_id").agg(
        count("*").alias("member_count"), F.sum("records").alias("customer_id_count")
    )
    return salted_join(
        members,
        cluster_counts,
        "person_id",
        scan=components.toDF(BUYER_KEY, "person_id"),
    ).select(BUYER_KEY, "person_id", "member_count", "customer_id_count")
