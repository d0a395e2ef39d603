"""Tests for the physical plan properties that determine whether jobs scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from cartlens.learning.recommendations import recommend_products
from cartlens.operators import quantiles
from cartlens.operators.joins import left_join_many
from cartlens.operators.layout import KeyLayout, salted_join
from cartlens.plans.insights import queries as insights
from cartlens.plans.insights.products import products_bought_together
from cartlens.plans.mart import jobs as mart
from cartlens.plans.sales import queries as sales
from cartlens.registry import get_all_queries
from cartlens.session import HOT_KEY_ROWS_CONF
from cartlens.sources.scratch import snapshot
from tests.support import (
    assert_same_table,
    max_shuffle_read_share,
    run_reference_query,
    get_executed_plan,
    line,
    capture_job_metrics,
    order,
    make_review,
    collect_sorted_rows,
    write_raw_tables,
)
from tests.test_sales import sources


@pytest.fixture
def probing(scattered):
    """Return a session with broadcast joins disabled and a hot key threshold of 1000 rows."""
    scattered.conf.set(HOT_KEY_ROWS_CONF, "1000")
    return scattered


def count_shuffles(df):
    return len(re.findall(r"- Exchange ", get_executed_plan(df)))


def make_skewed_df(spark, hot_key):
    """Build 30,000 rows, a third of which take their key from the SQL expression `hot_key`."""
    df = spark.range(30_000, numPartitions=48)
    return df.selectExpr(f"IF(id < 10000, {hot_key}, id) AS key", "id")


def max_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("hot_key", "is_even"), [("id", True), ("7", False), ("NULL", False)]
)
def test_detects_hot_key_in_any_input(probing, hot_key, is_even):
    dfs = make_skewed_df(probing, "id"), make_skewed_df(probing, hot_key)
    assert KeyLayout.measure("key", *dfs, with_nulls=True).is_even == is_even


def test_skewed_null_keys_are_filtered_before_shuffle(probing):
    df = snapshot(make_skewed_df(probing, "NULL"))
    lookup_df = probing.range(30_000).toDF("key")
    layout = KeyLayout.measure("key", df)
    assert layout.is_even
    joined_df = layout.join(layout.distinct(df), lookup_df)
    assert "PushedFilters: [IsNotNull(key)]" in get_executed_plan(joined_df)


@pytest.mark.parametrize("hot_key", ["7", "-7", "NULL"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(probing, hot_key, how):
    left = make_skewed_df(probing, hot_key)
    right = probing.createDataFrame(
        [(7, "a"), (7, "b"), (None, "c"), (20_000, "d")], ["key", "r"]
    )
    layout = KeyLayout.measure("key", left, right, with_nulls=True)
    assert list(map(len, layout.hot)) == [1, 0]
    assert collect_sorted_rows(layout.join(left, right, how)) == collect_sorted_rows(
        left.join(right, "key", how)
    )


def test_salting_distributes_duplicate_rows_across_partitions(probing):
    duplicates_df = make_skewed_df(probing, "7").drop("id")
    lookup_df = probing.range(30_000).toDF("key")
    salted_df = KeyLayout.measure("key", duplicates_df).join(duplicates_df, lookup_df)
    assert (
        max_partition_share(salted_df)
        < 0.2
        < 0.3
        < max_partition_share(duplicates_df.join(lookup_df, "key"))
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_composite_join_key_is_salted(probing, hot_key):
    join_keys = ["key", "label"]
    df = make_skewed_df(probing, hot_key).selectExpr("*", "string(key % 2) AS label")
    lookup_df = probing.range(30_000).selectExpr(
        "id AS key", "string(id % 3) AS label", "-id AS r"
    )
    salted_df = salted_join(df, lookup_df, join_keys, "left")
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        df.join(lookup_df, join_keys, "left")
    )
    assert max_partition_share(salted_df) < 0.2


@pytest.mark.parametrize("on", ["key", ["key"]])
def test_salted_join_matches_int_and_bigint_keys(probing, on):
    df = probing.range(3).selectExpr("int(id) AS key")
    lookup_df = probing.range(3).toDF("key")
    assert collect_sorted_rows(salted_join(df, lookup_df, on)) == [(0,), (1,), (2,)]


def test_hot_key_in_single_small_compressed_file_is_detected_and_salted(probing):
    df = snapshot(make_skewed_df(probing, "7").coalesce(1))
    lookup_df = probing.range(30_000).toDF("key")
    assert max_partition_share(KeyLayout.measure("key", df).join(df, lookup_df)) < 0.2


def test_hot_keys_are_salted_on_either_join_side(probing):
    probing.conf.set(HOT_KEY_ROWS_CONF, "50")

    def make_join_input(hot_key, id_alias):
        key_expr = (
            f"CASE WHEN id < 100 THEN 0 WHEN id < 400 THEN {hot_key} ELSE id END AS key"
        )
        return probing.range(600).selectExpr(key_expr, f"id AS {id_alias}")

    left = make_join_input(500, "one")
    right = make_join_input(501, "other")
    layout = KeyLayout.measure("key", left, right)
    assert layout.hot == ({0, 500}, {0, 501})
    assert collect_sorted_rows(layout.join(left, right)) == collect_sorted_rows(
        left.join(right, "key")
    )
    lookup_df = probing.range(30_000).toDF("key")
    df = make_skewed_df(probing, "7")
    assert (
        max_partition_share(KeyLayout.measure("key", lookup_df, df).join(lookup_df, df))
        < 0.2
    )


@pytest.fixture(scope="module")
def skewed(tmp_path_factory):
    """Write raw tables with skewed join keys.

    A third of the orders share one customer, a third have a null customer, and one order has
    most of the payments.
    """
    ids = [str(n) for n in range(18_000)]
    orders = [order(n, "2018-01-01", customer=[n, "7", None][int(n) % 3]) for n in ids]
    tables = sources(orders, [line(n, product=n) for n in ids], ids + ["7"] * 20_000)
    tables["products"] = [{"product_id": n, "product_category_name": n} for n in ids]
    tables["category_names"] = [{"product_category_name": n} for n in ids]
    return write_raw_tables(
        tmp_path_factory.mktemp("skewed"),
        **tables,
        order_reviews=[make_review(n, n if int(n) % 5 > 1 else None, "5") for n in ids],
        customers=[{"customer_id": n, "customer_state": "AA"} for n in ids],
        state_lookup=[{"state": "A", "iso_code": "BR-AA", "region": "North"}],
    )


@pytest.mark.parametrize(
    "name",
    [
        "order_line_facts",
        "fct_orders_reviews",
        "fct_state_distribution",
        "reviewed_deliveries",
        "orders_of_unknown_customers",
        "orphan_reviews",
        "delivery_survival",
    ],
)
def test_task_shuffle_read_share_stays_below_20_percent_with_hot_or_null_keys(
    probing, skewed, name
):
    with capture_job_metrics(probing) as metrics:
        result = get_all_queries()[name](probing, skewed).toArrow()
    assert_same_table(result, run_reference_query(skewed, name))
    assert max_shuffle_read_share(metrics, fewest_rows=5000) < 0.2


def test_best_sellers_do_not_cause_shuffle_skew_in_recommendations(probing):
    purchase_exprs = (
        "string(id) AS customer_unique_id",
        "string(id % 500) AS product_id",
    )
    history_df = probing.range(20_000).selectExpr(*purchase_exprs)
    with capture_job_metrics(probing) as metrics:
        assert len(recommend_products(history_df).toArrow()) == 200_000
    assert max_shuffle_read_share(metrics, fewest_rows=5000) < 0.2


def test_product_pair_shuffle_is_bounded_for_large_overlapping_orders(spark):
    """Generating every pair for the order with 4,000 products would produce eight million rows."""
    shared_items_df = spark.range(4000).selectExpr("explode(array(-1, id % 20))", "id")
    filler_items_df = spark.range(4000, 84_000).selectExpr("id % 20", "id")
    items_df = shared_items_df.union(filler_items_df).toDF("order_id", "product_id")
    with capture_job_metrics(spark) as metrics:
        pair_counts_df = (
            products_bought_together(items_df).groupBy("pair_orders").count()
        )
        assert collect_sorted_rows(pair_counts_df) == [(2, 398_000)]
    assert sum(map(sum, metrics.read)) < 3 * (88_000 + 398_000)


def test_order_with_many_sellers_and_reviews_avoids_join_explosion(spark, tmp_path):
    days = [f"2018-{1 + n // 28:02}-{1 + n % 28:02}" for n in range(300)]
    source = write_raw_tables(
        tmp_path,
        market_orders=[order("crowded", "2018-06-01"), *[order(x, x) for x in days]],
        order_items=[
            line(order_id, seller=x) for x in days for order_id in ("crowded", x)
        ],
        order_reviews=[
            make_review(x, "crowded", str(1 + n % 5), x) for n, x in enumerate(days)
        ]
        + [make_review(x, x, "3", "2018-02-01") for x in days],
    )
    with capture_job_metrics(spark) as metrics:
        result = insights.seller_rating_at_purchase(spark, source).toArrow()
    assert_same_table(result, run_reference_query(source, "seller_rating_at_purchase"))
    assert sum(map(sum, metrics.read)) < 300 * 300 / 5


def test_mart_checks_share_spark_jobs(spark, medium):
    with capture_job_metrics(spark) as metrics:
        mart.check_review_mart(spark, medium).collect()
    assert metrics.jobs <= 23


def test_distinct_does_not_shuffle_hot_key_to_one_partition(probing):
    df = make_skewed_df(probing, "7")
    assert max_partition_share(KeyLayout.measure("key", df).distinct(df)) < 0.2


@pytest.mark.parametrize("is_even", [True, False])
def test_totals_per_key_do_not_depend_on_layout(probing, is_even):
    df = probing.createDataFrame([("a", 1), ("a", 1), ("b", 5)], ["key", "amount"])
    totals_df = KeyLayout("key", is_even).with_totals(df, total=F.sum("amount"))
    assert collect_sorted_rows(totals_df) == [("a", 1, 2), ("a", 1, 2), ("b", 5, 5)]


def test_left_join_salts_skewed_right_side(probing):
    probing.conf.set(HOT_KEY_ROWS_CONF, "100")
    left = probing.range(5, 25_000).toDF("key")
    right = make_skewed_df(probing, "7")
    unsalted_df = left.join(right, "key", "left")
    salted_df = left_join_many(left, right, "key")
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(unsalted_df)
    assert max_partition_share(salted_df) < 0.2 < 0.3 < max_partition_share(unsalted_df)


def test_medians_handle_mix_of_hot_and_regular_keys(probing):
    df = snapshot(make_skewed_df(probing, "7").filter("id < 10002"))
    medians_df = quantiles.distinct_row_medians(df.union(df), "key")
    assert collect_sorted_rows(medians_df) == [
        (7, 10_000, 4999.5),
        (10_000, 1, 10_000),
        (10_001, 1, 10_001),
    ]


@pytest.mark.parametrize(
    ("build", "expected"),
    [
        # One shuffle each for orders and reviews.
        (mart.build_review_facts, 2),
        # One shuffle each for order lines and payments.
        (insights.payment_reconciliation, 2),
        # One shuffle each for orders, order lines and reviews, plus one to aggregate by seller.
        (insights.seller_scorecard, 4),
    ],
)
def test_steps_keyed_by_order_reuse_partitioning(probing, medium, build, expected):
    assert count_shuffles(build(probing, medium)) == expected


def test_scans_use_predicate_pushdown_and_column_pruning(probing, medium):
    probing.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = get_executed_plan(sales.category_week_coverage(probing, medium))
    assert "EqualTo(order_status,delivered)" in plan
    scanned_columns = set(
        re.findall(r"(\w+):\w+[,>]", " ".join(re.findall(r"ReadSchema: (\S+)", plan)))
    )
    assert "product_id" in scanned_columns
    assert not scanned_columns & {
        "price",
        "seller_id",
        "payment_value",
        "order_approved_at",
    }


def test_unbounded_tables_have_no_forced_broadcast(probing, medium):
    assert "Broadcast" not in get_executed_plan(
        sales.distinct_line_facts(probing, medium)
    )
