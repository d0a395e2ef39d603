"""Test generic operators against brute-force results on DataFrames with many partitions."""

import math
import random
import statistics
from collections import Counter
from datetime import timedelta
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, spark_partition_id

from cartlens.operators import (
    baskets,
    checks,
    cleaning,
    profiling,
    quantiles,
    ranking,
    timeseries,
)
from cartlens.operators.graph import connected_components
from cartlens.operators.joins import left_join_many, skew_join
from cartlens.operators.layout import block_join
from cartlens.operators.regression import fit_two_predictor_ols
from cartlens.operators.running import (
    SLICE_COLUMN,
    cumulative_ranking,
    assign_range_slices,
    running_totals,
)
from cartlens.session import HOT_KEY_ROWS_CONF
from tests.support import day, get_executed_plan, collect_sorted_rows


def make_series_df(spark, **series):
    rows = [
        (name, day("2018-01-05") + timedelta(weeks=week), value)
        for name, weekly_values in series.items()
        for week, value in enumerate(weekly_values)
    ]
    return spark.createDataFrame(rows, "name string, week date, value double")


def test_forward_fill_treats_zero_as_missing_and_fills_per_series(spark):
    sales = make_series_df(spark, a=[0.0, 5.0, 0.0, None, 7.0], b=[0.0])
    filled = timeseries.forward_fill(sales, "value", ["name"], "week")
    assert [row[-1] for row in collect_sorted_rows(filled)] == [None, 5, 5, 5, 7, None]
    filled = timeseries.forward_fill(
        sales, "value", ["name"], "week", zero_is_missing=False
    )
    assert [row[-1] for row in collect_sorted_rows(filled)] == [0, 5, 0, 0, 7, 0]


def test_rolling_average_uses_four_week_window(spark):
    sales = make_series_df(spark, a=[10.0, 0.0, 20.0, 30.0, 40.0], b=[1.0, 1.01])
    averages = timeseries.rolling_average(sales, "value", ["name"], "week")
    assert [row[-1] for row in collect_sorted_rows(averages)] == [
        10,
        5,
        10,
        15,
        22.5,
        1,
        1.01,
    ]


def test_gap_filled_months_use_month_end_dates(spark):
    months = spark.createDataFrame(
        [("a", day("2019-11-30"), 1), ("a", day("2020-03-31"), 2)]
    )
    filled = timeseries.add_empty_periods(months, ["_1"], "_2", "month")
    gaps = collect_sorted_rows(filled.filter("is_interpolated"), "_2", "_3")
    assert gaps == [
        (day(end), None) for end in ("2019-12-31", "2020-01-31", "2020-02-29")
    ]


def test_dedupe_keeps_whole_row_and_merge_combines_column_values(spark):
    rows = [
        ("k", None, 1),
        ("k", "b", 2),
        ("k", "a", 3),
        (None, "z", 4),
        (None, "y", 5),
    ]
    df = spark.createDataFrame(rows, "key string, text string, number int")
    assert collect_sorted_rows(cleaning.dedupe_by_key(df, ["key"])) == [
        (None, "y", 5),
        ("k", "a", 3),
    ]
    assert collect_sorted_rows(cleaning.merge_by_key(df, "key")) == [("k", "a", 1)]


def test_invalid_casts_return_null(spark):
    df = spark.createDataFrame([("7", "soon")], "number string, day string")
    assert collect_sorted_rows(
        cleaning.safe_cast_columns(df, {"number": "int", "day": "date"})
    ) == [(7, None)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_operators_match_builtin_join(scattered, how):
    left = scattered.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (None, "c")], ["key", "l"]
    )
    right = scattered.createDataFrame([(1, "x"), (1, "y"), (None, "z")], ["key", "r"])
    expected = collect_sorted_rows(left.join(right, "key", how))
    assert collect_sorted_rows(skew_join(left, right, "key", how)) == expected
    if how == "left":
        assert collect_sorted_rows(left_join_many(left, right, "key")) == expected


def test_skew_join_splits_hot_key_when_builtin_join_does_not(scattered):
    scattered.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    scattered.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    lines = scattered.range(60000).selectExpr(
        "IF(id % 20 = 0, id, 0) AS key", "hash(id) AS amount"
    )
    orders = scattered.range(3000).groupBy(col("id").alias("key")).count()

    def sum_by_key(joined):
        return joined.groupBy("key").agg(F.sum("amount"), F.sum("count"))

    assert "skew=true" not in get_executed_plan(sum_by_key(lines.join(orders, "key")))
    assert "skew=true" in get_executed_plan(sum_by_key(skew_join(lines, orders, "key")))


@pytest.fixture
def skewed_rows():
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, None, "a", "b", "c", "z"]
    return [
        (rng.choice(keys), position, rng.randint(-5, 60)) for position in range(900)
    ]


def test_range_slices_split_hot_key(scattered, skewed_rows):
    df = scattered.createDataFrame(skewed_rows, "key string, position int, amount int")
    sizes = (
        assign_range_slices(df, ["key", "position"])
        .groupBy(SLICE_COLUMN)
        .count()
        .collect()
    )
    assert max(size for _, size in sizes) < len(skewed_rows) / 5


@pytest.mark.parametrize("hot_from", [0, 100, 10_000])
def test_running_totals_accumulate_across_slices(scattered, skewed_rows, hot_from):
    scattered.conf.set(HOT_KEY_ROWS_CONF, str(hot_from))
    df = scattered.createDataFrame(skewed_rows, "key string, position int, amount int")
    totals, expected = Counter(), []
    for key, position, amount in skewed_rows:
        totals[key] += amount
        expected.append((key, position, totals[key]))
    result = running_totals(df, ["key"], ["position"], ["amount"])
    assert collect_sorted_rows(
        result, "position", "running_amount", "total_amount"
    ) == [
        (position, running_sum, totals[key]) for key, position, running_sum in expected
    ]


def test_cumulative_ranking_is_global_across_slices(scattered, skewed_rows):
    df = scattered.createDataFrame(skewed_rows, "key string, position int, amount int")
    amounts = sorted((amount for _, _, amount in skewed_rows), reverse=True)
    result = cumulative_ranking(df, [desc("amount"), "position"], "amount")
    assert collect_sorted_rows(result, "rank", "running_amount", "total_amount") == [
        (rank, running_sum, sum(amounts))
        for rank, running_sum in enumerate(accumulate(amounts), 1)
    ]


@pytest.mark.parametrize("few_values", [True, False])
def test_exact_percentiles(scattered, skewed_rows, few_values):
    rows = [*skewed_rows, ("hot", 0, None), ("only null", 0, None)]
    df = scattered.createDataFrame(rows, "key string, position int, amount int")
    distribution = quantiles.value_distribution(
        df, ["key"], "amount", few_values=few_values
    )
    result = distribution.groupBy("key").agg(
        quantiles.percentile_of("amount", 90), quantiles.midpoint_median_of("amount")
    )
    expected = {("only null", None, None)}
    for key in {row[0] for row in skewed_rows}:
        values = sorted(amount for row_key, _, amount in skewed_rows if row_key == key)
        expected.add(
            (
                key,
                values[math.ceil(len(values) * 9 / 10) - 1],
                statistics.median(values),
            )
        )
    assert set(collect_sorted_rows(result)) == expected


@pytest.mark.parametrize("exact", [True, False])
def test_median_is_not_interpolated(spark, exact):
    df = spark.createDataFrame(
        [("k", days) for days in (1, 2, 3, 10, None)], ["key", "days"]
    )
    assert collect_sorted_rows(
        quantiles.median_by_group(df, ["key"], "days", exact=exact)
    ) == [("k", 5, 2)]


def test_top_k_rounds_to_cents_and_breaks_ties_by_key(spark):
    sales = make_series_df(spark, z=[9.0], c=[0.1, 0.2], b=[0.3], a=[0.29])
    top_groups = ranking.top_k_groups(sales, "name", "value", k=2)
    assert collect_sorted_rows(top_groups) == [(1, "z", 9.0), (2, "b", 0.3)]
    assert collect_sorted_rows(
        ranking.top_k_series(sales, "name", "value", k=3), "name"
    ) == [*zip("bccz")]


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(300)],
        (7000, 7000),
        (8, None),
    ]
    roots = connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b")
    expected = [(node, 0) for node in [*range(1, 300), 500]]
    assert collect_sorted_rows(roots) == expected + [
        (node, 1000) for node in range(1001, 1200)
    ]


def test_basket_operators_with_large_overlapping_baskets(scattered):
    rng = random.Random(3)
    itemsets = [range(60), range(40, 100), range(30, 50), [200], [201, 202], [201, 202]]
    itemsets += [rng.sample(range(130), rng.randint(1, 4)) for _ in range(80)]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(itemsets) for item in items
    ]
    df = scattered.createDataFrame(
        [*rows, *rows[:9], (None, 1), (1, None)], "basket int, item int"
    )
    indexed = baskets.Baskets.of(df, "basket", "item")
    names = dict(collect_sorted_rows(indexed.items, "item", "name"))

    pair_counts = Counter(
        pair for items in itemsets for pair in combinations(sorted(items), 2)
    )
    for size_threshold in (0, 64):
        pairs = collect_sorted_rows(
            baskets.find_repeated_pairs(indexed, size_threshold)
        )
        actual = [(*sorted([names[a], names[b]]), n) for a, b, n in pairs]
        assert sorted(actual) == sorted(
            (*pair, n) for pair, n in pair_counts.items() if n > 1
        )
    expected_counts = Counter(item for pair in pair_counts for item in pair)
    for size_threshold in (1, 3, 30, 64):
        counts = baskets.count_neighbours(indexed, size_threshold)
        assert (
            dict(collect_sorted_rows(counts, "name", "neighbour_count"))
            == expected_counts
        )


def test_block_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(2100).selectExpr("IF(id < 2000, -1, id % 50) AS key", "id")
    pairs = block_join(df.toDF("key", "one"), df.toDF("key", "other"), ["key"])
    partition_stats = pairs.groupBy(spark_partition_id()).agg(
        count("*"), expr("sum(one * other)")
    )
    _, sizes, checksums = zip(*partition_stats.collect())
    assert sum(sizes) == 2000**2 + 50 * 4 > 4 * max(sizes)
    assert sum(checksums) == sum(range(2000)) ** 2 + sum(
        (4050 + 2 * n) ** 2 for n in range(50)
    )


def test_large_basket_avoids_pair_explosion(spark):
    """Enumerating the basket's five billion item pairs would take hours."""
    size = 100_000
    large_basket = spark.range(size).selectExpr("0 AS basket", "id AS item")
    small_basket = spark.createDataFrame([(1, 5), (1, 6)])
    indexed = baskets.Baskets.of(large_basket.union(small_basket), "basket", "item")
    assert collect_sorted_rows(baskets.find_repeated_pairs(indexed), "shared") == [(2,)]
    counts = baskets.count_neighbours(indexed).groupBy("neighbour_count").count()
    assert collect_sorted_rows(counts) == [(size - 1, size)]
    assert baskets.pagerank(indexed, steps=2).agg(F.sum("score")).first()[
        0
    ] == pytest.approx(1)


def test_count_neighbours_avoids_pair_explosion_for_large_overlapping_baskets(spark):
    first, second = (
        spark.range(start, start + 100_000).selectExpr(
            f"{start} AS basket", "id AS item"
        )
        for start in (0, 60_000)
    )
    counts = baskets.count_neighbours(
        baskets.Baskets.of(first.union(second), "basket", "item")
    )
    assert collect_sorted_rows(counts.groupBy("neighbour_count").count()) == [
        (99_999, 120_000),
        (159_999, 40_000),
    ]


def test_ols_matches_numpy_and_returns_null_when_rank_deficient(scattered):
    a, b, y = np.random.default_rng(4).normal(size=(3, 50))
    groups = {
        "sound": (a, b),
        "constant": (np.full(50, 0.1), b),
        "collinear": (a, 3 * a + 7),
    }
    rows = [
        (key, *map(float, row))
        for key, inputs in groups.items()
        for row in zip(*inputs, y)
    ]
    samples = scattered.createDataFrame(rows, ["key", "a", "b", "y"])
    fits = fit_two_predictor_ols(samples, ["key"], "y", "a", "b")
    coefficients, (rss,), *_ = np.linalg.lstsq(np.column_stack([np.ones(50), a, b]), y)
    collinear, constant, full_rank = collect_sorted_rows(fits)
    assert collinear[1:] == constant[1:] == (50, None, None, None, None)
    assert full_rank[1:] == pytest.approx((50, *coefficients, math.sqrt(rss / 50)))


def test_checks_treat_null_as_documented(spark):
    child = spark.createDataFrame([(1,), (1,), (9,), (None,), (None,)], "key int")
    parent = spark.createDataFrame([(1,), (1,), (None,)], "id int")
    assert collect_sorted_rows(checks.check_unique(child, "key")) == [(1, 2)]
    assert collect_sorted_rows(checks.check_not_null(child, "key")) == [
        (None,),
        (None,),
    ]
    assert collect_sorted_rows(checks.check_accepted_values(child, "key", [1, 2])) == [
        (9,)
    ]
    assert collect_sorted_rows(
        checks.check_relationship(child, "key", parent, "id")
    ) == [(9,)]
    assert collect_sorted_rows(checks.check_no_orphans(child, "key", parent, "id")) == [
        (None,),
        (None,),
        (9,),
    ]
    assert collect_sorted_rows(checks.check_not_empty(child)) == []
    assert collect_sorted_rows(checks.check_not_empty(child.filter("key = 5"))) == [
        (0,)
    ]
    event_times = spark.createDataFrame(
        [(2, 1), (2, 2), (2, None)], "earlier int, later int"
    )
    assert collect_sorted_rows(
        checks.check_time_order(event_times, "earlier", "later")
    ) == [(2, 1)]


def test_quality_report_continues_after_check_errors(spark):
    tables = {"t": spark.createDataFrame([(1,), (None,)], "key int")}
    rules = [
        checks.Check(
            "no column", "warn", lambda t: checks.check_unique(t["t"], "gone")
        ),
        checks.Check("no table", "warn", lambda t: checks.check_not_empty(t["gone"])),
        checks.Check("passes", "error", lambda t: checks.check_unique(t["t"], "key")),
        checks.Check("warns", "warn", lambda t: checks.check_not_null(t["t"], "key")),
    ]
    report = checks.quality_report(tables, rules)
    assert collect_sorted_rows(report, "check_name", "failures", "status") == [
        ("no column", None, "error"),
        ("no table", None, "error"),
        ("passes", 0, "pass"),
        ("warns", 1, "warn"),
    ]
    assert checks.get_failed_checks(report) == ["no column", "no table"]


def test_profiling_handles_empty_table(spark):
    empty_df = spark.createDataFrame([], "number int, text string")
    assert collect_sorted_rows(profiling.table_shape(empty_df)) == [(0, 2)]
    assert collect_sorted_rows(profiling.null_counts(empty_df)) == [
        ("number", 0),
        ("text", 0),
    ]
    assert collect_sorted_rows(profiling.column_cardinality(empty_df)) == [
        ("number", 0, 0),
        ("text", 0, 0),
    ]
    assert collect_sorted_rows(profiling.describe_table(empty_df)) == [
        (c, 0, *[None] * 6) for c in empty_df.columns
    ]
