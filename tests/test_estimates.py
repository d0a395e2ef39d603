"""Tests that approximate results match exact results within their error bounds."""

from collections import Counter

import pytest

from cartlens.definitions import build_sql_definition
from cartlens.plans.insights import estimates, queries
from cartlens.plans.mart.queries import fct_state_distribution
from cartlens.plans.profiles.queries import approx_column_cardinality
from tests.support import line, raw, collect_sorted_rows, run_sql


@pytest.fixture(params=["large", "awkward"])
def location(request):
    return request.getfixturevalue(request.param)


def index_by_key(result, key_length):
    rows = collect_sorted_rows(result)
    by_key = {row[:key_length]: row[key_length:] for row in rows}
    assert len(by_key) == len(rows) > 0
    return by_key


def is_near_percentile(estimate, values, percent, tolerance):
    upper_rank = sum(value <= estimate for value in values) * 100 / len(values)
    lower_rank = sum(value < estimate for value in values) * 100 / len(values)
    return (
        estimate in values
        and upper_rank >= percent - tolerance
        and lower_rank <= percent + tolerance
    )


def test_distinct_buyers(spark, location):
    exact_sql = f"""
        SELECT if(frequency = 'WEEKLY', observation_week, last_day(observation_week)), frequency,
            if(overall, 'All', category), count(DISTINCT buyer)
        FROM ({build_sql_definition("observations")})
        JOIN ({build_sql_definition("customer_profiles")}) USING (customer_id),
            unnest(['WEEKLY', 'MONTHLY']) AS f(frequency), unnest([true, false]) AS o(overall)
        WHERE buyer IS NOT NULL AND category IS NOT NULL AND observation_week IS NOT NULL
        GROUP BY ALL"""
    expected = index_by_key(run_sql(location, exact_sql), 3)
    actual = index_by_key(queries.approx_distinct_buyers(spark, location), 3)
    assert actual.keys() == expected.keys()
    for key, (count,) in expected.items():
        assert actual[key][0] >= 1
        assert abs(actual[key][0] - count) <= max(2, 0.05 * count)


def test_price_quantiles(spark, location):
    exact_sql = f"""
        SELECT label, measure, list(amount)
        FROM (
            SELECT unnest(list_distinct([coalesce(category, 'N/A'), 'All'])) AS label,
                price, freight_value
            FROM order_items LEFT JOIN ({build_sql_definition("product_categories")}) USING (product_id)
        )
        UNPIVOT (amount FOR measure IN (price, freight_value))
        GROUP BY ALL"""
    expected = index_by_key(run_sql(location, exact_sql), 2)
    actual = index_by_key(queries.approx_price_quantiles(spark, location), 3)
    percents = [25, 50, 75, 95, 99]
    assert actual.keys() == {
        (*key, percent) for key in expected for percent in percents
    }
    for key, (values,) in expected.items():
        counts, quantiles = zip(*[actual[(*key, percent)] for percent in percents])
        assert set(counts) == {len(values)}
        assert list(quantiles) == sorted(quantiles)
        assert all(
            is_near_percentile(q, values, p, 0.5) for q, p in zip(quantiles, percents)
        )


def test_best_sellers(spark, location):
    actual = collect_sorted_rows(queries.approx_best_sellers(spark, location))
    expected = []
    for dimension in ("product", "seller"):
        ids = run_sql(location, f"SELECT {dimension}_id FROM order_items")[
            0
        ].drop_null()
        for entity, count in sorted(Counter(ids.to_pylist()).items()):
            if count * 500 >= len(ids):
                expected.append((dimension, entity, count, len(ids)))
    assert actual == expected


@pytest.mark.parametrize("leader_comes_first", [True, False])
def test_best_seller_at_threshold_is_found_in_any_row_order(spark, leader_comes_first):
    heavy_hitter = [line("o", seller="leader", product=None)] * 20
    long_tail = [line("o", seller=f"s{n}", product=None) for n in range(9980)]
    items_df = raw(
        spark,
        "order_items",
        heavy_hitter + long_tail if leader_comes_first else long_tail + heavy_hitter,
    )
    assert collect_sorted_rows(estimates.approx_best_sellers(items_df)) == [
        ("seller", "leader", 20, 10000)
    ]


def test_column_cardinality(spark, location):
    exact_sql = f"""
        SELECT table_name, column_name, count(written), count(DISTINCT written)
        FROM ({build_sql_definition("source_columns")})
        LEFT JOIN ({build_sql_definition("source_values")}) USING (table_name, column_name)
        GROUP BY ALL"""
    expected = index_by_key(run_sql(location, exact_sql), 2)
    actual = index_by_key(approx_column_cardinality(spark, location), 2)
    assert actual.keys() == expected.keys()
    for key, (non_null_count, distinct_count) in expected.items():
        count, estimate = actual[key]
        assert count == non_null_count
        assert min(1, non_null_count) <= estimate <= non_null_count
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)


def test_state_medians(spark, location):
    exact_sql = f"""
        SELECT month_end_date, state, iso_code, count(order_id),
            list(delivery_length_days) FILTER (delivery_length_days IS NOT NULL)
        FROM ({build_sql_definition("deliveries_by_state")})
        GROUP BY ALL"""
    expected = index_by_key(run_sql(location, exact_sql), 3)
    actual = index_by_key(fct_state_distribution(spark, location), 3)
    assert actual.keys() == expected.keys()
    for key, (order_count, delivery_days) in expected.items():
        count, median = actual[key]
        assert count == order_count
        assert (
            is_near_percentile(median, delivery_days, 50, 1)
            if delivery_days
            else median is None
        )
