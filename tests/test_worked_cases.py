"""Tests for analytics queries on small inputs with hand-computed results, mostly boundary cases."""

from datetime import timedelta

from pytest import approx

from cartlens.operators.profiling import count_key_conflicts
from cartlens.plans.changes.history import order_status_history
from cartlens.plans.insights import (
    buyers,
    delivery,
    lateness,
    payments,
    products,
    sellers,
)
from cartlens.plans.sales import trends
from tests.support import (
    at,
    day,
    line,
    order,
    raw,
    make_review,
    collect_sorted_rows,
    update,
)
from tests.test_sales import make_source_dfs

JANUARY, FEBRUARY, MARCH, APRIL = map(
    day, ("2018-01-31", "2018-02-28", "2018-03-31", "2018-04-30")
)


def tables(spark, **rows_by_table):
    return [raw(spark, name, rows) for name, rows in rows_by_table.items()]


def make_payment(order_id, value, payment_type="card", installments=None, number=1):
    return {
        "order_id": order_id,
        "payment_sequential": number,
        "payment_type": payment_type,
        "payment_installments": installments,
        "payment_value": value,
    }


def make_customers(*customer_ids):
    return [
        {"customer_id": x, "customer_unique_id": x, "customer_state": "AA"}
        for x in customer_ids
    ]


def make_weekly_report(spark, **series):
    rows = [
        (
            day("2018-01-05") + timedelta(weeks=week),
            "WEEKLY",
            category,
            "All",
            float(value),
        )
        for category, values in series.items()
        for week, value in enumerate(values)
    ]
    columns = ["period_end_date", "frequency", "category", "seller", "total_value"]
    return spark.createDataFrame(rows, columns)


def test_payments_are_reconciled_to_the_cent(spark):
    items = [line("even", 0.1, 0.2)] * 2 + [
        line("over", 5.0, None),
        line("under"),
        line("unpaid"),
    ]
    payment_rows = [
        make_payment("even", 0.15),
        make_payment("even", 0.15, number=2),
        make_payment("even", 0.15),
    ]
    payment_rows += [
        make_payment("over", 5.01),
        make_payment("under", None),
        make_payment("void", 0.0),
    ]
    result = payments.payment_reconciliation(
        *tables(spark, order_items=items, order_payments=payment_rows)
    )
    assert collect_sorted_rows(result) == [
        ("even", 1, 2, 0.3, 0.3, 0.0, "balanced"),
        ("over", 1, 1, 5.0, 5.01, 0.01, "overpaid"),
        ("under", 1, 1, 10.0, 0.0, -10.0, "underpaid"),
        ("unpaid", 1, 0, 10.0, 0.0, -10.0, "no_payment"),
        ("void", 0, 1, 0.0, 0.0, 0.0, "no_lines"),
    ]


def test_payment_mix_computes_monthly_share_per_type(spark):
    orders = [order("a", "2018-01-31 23:59"), order("b", "2018-02-01")]
    payment_rows = [
        make_payment("a", 10.0, "card", 0),
        make_payment("a", 20.0, "card", 3),
        make_payment("a", 10.0, None),
    ]
    payment_rows += [make_payment("b", None, "CARD")]
    result = payments.payment_mix(
        *tables(spark, market_orders=orders, order_payments=payment_rows)
    )
    assert collect_sorted_rows(result) == [
        (JANUARY, "N/A", 1, 1, 10.0, None, 0.25),
        (JANUARY, "card", 2, 1, 30.0, 1.5, 0.75),
        (FEBRUARY, "CARD", 1, 1, 0.0, None, None),
    ]


def test_tied_buyers_get_equal_rfm_scores(spark):
    purchases = {
        "a": (1, 5.0),
        "b": (1, 7.0),
        "c": (2, 7.0),
        "d": (3, 7.0),
        "e": (9, 8.0),
    }
    orders = [
        order(buyer, f"2018-01-0{day_of_month}", customer=buyer)
        for buyer, (day_of_month, _) in purchases.items()
    ]
    orders.append(order("without lines", "2018-01-01", customer="a"))
    items = [line(buyer, price) for buyer, (_, price) in purchases.items()]
    inputs = tables(
        spark,
        market_orders=orders,
        customers=make_customers(*purchases),
        order_items=items,
    )
    assert collect_sorted_rows(buyers.buyer_rfm_scores(*inputs)) == [
        ("a", 8, 2, 5.0, 1, 5, 1),
        ("b", 8, 1, 7.0, 1, 1, 2),
        ("c", 7, 1, 7.0, 3, 1, 2),
        ("d", 6, 1, 7.0, 4, 1, 2),
        ("e", 0, 1, 8.0, 5, 1, 5),
    ]


def test_cohort_retention_uses_calendar_months(spark):
    purchases = [
        ("a", "01-31"),
        ("a", "02-01"),
        ("a", "02-02"),
        ("b", "01-01"),
        ("b", "04-30"),
    ]
    orders = [
        order(month_day, f"2018-{month_day}", customer=buyer)
        for buyer, month_day in purchases
    ]
    inputs = tables(spark, market_orders=orders, customers=make_customers("a", "b"))
    assert collect_sorted_rows(buyers.buyer_cohort_retention(*inputs)) == [
        (JANUARY, 0, 2, 2, 2, 1.0),
        (JANUARY, 1, 1, 2, 2, 0.5),
        (JANUARY, 3, 1, 1, 2, 0.5),
    ]


def test_abc_thresholds_are_inclusive_at_80_and_95_percent(spark):
    prices = {"p": 70.0, "q": 10.0, "r": 10.0, "s": 5.0, "t": 5.0, "free": 0.0}
    items = [
        line("o", price, 3.0, product=product_id)
        for product_id, price in prices.items()
    ]
    inputs = tables(spark, market_orders=[order("o")], order_items=items)
    assert collect_sorted_rows(products.product_abc_classes(*inputs)) == [
        ("p", 70.0, 1, 0.7, "A"),
        ("q", 10.0, 2, 0.8, "A"),
        ("r", 10.0, 3, 0.9, "B"),
        ("s", 5.0, 4, 0.95, "B"),
        ("t", 5.0, 5, 1.0, "C"),
    ]


def test_seller_rating_uses_strictly_earlier_reviews_and_inclusive_90_day_window(spark):
    times = ["2018-01-01 12:00:00", "2018-04-01 12:00:00", "2018-04-01 12:00:01"]
    inputs = tables(
        spark,
        market_orders=[order(time, time) for time in times],
        order_items=[line(order_id) for order_id in ("rated", *times)],
        order_reviews=[
            make_review("first", "rated", "1", times[0]),
            make_review("second", "rated", "4", "2018-03-01"),
        ],
    )
    rating_stats = [
        row[3:]
        for row in collect_sorted_rows(sellers.seller_rating_at_purchase(*inputs))
    ]
    assert rating_stats == [(0, None, None), (2, 2.5, 2.5), (2, 2.5, 4.0)]


DELIVERY_WAIT_ORDERS = [
    order("late", "2018-01-01 23:00", "2018-01-04 01:00", promised="2018-01-02"),
    order("same day", "2018-01-02", "2018-01-02"),
    order("lost", "2018-01-03"),
    order("after the cutoff", "2018-01-05", "2018-01-06"),
    order("called off", "2018-01-09"),
    order("called off", "2018-01-09", status="canceled"),
]


def test_order_is_open_until_delivery_date_and_overdue_after_promised_date(spark):
    result = delivery.open_order_backlog(
        *tables(spark, market_orders=DELIVERY_WAIT_ORDERS, customers=[])
    )
    assert [(row[0].day, *row[2:]) for row in collect_sorted_rows(result)] == [
        *[(1, 1, 0), (2, 1, 0), (3, 2, 1), (4, 1, 0), (5, 2, 0)]
    ]


def test_undelivered_orders_are_censored_at_latest_purchase_date(spark):
    inputs = tables(
        spark, market_orders=DELIVERY_WAIT_ORDERS, customers=make_customers("c")
    )
    result = delivery.delivery_survival(*inputs)
    assert collect_sorted_rows(result) == [
        (JANUARY, "AA", 0, 4, 1, 1, 0.25),
        (JANUARY, "AA", 2, 2, 0, 1, 0.25),
        (JANUARY, "AA", 3, 1, 1, 0, 1.0),
    ]


def test_consecutive_identical_statuses_merge_into_one_period(spark):
    events = [
        (4, "01", None),
        (5, "02", None),
        (1, "03", "shipped"),
        (2, "03", "Shipped"),
    ]
    updates = [
        update(n, f"2018-01-{day_of_month}", order("o", status=status))
        for n, day_of_month, status in events
    ]
    updates += [updates[0], update(3, "2018-01-09", order("o"), deleted=True)]
    jan_1, jan_3, jan_9 = (at(f"2018-01-0{day_of_month}") for day_of_month in (1, 3, 9))
    assert collect_sorted_rows(
        order_status_history(raw(spark, "order_updates", updates))
    ) == [
        ("o", 1, None, jan_1, jan_3, False, 2),
        ("o", 2, "shipped", jan_3, jan_3, False, 1),
        ("o", 3, "Shipped", jan_3, jan_9, False, 1),
        ("o", 4, "deleted", jan_9, None, True, 1),
    ]


def make_four_month_toy_sales(spark):
    orders = [order(month, f"2018-{month}-15") for month in ("01", "02", "04")]
    items = [
        line("01", 10.0, 1.0),
        line("01", 10.01, 1.0, position=2),
        line("02", 12.0, 0.5),
    ]
    items += [line("04", 3.0, None), line("02", 12.5, product="other")]
    orders, items, _, *dimension_dfs = make_source_dfs(spark, orders, items)
    return orders, items, *dimension_dfs


def test_monthly_trend_fills_empty_months_and_ranks_ties_equally(spark):
    assert collect_sorted_rows(
        trends.monthly_sales_trend(*make_four_month_toy_sales(spark))
    ) == [
        ("games", FEBRUARY, 1, 12.5, 12.5, None, None, 1),
        ("toys", JANUARY, 1, 22.01, 22.01, None, None, 1),
        ("toys", FEBRUARY, 1, 12.5, 34.51, approx(12.5 / 22.01 - 1), None, 1),
        ("toys", MARCH, 0, 0.0, 34.51, -1.0, None, 1),
        ("toys", APRIL, 1, 3.0, 37.51, None, None, 1),
    ]


def test_volume_effect_rounds_half_cent_away_from_zero(spark):
    assert collect_sorted_rows(
        trends.sales_change_drivers(*make_four_month_toy_sales(spark))
    ) == [
        ("games", FEBRUARY, 12.5, 0.0, 0.0, 12.5, 0.0, 0.0),
        ("toys", JANUARY, 22.01, 0.0, 0.0, 20.01, 0.0, 2.0),
        ("toys", FEBRUARY, -9.51, -10.01, 2.0, 0.0, 0.0, -1.5),
        ("toys", MARCH, -12.5, 0.0, 0.0, 0.0, -12.0, -0.5),
        ("toys", APRIL, 3.0, 0.0, 0.0, 3.0, 0.0, 0.0),
    ]


def test_z_score_of_exactly_three_is_not_an_anomaly(spark):
    # The baseline has a mean of 1 and a sample standard deviation of 0.2.
    baseline = [0.7, 1.3, 0.8, 1.2, 0.9, 1.1, 1, 1]
    series = {
        "at": [*baseline, 1.6],
        "above": [*baseline, 1.61],
        "below": [*baseline, 0.39],
    }
    report_df = make_weekly_report(
        spark, **series, flat=[1] * 8 + [9], young=[*baseline[:7], 9]
    )
    anomalies = collect_sorted_rows(
        trends.weekly_sales_anomalies(report_df), "category", "z_score"
    )
    assert anomalies == [("above", approx(3.05)), ("below", approx(-3.05))]


def test_exponential_smoothing_updates_level_and_trend(spark):
    result = collect_sorted_rows(
        trends.category_sales_smoothing(make_weekly_report(spark, toys=[100, 200, 0]))
    )
    assert [row[3:] for row in result] == [
        (None, 100, 0),
        approx((100, 130, 3)),
        approx((133, 93.1, -0.99)),
    ]


def test_key_conflicts_ignore_duplicates_but_count_null_mismatches(spark):
    rows = [
        (1, "a", 1),
        (1, "a", 1),
        (2, "a", 1),
        (2, "a", None),
        (3, None, 1),
        (None, "b", 2),
    ]
    result = count_key_conflicts(
        spark.createDataFrame(rows, "id int, name string, size int"), ["id"]
    )
    assert collect_sorted_rows(result) == [("name", 3, 2, 0), ("size", 3, 2, 1)]


def test_handover_exactly_at_latest_shipping_limit_attributes_delay_to_carrier(spark):
    handover_times = {"a": "2018-01-05 12:00:00", "b": "2018-01-05 12:00:01", "c": None}
    orders = [
        order(order_id, "2018-01-01", "2018-01-12", "2018-01-10")
        | {"order_delivered_carrier_date": time and at(time)}
        for order_id, time in handover_times.items()
    ]
    orders.append(order("d", "2018-01-01", "2018-01-10 23:59", "2018-01-10"))
    shipping_limits = [at("2018-01-02"), at("2018-01-05 12:00:00")]
    items = [
        line(order_id) | {"shipping_limit_date": limit}
        for order_id in "abcd"
        for limit in shipping_limits
    ]
    reviews = [make_review("r", "b", "2")]
    inputs = tables(
        spark, market_orders=orders, order_items=items, order_reviews=reviews
    )
    assert [
        row[1:] for row in collect_sorted_rows(lateness.late_delivery_causes(*inputs))
    ] == [
        ("carrier", 1, 2.0, None, 0.25),
        ("on time", 1, 0.0, None, 0.25),
        ("seller", 1, 2.0, 2.0, 0.25),
        ("unknown", 1, 2.0, None, 0.25),
    ]


def test_safe_delivery_estimate_is_95th_percentile_of_delivery_days(spark):
    orders = [
        order(str(n), "2017-12-31", f"2018-01-{n:02}", "2018-01-15")
        for n in range(1, 21)
    ]
    inputs = tables(spark, market_orders=orders, customers=make_customers("c"))
    result = lateness.delivery_promise_accuracy(*inputs)
    assert collect_sorted_rows(result) == [("AA", 20, 15.0, 10.5, 0.25, 19)]


def test_repurchase_window_is_inclusive_at_180_days(spark):
    purchases = [
        ("a", "01-01"),
        ("a", "06-30"),
        ("b", "01-01"),
        ("b", "01-01 10:00"),
        ("b", "07-01"),
    ]
    purchases += [("too recent", "01-02"), ("latest", "06-30")]
    orders = [
        order(
            buyer + purchased_at,
            f"2018-{purchased_at}",
            "2018-08-01",
            "2018-08-01",
            customer=buyer,
        )
        for buyer, purchased_at in purchases
    ]
    inputs = tables(
        spark,
        market_orders=orders,
        customers=make_customers(*dict(purchases)),
        order_reviews=[],
    )
    result = lateness.repurchase_after_first_order(*inputs)
    assert collect_sorted_rows(result) == [
        ("ahead of time delivery", "no review", 2, 1, 0.5)
    ]
