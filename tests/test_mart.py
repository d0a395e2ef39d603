"""Test the review mart against hand-computed results, and the job that publishes it."""

import calendar
import hashlib
from datetime import date, timedelta

import pytest

from cartlens.plans.mart import dimensions, facts, jobs, staging
from cartlens.sources.scratch import snapshot
from tests.support import (
    assert_same_table,
    day,
    run_reference_query,
    order,
    raw,
    make_review,
    collect_sorted_rows,
)

STATES = [{"state": "Alto", "iso_code": "BR-AA", "region": "North"}]


def summaries(spark, orders, reviews, people=("u",)):
    """Return satisfaction and state facts for one customer ID with the unique IDs in `people`."""
    rows = [
        {"customer_id": "c", "customer_unique_id": u, "customer_state": "AA"}
        for u in people
    ]
    customers = staging.stg_customers(raw(spark, "customers", rows))
    fact = facts.fct_reviews(
        staging.stg_orders(raw(spark, "market_orders", orders)),
        staging.stg_reviews(raw(spark, "order_reviews", reviews)),
        dimensions.dim_dates(spark),
    )
    by_state = facts.fct_state_distribution(
        fact, customers, raw(spark, "state_lookup", STATES)
    )
    satisfaction = {
        row[1:3]: row[3:]
        for row in collect_sorted_rows(facts.fct_orders_reviews(fact, customers))
    }
    return satisfaction, collect_sorted_rows(
        by_state, "month_end_date", "number_of_orders"
    )


def test_satisfaction_includes_invalid_scores_and_excludes_unreviewed_orders(spark):
    orders = [order(order_id, "2018-03-05") for order_id in "abcd"]
    reviews = [
        make_review("r1", "a", "5"),
        make_review("r2", "b", "9"),
        make_review("r3", "c", "n/a"),
    ]
    satisfaction, by_state = summaries(spark, orders, reviews)
    assert satisfaction == {
        ("All", "All"): (3, 7.0),
        ("Very Satisfied", "All"): (1, 5.0),
        ("no review", "All"): (2, 9.0),
        ("All", "delay >= 7 days"): (3, 7.0),
    }
    assert by_state == [(day("2018-03-31"), 4)]


def test_order_is_counted_once_per_review_and_unique_customer(spark):
    orders = [order("twice", "2018-03-05"), order("never", "2018-03-05")]
    reviews = [
        make_review("r1", "twice", str(2**62)),
        make_review("r2", "twice", str(2**62)),
    ]
    satisfaction, by_state = summaries(spark, orders, reviews, people=("u1", "u2"))
    assert satisfaction["All", "All"] == (4, 2.0**62)
    assert by_state == [(day("2018-03-31"), 6)]


def test_reporting_period_end_date_is_exclusive(spark):
    days = ["2016-12-31", "2017-01-01", "2018-08-30", "2018-08-31", None]
    _, by_state = summaries(
        spark, [order(f"o{purchased}", purchased) for purchased in days], []
    )
    assert by_state == [(day("2017-01-31"), 1), (day("2018-08-31"), 1)]


def test_review_deduplication_orders_by_raw_string_values(spark):
    rows = [make_review("r", "o", score) for score in ("5", "2", None)]
    rows += [make_review("padded", "o", score) for score in ("1", " 4 ")]
    staged = staging.stg_reviews(raw(spark, "order_reviews", rows))
    assert collect_sorted_rows(staged, "review_id", "review_score") == [
        ("padded", 4),
        ("r", 2),
    ]


def make_calendar_row(dt):
    def get_week_bounds(anchor_date, first_weekday):
        start = anchor_date - timedelta((anchor_date.weekday() - first_weekday) % 7)
        return start, start + timedelta(6)

    def get_period_bounds(year, first_month, last_month):
        return date(year, first_month, 1), date(
            year, last_month, calendar.monthrange(year, last_month)[1]
        )

    year = dt.year
    month = dt.month
    quarter = (dt.month + 2) // 3
    prior_year_dt = dt - timedelta(weeks=52)
    iso = dt.isocalendar()
    return (
        *(dt, dt - timedelta(1), dt + timedelta(1)),
        date(year - 1, month, min(dt.day, calendar.monthrange(year - 1, month)[1])),
        *(prior_year_dt, iso.weekday % 7 + 1, iso.weekday, f"{dt:%A}", f"{dt:%a}"),
        *(dt.day, int(f"{dt:%j}")),
        *(
            *get_week_bounds(dt, calendar.SUNDAY),
            *get_week_bounds(prior_year_dt, calendar.SUNDAY),
            int(f"{dt:%U}"),
        ),
        *(
            *get_week_bounds(dt, calendar.MONDAY),
            *get_week_bounds(prior_year_dt, calendar.MONDAY),
            iso.week,
        ),
        *(f"{dt:%G-W%V}", int(f"{prior_year_dt:%U}"), prior_year_dt.isocalendar().week),
        *(month, f"{dt:%B}", f"{dt:%b}"),
        *(
            *get_period_bounds(year, month, month),
            *get_period_bounds(year - 1, month, month),
        ),
        *(
            quarter,
            *get_period_bounds(year, quarter * 3 - 2, quarter * 3),
            year,
            *get_period_bounds(year, 1, 12),
        ),
        hashlib.md5(dt.isoformat().encode()).hexdigest(),
    )


def test_date_dimension_matches_standard_library(spark):
    dates = dimensions.dim_dates(spark)
    assert collect_sorted_rows(dates) == [
        make_calendar_row(day("2016-01-01") + timedelta(n)) for n in range(973)
    ]
    assert {dtype for _, dtype in dates.dtypes} == {"date", "bigint", "string"}
    with pytest.raises(ValueError, match="before its start"):
        dimensions.dim_dates(spark, day("2018-01-02"), day("2018-01-01"))


def test_rebuild_overwrites_every_model(spark, small, awkward, tmp_path):
    jobs.build_review_mart(spark, small, str(tmp_path))
    jobs.build_review_mart(spark, awkward, str(tmp_path))
    for view in jobs.STAGING_MODELS:
        assert_same_table(spark.table(view), run_reference_query(awkward, view))
    for table in ("dim_states", "fct_reviews", "fct_orders_reviews"):
        stored = spark.read.parquet(jobs.model_path(str(tmp_path), table))
        assert_same_table(stored, run_reference_query(awkward, table))
    report = spark.read.parquet(jobs.report_path(str(tmp_path)))
    assert_same_table(report, run_reference_query(awkward, "quality_report"))


def test_reads_state_lookup_from_csv(spark, tmp_path):
    csv_path = tmp_path / "states.csv"
    csv_path.write_text(
        'state,iso_code,region\r\n"São d\'Água, Sul",BR-SA, Coast\r\n', "utf-8"
    )
    assert collect_sorted_rows(jobs.read_states(spark, str(csv_path))) == [
        ("São d'Água, Sul", "BR-SA", " Coast")
    ]


def test_purchase_calendar_fills_date_gaps_and_deduplicates_orders(spark):
    purchases = [
        ("a", "2020-02-28 23:59"),
        ("a", "2020-03-09"),
        ("b", "2020-03-01"),
        ("c", None),
    ]
    orders = raw(
        spark,
        "market_orders",
        [order(*row) for row in [*purchases, (None, "2019-01-01")]],
    )
    assert collect_sorted_rows(dimensions.purchase_calendar(orders)) == [
        (*make_calendar_row(day(date_str)), count)
        for date_str, count in [("2020-02-28", 1), ("2020-02-29", 0), ("2020-03-01", 1)]
    ]


def test_hot_customer_id_avoids_join_explosion(spark):
    """A row-level join on customer_id would produce ten billion rows."""
    ids = spark.range(100_000)
    fact = ids.selectExpr(
        "string(id) AS order_id",
        "'c' AS customer_id",
        "DATE '2018-03-31' AS month_end_date",
        "TIMESTAMP_NTZ '2018-03-01' AS order_purchase_timestamp",
        "TIMESTAMP_NTZ '2018-03-04' AS order_delivered_customer_date",
        "TIMESTAMP_NTZ '2018-03-09' AS order_estimated_delivery_date",
        "4L AS review_score",
        "'Satisfied' AS review_score_desc",
    )
    customers = ids.selectExpr("'c' AS customer_id", "'BR-AA' AS customer_state")
    fact = snapshot(fact)
    customers = snapshot(customers)
    by_state = facts.fct_state_distribution(
        fact, customers, raw(spark, "state_lookup", STATES)
    )
    assert collect_sorted_rows(
        by_state, "number_of_orders", "median_delivery_days"
    ) == [(10**10, 3)]
    satisfaction = facts.fct_orders_reviews(fact, customers)
    assert (
        collect_sorted_rows(satisfaction, "number_of_orders", "avg_review_score")
        == [(10**10, 4.0)] * 3
    )
