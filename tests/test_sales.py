"""Tests for the sales fact table and report (hand-computed cases) and the jobs that write them."""

import pytest
from pyspark.sql import functions as F

from cartlens.plans.sales import facts, jobs, queries, report
from cartlens.sources.tables import MissingTableError
from tests.support import (
    assert_same_table,
    day,
    run_reference_query,
    line,
    order,
    raw,
    collect_sorted_rows,
    write_raw_tables,
)

CATEGORIES = {"p": "toys", "other": "games", "unnamed": None}


def sources(orders, items, paid_order_ids=None):
    """Build rows for the five source tables. A product's ID is also its local category name."""
    paid_order_ids = (
        [row["order_id"] for row in orders]
        if paid_order_ids is None
        else paid_order_ids
    )
    product_ids = [*CATEGORIES, "untranslated"]
    return {
        "market_orders": orders,
        "order_items": items,
        "order_payments": [
            {"order_id": o, "payment_sequential": n}
            for n, o in enumerate(paid_order_ids)
        ],
        "products": [{"product_id": p, "product_category_name": p} for p in product_ids]
        + [{"product_id": "uncategorized"}],
        "category_names": [
            {
                "product_category_name": local_name,
                "product_category_name_english": english_name,
            }
            for local_name, english_name in CATEGORIES.items()
        ],
    }


def make_source_dfs(spark, *args):
    return [raw(spark, name, rows) for name, rows in sources(*args).items()]


def cells(spark, orders, items, paid_order_ids=None, zero_fill=False):
    """Return the sales report as {(period, frequency, category, seller): measures}."""
    fact_df = facts.order_line_facts(
        *make_source_dfs(spark, orders, items, paid_order_ids)
    )
    rows = collect_sorted_rows(report.sales_analysis(fact_df, zero_fill))
    return {(row[0].isoformat(), *row[1:4]): row[4:] for row in rows}


def test_multiple_payments_duplicate_lines_in_fact_but_not_in_report(spark):
    orders = [order("o", "2018-04-30", "2018-05-02")]
    items = [line("o", 10.0, 1.0, position) for position in (1, 2, 3)]
    fact_df = facts.order_line_facts(*make_source_dfs(spark, orders, items, ["o", "o"]))
    periods = (day("2018-05-04"), day("2018-04-30"))
    assert (
        collect_sorted_rows(fact_df, "week_end_date", "month_end_date") == [periods] * 6
    )
    assert cells(spark, orders, items, ["o", "o"]) == {
        (*period, *labels): (3, 2.0, 3, 6, 3.0, 33.0)
        for period in [("2018-05-04", "WEEKLY"), ("2018-05-31", "MONTHLY")]
        for labels in [("All", "All"), ("toys", "All"), ("toys", "s")]
    }


def test_audit_reports_reason_for_every_excluded_line(spark):
    orders = [
        order("o", "2018-01-01"),
        order("unpaid"),
        order("shipped", status="shipped"),
    ]
    items = [line(order_id) for order_id in ("o", "unpaid", "shipped", "gone")]
    items += [
        line("o", product=product)
        for product in ("gone", "uncategorized", "untranslated")
    ]
    source_dfs = make_source_dfs(spark, orders, items, ["o", "shipped"])
    assert collect_sorted_rows(
        facts.order_line_facts(*source_dfs), "order_id", "product_id"
    ) == [("o", "p")]
    reasons = "kept no_category no_payment not_delivered unknown_order unknown_product untranslated"
    expected = [(reason, 1, 1, 10.0) for reason in reasons.split()]
    assert collect_sorted_rows(facts.sales_exclusion_audit(*source_dfs)) == expected


def test_null_seller_is_double_counted_only_in_categories_with_other_sellers(spark):
    items = [line("o", 10.0), line("o", 5.0, seller=None)]
    items += [line("o", 7.0, product="other", seller=None)]
    actual = cells(spark, [order("o", "2018-03-02")], items)
    assert actual["2018-03-02", "WEEKLY", "toys", "All"] == (2, None, 2, 3, 0.0, 20.0)
    assert actual["2018-03-02", "WEEKLY", "games", "All"] == (1, None, 1, 1, 0.0, 7.0)
    assert actual["2018-03-02", "WEEKLY", "All", "All"] == (3, None, 3, 3, 0.0, 22.0)


@pytest.mark.parametrize(
    ("zero_fill", "gap", "mean_days"),
    [
        (False, (0, None, 0, None, None, None), 6.0),
        (True, (0, 0.0, 0, 0, 0.0, 0.0), 4.0),
    ],
)
def test_empty_weeks_are_filled_within_each_category(spark, zero_fill, gap, mean_days):
    orders = [
        order("a", "2018-03-02", "2018-03-06"),
        order("b", "2018-03-16", "2018-03-24"),
    ]
    items = [
        line("a"),
        line("b"),
        line("b", product="other"),
        line("b", 999.0, product="unnamed"),
    ]
    actual = cells(spark, orders, items, zero_fill=zero_fill)
    assert {key[2:]: row for key, row in actual.items() if key[0] == "2018-03-09"} == {
        ("All", "All"): gap,
        ("toys", "All"): gap,
    }
    assert actual["2018-03-31", "MONTHLY", "toys", "All"][1] == mean_days
    assert actual["2018-03-31", "MONTHLY", "All", "All"][-1] == 30.0


def test_weekly_and_monthly_totals_agree(spark, small):
    report_df = queries.sales_analysis(spark, small)
    weekly_total, monthly_total = (
        report.filter_report(report_df, frequency, "total")
        .agg(F.sum("total_value"))
        .first()[0]
        for frequency in (report.WEEKLY, report.MONTHLY)
    )
    assert weekly_total == pytest.approx(monthly_total)


def test_month_bridge_reconciles_purchases_with_report(spark, awkward):
    lines_df = queries.sold_lines(spark, awkward).replace(
        "All", "Any", "product_category_name"
    )
    bridge = report.sales_month_bridge(lines_df).toArrow()
    for _, purchased, moved_out, moved_in, reported in collect_sorted_rows(bridge):
        assert purchased - moved_out + moved_in == pytest.approx(reported)
    totals_df = report.filter_report(
        report.sales_analysis(lines_df), report.MONTHLY, "total"
    )
    bridge_totals = [
        row
        for row in collect_sorted_rows(bridge, "month_end_date", "reported_value")
        if row[1]
    ]
    assert bridge_totals == collect_sorted_rows(
        totals_df.filter("total_value != 0"), "period_end_date", "total_value"
    )


def test_jobs_overwrite_output_tables(spark, small, tmp_path):
    fact_path = f"{tmp_path}/fact"
    report_path = f"{tmp_path}/report"
    for partition_by in (["order_status"], []):
        jobs.build_line_facts(spark, small, fact_path, partition_by)
        jobs.build_sales_report(spark, fact_path, report_path)
        assert_same_table(
            spark.read.parquet(report_path),
            run_reference_query(small, "sales_analysis"),
        )
    assert_same_table(
        spark.read.parquet(fact_path), run_reference_query(small, "order_line_facts")
    )


def test_jobs_preserve_existing_output_when_input_is_missing(spark, tmp_path):
    source = write_raw_tables(
        tmp_path / "source", market_orders=[], order_items=[], products=[]
    )
    output_path = f"{tmp_path}/output"
    spark.range(3).write.parquet(output_path)
    with pytest.raises(MissingTableError, match="order_payments.*category_names"):
        jobs.build_line_facts(spark, source, output_path)
    with pytest.raises(MissingTableError, match="no_fact"):
        jobs.build_sales_report(spark, f"{tmp_path}/no_fact", output_path)
    assert spark.read.parquet(output_path).count() == 3
