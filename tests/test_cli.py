"""Tests for CLI job dispatch and the exit codes that schedulers rely on."""

from pathlib import Path

import pytest

from cartlens.cli import main
from cartlens.plans.mart.jobs import model_path
from cartlens.sources.schemas import EXPORT_SCHEMAS
from cartlens.streaming.runtime import StreamTarget
from tests.support import (
    assert_same_table,
    day,
    run_reference_query,
    order,
    make_review,
    collect_sorted_rows,
    write_raw_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


def write_mart_source(folder, reviewed_order, purchased="2018-01-01"):
    """Write mart sources with two customers in a state missing from the lookup (a warning only)."""
    customers = [
        {"customer_id": c, "customer_unique_id": c, "customer_state": "ZZ"}
        for c in "cd"
    ]
    return write_raw_tables(
        folder,
        market_orders=[order("o", purchased)],
        order_reviews=[
            make_review("r", "o", "5"),
            make_review("r", reviewed_order, "5"),
        ],
        customers=customers,
        state_lookup=[],
    )


@pytest.mark.parametrize(("reviewed_order", "exit_code"), [("o", 0), ("unknown", 1)])
def test_check_fails_on_errors_but_not_on_warnings(
    tmp_path, capsys, reviewed_order, exit_code
):
    assert main(["check", write_mart_source(tmp_path, reviewed_order)]) == exit_code
    assert "stg_customers.customer_state.relationship" in capsys.readouterr().out


def test_review_mart_accepts_custom_date_range(spark, tmp_path):
    source = write_mart_source(tmp_path / "source", "o", "2020-02-29")
    target = f"{tmp_path}/mart"
    date_args = ["--calendar-end", "2021-01-01", "--last-month", "2020-12-31"]
    assert main(["review-mart", source, target, *date_args]) == 0
    reviews_df = spark.read.parquet(model_path(target, "fct_reviews"))
    assert collect_sorted_rows(reviews_df, "month_end_date") == [(day("2020-02-29"),)]


def test_check_passes_for_custom_date_range_and_fails_on_empty_fact(
    spark, small, tmp_path
):
    records = {
        "market_orders": "o,c,delivered,2020-02-29 10:00:00,,,,",
        "order_reviews": "r,o,5,,,,",
        "customers": "c,u,1,town,ZZ",
    }
    for name, schema in EXPORT_SCHEMAS.items():
        (tmp_path / f"{name}.csv").write_text(
            f"{','.join(schema.names)}\n{records.get(name, '')}"
        )
    warehouse = f"{tmp_path}/warehouse"
    date_args = ["--calendar-end", "2021-01-01", "--last-month", "2020-12-31"]
    assert main(["refresh", str(tmp_path), small, warehouse, *date_args]) == 0
    assert main(["check", f"{warehouse}/raw", "--state-lookup", small, *date_args]) == 0
    assert main(["check", warehouse]) == 0

    fact_path = model_path(f"{warehouse}/mart", "fct_orders_reviews")
    empty_table = spark.read.parquet(fact_path).limit(0).toArrow()
    spark.createDataFrame(empty_table).write.parquet(fact_path, mode="overwrite")
    assert main(["check", warehouse]) == 1


def test_stream_processes_available_data(spark, small, tmp_path):
    assert main(["stream", "review_score_trend", small, str(tmp_path)]) == 0
    trend_df = StreamTarget(spark, str(tmp_path)).read("review_score_trend")
    assert_same_table(trend_df, run_reference_query(small, "stream_review_score_trend"))


def test_query_writes_output_table(spark, small, tmp_path):
    assert (
        main(["query", "payment_mix", small, "--output-table", f"{tmp_path}/mix"]) == 0
    )
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/mix"), run_reference_query(small, "payment_mix")
    )


def test_refreshed_warehouse_is_queryable_and_checkpoints_are_removed(
    spark, small, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.iterdir())
    raw, warehouse, output = (
        f"{tmp_path}/{name}" for name in ("raw", "warehouse", "answer")
    )
    assert main(["stage", small, raw]) == 0
    assert main(["refresh", raw, small, warehouse]) == 0
    query = "SELECT (SELECT count(*) FROM stg_orders) AS orders, count(*) AS days FROM dim_dates"
    assert main(["sql", warehouse, query, "--output-table", output]) == 0
    order_count = len(run_reference_query(f"{warehouse}/raw", "stg_orders"))
    assert collect_sorted_rows(spark.read.parquet(output)) == [(order_count, 973)]
    assert set(checkpoint_dir.iterdir()) == checkpoints_before


def test_missing_input_is_reported_by_name(tmp_path, caplog):
    assert main(["sales-report", f"{tmp_path}/no_fact", f"{tmp_path}/report"]) == 2
    assert "no_fact" in caplog.text
