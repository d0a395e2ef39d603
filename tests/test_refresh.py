"""End-to-end tests for the full batch refresh."""

import pytest

from cartlens.definitions import build_sql_definition
from cartlens.plans.refresh import jobs
from cartlens.plans.refresh.queries import full_refresh
from cartlens.sources.landing import stage_tables
from cartlens.sources.schemas import EXPORT_SCHEMAS
from tests.support import assert_same_table, run_sql

OVERVIEW_SQL = f"""
    SELECT *
    FROM (
        SELECT period_end_date AS month_end_date, number_of_orders AS sold_lines, total_value
        FROM ({build_sql_definition("sales_analysis")})
        WHERE frequency = 'MONTHLY' AND category = 'All' AND seller = 'All'
    )
    FULL JOIN (
        SELECT month_end_date, number_of_orders AS reviewed_orders, avg_review_score
        FROM ({build_sql_definition("fct_orders_reviews")})
        WHERE review_score_desc = 'All' AND delivery_status = 'All'
    ) USING (month_end_date)"""


def test_interrupted_run_resumes_from_unfinished_stages(
    spark, awkward, tmp_path, stop_at
):
    landing_dir = stage_tables(spark, awkward, EXPORT_SCHEMAS)

    def run_refresh():
        return jobs.refresh_all(spark, landing_dir, awkward, str(tmp_path))

    written_files = set()
    for stage in ("build_line_facts", "build_sales_report", "build_review_mart"):
        with stop_at(jobs, stage):
            run_refresh()
        assert written_files < set(tmp_path.rglob("part-*"))
        written_files = set(tmp_path.rglob("part-*"))
    resumed_result = run_refresh().toArrow()
    assert written_files < set(tmp_path.rglob("part-*"))

    assert_same_table(resumed_result, run_sql(tmp_path / "raw", OVERVIEW_SQL))
    assert_same_table(resumed_result, full_refresh(spark, awkward))
    # The run completed, so the next one starts again from ingestion.
    with stop_at(jobs, "ingest_folder"):
        run_refresh()


def test_interrupted_run_restarts_when_input_files_differ(
    spark, awkward, tmp_path, stop_at
):
    for stage in ("build_line_facts", "ingest_folder"):
        new_landing_dir = stage_tables(spark, awkward, EXPORT_SCHEMAS)
        with stop_at(jobs, stage):
            jobs.refresh_all(spark, new_landing_dir, awkward, str(tmp_path))


def test_incomplete_export_is_rejected_before_any_overwrite(
    spark, small, awkward, tmp_path
):
    jobs.refresh_all(
        spark, stage_tables(spark, awkward, EXPORT_SCHEMAS), awkward, str(tmp_path)
    )
    written_files = set(tmp_path.rglob("part-*"))
    incomplete_landing_dir = stage_tables(
        spark, small, EXPORT_SCHEMAS.keys() - {"order_payments"}
    )
    with pytest.raises(FileNotFoundError, match="order_payments"):
        jobs.refresh_all(spark, incomplete_landing_dir, awkward, str(tmp_path))
    assert set(tmp_path.rglob("part-*")) == written_files
