"""Tests for publishing models to the catalog and auditing the published mart."""

from collections import Counter

import pyarrow.parquet as pq

from cartlens.cli import main
from cartlens.plans.mart import jobs
from cartlens.plans.mart.audit import FACT_MODELS, audit_review_mart
from cartlens.plans.mart.queries import published_mart_audit
from cartlens.plans.refresh.catalog import WAREHOUSE_SOURCES
from cartlens.plans.refresh.queries import warehouse_catalog
from cartlens.sources.tables import prepare_location, read_raw_table, write_table
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_same_table,
    run_reference_query,
    capture_job_metrics,
    order,
    make_review,
    collect_sorted_rows,
    write_raw_tables,
)

LAYOUT = jobs.MODEL_CONFIGS | dict.fromkeys(
    ["order_line_facts", "sales_analysis"], ("sales", "table")
)
MODELS_WITH_REFERENCE_SQL = LAYOUT.keys() - {"dim_dates"}


def test_new_session_sees_live_views_and_materialized_tables(spark, awkward):
    prepare_location(spark, "catalog:shop")
    for name in WAREHOUSE_SOURCES:
        write_table(read_raw_table(spark, awkward, name), f"shop.{name}", format="orc")
    assert main(["publish", "catalog:shop", "catalog:"]) == 0
    assert main(["line-facts", "catalog:shop", "sales.order_line_facts"]) == 0
    assert main(["review-mart", "catalog:shop", "catalog:"]) == 0
    session = spark.newSession()
    for model in MODELS_WITH_REFERENCE_SQL:
        assert_same_table(
            session.table(f"{LAYOUT[model][0]}.{model}"),
            run_reference_query(awkward, model),
        )

    spark.sql("TRUNCATE TABLE shop.market_orders")
    spark.sql("DROP TABLE shop.order_payments")
    spark.sql("DROP TABLE core.fct_state_distribution")
    assert main(["publish", "catalog:shop", "catalog:"]) == 2
    session = spark.newSession()
    assert session.table("staging.stg_orders").isEmpty()
    audit = {
        row[0]: row[2:]
        for row in collect_sorted_rows(audit_review_mart(session, "catalog:"))
    }
    assert audit["fct_reviews.all.stale_rows"] == (
        len(run_reference_query(awkward, "fct_reviews")),
        "warn",
    )
    assert audit["fct_orders_reviews.all.not_empty"] == (0, "pass")
    assert audit["fct_state_distribution.all.missing_rows"] == (None, "error")


def test_data_dictionary_describes_every_column(spark, awkward):
    spark_types = {"date32[day]": "date", "timestamp[us]": "timestamp_ntz"}
    spark_types |= {"int32": "int", "int64": "bigint"}
    expected = []
    for model in MODELS_WITH_REFERENCE_SQL:
        table, (layer, materialization) = (
            run_reference_query(awkward, model),
            LAYOUT[model],
        )
        for position, (name, values) in enumerate(
            zip(table.column_names, table.columns), 1
        ):
            profile = (
                spark_types.get(str(values.type), str(values.type)),
                len(table),
                values.null_count,
            )
            expected.append((layer, model, materialization, name, position, *profile))
    catalog_df = warehouse_catalog(spark, awkward)
    assert collect_sorted_rows(catalog_df.filter("model != 'dim_dates'")) == sorted(
        expected
    )
    calendar_profiles = Counter(
        row[5:] for row in collect_sorted_rows(catalog_df.filter("model = 'dim_dates'"))
    )
    assert calendar_profiles == {
        ("date", 973, 0): 21,
        ("bigint", 973, 0): 11,
        ("string", 973, 0): 6,
    }


def test_audit_counts_missing_and_stale_rows_after_updates(
    scattered, awkward, tmp_path
):
    updated_source = write_raw_tables(tmp_path, **generate_edge_case_tables(seed=1))
    pq.write_table(
        run_reference_query(awkward, "updated_orders"),
        tmp_path / "market_orders.parquet",
    )
    expected = collect_sorted_rows(
        run_reference_query(updated_source, "quality_report")
    )
    for fact in FACT_MODELS:
        columns = [
            x
            for x in run_reference_query(awkward, fact).column_names
            if x != "median_delivery_days"
        ]
        stored, rebuilt = (
            Counter(collect_sorted_rows(run_reference_query(x, fact), *columns))
            for x in (awkward, updated_source)
        )
        for check, rows in {
            "missing_rows": rebuilt - stored,
            "stale_rows": stored - rebuilt,
        }.items():
            status = "warn" if rows else "pass"
            expected.append((f"{fact}.all.{check}", "warn", rows.total(), status))
    assert any(failures for _, _, failures, _ in expected[17:])
    assert collect_sorted_rows(published_mart_audit(scattered, awkward)) == sorted(
        expected
    )


def test_build_and_audit_shuffle_each_staging_table_once(spark, tmp_path):
    session = spark.newSession()
    ids = list(map(str, range(3000)))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    orders = [
        order(n, "2017-03-01", "2017-03-05", "2017-03-09", customer=n) for n in ids
    ]
    null_id_order = order(None, "2017-03-01", customer="0")
    source = write_raw_tables(
        tmp_path / "raw",
        market_orders=[*orders, null_id_order],
        order_reviews=[make_review(n, n, "5") for n in ids],
        customers=[{"customer_id": n, "customer_unique_id": n} for n in ids],
        state_lookup=[],
    )
    mart = str(tmp_path / "mart")
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    with capture_job_metrics(session) as build_metrics:
        models, _ = jobs.build_review_mart(session, source, mart)

    duplicates_df = models["fct_reviews"].filter("order_id IN ('0', '10')")
    duplicates_df.write.parquet(jobs.model_path(mart, "fct_reviews"), "append")
    updated_order = orders[2] | {"order_delivered_customer_date": None}
    write_raw_tables(
        source, market_orders=[updated_order, *orders[3:], null_id_order, null_id_order]
    )
    with capture_job_metrics(session) as audit_metrics:
        failures = dict(
            collect_sorted_rows(
                audit_review_mart(session, mart), "check_name", "failures"
            )
        )
    assert failures["fct_reviews.all.missing_rows"] == 1
    assert failures["fct_reviews.all.stale_rows"] == 5
    assert failures["stg_reviews.order_id.relationship"] == 2
    assert failures["stg_orders.customer_id.relationship"] == 0
    # The build shuffles three tables, three checked keys and the fact rows for two aggregates.
    # The audit also shuffles the stored fact table.
    assert sum(map(sum, build_metrics.read)) < 8.5 * len(ids)
    assert sum(map(sum, audit_metrics.read)) < 9.5 * len(ids)
    assert set(get_cached_rdds()) <= cached_before
