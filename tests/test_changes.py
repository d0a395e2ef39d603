"""Tests that incremental updates match a full rebuild, even after an interruption."""

import random

import pytest

from cartlens.plans.changes import jobs, orders, queries, sales
from cartlens.plans.changes.feed import split_into_batches
from cartlens.sources.tables import read_raw_table
from tests.support import (
    assert_same_table,
    run_reference_query,
    line,
    order,
    raw,
    update,
    write_raw_tables,
)
from tests.test_sales import sources


def assert_up_to_date(spark, source, target):
    facts = jobs.open_line_facts(spark, source, target)
    stored_tables = {
        "orders_upsert": orders.current_orders(jobs.open_orders(spark, source, target)),
        "line_facts_incremental": facts.read(),
        "sales_analysis_incremental": jobs.open_sales_report(facts, target).read(),
    }
    for name, df in stored_tables.items():
        assert_same_table(df, run_reference_query(source, name))


def test_handles_out_of_order_and_replayed_batches(spark, awkward, tmp_path):
    early_df, late_df = split_into_batches(
        read_raw_table(spark, awkward, "order_updates"), 2
    )
    assert not early_df.isEmpty() and not late_df.isEmpty()
    for batch_df in (late_df, early_df, late_df):
        jobs.apply_order_updates(spark, awkward, str(tmp_path), batch_df)
    assert_up_to_date(spark, awkward, str(tmp_path))


@pytest.fixture
def moving_orders(tmp_path):
    """Write a source whose updates change the sales date range of two categories.

    One deletes the last toy sale. The other dates an undated order, making it the first game sale.
    """
    initial_orders = [
        order("first", "2018-01-05"),
        order("second", "2018-01-19"),
        order("last", "2018-03-02"),
        order("game", "2018-09-01"),
        order("undated"),
    ]
    items = [line("first"), line("second"), line("last")]
    items += [line("game", product="other"), line("undated", product="other")]
    updates = [
        update(1, "2018-10-01", order("last", "2018-03-02"), deleted=True),
        update(2, "2018-10-01", order("undated", "2018-08-10")),
    ]
    return write_raw_tables(
        tmp_path / "source", **sources(initial_orders, items), order_updates=updates
    )


def test_only_affected_partitions_are_rewritten(spark, moving_orders, tmp_path):
    target = tmp_path / "target"
    jobs.apply_order_updates(
        spark, moving_orders, str(target), raw(spark, "order_updates", [])
    )
    files_before = set(target.glob("*/*=*/part-*"))
    updates_df = read_raw_table(spark, moving_orders, "order_updates")
    jobs.apply_order_updates(spark, moving_orders, str(target), updates_df)
    assert_up_to_date(spark, moving_orders, str(target))
    assert {path.parent.name for path in files_before if path.exists()} == {
        *(f"purchase_month=2018-{end}" for end in ("01-31", "09-30")),
        *(f"month_end_date=2018-{end}" for end in ("01-31", "09-30")),
        *(f"period_end_date=2018-{end}" for end in ("01-05", "01-12", "01-19")),
    }


def test_order_update_reads_only_affected_and_adjacent_months(spark, tmp_path):
    initial_orders = [
        order(f"o{month}", f"2018-{month:02}-15") for month in range(1, 11)
    ]
    date_update = update(1, "2018-11-01", order("o5", "2018-06-20"))
    tables = sources(initial_orders, [line(row["order_id"]) for row in initial_orders])
    source = write_raw_tables(
        tmp_path / "source", **tables, order_updates=[date_update]
    )
    target = tmp_path / "target"
    jobs.apply_order_updates(
        spark, source, str(target), raw(spark, "order_updates", [])
    )

    scanned_months = ("2018-04", "2018-05", "2018-06", "2018-07")
    part_files = target.glob("*/*=2018-*/part-*")
    pruned_files = {
        x: x.read_bytes()
        for x in part_files
        if not x.parent.name.split("=")[1].startswith(scanned_months)
    }
    assert len(pruned_files) > 12
    # Corrupt the partitions that should be pruned, so that reading any of them fails.
    for path, content in pruned_files.items():
        path.write_bytes(bytes(len(content)))
    jobs.apply_order_updates(
        spark, source, str(target), raw(spark, "order_updates", [date_update])
    )
    for path, content in pruned_files.items():
        path.write_bytes(content)
    assert_up_to_date(spark, source, str(target))


@pytest.mark.parametrize("step", ["refresh_sales_report", "restate_weeks"])
def test_interrupted_refresh_recovers_on_rerun(
    spark, moving_orders, tmp_path, stop_at, step
):
    target = f"{tmp_path}/target"
    updates_df = read_raw_table(spark, moving_orders, "order_updates")
    with stop_at(sales, step):
        jobs.apply_order_updates(spark, moving_orders, target, updates_df)
    jobs.apply_order_updates(spark, moving_orders, target, updates_df)
    assert_up_to_date(spark, moving_orders, target)


@pytest.mark.parametrize("chance_of_change", [0, 0.01, 0.5])
def test_status_history_handles_hot_key_spanning_many_slices(
    scattered, tmp_path, chance_of_change
):
    rng, status, updates = random.Random(5), None, []
    for update_id in range(600):
        if rng.random() < chance_of_change:
            status = rng.choice([None, "shipped", "Shipped"])
        state = order(rng.choice(["hot"] * 8 + ["a", "z"]), status=status)
        updates.append(update(update_id, f"2018-01-{1 + update_id // 200:02}", state))
    source = write_raw_tables(tmp_path, order_updates=updates + updates[::7])
    expected = run_reference_query(source, "order_status_history")
    assert_same_table(queries.order_status_history(scattered, source), expected)
