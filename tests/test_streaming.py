"""Tests that streaming output is independent of arrival order, micro-batching and restarts."""

import random

import pyarrow.parquet as pq
import pytest

from cartlens.definitions import build_sql_definition
from cartlens.streaming import jobs, orders, reviews, runtime, sales
from cartlens.streaming.runtime import StreamTarget, read_raw_stream, await_queries
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_table,
    max_shuffle_read_share,
    run_reference_query,
    capture_job_metrics,
    order,
    raw,
    make_review,
    collect_sorted_rows,
    run_sql,
    update,
    write_raw_tables,
)

VALIDATION_RESULTS_SQL = f"""
    SELECT DISTINCT order_updates.*, verdict
    FROM order_updates JOIN ({build_sql_definition("stream_order_validation")}) USING (update_id)"""

# For each job, the SQL that computes its expected output tables from the rows received so far.
EXPECTED_SQL_BY_JOB = {
    "weekly_sales": {sales.WEEKLY_SALES: build_sql_definition("stream_weekly_sales")},
    "order_validation": {
        orders.STAGED_UPDATES: f"SELECT * EXCLUDE (verdict) FROM ({VALIDATION_RESULTS_SQL}) WHERE verdict = 'ok'",
        orders.QUARANTINED_UPDATES: f"FROM ({VALIDATION_RESULTS_SQL}) WHERE verdict <> 'ok'",
    },
    "hourly_updates": {
        orders.HOURLY_UPDATES: build_sql_definition("stream_hourly_updates"),
        orders.LATE_UPDATES: """
            SELECT DISTINCT * FROM order_updates WHERE received_at > changed_at + INTERVAL 1 DAY""",
    },
    "overdue_orders": {
        orders.OVERDUE_ORDERS: build_sql_definition("stream_overdue_orders")
    },
    "delivery_reviews": {
        reviews.DELIVERY_REVIEWS: build_sql_definition("stream_delivery_reviews")
    },
    "review_score_trend": {
        reviews.REVIEW_SCORE_TREND: build_sql_definition("stream_review_score_trend")
    },
}


def append_source_file(source, table, rows):
    table_dir = source / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def delete_last_commits(target_dir):
    """Delete each checkpoint's latest commit to simulate a crash after a micro-batch's writes."""
    for commit_log_dir in target_dir.glob("_checkpoints/*/commits"):
        last_commit = max(
            commit_log_dir.glob("[0-9]*"), key=lambda commit: int(commit.name)
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.fixture
def target(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return StreamTarget(session, str(tmp_path / "target"))


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB)
def test_output_matches_reference_after_each_append_and_replay(target, tmp_path, job):
    tables = generate_edge_case_tables(seed=2)
    source = tmp_path / "source"
    stream_names = ("order_items", "order_reviews", "order_updates")
    rows_by_stream = {name: tables.pop(name) for name in stream_names}
    write_raw_tables(source, **tables)
    for batch_slice in (slice(0, None, 2), slice(None)):
        for name, rows in rows_by_stream.items():
            append_source_file(source, name, rows[batch_slice])
        await_queries(jobs.JOBS[job](target, str(source)))
        for table, sql in EXPECTED_SQL_BY_JOB[job].items():
            assert_same_table(target.read(table), run_sql(source, sql))
        delete_last_commits(tmp_path / "target")
    assert not any(target.read(table).isEmpty() for table in EXPECTED_SQL_BY_JOB[job])


def test_csv_files_are_ingested_exactly_once_despite_interruption(
    target, tmp_path, stop_at
):
    files = generate_edge_case_tables(seed=2)["landing_files"]
    item_files = [file for file in files if file["table_name"] == "order_items"]
    random.Random(0).shuffle(item_files)
    source = write_raw_tables(tmp_path / "source", landing_files=item_files)

    def write_and_ingest(new_files):
        for file in new_files:
            partition_dir = tmp_path / "landing" / f"file_id={file['file_id']}"
            partition_dir.mkdir(parents=True)
            (partition_dir / "export.csv").write_bytes(file["content"].encode())
        await_queries(
            sales.start_csv_ingest(target, f"{tmp_path}/landing", max_batch_bytes=1)
        )

    write_and_ingest(item_files[:2])
    with stop_at(runtime, "write_table", call=2):
        write_and_ingest(item_files[2:])
    write_and_ingest([])
    assert_same_table(
        target.read("order_items"), run_reference_query(source, "stream_csv_ingest")
    )
    malformed_counts = collect_sorted_rows(
        run_reference_query(source, "csv_file_audit"), "short_records", "long_records"
    )
    assert (
        target.read("order_items_rejected").count()
        == sum(map(sum, malformed_counts))
        > 0
    )


def test_csv_with_swapped_columns_is_rejected_until_corrected(target, tmp_path):
    (landing_dir := tmp_path / "landing").mkdir()

    def write_and_ingest(last_columns, last_values):
        header = f"seller_id,seller_zip_code_prefix,{last_columns}"
        (landing_dir / "sellers.csv").write_bytes(
            f"{header}\r\ns,01,{last_values}\r\n".encode()
        )
        await_queries(sales.start_csv_ingest(target, str(landing_dir), "sellers"))

    with pytest.raises(Exception, match="The header is not .*sellers.csv"):
        write_and_ingest("seller_state,seller_city", "AA,town")
    assert target.read("sellers").isEmpty()
    write_and_ingest("seller_city,seller_state", "town,AA")
    assert collect_sorted_rows(target.read("sellers")) == [
        (None, "s", "01", "town", "AA")
    ]


def test_order_becomes_overdue_without_update_and_is_removed_on_delivery(
    target, tmp_path
):
    shipped_order = order("o", promised="2018-08-10", status="shipped")
    steps = [
        (update(1, "2018-08-10 23:59", shipped_order), []),
        (update(2, "2018-08-12", order("other")), [("o", 2)]),
        (update(4, "2018-08-11", order("o", delivered="2018-08-11")), []),
        (update(3, "2018-08-11", shipped_order), []),
    ]
    for order_update, expected in steps:
        append_source_file(tmp_path, "order_updates", [order_update])
        await_queries(jobs.overdue_orders(target, str(tmp_path)))
        assert (
            collect_sorted_rows(
                target.read(orders.OVERDUE_ORDERS), "order_id", "days_overdue"
            )
            == expected
        )


def test_reviews_join_within_30_days_of_delivery_even_if_they_arrive_first(
    target, tmp_path
):
    answer_times = {
        "too early": "2018-08-10 11:59:59",
        "at once": "2018-08-10 12:00:00",
        "just in time": "2018-09-09 12:00:00",
        "too late": "2018-09-09 12:00:01",
    }
    review_rows = [
        make_review(review_id, "o", "4", time)
        for review_id, time in answer_times.items()
    ]
    append_source_file(tmp_path, "order_reviews", review_rows)
    append_source_file(tmp_path, "order_updates", [])
    append_source_file(
        tmp_path,
        "order_updates",
        [update(1, "2019-01-01", order("o", None, answer_times["at once"]))],
    )
    streams = [
        read_raw_stream(target.spark, str(tmp_path), name, max_batch_bytes=1)
        for name in ("order_updates", "order_reviews")
    ]
    await_queries(reviews.start_delivery_reviews(target, *streams))
    matches = collect_sorted_rows(target.read(reviews.DELIVERY_REVIEWS), "review_id")
    assert matches == [("at once",), ("just in time",)]


def test_all_reviews_for_hot_order_key_join_without_shuffle_skew(spark, tmp_path):
    target = StreamTarget(spark, f"{tmp_path}/target")
    review_ids = range(9000)
    order_ids = ["0" if n % 3 == 0 else str(n % 200) for n in review_ids]
    review_rows = [
        make_review(str(n), order_ids[n], "4", "2018-08-11") for n in review_ids
    ]
    append_source_file(tmp_path, "order_reviews", review_rows)
    deliveries = [
        update(n, "2018-08-10", order(str(n), None, "2018-08-10")) for n in range(200)
    ]
    append_source_file(tmp_path, "order_updates", deliveries)
    (query,) = jobs.delivery_reviews(target, str(tmp_path))
    with capture_job_metrics(spark, group=query.runId) as metrics:
        await_queries([query])
    matches = collect_sorted_rows(target.read(reviews.DELIVERY_REVIEWS), "review_id")
    assert matches == sorted((str(n),) for n in review_ids)
    assert max_shuffle_read_share(metrics, fewest_rows=5000) < 0.2


def test_table_stays_readable_while_next_version_is_written(
    target, tmp_path, monkeypatch
):
    observed_counts = []
    original_write_table = runtime.write_table

    def write_in_two_steps(df, path):
        original_write_table(df.limit(0), path)
        observed_counts.append(target.read(reviews.REVIEW_SCORE_TREND).count())
        original_write_table(df, path)

    for answered_at in ("2018-03-01", "2018-08-01"):
        append_source_file(
            tmp_path, "order_reviews", [make_review("r", "o", "2", answered_at)]
        )
        await_queries(jobs.review_score_trend(target, str(tmp_path)))
        monkeypatch.setattr(runtime, "write_table", write_in_two_steps)
    assert [*observed_counts, target.read(reviews.REVIEW_SCORE_TREND).count()] == [4, 8]


def test_job_with_trigger_interval_keeps_running(target, tmp_path):
    (tmp_path / "order_reviews.parquet").mkdir()
    target = StreamTarget(target.spark, target.location, interval="100 milliseconds")
    (query,) = jobs.review_score_trend(target, str(tmp_path))
    try:
        assert target.read(reviews.REVIEW_SCORE_TREND).isEmpty()
        new_reviews_df = raw(
            target.spark, "order_reviews", [make_review("r", "o", "2", "2018-08-10")]
        )
        new_reviews_df.coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/order_reviews.parquet"
        )
        query.processAllAvailable()
        assert (
            collect_sorted_rows(target.read(reviews.REVIEW_SCORE_TREND), "low_count")
            == [(1,)] * 4
        )
    finally:
        query.stop()
