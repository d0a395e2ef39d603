"""Helpers for building test tables and comparing results."""

import inspect
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from threading import Event, Thread
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cartlens.definitions import build_sql_definition
from cartlens.session import HOT_KEY_ROWS_CONF
from cartlens.sources.schemas import RAW_SCHEMAS

day = date.fromisoformat
at = datetime.fromisoformat


def create_large_scale_plan_session(spark):
    """Create a session that plans small tables as large and skewed, with auto-broadcast off."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_CONF, "0")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def prefetch_test_results(request, run, workers=4):
    """Submit `run` with the parameters of each selected test that uses the calling fixture.

    Yields a dict of futures keyed by parameter values. Small queries use few cores, so several
    run concurrently.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    param_names = list(inspect.signature(run).parameters)
    cases = [
        tuple(item.callspec.params[name] for name in param_names)
        for item in tests
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(workers)
    yield {case: pool.submit(run, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def make_arrow_table(name, rows):
    """Build an Arrow table from dicts using the named raw schema. Omitted columns are null."""
    schema = to_arrow_schema(RAW_SCHEMAS[name])
    assert all(row.keys() <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(rows, schema)


def raw(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), RAW_SCHEMAS[name])


def write_raw_tables(folder, **tables):
    """Write raw tables as Parquet files and return the source location."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), f"{folder}/{name}.parquet")
    return str(folder)


def order(
    order_id,
    purchased=None,
    delivered=None,
    promised=None,
    status="delivered",
    customer="c",
):
    return {
        "order_id": order_id,
        "customer_id": customer,
        "order_status": status,
        "order_purchase_timestamp": purchased and at(purchased),
        "order_delivered_customer_date": delivered and at(delivered),
        "order_estimated_delivery_date": promised and at(promised),
    }


def line(order_id, price=10.0, freight=0.0, position=1, product="p", seller="s"):
    return {
        "order_id": order_id,
        "order_item_id": position,
        "product_id": product,
        "seller_id": seller,
        "price": price,
        "freight_value": freight,
    }


def make_review(review_id, order_id, score, answered=None, message=None, created=None):
    return {
        "review_id": review_id,
        "order_id": order_id,
        "review_score": score,
        "review_comment_message": message,
        "review_creation_date": created and at(created),
        "review_answer_timestamp": answered and at(answered),
    }


def update(update_id, changed, state, received=None, deleted=False):
    timestamps = {"changed_at": at(changed), "received_at": at(received or changed)}
    return {"update_id": update_id, **timestamps, "is_deleted": deleted, **state}


def run_sql(location, sql, tables=RAW_SCHEMAS):
    """Run a DuckDB query with a view for each of `tables` that exists at `location`."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(location, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def run_reference_query(location, name):
    """Run the named query's reference SQL against the tables at `location`."""
    return run_sql(location, build_sql_definition(name))


def _sort_key(row):
    def nulls_first(value):
        return (
            value is not None,
            round(value, 5) if isinstance(value, float) else value,
        )

    return [nulls_first(value) for value in row]


def collect_sorted_rows(result, *columns):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_sort_key)


def _values_equal(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_table(actual, expected):
    """Assert that columns, types and rows match, including duplicates and ignoring row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    actual_schema, expected_schema = (
        [(f.name, str(f.type)) for f in table.schema] for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_executed_plan(df):
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_join_output_rows(df):
    """Execute `df` and return the total output row count of all joins in its plan."""

    def count_join_rows(node):
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return count_join_rows(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_join_rows(node.plan())
        node_rows = (
            node.metrics().apply("numOutputRows").value() if "Join" in name else 0
        )
        return node_rows + sum(
            count_join_rows(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return count_join_rows(df._jdf.queryExecution().executedPlan())


@contextmanager
def capture_job_metrics(spark, group=None):
    """Capture a block's job count (`jobs`) and shuffle records read per stage and task (`read`).

    Pass `group` for a streaming query, which runs in its own job group.
    """
    context = spark.sparkContext
    group = group or uuid.uuid4().hex
    job_metrics = SimpleNamespace()
    context.setLocalProperty("spark.jobGroup.id", group)
    try:
        yield job_metrics
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    status_store = context._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(group)

    def get_shuffle_records_read(stage_id):
        tasks = status_store.taskList(stage_id, 0, 10_000)
        task_metrics = (tasks.apply(n).taskMetrics() for n in range(tasks.size()))
        return [
            x.get().shuffleReadMetrics().recordsRead()
            for x in task_metrics
            if x.isDefined()
        ]

    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    job_metrics.jobs, job_metrics.read = len(job_ids), list(
        map(get_shuffle_records_read, sorted(stage_ids))
    )


def max_shuffle_read_share(metrics, fewest_rows):
    """Return the largest fraction read by one task of any shuffle with at least `fewest_rows`."""
    return max(
        max(counts) / sum(counts)
        for counts in metrics.read
        if sum(counts) >= fewest_rows
    )


@contextmanager
def simulate_executor_loss(spark):
    """Repeatedly invalidate all shuffle output, backing off exponentially so jobs can finish."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()

    def invalidate_shuffle_outputs():
        delay_seconds = 0.2
        while not stop_event.wait(delay_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            delay_seconds *= 1.2

    fault_injector = Thread(target=invalidate_shuffle_outputs)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()
