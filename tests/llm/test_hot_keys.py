"""Tests that a hot key with a third of the rows does not cause task skew. All text is synthetic."""

import pytest
from pyspark.sql.functions import col, rtrim

from cartlens.llm.frames import (
    join_counted,
    lookup_join_by_group,
    materialize_and_release_shuffles,
    exclude_keys,
)
from cartlens.llm.reply_trees import select_best_paths
from cartlens.llm.unigram import UnigramModel
from cartlens.session import HOT_KEY_ROWS_CONF
from tests.support import (
    max_shuffle_read_share,
    capture_job_metrics,
    collect_sorted_rows,
)


@pytest.fixture
def numbers(scattered):
    """Return 30,000 IDs in a session with auto-broadcast off and a 1,000-row hot key threshold."""
    scattered.conf.set(HOT_KEY_ROWS_CONF, "1000")
    scattered.conf.set("spark.sql.shuffle.partitions", "16")
    return scattered.range(30_000, numPartitions=48)


@pytest.mark.parametrize("hot_source, its_value", [("7", "7"), ("NULL", "0")])
def test_lookup_join_avoids_skew_when_too_large_to_broadcast(
    numbers, hot_source, its_value
):
    docs = numbers.selectExpr(
        "id AS _salt", f"IF(id % 3 = 0, {hot_source}, id) AS source"
    )
    sources = materialize_and_release_shuffles(
        numbers.selectExpr("nullif(id, 0) AS source", "rpad(id, 400, ' ') AS value")
    )
    with capture_job_metrics(numbers.sparkSession) as metrics:
        joined = lookup_join_by_group(docs, "source", sources, "value")
        values = collect_sorted_rows(joined.select("_salt", rtrim("value")))
    assert values == [(n, str(n) if n % 3 else its_value) for n in range(30_000)]
    assert max_shuffle_read_share(metrics, fewest_rows=30_000) < 0.15


@pytest.mark.parametrize(
    "hot_id, n_kept", [("2", 10_000), ("7", 20_000), ("NULL", 20_000)]
)
def test_exclude_keys_avoids_skew_on_hot_or_null_id(numbers, hot_id, n_kept):
    docs = numbers.selectExpr(f"IF(id % 3 = 0, {hot_id}, id) AS doc_id")
    excluded_ids = numbers.filter("id % 2 = 0").selectExpr("nullif(id, 0) AS doc_id")
    with capture_job_metrics(numbers.sparkSession) as metrics:
        assert (
            len(collect_sorted_rows(exclude_keys(docs, col("doc_id"), excluded_ids)))
            == n_kept
        )
    assert max_shuffle_read_share(metrics, fewest_rows=30_000) < 0.15


def test_join_counted_does_not_shuffle_frequent_shingles(numbers):
    shingles = numbers.selectExpr("IF(id < 20000, id % 200, id) AS shingle", "id")
    shingle_counts = materialize_and_release_shuffles(
        shingles.groupBy("shingle").count()
    )
    with capture_job_metrics(numbers.sparkSession) as metrics:
        joined = collect_sorted_rows(
            join_counted(shingles, shingle_counts, "shingle", "count"), "id", "count"
        )
    assert joined == [(n, 100 if n < 20_000 else 1) for n in range(30_000)]
    assert max(map(sum, metrics.read)) == 2 * 10_000


def test_unigram_model_avoids_skew_when_word_is_hot_only_at_scoring(numbers):
    model = UnigramModel.train(numbers.coalesce(4).selectExpr("string(id) AS text"), 1)
    docs = numbers.coalesce(4).selectExpr(
        "id", "IF(id % 3 = 0, 'spam spam', string(id)) AS text"
    )
    with capture_job_metrics(numbers.sparkSession) as metrics:
        known_counts = collect_sorted_rows(model.score(docs), "id", "n_known")
    assert known_counts == [(n, 2 if n % 3 else 1) for n in range(30_000)]
    assert max_shuffle_read_share(metrics, fewest_rows=30_000) < 0.15


def test_best_paths_avoid_skew_on_high_fanout_message(numbers):
    messages = numbers.coalesce(4).selectExpr(
        "IF(id < 15000, 0, id) AS tree_id",
        "id AS message_id",
        "CASE WHEN id = 1 THEN 0 WHEN id BETWEEN 2 AND 14999 THEN 1 END AS parent_id",
        "'user' AS role",
        "'' AS text",
        "IF(id = 77, 1.0, 0.0) AS score",
    )
    with capture_job_metrics(numbers.sparkSession) as metrics:
        turns = collect_sorted_rows(
            select_best_paths(messages), "tree_id", "position", "message_id"
        )
    assert turns == [
        (0, 1, 0),
        (0, 2, 1),
        (0, 3, 77),
        *((n, 1, n) for n in range(15_000, 30_000)),
    ]
    assert max_shuffle_read_share(metrics, fewest_rows=30_000) < 0.15
