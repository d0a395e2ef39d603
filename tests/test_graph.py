"""Tests for skew handling in connected components when one node has a third of all edges."""

import pytest

from cartlens.operators.graph import connected_components
from cartlens.session import HOT_KEY_ROWS_CONF
from tests.support import (
    max_shuffle_read_share,
    capture_job_metrics,
    collect_sorted_rows,
)


@pytest.mark.parametrize("hub", [-1, 100_000])
def test_hub_edges_are_distributed_across_tasks(scattered, hub):
    scattered.conf.set(HOT_KEY_ROWS_CONF, "1000")
    scattered.conf.set("spark.sql.shuffle.partitions", "16")
    edges_df = scattered.range(30_000).selectExpr(
        "id", f"IF(id % 3 = 0, {hub}, id + 30000) AS other"
    )
    with capture_job_metrics(scattered) as metrics:
        components = collect_sorted_rows(connected_components(edges_df, "id", "other"))
    root, *members = sorted([hub, *range(0, 30_000, 3)])
    isolated_pairs = [(n + 30_000, n) for n in range(30_000) if n % 3]
    assert components == sorted([*((node, root) for node in members), *isolated_pairs])
    assert max_shuffle_read_share(metrics, fewest_rows=30_000) < 0.15
