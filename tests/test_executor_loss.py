"""Tests that results stay correct when Spark recomputes shuffle output after executor loss."""

import pytest

from cartlens.registry import get_all_queries
from cartlens.session import HOT_KEY_ROWS_CONF
from tests.support import assert_same_table, run_reference_query, simulate_executor_loss

# These queries are sensitive to recomputation: they salt by partition ID, assign row numbers,
# compute slice boundaries, iterate or overwrite a table.
QUERIES = [
    "sales_analysis",
    "products_bought_together",
    "seller_rating_at_purchase",
    "order_status_history",
    "buyer_identity_clusters",
    "orders_upsert",
]


@pytest.mark.parametrize("name", QUERIES)
def test_result_matches_reference_after_executor_loss(scattered, awkward, name):
    scattered.conf.set(HOT_KEY_ROWS_CONF, "40")
    with simulate_executor_loss(scattered):
        result = get_all_queries()[name](scattered, awkward).toArrow()
    assert_same_table(result, run_reference_query(awkward, name))
