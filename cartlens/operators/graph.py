"""Connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from cartlens.operators.layout import KeyLayout, measure_keys
from cartlens.sources.scratch import make_iteration_checkpointer


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, low_layout: KeyLayout) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbour, if smaller."""
    return low_layout.join(edges, _min_neighbours(edges, "low"), "left").select(
        "high",
        coalesce("least", "low").alias("low"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, high_layout: KeyLayout) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    is_min_neighbour = col("low") == col("least")
    return (
        high_layout.join(edges, _min_neighbours(edges, "high"))
        .select(
            when(is_min_neighbour, col("high")).otherwise(col("low")).alias("high"),
            col("least").alias("low"),
            (col("moved") | ~is_min_neighbour).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` in an edge list to its component's minimum node, `root`. Roots are omitted.

    Alternates the large-star and small-star operations of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star. The edge count never grows, a
    path of length n converges in about log2(n) iterations, and no adjacency lists are collected.
    High-degree nodes emerge along the way, so each iteration detects hot keys again and salts
    their edges.
    """
    endpoints = greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias(
        "low"
    )
    checkpoint = make_iteration_checkpointer(df.sparkSession)
    edges = checkpoint(
        df.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct()
    )
    while True:
        low_layout, high_layout = measure_keys({"low": [edges], "high": [edges]})
        edges = checkpoint(
            _small_star(
                _large_star(edges.select("high", "low"), low_layout), high_layout
            )
        )
        if edges.filter("moved").isEmpty():
            return edges.select(col("high").alias("node"), col("low").alias("root"))
