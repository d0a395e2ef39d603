"""Top-k rows and groups. Each task keeps only its local top-k before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from cartlens.functions import ColumnOrName
from cartlens.functions.money import cents_or_zero, from_cents


def first_n(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    n: int = 20,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the first `n` rows by `order_by`, globally or within each `per` group."""
    if not per:
        return df.orderBy(*order_by).limit(n)
    position = row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return (
        df.withColumn("_position", position)
        .filter(col("_position") <= n)
        .drop("_position")
    )


def top_k_groups(df: DataFrame, key: str, amount_col: str, k: int = 20) -> DataFrame:
    """Return the top `k` groups by total amount with their `rank`. Ties are broken by key."""
    totals = df.groupBy(key).agg(F.sum(cents_or_zero(amount_col)).alias("cents"))
    entry = struct((-col("cents")).alias("order"), key, "cents")
    return (
        first_n(totals, [desc("cents"), key], k)
        .agg(sort_array(collect_list(entry)).alias("leaders"))
        .select(posexplode("leaders").alias("index", "leader"))
        .select(
            (col("index") + 1).alias("rank"),
            col("leader")[key].alias(key),
            from_cents("leader.cents").alias(amount_col),
        )
    )


def top_k_series(df: DataFrame, key: str, amount_col: str, k: int = 20) -> DataFrame:
    """Return all rows of the top `k` groups by total amount. Reads `df` twice."""
    top_keys = top_k_groups(df, key, amount_col, k).select(key)
    return df.join(broadcast(top_keys), key, "left_semi").select(df.columns)


def heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return each `value` in at least `min_share` of the non-null rows, with `rows` and `all_rows`.

    A fixed-size frequent items sketch (Karp et al., 2003) yields a superset of these values, and a
    second pass counts only those candidates. Neither pass shuffles the long tail.
    """
    values = df.select(col(column).alias("value")).filter("value IS NOT NULL")
    candidates = values.stat.freqItems(["value"], min_share / 2).select(
        explode("value_freqItems").alias("candidate")
    )
    # The sketch has 2 / min_share counters, which bounds the number of candidates to broadcast.
    counts = (
        values.join(broadcast(candidates), col("value") == col("candidate"), "left")
        .groupBy(col("candidate").alias("value"))
        .agg(count("*").alias("rows"))
    )
    return (
        counts.agg(
            collect_list(struct("*")).alias("counts"), F.sum("rows").alias("all_rows")
        )
        .select(inline("counts"), "all_rows")
        .filter(col("value").isNotNull() & (col("rows") / col("all_rows") >= min_share))
    )
