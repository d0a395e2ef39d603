"""Equi-joins that handle skewed join keys.

These add a shuffle that a plain join can often avoid. If both sides have one row per key, there
are no hot keys, so use a plain join instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cartlens.session import get_hot_key_threshold

# Maximum number of hot keys to salt, largest first. Bounds the broadcast without affecting results.
_MAX_SALTED_KEYS = 10_000


def key_hash(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Return a hash of the join keys that is identical on both sides for matching rows.

    Equal values of different numeric types hash differently, so they are cast to a common type.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if all(left_types.get(key) == right_types.get(key) for key in keys):
        return F.hash(*keys)
    common_schema = left.select(*keys).union(right.select(*keys)).schema
    return F.hash(*[col(field.name).cast(field.dataType) for field in common_schema])


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `left.join(right, on, how)`, ensuring that Spark can split skewed partitions.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and no downstream operator relies on the join's partitioning. Most joins here are
    adjacent to an aggregation or another join on the same key, where these conditions fail: Spark
    skips a shuffle and sends the entire hot key to one task. Adding the key's hash to the join keys
    forces dedicated shuffles. A side that Spark measures as small is still broadcast.

    Outer, semi and anti joins can split only the left side, so `right` should have one row per key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hash_expr = key_hash(left, right, keys)
    left = left.withColumn("_key_hash", hash_expr)
    right = right.withColumn("_key_hash", hash_expr)
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def left_join_many(
    left: DataFrame, right: DataFrame, key: str, *extra_keys: str
) -> DataFrame:
    """Left join to a skewed right side that may have many distinct rows for a single key.

    Spark cannot split the right side of a left outer join, so hot keys are salted: their right rows
    are hashed into buckets sized by the hot key threshold, and their left rows are replicated to
    every bucket.
    """
    rows_per_bucket = max(get_hot_key_threshold(right.sparkSession), 1)
    hot_keys = (
        right.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(ceil(count("*") / rows_per_bucket).alias("_parts"))
        .filter("_parts > 1")
        .orderBy(desc("_parts"), key)
        .limit(_MAX_SALTED_KEYS)
    )
    n_buckets = coalesce("_parts", lit(1))
    salted_right = right.join(broadcast(hot_keys), key, "left").select(
        *right.columns,
        pmod(xxhash64(*right.columns), n_buckets).alias("_part"),
        lit(True).alias("_matched"),
    )
    replicated_left = left.join(broadcast(hot_keys), key, "left").withColumn(
        "_part", explode(sequence(lit(0), n_buckets - 1))
    )
    # A salted key always exists on the right, so drop the unmatched rows from its empty buckets.
    return (
        skew_join(replicated_left, salted_right, [key, *extra_keys, "_part"], "left")
        .filter("_matched OR _parts IS NULL")
        .drop("_part", "_parts", "_matched")
    )
