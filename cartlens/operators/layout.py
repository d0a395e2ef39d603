"""Skew-aware planning for operations on one key: shuffle reuse or salting.

Deduplication, joins and aggregations by order can share one partitioning, at one shuffle per
table. However, a key with a third of the rows would then be processed by a single task. A scan of
the key column detects such skew and selects between two plans that produce the same results.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    grouping,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from cartlens.operators.cleaning import union_all
from cartlens.operators.joins import key_hash, left_join_many, skew_join
from cartlens.session import get_hot_key_threshold
from cartlens.sources.scratch import snapshot

# Expected number of sampled rows for a key at the hot key threshold. A key with twice as many rows
# is then missed less than once in ten million runs.
_MIN_SAMPLE_HITS = 50
# Minimum task count used to compute average rows per task, even if the session has fewer tasks.
_MIN_TASKS = 16
# Salting limits. Adaptive query execution (AQE) splits any partitions that remain too large.
_MAX_SALTED_KEYS = 100
_MAX_SALTS = 1024
_SALTS_PER_TASK = 16
# Typical size of a Parquet row group, the smallest unit that a task can read.
_ROW_GROUP_BYTES = 128 * 1024**2
# Target rows per block on each side of a many-to-many block join.
_BLOCK_ROWS = 256
# Maximum size of a broadcast lookup table.
_BROADCAST_THRESHOLD_BYTES = 8 * 1024**2


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain scan is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def ensure_min_parallelism(scan: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` only if the scan has too few input splits to use all cores."""
    spark = scan.sparkSession
    cores = spark.sparkContext.defaultParallelism
    is_splittable = estimate_size_bytes(scan) > cores * _ROW_GROUP_BYTES
    return (
        scan
        if is_splittable or len(scan.inputFiles()) >= cores
        else scan.repartition(key)
    )


def split_hot_groups(
    scan: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of regular groups and the rows of hot groups (None if there are none).

    Counting the groups requires an extra pass over the keys. Null keys are grouped together.
    """
    hashed_df = scan.withColumn("_group", xxhash64(*keys))
    is_hot = col("count") > get_hot_key_threshold(scan.sparkSession)
    hot_groups = hashed_df.groupBy("_group").count().filter(is_hot)
    if hot_groups.isEmpty():
        return scan, None
    hot_groups = snapshot(hot_groups)
    regular_df, hot_df = (
        skew_join(hashed_df, hot_groups, "_group", how) for how in ("anti", "semi")
    )
    return regular_df.drop("_group"), hot_df.drop("_group")


def _task_count(spark: SparkSession) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), _MIN_TASKS)


def _detect_hot_keys(
    key_scans: Sequence[tuple[str, DataFrame]], threshold: int, with_nulls: bool
) -> list[frozenset]:
    """Return the hottest values for each (key, table) pair, scanning each table only once."""
    min_hits = min(_MIN_SAMPLE_HITS, threshold)

    def sample_keys(scan: DataFrame) -> DataFrame:
        keys = [
            struct(lit(slot).alias("slot"), col(key).alias("value"))
            for slot, (key, table) in enumerate(key_scans)
            if table is scan
        ]
        return scan.sample(min_hits / threshold, seed=0).select(inline(array(*keys)))

    samples = union_all(map(sample_keys, dict.fromkeys(scan for _, scan in key_scans)))
    counts = (
        (samples if with_nulls else samples.dropna())
        .groupingSets([["slot"], ["slot", "value"]], "slot", "value")
        .agg(count("*").alias("rows"), grouping("value").alias("is_total"))
        .orderBy(desc("is_total"), desc("rows"))
        .take(len(key_scans) * (1 + _MAX_SALTED_KEYS))
    )
    num_tasks = _task_count(samples.sparkSession)
    cutoffs = {
        row.slot: max(min_hits, row.rows / num_tasks) for row in counts if row.is_total
    }
    hot_rows = [
        row for row in counts if not row.is_total and row.rows >= cutoffs[row.slot]
    ]
    return [
        frozenset(row.value for row in hot_rows if row.slot == slot)
        for slot in range(len(key_scans))
    ]


def measure_keys(
    scans: Mapping[str, Sequence[DataFrame]], with_nulls: bool = False
) -> list[KeyLayout]:
    """Measure skew as in `KeyLayout.measure` for several keys of the same type in a single pass."""
    key_scans = [(key, scan) for key, tables in scans.items() for scan in tables]
    threshold = get_hot_key_threshold(key_scans[0][1].sparkSession)
    if threshold == 0:
        return [KeyLayout(key) for key in scans]
    detected = iter(_detect_hot_keys(key_scans, threshold, with_nulls))
    hot_values = {
        key: tuple(islice(detected, len(tables))) for key, tables in scans.items()
    }
    return [
        KeyLayout(key, not any(values), values) for key, values in hot_values.items()
    ]


def _row_salt(df: DataFrame, key: str, num_salts: Column) -> Column:
    """Compute a salt from the partition ID, the integer columns and one non-key string column.

    The partition ID distributes exact duplicates, and the values distribute rows from the same
    partition. Unlike a random number or a floating-point sum, both are stable across task retries.
    """
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name != key
    ]
    integer_cols = [name for name, dtype in df.dtypes if dtype in ("int", "bigint")]
    return pmod(
        F.hash(spark_partition_id(), *string_cols[:1], *integer_cols), num_salts
    )


@dataclass(frozen=True)
class KeyLayout:
    """Execution strategy for operations on one key, which is assumed skewed unless measured as even.

    `hot` holds the hot key values detected in each measured table.
    """

    key: str
    is_even: bool = False
    hot: tuple[frozenset, ...] = ()

    @classmethod
    def measure(
        cls, key: str, *scans: DataFrame, with_nulls: bool = False
    ) -> KeyLayout:
        """Detect hot keys in tables that are cheap to scan. Pass the left side of the join first.

        A key is hot if its row count exceeds both the session threshold and the average rows per
        task. Null keys never match, so Spark filters them out before an inner join's shuffles. Set
        `with_nulls` if downstream operations retain them.
        """
        return measure_keys({key: scans}, with_nulls)[0]

    def without_first(self) -> KeyLayout:
        """Return the layout for a join whose left side is the second measured table."""
        return replace(self, hot=self.hot[1:])

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by the key for downstream operations, unless it may be skewed."""
        return df.repartition(self.key) if self.is_even else df

    def distinct(self, df: DataFrame) -> DataFrame:
        """Remove duplicate rows."""
        return self.gather(df).distinct()

    def thin_out(self, df: DataFrame) -> DataFrame:
        """Deduplicate early, but only if the key may be skewed."""
        return df if self.is_even else df.distinct()

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        how: str = "inner",
        extra_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Run an inner, left, semi or anti join. An unmeasured side must have few rows per key."""
        if self.is_even:
            return left.join(right, [self.key, *extra_keys], how)
        left, right, join_keys = self._salted(left, right, splits_right=how == "inner")
        return skew_join(left, right, [*join_keys, *extra_keys], how).drop("_salt")

    def left_join_many(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Run a left join in which either side may be heavily skewed."""
        if self.is_even:
            return left.join(right, self.key, "left")
        left, right, join_keys = self._salted(left, right, splits_right=False)
        return left_join_many(left, right, *join_keys).drop("_salt")

    def _salted(
        self, left: DataFrame, right: DataFrame, splits_right: bool
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Salt the hot keys and return both sides along with the join keys.

        The skewed side is split across salt buckets, and the other side is replicated to each one.
        A key that is hot on both sides is split along both dimensions of a salt grid.
        """
        left_hot = frozenset().union(*self.hot[:1])
        right_hot = frozenset().union(*self.hot[1:] if splits_right else ())
        if not left_hot | right_hot:
            return left, right, [self.key]
        key = col(self.key)
        num_salts = min(_SALTS_PER_TASK * _task_count(left.sparkSession), _MAX_SALTS)

        def is_in(values: frozenset) -> Column:
            return when(key.isNull(), None in values).otherwise(
                key.isin(*values - {None})
            )

        grid_side = when(is_in(left_hot & right_hot), math.isqrt(num_salts))
        grid_rows, grid_cols = (
            grid_side.when(is_in(x), num_salts).otherwise(1)
            for x in (left_hot, right_hot)
        )
        salt = col("_salt")
        left_salts = sequence(salt * grid_cols, (salt + 1) * grid_cols - 1)
        right_salts = sequence(salt, grid_rows * grid_cols - 1, grid_cols)
        right = right.filter(key.isNotNull())
        left = left.withColumn("_salt", _row_salt(left, self.key, grid_rows))
        right = right.withColumn("_salt", _row_salt(right, self.key, grid_cols))
        return (
            left.withColumn("_salt", explode(left_salts)),
            right.withColumn("_salt", explode(right_salts)),
            [self.key, "_salt"],
        )

    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add per-key aggregates to each row. The key must not be null.

        Unless the key is evenly distributed, `df` is read twice and must be deterministic.
        """
        if self.is_even:
            window = Window.partitionBy(self.key)
            return df.withColumns(
                {name: expr.over(window) for name, expr in aggregates.items()}
            )
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        return self.join(df, df.groupBy(self.key).agg(*agg_exprs))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    scan: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key, salting the keys that are hot in `df`.

    This includes null keys if the join retains them. If `df` is expensive to compute, pass its
    source `scan` to sample instead. Composite keys are checked for skew by their hash.
    """
    probe_df = df if scan is None else scan
    key, extra_keys = (on, ()) if isinstance(on, str) else ("_keys", on)
    if extra_keys:
        hashed_key = key_hash(df, lookup, extra_keys)
        df, lookup, probe_df = (
            table.withColumn(key, hashed_key) for table in (df, lookup, probe_df)
        )
    layout = KeyLayout.measure(key, probe_df, with_nulls=how in ("left", "left_anti"))
    return (
        replace(layout, is_even=False).join(df, lookup, how, extra_keys).drop("_keys")
    )


def left_anti_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is null or does not occur in `other`."""
    return salted_join(df, other.select(key).distinct(), key, "left_anti").select(
        df.columns
    )


def block_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join deduplicated inputs that may both be skewed. Each side is read twice.

    AQE detects skew from the size of a join's input, so it would leave all row pairs of a
    many-to-many key in one task. This splits them into blocks distributed across all tasks.
    """
    sides = ["_left", "_right"]
    tagged_df = union_all(
        df.select(*keys, lit(1).alias(x)) for df, x in zip((left, right), sides)
    )
    block_counts = [ceil(count(side) / _BLOCK_ROWS).alias(side) for side in sides]
    grid_sizes = snapshot(
        tagged_df.groupBy(*keys).agg(*block_counts).filter("_left * _right > 1")
    )
    if grid_sizes.isEmpty():
        return skew_join(left, right, keys)

    def assign_blocks(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        return (
            skew_join(df, grid_sizes, keys, "left")
            .fillna(1, sides)
            .withColumn(this_side, pmod(xxhash64(*df.columns), this_side))
            .withColumn(other_side, explode(sequence(lit(0), col(other_side) - 1)))
            .repartition(_task_count(df.sparkSession), *keys, *sides)
        )

    return (
        assign_blocks(left, *sides)
        .join(assign_blocks(right, *sides[::-1]), [*keys, *sides])
        .drop(*sides)
    )


def is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether the table's size, serialized as JSON, is within the broadcast threshold."""
    size_bytes = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= _BROADCAST_THRESHOLD_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table passes `is_broadcastable`."""
    return broadcast(lookup) if is_broadcastable(lookup) else lookup
