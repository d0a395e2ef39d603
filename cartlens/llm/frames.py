"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    regexp_count,
    struct,
    xxhash64,
)

from cartlens.operators.layout import KeyLayout, is_broadcastable, salted_join
from cartlens.session import session_settings
from cartlens.sources.scratch import snapshot

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Maximum number of hot keys to broadcast, and the row count at or below which a key is never hot.
_MAX_HOT_KEYS = 1 << 14
_RARE_KEY_ROWS = 16


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def word_count() -> Column:
    """Return the number of words in `text`."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def document_key() -> Column:
    """Build a composite key that distinguishes texts even when `doc_id` is null or duplicated."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("digest"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared scratch storage and let Spark clean up its shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return snapshot(df)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any in `df`, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def lookup_join(df: DataFrame, key: Column, table: DataFrame, name: str) -> DataFrame:
    """Add the column `name` by left joining a two-column `table` of unique keys and their values.

    The join is null-safe, and unmatched keys yield null. `df` must have no hot keys unless the
    table is broadcast. For skewed keys, use `lookup_join_by_group` or `lookup_join_by_document`.
    """
    lookup_key = unique_column_name(df, f"{name}_key")
    join_condition = key.eqNullSafe(col(lookup_key))
    return df.join(table.toDF(lookup_key, name), join_condition, "left").drop(
        lookup_key
    )


def _salted_lookup_join(
    df: DataFrame, key: Column, table: DataFrame, name: str
) -> DataFrame:
    """Run a salted lookup join, using structs to match null keys and avoid name collisions."""
    rows = df.select(struct(key.alias("value")).alias("key"), struct("*").alias("row"))
    lookup = table.toDF("value", "found").select(struct("value").alias("key"), "found")
    return salted_join(rows, lookup, ["key"], "left").select(
        "row.*", col("found").alias(name)
    )


def lookup_join_by_group(
    df: DataFrame, key: str, table: DataFrame, name: str
) -> DataFrame:
    """Run `lookup_join` on a column that may be arbitrarily skewed, such as a source.

    The materialized `table` is broadcast if its measured size allows it. Otherwise hot keys are
    salted.
    """
    if is_broadcastable(table):
        return lookup_join(df, col(key), broadcast(table), name)
    return _salted_lookup_join(df, col(key), table.hint("shuffle_hash"), name)


def lookup_join_by_document(
    docs: DataFrame, key: Column, table: DataFrame, name: str
) -> DataFrame:
    """Run `lookup_join` against a narrow, corpus-scale table on a key that includes `doc_id`.

    The table is materialized and never broadcast. A shuffle hash join avoids sorting the texts.
    The join is salted if duplicate or null ids cause skew.
    """
    is_balanced = KeyLayout.measure(
        "doc_id", docs.select("doc_id"), with_nulls=True
    ).is_even
    join_fn = lookup_join if is_balanced else _salted_lookup_join
    return join_fn(
        docs, key, materialize_and_release_shuffles(table).hint("shuffle_hash"), name
    )


def split_by_keys(
    docs: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (matched, unmatched) by the single-column `keys`. Null keys never match."""
    flag_name = unique_column_name(docs, "listed")
    flagged = lookup_join_by_document(
        docs, key, keys.dropna().distinct().select("*", lit(True)), flag_name
    )
    is_matched = col(flag_name).isNotNull()
    return flagged.filter(is_matched).drop(flag_name), flagged.filter(~is_matched).drop(
        flag_name
    )


def exclude_keys(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is null or absent from the single-column `keys`."""
    return split_by_keys(docs, key, keys)[1]


def join_counted(
    rows: DataFrame,
    key_counts: DataFrame,
    key: str,
    count: str,
    merge_hot_keys: Callable[[DataFrame], DataFrame] = lambda hot_keys: hot_keys,
) -> DataFrame:
    """Inner join to a materialized, fixed-width table whose `count` column holds rows per key.

    Use this when there are thousands of hot keys, too many to salt. The number of keys above a
    given fraction of the rows is bounded, so those keys are broadcast and their rows avoid a
    shuffle. The remaining keys are not skewed and use a regular join. `rows` is scanned twice.

    If one hot key can represent several, `merge_hot_keys` combines their entries before the join.
    """
    total_rows = key_counts.agg(F.sum(count)).first()[0] or 0
    is_hot = col(count) > max(total_rows / _MAX_HOT_KEYS, _RARE_KEY_ROWS)
    hot_keys = key_counts.filter(is_hot)
    rare_keys = key_counts.filter(~is_hot)
    rare_matches = rows.join(broadcast(hot_keys), key, "left_anti").join(rare_keys, key)
    return rows.join(broadcast(merge_hot_keys(hot_keys)), key).unionByName(rare_matches)
