"""Line-level deduplication of boilerplate such as menus, footers and licence notices.

Only line hashes are shuffled. They are range-partitioned and sorted by document and position, so a
line's first occurrence identifies the document that keeps it. The result is a small bitmap per
document, which can be stored and applied to the texts later. Everything runs inside the JVM.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    bitwise_not,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    expr,
    first,
    getbit,
    lag,
    length,
    lit,
    lower,
    map_from_entries,
    octet_length,
    pmod,
    posexplode,
    shiftright,
    spark_partition_id,
    split,
    struct,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from cartlens.llm.frames import (
    WHITE_SPACE,
    document_key,
    lookup_join_by_document,
    get_shuffle_partitions,
    materialize_and_release_shuffles,
    unique_column_name,
    text_or_empty,
)

# A line with fewer occurrences is never worth salting across several tasks.
_MIN_HOT_OCCURRENCES = 100


def lines() -> Column:
    """Split `text` into lines. A null or empty text yields one empty line."""
    return split(text_or_empty(), "\n")


def _hash_line_occurrences(docs: DataFrame, min_length: int) -> DataFrame:
    """Return `document`, `position` and a two-part 128-bit hash for lines meeting `min_length`."""
    line = col("line")
    # `lower` is faster but also changes letters outside A to Z, so use it only on ASCII lines.
    key = when(length(line) == octet_length(line), lower(line)).otherwise(
        translate(line, ascii_uppercase, ascii_lowercase)
    )
    return (
        docs.select(document_key().alias("document"), "text")
        .select("document", posexplode(lines()).alias("position", "line"))
        .withColumn("line", btrim(line, lit(WHITE_SPACE)))
        .filter(length(line) >= min_length)
        .withColumn("key", key)
        .select(
            xxhash64("key").alias("high"),
            xxhash64(lit(1), "key").alias("low"),
            "document",
            "position",
        )
    )


def _range_partition_occurrences(occurrences: DataFrame) -> DataFrame:
    """Range-partition by hash and the salt column `run`, which is null except for hot keys."""
    num_partitions = get_shuffle_partitions(occurrences.sparkSession)
    hot_threshold = max(
        occurrences.count() / (2 * num_partitions), _MIN_HOT_OCCURRENCES
    )
    # A hot key exceeds half an average partition, so there are at most 2 * num_partitions of them.
    hot_keys = occurrences.groupBy("high").count().filter(col("count") > hot_threshold)
    # The input partition id spreads duplicate rows too, and is stable across task retries.
    salt = pmod(xxhash64("document", spark_partition_id()), lit(4 * num_partitions))
    return (
        occurrences.join(broadcast(hot_keys), "high", "left")
        .select(*occurrences.columns, when(col("count").isNotNull(), salt).alias("run"))
        .repartitionByRange("high", "low", "run")
    )


def _find_dropped_occurrences(occurrences: DataFrame, min_documents: int) -> DataFrame:
    """Return the `document` and `position` of each line occurrence to drop."""
    doc_id = col("document.doc_id")
    is_salted = col("run").isNotNull()
    window = Window.partitionBy("high", "low", "run").orderBy(
        desc("doc_id"), "position"
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first = doc_id.isNotNull() & ~doc_id.eqNullSafe(lag("doc_id").over(window))
    should_drop = (col("holders") >= min_documents) & ~doc_id.eqNullSafe(col("keeper"))
    candidates = materialize_and_release_shuffles(
        _range_partition_occurrences(occurrences)
        .withColumn("doc_id", doc_id)
        .withColumns(
            {"is_first": is_first, "keeper": first("doc_id").over(running_window)}
        )
        .withColumns(
            {
                "holder": count_if("is_first").over(running_window),
                "holders": count_if("is_first").over(full_window),
            }
        )
        .filter(is_salted | should_drop)
    )
    # The first `min_documents` ids in each salt bucket are enough to resolve a hot key. The result
    # again has at most twice as many rows as there are partitions.
    hot_key_stats = (
        candidates.filter(
            is_salted & col("is_first") & (col("holder") <= min_documents)
        )
        .groupBy("high", "low")
        .agg(F.max("doc_id").alias("keeper"), count_distinct("doc_id").alias("holders"))
    )
    hot_occurrences = candidates.filter(is_salted).drop("keeper", "holders")
    return (
        hot_occurrences.join(broadcast(hot_key_stats), ["high", "low"])
        .filter(should_drop)
        .unionByName(candidates.filter(~is_salted))
        .select("document", "position")
    )


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Build a `keep` bitmap for each `document` with at least one line to drop.

    Lines are compared after trimming whitespace and lowercasing A to Z. A line of at least
    `min_length` code points that appears under at least `min_documents` ids is kept only in the
    document with the largest id, which retains every occurrence. Duplicate rows count once and
    share a bitmap. Rows with a null id do not count towards the threshold, but still lose such lines.

    A bitmap maps `n` to the bits of lines `64 * n` to `64 * n + 63`, where 1 means keep. Words of
    all ones are omitted, so its size scales with the lines dropped rather than the text length.
    """
    bit = expr("shiftleft(1L, position % 64)")
    return (
        _find_dropped_occurrences(
            materialize_and_release_shuffles(_hash_line_occurrences(docs, min_length)),
            min_documents,
        )
        .groupBy("document", shiftright("position", 6).alias("word"))
        .agg(bitwise_not(bit_or(bit)).alias("bits"))
        .groupBy("document")
        .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("keep"))
    )


def with_kept_lines(docs: DataFrame, bitmaps: DataFrame, output_col: str) -> DataFrame:
    """Add `output_col`, an array of the lines that each document keeps."""
    bitmap = col(output_col)

    def is_kept(_: Column, position: Column) -> Column:
        bits = coalesce(try_element_at(bitmap, shiftright(position, 6)), lit(-1))
        return getbit(bits, position % 64) == 1

    with_bitmaps = lookup_join_by_document(docs, document_key(), bitmaps, output_col)
    return with_bitmaps.withColumn(output_col, F.filter(lines(), is_kept))


def remove_repeated_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove the lines that `build_keep_bitmaps` drops, keeping all rows. Null text stays null."""
    kept_col = unique_column_name(docs, "kept_lines")
    with_lines = with_kept_lines(
        docs, build_keep_bitmaps(docs, min_length, min_documents), kept_col
    )
    text = when(col("text").isNotNull(), array_join(kept_col, "\n"))
    return with_lines.withColumn("text", text).drop(kept_col)
