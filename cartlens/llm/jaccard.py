"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Prune documents that have too many exclusive shingles to match any other document.
2. Collapse documents with identical shingle sets into one equivalence *class*.
3. Collapse shingles that occur in exactly the same classes into one weighted *token*.
4. Search for similar classes with a token-group matrix; see `token_groups`.

No step drops a similar pair (a *link*), and no step's result depends on randomness.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from cartlens.llm.frames import (
    join_counted,
    lookup_join_by_document,
    split_by_keys,
    materialize_and_release_shuffles,
    unique_column_name,
    exclude_keys,
)
from cartlens.llm.texts import TextBatch, build_hash_lists, records, make_text_udf
from cartlens.llm.token_groups import TokenGroupMatrix
from cartlens.operators.graph import connected_components
from cartlens.operators.layout import salted_join

# For pruning, sample this multiple of the number of shingles that a matching document may lack.
_SHINGLE_SAMPLE_MARGIN = 1.4


def _build_shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles in ascending order, and each shingle's text index."""
    words = TextBatch.of(column).lower().words()
    shingles, _, text_indices = words.ngrams(width)
    for length in range(1, width):
        if len(short_texts := np.flatnonzero(words.counts == length)):
            positions = np.searchsorted(text_indices, short_texts)
            shingles = np.insert(
                shingles, positions, words.runs(words.bounds[short_texts], length)
            )
            text_indices = np.insert(text_indices, positions, short_texts)
    for start, end in pairwise(
        np.searchsorted(text_indices, np.arange(len(column) + 1)).tolist()
    ):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return shingles[is_first], text_indices[is_first]


def _sample_shingles(column: pa.Array, width: int, share: float) -> pa.Array:
    shingles, text_indices = _build_shingle_sets(column, width)
    is_sampled = shingles <= np.uint64(min(int(share * 2**64), 2**64 - 1))
    return build_hash_lists(shingles[is_sampled], text_indices[is_sampled], len(column))


def _count_exclusive_shingles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return a lower bound per `doc_id` on the number of shingles found in no other document.

    Only part of the hash range is sampled, consistently across all documents. An undercount is
    safe because the document just proceeds to the full search, as do documents with duplicate ids.
    """
    fraction = _SHINGLE_SAMPLE_MARGIN * (100 - percent) / 100
    sample_udf = make_text_udf(
        partial(_sample_shingles, width=width, share=fraction), "array<long>"
    )
    unique_ids = docs.groupBy("doc_id").count().filter("count = 1")
    return (
        docs.select("doc_id", explode(sample_udf("text")).alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .count()
        .join(unique_ids, "doc_id", "left_semi")
    )


def _build_candidate_sets(
    column: pa.Array, private: pa.Array, width: int, percent: int
) -> pa.Array:
    """Return each text's set size, plus its shingles and their digest unless it is pruned."""
    shingles, text_indices = _build_shingle_sets(column, width)
    bounds = np.searchsorted(text_indices, np.arange(len(column) + 1))
    sizes = np.diff(bounds)
    is_candidate = (sizes > 0) & (
        100 * (sizes - private.fill_null(0).to_numpy()) >= percent * sizes
    )
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end]) if needs_digest else None
        for needs_digest, (start, end) in zip(is_candidate, pairwise(bounds))
    ]
    return records(
        n_shingles=sizes,
        digest=pa.array(digests, pa.binary()),
        shingles=build_hash_lists(
            shingles[is_candidate[text_indices]],
            text_indices[is_candidate[text_indices]],
            len(column),
        ),
    )


def _build_weighted_tokens(classes: DataFrame) -> DataFrame:
    """Return the shingle count (`weight`) and frequency stats per `class_key` and shared `token`.

    A class contains either all of a token's shingles or none, so one shingle can represent a
    frequent token. A widely shared passage then takes one row per class, regardless of its length.
    """
    token_cols = ["holders", "first_holder", "token"]
    weight = F.sum("weight").alias("weight")

    def aggregate_by_token(shingles: DataFrame) -> DataFrame:
        return shingles.groupBy(*token_cols).agg(
            F.min("shingle").alias("shingle"), weight
        )

    class_shingles = classes.select("class_key", explode("shingles").alias("shingle"))
    shared_shingles = (
        class_shingles.groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            F.min("class_key").alias("first_holder"),
            bit_xor(xxhash64("class_key")).alias("token"),
        )
        .filter("holders > 1")
    )
    shingle_counts = materialize_and_release_shuffles(shared_shingles).withColumn(
        "weight", lit(1)
    )
    return (
        join_counted(
            class_shingles, shingle_counts, "shingle", "holders", aggregate_by_token
        )
        .groupBy("class_key", *token_cols)
        .agg(weight)
    )


def _build_token_sets(classes: DataFrame, percent: int) -> DataFrame:
    """Build the token-group matrix input for the classes that may have a link.

    With shingles ordered rarest first, two similar sets must overlap within their `prefix`. Their
    overlap is limited to the shingles from their first common token onward, which bounds that
    token's `largest_partner`. A class's `family` is the first class containing its median shingle.
    That shingle is neither a local edit nor boilerplate, so near duplicates usually share a family.
    """
    size = col("n_shingles")
    frequency_window = Window.partitionBy("class_key").orderBy(desc("holders"), "token")

    def to_prefix_entry(entry: Column) -> Column:
        max_total_size = call_function(
            "div", entry.reached * (100 + percent), lit(percent)
        )
        return struct(
            entry.token.alias("token"), (max_total_size - size).alias("largest_partner")
        )

    prefix = F.filter("held", lambda entry: 100 * entry.reached >= percent * size)
    frequent_half = F.filter(
        "held", lambda entry: 2 * (entry.reached - entry.weight) < size
    )
    tokens = transform(
        "held", lambda entry: entry.dropFields("reached", "first_holder")
    )
    sizes = classes.select("class_key", "class_id", "n_shingles")
    return (
        _build_weighted_tokens(classes)
        .withColumn("reached", F.sum("weight").over(frequency_window))
        .groupBy("class_key")
        .agg(
            collect_list(struct("reached", "first_holder", "token", "weight")).alias(
                "held"
            )
        )
        .join(sizes, "class_key")
        .select(
            *sizes.columns,
            tokens.alias("tokens"),
            transform(prefix, to_prefix_entry).alias("prefix"),
            array_max(frequent_half).first_holder.alias("family"),
        )
        .filter(F.size("prefix") > 0)
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Documents preprocessed for computing similarity links or connected components.

    `membership` has one row per input row: `doc_id`, `n_shingles` and `class_id`, the smallest id
    with the same shingle set.
    """

    membership: DataFrame
    sets: DataFrame
    percent: int
    group_size: int

    @classmethod
    def of(
        cls, docs: DataFrame, width: int = 5, percent: int = 75, group_size: int = 256
    ) -> JaccardJoin:
        """Prepare a join that links documents with a Jaccard similarity of at least `percent`.

        Shingles are the distinct ASCII-lowercased n-grams of `width` words; a shorter text is one
        shingle. Rows with no words or a null id never match. Rows sharing an id form one document
        with the links of all its texts. `group_size` affects performance only.
        """
        if not 0 < percent <= 100:
            raise ValueError("percent must lie between 1 and 100")
        docs = docs.select(col("doc_id").cast("long"), "text")
        candidate_sets_udf = make_text_udf(
            partial(_build_candidate_sets, width=width, percent=percent),
            "n_shingles long, digest binary, shingles array<long>",
        )
        exclusive_counts = _count_exclusive_shingles(docs, width, percent)
        shingle_sets = materialize_and_release_shuffles(
            lookup_join_by_document(docs, col("doc_id"), exclusive_counts, "private")
            .select("doc_id", candidate_sets_udf("text", "private").alias("set"))
            .select("doc_id", "set.*")
        )
        is_candidate = col("digest").isNotNull() & col("doc_id").isNotNull()
        classes = materialize_and_release_shuffles(
            shingle_sets.filter(is_candidate)
            .groupBy("digest", "n_shingles")
            .agg(F.min("doc_id").alias("class_id"), first("shingles").alias("shingles"))
            .withColumn("class_key", monotonically_increasing_id())
        )
        sizes = shingle_sets.drop("shingles")
        membership = salted_join(
            sizes.filter(is_candidate), classes.select("digest", "class_id"), "digest"
        ).unionByName(sizes.filter(~is_candidate).withColumn("class_id", col("doc_id")))
        sets = materialize_and_release_shuffles(_build_token_sets(classes, percent))
        return cls(
            materialize_and_release_shuffles(membership.drop("digest")),
            sets,
            percent,
            group_size,
        )

    def _matrix(
        self, sets: DataFrame, family: Column, is_connected: Column
    ) -> TokenGroupMatrix:
        family = struct(family.alias("id"), is_connected.alias("is_connected"))
        return TokenGroupMatrix.of(
            sets.withColumn("family", family), self.percent, self.group_size
        )

    def links(self) -> DataFrame:
        """Return all links between classes: `class_id`, `other_class_id`, `n_shared` and `n_union`.

        The output is quadratic in a text's near duplicates. `components` avoids enumerating it.
        """
        matrix = self._matrix(self.sets, col("family"), lit(False))
        return matrix.links(matrix.tiles())

    def components(self) -> DataFrame:
        """Return `membership` with `component_id`, the smallest id in each connected component.

        A family spanning many groups is initially compared with its first group only, which takes
        linear time and connects most of it. Only classes still in different components are then
        compared across the other groups, since links within a component are redundant.
        """
        matrix = self._matrix(self.sets, col("family"), lit(False))
        edges = matrix.spanning_links(matrix.tiles(first_groups_only=True))
        roots = connected_components(edges, "class_id", "other_class_id")
        remaining = matrix.members.filter("part > 0").withColumn(
            "family", col("family.id")
        )
        if not remaining.isEmpty():
            edges = materialize_and_release_shuffles(
                self._links_across(remaining.select(self.sets.columns), roots)
            )
            if not edges.isEmpty():
                roots = connected_components(
                    edges.union(roots), "class_id", "other_class_id"
                )
        return _with_component(self.membership, roots)

    def _links_across(self, sets: DataFrame, roots: DataFrame) -> DataFrame:
        """Find links between the components of `sets`. Each large component is its own family."""
        sets = materialize_and_release_shuffles(
            _with_component(sets, roots).withColumn("class_id", col("component_id"))
        )
        large_components = (
            sets.groupBy("class_id").count().filter(col("count") > self.group_size)
        )
        sets = salted_join(
            sets, materialize_and_release_shuffles(large_components), "class_id", "left"
        )
        is_large = col("count").isNotNull()
        family = when(is_large, col("class_id")).otherwise(col("family"))
        matrix = self._matrix(sets, family, is_large)
        return matrix.spanning_links(matrix.tiles())


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = salted_join(
        rows, roots.toDF("class_id", "component_id"), "class_id", "left"
    )
    return joined.withColumn("component_id", coalesce("component_id", "class_id"))


def remove_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the document with the smallest id in each component, plus all rows with a null id.

    If several rows share that id, keep the one whose text sorts first.
    """
    doc_id = col("doc_id")
    components = JaccardJoin.of(docs, width, percent).components()
    canonical_docs = exclude_keys(
        docs, doc_id, components.filter("doc_id != component_id").select(doc_id)
    )
    ids = docs.select(doc_id).dropna()
    duplicate_ids = materialize_and_release_shuffles(
        ids.groupBy(doc_id).count().filter("count > 1").select(doc_id)
    )
    if duplicate_ids.isEmpty():
        return canonical_docs
    rank_col = unique_column_name(docs, "rank")
    window = Window.partitionBy(doc_id).orderBy("text", to_json(struct("*")))
    duplicate_rows, unique_rows = split_by_keys(canonical_docs, doc_id, duplicate_ids)
    deduplicated = duplicate_rows.withColumn(
        rank_col, row_number().over(window)
    ).filter(col(rank_col) == 1)
    return unique_rows.unionByName(deduplicated.drop(rank_col))
