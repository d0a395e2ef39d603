"""Exact set similarity search with a token-group matrix (Li, Yu and Koudas, "LES3", 2021).

Similar sets are partitioned into bounded-size groups, each stored with the union of its tokens. A
query's overlap with that union is an upper bound on its overlap with any member, so a group is only
searched for the queries that this bound does not prune. Queries are also batched by group: a *tile*
pairs one query group with one target group and is the unit of work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    inline,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from cartlens.llm.frames import lookup_join_by_group, materialize_and_release_shuffles
from cartlens.llm.texts import segment_ids
from cartlens.operators.joins import skew_join
from cartlens.operators.layout import block_join

# A set with more tokens than this occupies multiple slots in its group.
_TOKENS_PER_PLACE = 512
# Tokens per matrix multiplication when computing overlaps, which bounds the matrix size.
_TOKENS_PER_PRODUCT = 4096
_LINKS_PER_BATCH = 1 << 16
# The first group of a large family is replicated once per this many groups, up to `_MAX_LANES`.
_GROUPS_PER_LANE = 8
_MAX_LANES = 4096


@dataclass(frozen=True)
class _GroupMembers:
    """The sets of one group, flattened to one `owner`, `tokens` and `weights` entry per token."""

    ids: np.ndarray
    sizes: np.ndarray
    owner: np.ndarray
    tokens: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, group: pa.ListScalar) -> _GroupMembers:
        ids, sizes, token_lists = group.values.flatten()
        tokens, weights = (
            field.to_numpy() for field in token_lists.flatten().flatten()
        )
        set_indices = segment_ids(token_lists.offsets.to_numpy())
        return cls(ids.to_numpy(), sizes.to_numpy(), set_indices, tokens, weights)

    def matrix(self, tokens: np.ndarray) -> np.ndarray:
        """Build the set-by-token weight matrix for `tokens`, which must be sorted."""
        indices = np.minimum(np.searchsorted(tokens, self.tokens), len(tokens) - 1)
        is_present = tokens[indices] == self.tokens
        weights = np.zeros((len(self.ids), len(tokens)))
        weights[self.owner[is_present], indices[is_present]] = self.weights[is_present]
        return weights


def find_candidate_queries(
    max_overlaps: np.ndarray, sizes: np.ndarray, least: int, percent: int
) -> np.ndarray:
    """Return indices of queries whose overlap bound allows a link to a set of size >= `least`."""
    return np.flatnonzero(
        100 * max_overlaps >= percent * (sizes + np.maximum(least - max_overlaps, 0))
    )


def _search_tile(tile: pa.StructScalar, percent: int) -> np.ndarray:
    """Return a tile's similar pairs as rows of (id, other id, intersection size, union size)."""
    queries = _GroupMembers.of(tile["queries"])
    in_union = np.isin(queries.tokens, tile["union"].values.to_numpy())
    max_overlaps = np.bincount(queries.owner, queries.weights * in_union)
    candidates = find_candidate_queries(
        max_overlaps, queries.sizes, tile["least_size"].as_py(), percent
    )
    if not len(candidates):
        return np.empty((0, 4), np.int64)

    members = _GroupMembers.of(tile["members"])
    common_tokens = np.unique(queries.tokens[in_union])
    n_shared = np.zeros((len(candidates), len(members.ids)), np.int64)
    for start in range(0, len(common_tokens), _TOKENS_PER_PRODUCT):
        tokens = common_tokens[start : start + _TOKENS_PER_PRODUCT]
        product = queries.matrix(tokens)[candidates] @ np.sign(members.matrix(tokens)).T
        n_shared += product.astype(np.int64)
    n_union = queries.sizes[candidates, None] + members.sizes - n_shared
    is_link = 100 * n_shared >= percent * n_union
    if tile["is_own"].as_py():
        is_link &= candidates[:, None] < np.arange(len(members.ids))
    query_idx, member_idx = np.nonzero(is_link)
    pair_ids = np.sort(
        [queries.ids[candidates[query_idx]], members.ids[member_idx]], axis=0
    )
    return np.column_stack([*pair_ids, n_shared[is_link], n_union[is_link]])[
        pair_ids[0] != pair_ids[1]
    ]


def _to_star_edges(links: np.ndarray) -> np.ndarray:
    """Reduce links to a spanning forest that joins each component's minimum id to its other ids."""
    ids, inverse = np.unique(links[:, :2], return_inverse=True)
    src, dst = inverse.reshape(-1, 2).T
    root = np.arange(len(ids))
    while (is_unmerged := root[src] != root[dst]).any():
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    return np.column_stack([ids[root], ids])[ids[root] != ids]


def _lane_count() -> Column:
    """Return a group's salt bucket count. A family's first group is queried by all its groups."""
    first_group_lanes = F.least(ceil(col("parts") / _GROUPS_PER_LANE), lit(_MAX_LANES))
    return when(col("part") == 0, first_group_lanes).otherwise(1)


@dataclass(frozen=True)
class TokenGroupMatrix:
    """An index of grouped sets. A group is a `part` of a `family`; large ones have many `parts`."""

    members: DataFrame
    groups: DataFrame
    percent: int

    @classmethod
    def of(cls, sets_df: DataFrame, percent: int, group_size: int) -> TokenGroupMatrix:
        """Partition sets of weighted `tokens` by `family` into groups of about `group_size`.

        Each set has a unique `class_key`, the `class_id` to report, its size `n_shingles`, and a
        `prefix` that shares a token with every similar set. Each prefix token has a
        `largest_partner`, the maximum size of a set that can first match on that token. A family
        marked `is_connected` is not searched for internal links. A family's smallest set has the
        fewest tokens that can differ, so it is assigned to the first group.
        """
        n_slots = F.sum(ceil(size("tokens") / _TOKENS_PER_PLACE))
        split = struct(
            ceil(n_slots / group_size).alias("parts"),
            min_by("class_key", "n_shingles").alias("smallest"),
        )
        splits_df = materialize_and_release_shuffles(
            sets_df.groupBy("family")
            .agg(split.alias("split"))
            .filter("split.parts > 1")
        )
        is_smallest = col("class_key") == col("split.smallest")
        part = when(is_smallest, 0).otherwise(pmod(xxhash64("class_key"), "parts"))
        members_df = (
            lookup_join_by_group(sets_df, "family", splits_df, "split")
            .withColumn("parts", coalesce("split.parts", lit(1)))
            .withColumn("part", part)
            .drop("split")
        )
        groups_df = (
            members_df.groupBy("family", "part", "parts")
            .agg(
                collect_list(struct("class_id", "n_shingles", "tokens")).alias(
                    "members"
                )
            )
            .withColumn("union", array_distinct(flatten("members.tokens").token))
            .withColumn("least_size", array_min("members.n_shingles"))
        )
        return cls(members_df, materialize_and_release_shuffles(groups_df), percent)

    def _meetings(self) -> DataFrame:
        """Return candidate family pairs that share a prefix token and pass the size filter.

        Postings are per family rather than per set, so near-duplicates add no rows to the join.
        Tokens shared by many families are joined in blocks. The family with fewer parts is the
        query side.
        """
        postings_df = materialize_and_release_shuffles(
            self.members.select("family", "parts", "n_shingles", inline("prefix"))
            .groupBy("token", "family", "parts")
            .agg(
                F.min("n_shingles").alias("least"),
                F.max("largest_partner").alias("allowed"),
            )
        )
        queries_df = postings_df.toDF(
            "token", *(f"query_{name}" for name in postings_df.columns[1:])
        )
        is_query_smaller = expr(
            "(query_parts AS parts, query_family AS family) < (parts, family)"
        )
        return (
            block_join(queries_df, postings_df, ["token"])
            .filter("query_least <= allowed AND least <= query_allowed")
            .filter(
                is_query_smaller
                | expr("query_family = family AND NOT family.is_connected")
            )
            .select("query_family", "query_parts", "family", "parts")
            .distinct()
        )

    def tiles(self, first_groups_only: bool = False) -> DataFrame:
        """Return the distinct group pairs whose families may contain a link.

        Tiles that target the first group of a large family are salted by `lane`.
        """
        last_part = expr("IF(query_family = family, query_part, parts - 1)")
        parts = sequence(lit(0), last_part)
        if first_groups_only:
            parts = when(col("query_part") == 0, parts).otherwise(lit([0]))
        return (
            self._meetings()
            .withColumn("query_part", explode(sequence(lit(0), col("query_parts") - 1)))
            .repartition("query_family", "query_part", "family")
            .withColumn("part", explode(parts))
            .withColumn("lane", col("query_part") % _lane_count())
            .select("query_family", "query_part", "family", "part", "lane")
        )

    def links(self, tiles_df: DataFrame) -> DataFrame:
        """Return all similar pairs in the given tiles, with their intersection and union sizes."""
        columns = ["class_id", "other_class_id", "n_shared", "n_union"]
        return self._open(tiles_df, lambda links: links, columns)

    def spanning_links(self, tiles_df: DataFrame) -> DataFrame:
        """Return a spanning forest of each tile's links, with at most one row per set per tile."""
        return self._open(tiles_df, _to_star_edges, ["class_id", "other_class_id"])

    def _open(
        self,
        tiles_df: DataFrame,
        postprocess: Callable[[np.ndarray], np.ndarray],
        columns: list[str],
    ) -> DataFrame:
        percent = self.percent

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                buffer, n_links = [], 0
                for tile_number, tile in enumerate(batch.to_struct_array(), 1):
                    buffer.append(postprocess(_search_tile(tile, percent)))
                    n_links += len(buffer[-1])
                    if n_links >= _LINKS_PER_BATCH or tile_number == len(batch):
                        yield pa.record_batch(
                            list(np.concatenate(buffer).T.copy()), columns
                        )
                        buffer, n_links = [], 0

        query_keys = ["query_family", "query_part"]
        target_keys = ["family", "part"]
        queries_df = self.groups.select(*target_keys, "members").toDF(
            *query_keys, "queries"
        )
        replicated_df = self.groups.withColumn(
            "lane", explode(sequence(lit(0), _lane_count() - 1))
        )
        is_same_group = expr("query_family = family AND query_part = part")
        return (
            skew_join(
                skew_join(tiles_df, queries_df, query_keys),
                replicated_df,
                [*target_keys, "lane"],
            )
            .select(
                "queries",
                "union",
                "least_size",
                "members",
                is_same_group.alias("is_own"),
            )
            .mapInArrow(search_partition, ", ".join(f"{name} long" for name in columns))
        )
