"""Detect test items in training documents, including edited or partly reworded copies.

Each item is represented by its rare n-grams, or *seeds*. A single corpus scan extracts the passages
around candidate seeds. These are joined to the items by seed, and each pair is scored by local
alignment. Neither the items nor the texts are broadcast or shuffled in full.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
)

from cartlens.llm.alignment import MATCH, find_best_alignment
from cartlens.llm.frames import (
    document_key,
    materialize_and_release_shuffles,
    exclude_keys,
)
from cartlens.llm.texts import (
    DIGIT,
    TextBatch,
    HashedWords,
    build_hash_lists,
    segment_ids,
    records,
    make_text_udf,
)
from cartlens.operators.joins import skew_join
from cartlens.operators.layout import salted_join

# Minimum number of seed hits required to align a passage with an item.
_MIN_SEED_HITS = 2
# The seed Bloom filter is capped at 32 MB. Overfilling it only adds false positives.
_FILTER_BITS_PER_SEED = 64
_MAX_FILTER_BITS = 1 << 28
_PROBE_SHIFTS = (0, 18, 36)

_PASSAGES_SCHEMA = "array<struct<start: long, words: array<long>, seeds: array<long>, hits: array<long>>>"
_HASH_LIST_TYPE = pa.list_(pa.int64())
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "words": _HASH_LIST_TYPE,
        "seeds": _HASH_LIST_TYPE,
        "hits": _HASH_LIST_TYPE,
    }
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for classifying a passage as a leaked test item.

    An alignment scores +2 per matching word and -1 per substitution, insertion or deletion. A leak
    must reach `min_similarity` of the item's maximum score: at 0.5, that is half the item verbatim,
    or all of it with a third of its words changed. The score of `sure_words` matches is always
    sufficient; a score below that of `fewest_words` matches counts only for a verbatim copy. A copy
    needs two intact seeds to be aligned, so detecting edits to every third word needs shorter ones.

    A seed is rare if it occurs in at most `max_seed_items` items and most of its words occur in at
    most `common_word_share` of the items. Each item always keeps the rarer half of its seeds.
    Rarity is not measured on the corpus, where a heavily copied item's seeds would appear common.
    """

    seed_words: int = 3
    min_similarity: float = 0.5
    sure_words: int = 20
    fewest_words: int = 8
    max_seed_items: int = 8
    common_word_share: float = 0.05


def _normalize_words(column: pa.Array) -> HashedWords:
    """Tokenize into lowercase alphanumeric words so matching ignores formatting and punctuation."""
    texts = TextBatch.of(pc.utf8_lower(column))
    return texts.words(texts.classes() <= DIGIT)


def _hash_items(items: DataFrame, rules: LeakRules) -> DataFrame:
    def tokenize(column: pa.Array) -> pa.Array:
        words = _normalize_words(column)
        seeds, _, text_indices = words.ngrams(rules.seed_words)
        return records(
            words=build_hash_lists(
                words.hashes, segment_ids(words.bounds), len(column)
            ),
            seeds=build_hash_lists(seeds, text_indices, len(column)),
        )

    hashed = make_text_udf(tokenize, "words array<long>, seeds array<long>")("text")
    return materialize_and_release_shuffles(
        items.select("item_id", "text")
        .distinct()
        .select("item_id", hashed.alias("hashed"))
        .select("item_id", "hashed.*", monotonically_increasing_id().alias("item"))
    )


def _select_rare_seeds(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Return one row per `item` and distinct rare `seed`, with the item's `length` in words."""
    item_words = items.select(
        "item",
        size("words").alias("length"),
        posexplode(arrays_zip("words", "seeds")).alias("place", "pair"),
    ).withColumns({"word": col("pair.words"), "seed": col("pair.seeds")})

    def with_item_count(df: DataFrame, key: str) -> DataFrame:
        item_counts = df.groupBy(key).agg(
            count_distinct("item").alias(f"{key}_holders")
        )
        return salted_join(df, item_counts, key)

    is_common = col("word_holders") > max(rules.common_word_share * items.count(), 2)
    item_window = Window.partitionBy("item")
    seed_window = item_window.orderBy("place").rowsBetween(0, rules.seed_words - 1)
    seeds = materialize_and_release_shuffles(
        with_item_count(item_words, "word")
        .select(
            "item",
            "length",
            "seed",
            count_if(is_common).over(seed_window).alias("common"),
        )
        .filter(col("seed").isNotNull())
        .distinct()
    )
    is_frequent = col("seed_holders") > rules.max_seed_items
    rank = row_number().over(item_window.orderBy(is_frequent, "common", "seed"))
    is_rare = ~is_frequent & (2 * col("common") < rules.seed_words)
    return materialize_and_release_shuffles(
        with_item_count(seeds, "seed")
        .withColumn("rank", rank)
        .filter(
            is_rare | (col("rank") <= greatest(col("length") / 2, lit(_MIN_SEED_HITS)))
        )
        .select("seed", "item", "length")
    )


def _build_bloom_filter(seeds: DataFrame, n_seeds: int) -> np.ndarray:
    n_bits = min(
        1 << (_FILTER_BITS_PER_SEED * (n_seeds + 1)).bit_length(), _MAX_FILTER_BITS
    )
    probes = [
        shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
        for shift in _PROBE_SHIFTS
    ]
    bitmasks = (
        seeds.select(explode(array(*probes)).alias("bit"))
        .groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, "<i8")
    bitset[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return bitset.view(np.uint8)


def _probe_bloom_filter(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that pass the Bloom filter."""
    indices = np.arange(len(hashes))
    for shift in _PROBE_SHIFTS:
        bit = (hashes >> np.uint64(shift)).view(np.int64) & (8 * len(bloom) - 1)
        matches = np.flatnonzero(bloom.take(bit >> 3) >> (bit.astype(np.uint8) & 7) & 1)
        indices = indices[matches]
        hashes = hashes[matches]
    return indices


def _extract_passages(
    column: pa.Array, bloom: np.ndarray, width: int, radius: int
) -> pa.Array:
    """Extract each text's spans within `radius` words of candidate seeds, merging overlaps."""
    words = _normalize_words(column)
    ngrams = words.ngrams(width)
    matches = _probe_bloom_filter(bloom, ngrams[0])
    seeds, hits, text_indices = (values[matches] for values in ngrams)
    is_first = (np.diff(text_indices, prepend=-1) != 0) | (
        np.diff(hits, prepend=0) > 2 * radius
    )
    passages: list[list[dict]] = [[] for _ in range(len(column))]
    for first, end in pairwise([*np.flatnonzero(is_first).tolist(), len(hits)]):
        if end - first >= _MIN_SEED_HITS:
            text_index = text_indices[first]
            start = max(hits[first] - radius, words.bounds[text_index])
            stop = min(hits[end - 1] + width + radius, words.bounds[text_index + 1])
            passages[text_index].append(
                {
                    "start": start - words.bounds[text_index],
                    "words": words.hashes[start:stop].view(np.int64),
                    "seeds": seeds[first:end].view(np.int64),
                    "hits": hits[first:end] - start,
                }
            )
    return pa.array(passages, pa.list_(_PASSAGE_TYPE))


def _find_candidate_passages(
    docs: DataFrame, seeds: DataFrame, width: int
) -> DataFrame:
    n_seeds, max_length = seeds.agg(count("*"), F.max("length")).first()
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(seeds, n_seeds)
    )
    extract_udf = make_text_udf(
        lambda x: _extract_passages(x, bloom.value, width, max_length or 0),
        _PASSAGES_SCHEMA,
    )
    return materialize_and_release_shuffles(
        docs.select(
            document_key().alias("document"), extract_udf("text").alias("passages")
        )
        .select("document", inline("passages"))
        .withColumn("passage", monotonically_increasing_id())
    )


def _align(items: pa.Array, stretches: pa.Array) -> pa.Array:
    alignments = [
        find_best_alignment(item.values.to_numpy(), span.values.to_numpy())
        for item, span in zip(items, stretches)
    ]
    score, start, end = np.array(alignments, np.int64).reshape(-1, 3).T.copy()
    return records(score=score, start=start, end=end)


def _find_leaked_passages(
    docs: DataFrame, items: DataFrame, rules: LeakRules
) -> DataFrame:
    """Return one row per (passage, item) pair that meets the leak threshold."""
    items = _hash_items(items, rules)
    seeds = _select_rare_seeds(items, rules)
    passages = _find_candidate_passages(docs, seeds, rules.seed_words)
    hits = passages.select(
        "passage", inline(arrays_zip("seeds", "hits")).alias("seed", "hit")
    )
    length = col("length")
    offset = col("skipped")
    score = col("alignment.score")
    pairs = materialize_and_release_shuffles(
        salted_join(hits, seeds, "seed")
        .groupBy("passage", "item", length)
        .agg(
            count("*").alias("n_seeds"),
            greatest(F.min("hit") - length, lit(0)).cast("int").alias("skipped"),
            (F.max("hit") + rules.seed_words + length).cast("int").alias("stop"),
        )
        .filter(col("n_seeds") >= _MIN_SEED_HITS)
    )
    spans = (
        skew_join(
            pairs, passages.select("passage", "document", "start", "words"), "passage"
        )
        .withColumn("stretch", F.slice("words", offset + 1, col("stop") - offset))
        .drop("words")
    )
    align_udf = arrow_udf(_align, "score long, start long, end long")
    required_words = least(rules.min_similarity * length, lit(rules.sure_words))
    min_score = MATCH * greatest(required_words, least(length, lit(rules.fewest_words)))
    return (
        salted_join(spans, items.select("item", "item_id", "words"), "item", scan=pairs)
        # Wrapping the UDF in explode stops Spark from re-evaluating it for the filter.
        .withColumn("alignment", explode(array(align_udf("words", "stretch"))))
        .filter(score >= min_score)
        .select(
            "document",
            "item_id",
            score,
            (score / (MATCH * length)).alias("similarity"),
            (col("start") + offset + col("alignment.start")).alias("start_word"),
            (col("start") + offset + col("alignment.end")).alias("end_word"),
        )
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per leaked (`doc_id`, `item_id`) pair. Clean documents are omitted.

    Each row describes the best alignment: its `score`, its `similarity` (the fraction of the item's
    maximum score), and its `start_word` and exclusive `end_word` in the document. Words are
    case-insensitive alphanumeric runs. Items no longer than a seed never match, as they could occur
    by chance. Null ids are reported as null, and duplicate rows are ignored.
    """
    best = F.max(struct("score", "similarity", "start_word", "end_word"))
    pairs = _find_leaked_passages(docs, items, rules).groupBy(
        "document.doc_id", "item_id"
    )
    return pairs.agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def remove_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the rows whose own text contains no leaked test item."""
    return exclude_keys(
        docs,
        document_key(),
        _find_leaked_passages(docs, items, rules).select("document"),
    )
