"""Filter low-quality documents by comparing their histograms with per-language reference profiles.

Two histograms are compared by Jensen-Shannon distance. The character-class histogram detects
all-caps text, tables and symbol noise; the common-word histogram detects keyword lists and
gibberish. References are learned from the corpus as a small table that can be stored and reused.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    lit,
    ln,
    log2,
    median,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from cartlens.llm.frames import (
    lookup_join,
    lookup_join_by_group,
    materialize_and_release_shuffles,
    unique_column_name,
)
from cartlens.llm.texts import (
    CHARACTER_CLASSES,
    TextBatch,
    HashedWords,
    factorize,
    build_hash_lists,
    segment_ids,
    records,
    mix64,
    segment_sums,
    make_text_udf,
)

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
# A document votes for each word that it repeats and that makes up at least this share of its words.
_VOTING_SHARE = 0.02

_VOTES_SCHEMA = "family long, votes array<long>"
_PROFILE_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "family long, characters array<long>, words array<long>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter. Distances range from 0 to 1.

    Short texts deviate from their reference through sampling noise, so the squared thresholds are
    raised by `chance_allowance` times the divergence expected from text length alone.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.18
    max_word_distance: float = 0.25
    chance_allowance: float = 2.0
    common_words: int = 12
    min_reference_documents: int = 10


def _count_hashes_within_texts(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Count how often each hash occurs within its own text."""
    _, codes = factorize(hashes ^ mix64(text_ids.astype(np.uint64)))
    return np.bincount(codes)[codes]


def _minhash_families(
    ngram_hashes: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return each text's minimum n-gram hash, shared by its duplicates and most near-duplicates."""
    min_hashes = np.full(num_texts, np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, text_ids, ngram_hashes.view(np.int64))
    return min_hashes


def _compute_word_votes(column: pa.Array) -> pa.Array:
    words = TextBatch.of(column).lower().words()
    text_ids = segment_ids(words.bounds)
    min_counts = np.maximum(_VOTING_SHARE * words.counts, 2)
    is_frequent = (
        _count_hashes_within_texts(words.hashes, text_ids) >= min_counts[text_ids]
    )
    hashes = words.hashes[is_frequent]
    text_ids = text_ids[is_frequent]
    first_indices = np.sort(
        np.unique(hashes ^ mix64(text_ids.astype(np.uint64)), return_index=True)[1]
    )
    ngram_hashes, _, ngram_text_ids = words.ngrams(_REPEAT_WINDOW)
    return records(
        family=_minhash_families(ngram_hashes, ngram_text_ids, len(column)),
        votes=build_hash_lists(
            hashes[first_indices], text_ids[first_indices], len(column)
        ),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _build_word_histograms(
    words: HashedWords, languages: pa.Array, common: pa.Array
) -> pa.Array:
    """Build each text's histogram of its language's common words, with a final bin for the rest."""
    histograms: list[list[int] | None] = [None] * len(languages)
    lang_codes = pc.dictionary_encode(
        languages, null_encoding="encode"
    ).indices.to_numpy()
    text_ids = segment_ids(words.bounds)
    for code, first_row in zip(*np.unique(lang_codes, return_index=True)):
        if not common[first_row].is_valid:
            continue
        rows = np.flatnonzero(lang_codes == code)
        hashes = words.hashes[(lang_codes == code)[text_ids]].view(np.int64)
        bounds = np.concatenate([[0], np.cumsum(words.counts[rows])])
        counts = [
            _count_per_text(hashes == word, bounds)
            for word in common[first_row].as_py()
        ]
        count_matrix = np.column_stack([*counts, words.counts[rows] - sum(counts)])
        for row, histogram in zip(rows, count_matrix.tolist()):
            histograms[row] = histogram
    return pa.array(histograms, pa.list_(pa.int64()))


def _count_per_text(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def _profile_texts(column: pa.Array, languages: pa.Array, common: pa.Array) -> pa.Array:
    texts = TextBatch.of(column)
    words = texts.words()
    classes = texts.classes()
    is_char_start = texts.begins_character()
    ngram_hashes, starts, text_ids = words.ngrams(_REPEAT_WINDOW)
    repeat_starts = starts[_count_hashes_within_texts(ngram_hashes, text_ids) > 1]
    is_repeated = np.zeros(len(words.hashes), bool)
    is_repeated[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    # Exclude the line feed separator that follows each text.
    is_char_start[texts.bounds[1:] - 1] = False
    class_counts = [
        _count_per_text(is_char_start & (classes == class_id), texts.bounds)
        for class_id in range(len(CHARACTER_CLASSES))
    ]
    raw_texts = [
        texts.content[start:end] for start, end in pairwise(texts.bounds.tolist())
    ]
    return records(
        n_words=words.counts,
        word_chars=segment_sums(is_char_start & texts.in_word(), texts.bounds),
        n_symbols=np.array(
            [len(text) - len(text.translate(None, _SYMBOLS)) for text in raw_texts]
        ),
        n_dup_lines=np.array([_count_duplicate_lines(text) for text in raw_texts]),
        n_repeat_words=segment_sums(is_repeated, words.bounds),
        family=_minhash_families(ngram_hashes, text_ids, len(column)),
        characters=pa.array(
            np.column_stack(class_counts).tolist(), pa.list_(pa.int64())
        ),
        words=_build_word_histograms(texts.lower().words(), languages, common),
    )


def _fails_base_rules(profile: Column, rules: QualityRules) -> Column:
    is_repetitive = (
        100 * profile.n_repeat_words > rules.max_repeat_percent * profile.n_words
    )
    return (profile.n_words < rules.min_words) | is_repetitive


def _histogram_total(histogram: Column) -> Column:
    return aggregate(histogram, lit(0.0), lambda total, count: total + count)


def _find_common_words(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return, per non-null `lang`, the hashes of words frequent in the most MinHash families."""
    rank_window = Window.partitionBy("lang").orderBy(desc("count"), "word")
    return (
        docs.filter(col("lang").isNotNull())
        .select(
            "lang",
            make_text_udf(_compute_word_votes, _VOTES_SCHEMA)("text").alias("ballot"),
        )
        .select("lang", "ballot.family", explode("ballot.votes").alias("word"))
        .distinct()
        .groupBy("lang", "word")
        .count()
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= rules.common_words)
        .groupBy("lang")
        .agg(sort_array(collect_list("word")).alias("common"))
    )


def build_reference_profiles(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a profile per `lang`: its `common` words and the `characters` and `words` distributions.

    Profiles use all documents that pass the length and repetition rules. Duplicates and
    near-duplicates are pooled into one observation and shares are medians, so profiles are robust
    to a heavily duplicated text or a minority of low-quality documents. The row with a null `lang`
    holds the corpus-wide character distribution.
    """
    docs = docs.select("lang", "text")
    common = materialize_and_release_shuffles(_find_common_words(docs, rules))
    profile = make_text_udf(_profile_texts, _PROFILE_SCHEMA)("text", "lang", "common")
    num_bins = {"characters": len(CHARACTER_CLASSES), "words": rules.common_words + 1}

    def sum_histograms(name: str) -> Column:
        counts = [F.sum(get(f"profile.{name}", i)) for i in range(num_bins[name])]
        return array_compact(array(*counts)).alias(name)

    def compute_median_shares(name: str) -> Column:
        # Rounded shares take at most 1,001 values, which bounds the state of an exact median.
        shares = [
            try_divide(get(name, i), f"all_{name}") for i in range(num_bins[name])
        ]
        return array_compact(array(*[median(F.round(x, 3)) for x in shares])).alias(
            name
        )

    lang_and_overall = array_distinct(array("lang", lit(None)))
    shares = (
        lookup_join_by_group(docs, "lang", common, "common")
        # `explode` prevents Spark from evaluating the UDF a second time for the filter.
        .select("lang", explode(array(profile)).alias("profile"))
        .filter(~_fails_base_rules(col("profile"), rules))
        .groupBy("lang", "profile.family")
        .agg(*map(sum_histograms, num_bins))
        .withColumns({f"all_{name}": _histogram_total(col(name)) for name in num_bins})
        .withColumn("lang", explode(lang_and_overall))
        .groupBy("lang")
        .agg(*map(compute_median_shares, num_bins), F.count("*").alias("n_documents"))
        .filter(col("n_documents") >= rules.min_reference_documents)
    )
    return materialize_and_release_shuffles(
        lookup_join(shares, col("lang"), common, "common")
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the distance (0 to 1) between two histograms, or null if either is null or empty."""

    def divergence_term(share: Column, mixture: Column) -> Column:
        return when(share == 0, 0.0).otherwise(share * log2(share / mixture) / 2)

    def normalize(histogram: Column) -> Column:
        return aggregate(
            histogram,
            lit(0.0),
            lambda total, count: total + count,
            lambda total: transform(histogram, lambda count: try_divide(count, total)),
        )

    terms = zip_with(
        normalize(left),
        normalize(right),
        lambda p, q: divergence_term(p, (p + q) / 2) + divergence_term(q, (p + q) / 2),
    )
    return sqrt(F.abs(_histogram_total(terms)))


def _with_quality_result(
    docs: DataFrame, references: DataFrame | None, rules: QualityRules, output_col: str
) -> DataFrame:
    """Add `output_col`, a struct with the fields that `evaluate_quality` returns."""
    references = (
        build_reference_profiles(docs, rules) if references is None else references
    )
    overall = references.filter(col("lang").isNull()).first()
    overall_characters = lit(overall and overall.characters).cast("array<double>")
    by_language = references.select("lang", struct("common", "characters", "words"))
    state = col(output_col)
    profile = make_text_udf(_profile_texts, _PROFILE_SCHEMA)(
        "text", "lang", state.common
    )
    profile_and_reference = struct(profile.alias("profile"), state.alias("usual"))
    profile_with_distances = state.profile.withField(
        "character_distance",
        jensen_shannon_distance(
            state.profile.characters,
            coalesce(state.usual.characters, overall_characters),
        ),
    ).withField(
        "word_distance", jensen_shannon_distance(state.profile.words, state.usual.words)
    )

    def exceeds_threshold(
        distance: Column, histogram: Column, threshold: float
    ) -> Column:
        sampling_noise = try_divide(size(histogram) - 1, 8 * ln(lit(2)) * state.n_words)
        return coalesce(
            distance**2 > threshold**2 + rules.chance_allowance * sampling_noise,
            lit(False),
        )

    base_failed = _fails_base_rules(state, rules)
    reason = (
        when(state.n_words < rules.min_words, "too_short")
        .when(base_failed, "repetitive")
        .when(
            exceeds_threshold(
                state.character_distance, state.characters, rules.max_character_distance
            ),
            "odd_characters",
        )
        .when(
            exceeds_threshold(
                state.word_distance, state.words, rules.max_word_distance
            ),
            "odd_words",
        )
    )
    count_fields = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result = struct(
        *[state[field].alias(field) for field in count_fields],
        base_failed.alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        state.character_distance.alias("character_distance"),
        state.word_distance.alias("word_distance"),
    )
    evaluated = lookup_join_by_group(docs, "lang", by_language, output_col)
    for step in (profile_and_reference, profile_with_distances, result):
        # `explode` makes Spark compute each step once, however often the next one references it.
        evaluated = evaluated.withColumn(output_col, explode(array(step)))
    return evaluated


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Return each input row's counts, two distances, `kept` flag and rejection `reason`.

    `word_chars` counts code points in words, `n_symbols` the characters `#*$%&|<>`, `n_dup_lines`
    the non-blank lines that duplicate an earlier one, and `n_repeat_words` the words inside a
    repeated trigram. `base_failed` flags texts that are too short or too repetitive to compare,
    including null and empty ones.

    A document whose `lang` is null or has too few documents falls back to the corpus-wide character
    distribution and has no word distance. If the corpus is too small even for that, only the base
    rules apply.
    """
    evaluated = _with_quality_result(
        docs.select("doc_id", "text", "lang"), references, rules, "verdict"
    )
    return evaluated.select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Keep rows that pass `evaluate_quality`. No text is shuffled if the references are small."""
    result_col = unique_column_name(docs, "verdict")
    return (
        _with_quality_result(docs, references, rules, result_col)
        .filter(col(result_col).kept)
        .drop(result_col)
    )
