"""Topic modelling for short texts using a mixture of unigrams (Nigam et al., 2000).

A short comment covers a single topic, so each text is assigned one theme. Per-theme term counts
are a table joined to the texts, so the vocabulary size is unbounded. Only a few totals per theme
are collected to the driver.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    expr,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from cartlens.operators.layout import KeyLayout
from cartlens.operators.ranking import first_n
from cartlens.sources.scratch import make_iteration_checkpointer, snapshot

NO_THEME = 0
_SMOOTHING = 0.5
# Theme counts to try first. The search range grows as long as the largest count is selected.
_INITIAL_THEME_COUNTS = range(1, 9)


@dataclass(frozen=True)
class ThemeModel:
    """Per-theme counts of `texts` and `words`, and each term's document frequency (`uses`)."""

    uses: DataFrame
    texts: np.ndarray
    words: np.ndarray
    vocabulary_size: int
    by_term: KeyLayout

    def evidence(self, text_terms: DataFrame) -> DataFrame:
        """Return each `text` with a list of its terms and their per-theme counts, as `evidence`."""
        term_list = collect_list(struct("term", "uses")).alias("evidence")
        return self.by_term.join(text_terms, self.uses).groupBy("text").agg(term_list)

    def scorer(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a serializable function that maps `evidence` to per-theme log-likelihoods."""
        log_normalizers = np.log(self.words + _SMOOTHING * self.vocabulary_size)
        log_priors = np.log(self.texts + _SMOOTHING)

        def score(evidence: pa.Array) -> np.ndarray:
            counts = (
                evidence.flatten()
                .field("uses")
                .flatten()
                .to_numpy()
                .reshape(-1, len(log_priors))
            )
            offsets = evidence.offsets.to_numpy()[:-1] - evidence.offsets[0].as_py()
            return (
                np.add.reduceat(np.log(counts + _SMOOTHING) - log_normalizers, offsets)
                + log_priors
            )

        return score

    def assign(self, text_terms: DataFrame) -> DataFrame:
        """Assign each `text` its most likely `theme_id` (1-based)."""
        score = self.scorer()

        @arrow_udf("int")
        def predict_theme(evidence: pa.Array) -> pa.Array:
            return pa.array(score(evidence).round(9).argmax(axis=1) + 1, pa.int32())

        return self.evidence(text_terms).select(
            "text", predict_theme("evidence").alias("theme_id")
        )

    def descriptions(self, num_terms: int = 8) -> DataFrame:
        """Return each `theme_id` with its most frequent terms, as `theme_terms`."""
        rank_window = Window.partitionBy("theme_id").orderBy(
            F.round("uses", 6).desc(), "term"
        )
        sorted_terms = sort_array(collect_list(struct("rank", "term"))).term
        return (
            self.uses.select("term", posexplode("uses").alias("place", "uses"))
            .filter(col("uses") >= _SMOOTHING)
            .withColumn("theme_id", col("place") + 1)
            .withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= num_terms)
            .groupBy("theme_id")
            .agg(array_join(sorted_terms, " ").alias("theme_terms"))
        )


def _run_em_step(
    text_terms: DataFrame, model: ThemeModel, candidate_slices: list[slice]
) -> DataFrame:
    """Run one expectation-maximization step for all candidate models concatenated in `model`.

    Returns each term's updated `uses`. Three extra rows, labelled by `total`, hold each theme's
    text count, word count and contribution to its candidate model's log-likelihood.
    """
    score = model.scorer()
    num_themes = len(model.texts)

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = batch["evidence"]
            scores = score(evidence)
            log_likelihood = np.empty_like(scores)
            for candidate in candidate_slices:
                log_likelihood[:, candidate] = np.logaddexp.reduce(
                    scores[:, candidate], axis=1, keepdims=True
                )
            posteriors = np.exp(scores - log_likelihood)
            encoded_terms = pc.dictionary_encode(evidence.flatten().field("term"))
            terms, term_indices = (
                encoded_terms.dictionary,
                encoded_terms.indices.to_numpy(),
            )
            row_indices = pc.list_parent_indices(evidence).to_numpy()
            counts = np.transpose(
                [
                    np.bincount(term_indices, weights[row_indices])
                    for weights in posteriors.T
                ]
            )
            totals = [
                values.sum(axis=0)
                for values in (posteriors, counts, posteriors * log_likelihood)
            ]
            yield pa.record_batch(
                {
                    "term": pa.concat_arrays(
                        [pa.nulls(len(totals), terms.type), terms]
                    ),
                    "total": ["texts", "words", "likelihood", *[None] * len(counts)],
                    "uses": pa.array([*totals, *counts], pa.list_(pa.float64())),
                }
            )

    sums = expr(
        f"array({', '.join(f'sum(uses[{theme}])' for theme in range(num_themes))})"
    )
    schema = "term string, total string, uses array<double>"
    partial_stats = model.evidence(text_terms).mapInArrow(compute_partial_stats, schema)
    return partial_stats.groupBy("term", "total").agg(sums.alias("uses"))


def _select_best_model(
    text_terms: DataFrame,
    base_model: ThemeModel,
    seed_terms: Sequence[str],
    sizes: Sequence[int],
    steps: int,
) -> ThemeModel:
    """Fit candidate models of several sizes in shared passes, and select the best by BIC."""
    candidate_slices = [
        slice(end - size, end) for size, end in zip(sizes, np.cumsum(sizes))
    ]
    # Initialize each candidate with one uniform theme, and bias each other theme to a seed term.
    theme_seeds = [[None, *seed_terms, *[None] * size][:size] for size in sizes]
    theme_seeds, seed_weight = sum(theme_seeds, []), base_model.vocabulary_size / 4
    initial_counts = array(
        *[when(col("term") == term, seed_weight).otherwise(0.0) for term in theme_seeds]
    )
    term_counts = base_model.uses.select("term", initial_counts.alias("uses"))
    totals = {
        "texts": np.ones(len(theme_seeds)),
        "words": seed_weight * np.not_equal(theme_seeds, None),
    }

    def build_model(
        term_counts: DataFrame, theme_indices: np.ndarray | slice = slice(None)
    ) -> ThemeModel:
        theme_totals = totals["texts"][theme_indices], totals["words"][theme_indices]
        return ThemeModel(
            term_counts, *theme_totals, base_model.vocabulary_size, base_model.by_term
        )

    checkpoint = make_iteration_checkpointer(text_terms.sparkSession)
    for _ in range(steps):
        stats = checkpoint(
            _run_em_step(text_terms, build_model(term_counts), candidate_slices)
        )
        totals = {
            row.total: np.array(row.uses)
            for row in stats.filter("term IS NULL").collect()
        }
        term_counts = stats.filter("term IS NOT NULL")
    penalty_per_theme = (
        base_model.vocabulary_size
        * np.log1p(totals["texts"][candidate_slices[0]].sum())
        / 2
    )
    best = max(
        candidate_slices,
        key=lambda candidate: (
            totals["likelihood"][candidate] - penalty_per_theme
        ).sum(),
    )
    sorted_indices = best.start + np.argsort(
        -totals["texts"][best].round(6), kind="stable"
    )
    best_counts = array(*[col("uses")[theme] for theme in sorted_indices.tolist()])
    return build_model(
        term_counts.select("term", best_counts.alias("uses")), sorted_indices
    )


def fit_themes(text_terms: DataFrame, steps: int = 10) -> ThemeModel:
    """Fit a theme model to a materialized table of distinct (`text`, `term`) pairs.

    The Bayesian information criterion (BIC) selects the number of themes, so a theme is split only
    where the data supports it. Themes are seeded with the terms that are most often a text's top
    term by document frequency.
    """
    term_layout = KeyLayout.measure("term", text_terms)
    term_counts = snapshot(
        text_terms.groupBy("term").agg(array(count("*") * 1.0).alias("uses"))
    )
    model = base_model = ThemeModel(
        term_counts, np.ones(1), np.ones(1), term_counts.count(), term_layout
    )
    seed_candidates = (
        term_layout.join(text_terms, term_counts)
        .groupBy("text")
        .agg(max_by("term", struct("uses", "term")).alias("term"))
        .groupBy("term")
        .count()
    )
    sizes = _INITIAL_THEME_COUNTS
    while base_model.vocabulary_size:
        top_terms = first_n(seed_candidates, [desc("count"), "term"], sizes[-1])
        seed_terms = [row.term for row in top_terms.collect()]
        model = _select_best_model(text_terms, base_model, seed_terms, sizes, steps)
        if len(model.texts) < sizes[-1]:
            break
        sizes = range(sizes[-1], 2 * sizes[-1] + 1, sizes[-1] // 4)
    return model
