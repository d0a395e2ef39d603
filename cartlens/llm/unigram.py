"""A smoothed unigram language model, used as the baseline for a context model."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    log10,
    monotonically_increasing_id,
    size,
    struct,
    zeroifnull,
)

from cartlens.llm.frames import materialize_and_release_shuffles
from cartlens.llm.texts import (
    TextBatch,
    HashedWords,
    count_features,
    build_hash_lists,
    segment_ids,
    records,
    segment_sums,
    make_text_udf,
)
from cartlens.operators.layout import salted_join

_SMOOTHING = 0.5
_EOS_TOKEN = np.uint64(0)


def _tokenize(texts: pa.Array) -> HashedWords:
    """Hash each text's words with ASCII letters lowercased, and append an EOS token."""
    words = TextBatch.of(texts).lower().words()
    hashes = np.insert(words.hashes, words.bounds[1:], _EOS_TOKEN)
    return HashedWords(hashes, words.bounds + np.arange(len(words.bounds)))


@dataclass(frozen=True)
class UnigramModel:
    """Training token counts. The few tokens with a count >= `frequent_from` are broadcast."""

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    frequent_from: int

    @classmethod
    def train(
        cls, docs: DataFrame, max_broadcast_tokens: int = 1 << 20
    ) -> UnigramModel:
        """Count all tokens. `max_broadcast_tokens` caps the broadcast without affecting scores."""
        vocab_df = materialize_and_release_shuffles(
            count_features(docs, lambda texts: _tokenize(texts).hashes)
        )
        bit_length = length(F.bin("count"))
        histogram = (
            vocab_df.groupBy(bit_length).agg(count("*"), F.sum("count")).collect()
        )
        n_tokens = 0
        n_distinct = 0
        min_frequent_count = 2**62
        for n_bits, bucket_distinct, bucket_tokens in sorted(histogram, reverse=True):
            n_tokens = n_tokens + bucket_tokens
            n_distinct = n_distinct + bucket_distinct
            if n_distinct <= max_broadcast_tokens:
                min_frequent_count = 1 << n_bits - 1
        return cls(vocab_df, n_tokens, n_distinct, min_frequent_count)

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace each row's `text` with `n_tokens`, `n_known` and `base_score` (log10 likelihood).

        Frequent tokens use a broadcast lookup. The rest are joined with the remaining vocabulary,
        with salting for tokens that were rare in training but are hot keys in the scored texts.
        """
        is_frequent = col("count") >= self.frequent_from
        frequent_vocab = self.vocabulary.where(is_frequent).toArrow()
        # Gain is the log10 likelihood ratio to an unknown token. The last entry is for unknowns.
        gains = np.append(
            np.log10(1 + frequent_vocab["count"].to_numpy() / _SMOOTHING), 0
        )
        frequent_index = pd.Index(frequent_vocab["feature"].to_numpy())
        vocab_broadcast = docs.sparkSession.sparkContext.broadcast(
            (frequent_index, gains)
        )

        def score_frequent_tokens(texts: pa.Array) -> pa.Array:
            tokens, (index, known_gains) = _tokenize(texts), vocab_broadcast.value
            positions = index.get_indexer(tokens.hashes.view(np.int64))
            is_rare = positions < 0
            row_indices = segment_ids(tokens.bounds)
            return records(
                n_tokens=tokens.counts,
                gain=segment_sums(known_gains[positions], tokens.bounds),
                rare=build_hash_lists(
                    tokens.hashes[is_rare], row_indices[is_rare], len(texts)
                ),
            )

        partial_score = make_text_udf(
            score_frequent_tokens, "n_tokens long, gain double, rare array<long>"
        )("text")
        passthrough = struct("*").dropFields("text").alias("given")
        row_id = monotonically_increasing_id().alias("number")
        partial_scores_df = materialize_and_release_shuffles(
            docs.select(row_id, passthrough, partial_score.alias("found"))
        )
        rare_tokens_df = partial_scores_df.select(
            "number", explode("found.rare").alias("feature")
        )
        gain = log10(1 + col("count") / _SMOOTHING)
        rare_scores_df = (
            salted_join(rare_tokens_df, self.vocabulary.where(~is_frequent), "feature")
            .groupBy("number")
            .agg(count("*").alias("known"), F.sum(gain).alias("gain"))
        )
        unknown_log_prob = -math.log10(self.n_tokens / _SMOOTHING + self.n_distinct + 1)
        n_tokens = col("found.n_tokens")
        total_gain = col("found.gain") + zeroifnull("gain")
        return partial_scores_df.join(rare_scores_df, "number", "left").select(
            "given.*",
            n_tokens,
            (n_tokens - size("found.rare") + zeroifnull("known")).alias("n_known"),
            (n_tokens * unknown_log_prob + total_gain).alias("base_score"),
        )
