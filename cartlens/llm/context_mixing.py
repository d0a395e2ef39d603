"""A byte-level language model based on logistic context mixing (Mahoney, 2005).

Each byte is predicted bit by bit. Each predictor hashes the preceding bytes and the current bit
prefix to a slot of zero and one counts. Their log odds are mixed with weights selected by a gate,
and an adaptive probability map (APM) then corrects the mixer's bias.

A byte's probability depends only on its *gram*: its longest context plus the byte itself. Spark
counts grams across the corpus and training runs on those counts, so each distinct gram is
processed once regardless of its frequency. The model has a fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

from cartlens.llm.frames import materialize_and_release_shuffles
from cartlens.llm.texts import (
    TextBatch,
    count_features,
    factorize,
    records,
    mix64,
    segment_sums,
    make_text_udf,
)

# The gate encodes the bit position and the bucketed counts of the two longest contexts.
_EVIDENCE_THRESHOLDS = (1, 4, 32)
_NUM_GATES = 8 * (len(_EVIDENCE_THRESHOLDS) + 1) ** 2
# The APM has one cell per bit prefix and integer log odds value within this range.
_MAP_RANGE = 8
_MAP_CELLS = 256 * (2 * _MAP_RANGE + 1)
# Prior strengths for the counts, weights and APM, in pseudo-observations.
_COUNT_PRIOR = 0.2
_WEIGHT_PRIOR = 10.0
_MAP_PRIOR = 20.0
_MAX_STEP_SIZE = 0.25

_GRAMS_PER_UPDATE = 512
_GRAMS_PER_LEARNER = 200_000
_GRAMS_PER_BLOCK = 4096
_CELLS_PER_PAGE = 1 << 14


@dataclass(frozen=True)
class PredictorConfig:
    """Context lengths in bytes (ascending, at most 7) and the size of their shared hash table."""

    orders: tuple[int, ...] = (1, 2, 3, 4)
    table_bits: int = 22

    def __post_init__(self) -> None:
        if len(self.orders) < 2 or list(self.orders) != sorted(
            set(self.orders) & set(range(8))
        ):
            raise ValueError("Give at least two ascending orders between 0 and 7")

    def grams(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one packed gram per byte (context in the high bits) and each text's offset.

        Texts are normalized to ASCII lowercase, with single spaces and a trailing newline.
        """
        texts = TextBatch.of(column).lower()
        order = self.orders[-1]
        slices = (
            texts.content[start:end] for start, end in pairwise(texts.bounds.tolist())
        )
        padded = [b"\n" * order + b" ".join(text.split()) + b"\n" for text in slices]
        ends = np.cumsum([len(text) for text in padded])
        windows = np.ndarray(ends[-1], ">u8", b"".join(padded) + bytes(8), strides=(1,))
        is_gram = np.ones(ends[-1], bool)
        is_gram[ends[:, None] - np.arange(1, order + 1)] = False
        bounds = np.concatenate([[0], ends - order * np.arange(1, len(ends) + 1)])
        return (windows >> np.uint64(8 * (7 - order)))[is_gram], bounds

    def slots(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predictor slots, prefix and value for each bit of each gram's last byte.

        A prefix holds the preceding bits after a leading 1, which encodes its length.
        """
        byte = (grams & np.uint64(255)).astype(np.uint32)
        context = grams >> np.uint64(8)
        partial_bytes = (byte | 256) >> np.arange(8, dtype=np.uint32)[::-1, None]
        prefixes = partial_bytes >> 1
        bits = (partial_bytes & 1).astype(np.uint8)
        sentinels = np.array([[256**order] for order in self.orders], np.uint64)
        hashes = mix64(context & (sentinels - np.uint64(1)) | sentinels).astype(
            np.uint32
        )
        slots = (hashes[:, None, :] + prefixes) * np.uint32(0x9E3779B1) >> (
            32 - self.table_bits
        )
        return slots.reshape(len(self.orders), -1), prefixes.ravel(), bits.ravel()


def _compute_mixer_inputs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute log odds and gate indices from the zero and one counts per predictor and bit."""
    zeros, ones = counts[..., 0], counts[..., 1]
    gate = np.arange(8).repeat(zeros.shape[1] // 8)
    for total in zeros[-2:] + ones[-2:]:
        gate = gate * (len(_EVIDENCE_THRESHOLDS) + 1) + sum(
            total >= threshold for threshold in _EVIDENCE_THRESHOLDS
        )
    return np.log((ones + _COUNT_PRIOR) / (zeros + _COUNT_PRIOR)), gate


def _mix(inputs: np.ndarray, weights: np.ndarray, gate: np.ndarray) -> np.ndarray:
    return (inputs * weights.T.take(gate, axis=1)).sum(axis=0)


def _map_cell_indices(prefixes: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    bucket = (
        np.rint(log_odds.clip(-_MAP_RANGE, _MAP_RANGE)).astype(np.int64) + _MAP_RANGE
    )
    return bucket * 256 + prefixes


def _sum_by(keys: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    return np.array([np.bincount(keys, row, size) for row in rows])


def _count_bits(grams: DataFrame, predictors: PredictorConfig) -> np.ndarray:
    """Count the zeros and ones in each slot. The table is shuffled in fixed-size pages."""
    size = 2 << predictors.table_bits

    def serialize_pages(table: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, size, _CELLS_PER_PAGE):
            if len(
                cells := start + np.flatnonzero(table[start : start + _CELLS_PER_PAGE])
            ):
                payload = (
                    cells.astype("<u4").tobytes(),
                    table[cells].astype("<f4").tobytes(),
                )
                yield pa.record_batch(
                    [[start], *zip(payload)], ["start", "cells", "counts"]
                )

    def sum_pages(
        batches: Iterable[pa.RecordBatch], dtype: type = np.float64
    ) -> np.ndarray:
        table = np.zeros(size, dtype)
        for batch in batches:
            for cells, counts in zip(batch["cells"], batch["counts"]):
                indices = np.frombuffer(cells.as_buffer(), "<u4")
                table[indices] += np.frombuffer(counts.as_buffer(), "<f4")
        return table

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size, np.int64)
        for batch in batches:
            slots, _, bits = predictors.slots(
                batch["feature"].to_numpy().view(np.uint64)
            )
            for predictor_slots in slots:
                np.add.at(
                    table,
                    2 * predictor_slots + bits,
                    np.tile(batch["count"].to_numpy(), 8),
                )
        return serialize_pages(table)

    schema = "start long, cells binary, counts binary"
    page_totals = (
        grams.mapInArrow(count_partition, schema)
        .repartition("start")
        .mapInArrow(lambda batches: serialize_pages(sum_pages(batches)), schema)
    )
    return sum_pages(page_totals.toArrow().to_batches(), np.float32).reshape(-1, 2)


def _learn_online(
    grams: np.ndarray,
    gram_counts: np.ndarray,
    table: np.ndarray,
    predictors: PredictorConfig,
) -> np.ndarray:
    """Train on a shard of grams in one pass, predicting each mini-batch before updating on it.

    Weights are updated with online Newton steps, which need no learning rate. The returned
    statistics can be summed across learners: each gate's Hessian, its product with the change in
    weights, and the observed and expected ones and zeros for each APM cell.
    """
    n_inputs = len(predictors.orders)
    prior = _WEIGHT_PRIOR * np.eye(n_inputs)
    initial_weights = np.full((_NUM_GATES, n_inputs), 1 / n_inputs)
    hessian = np.tile(prior, (_NUM_GATES, 1, 1))
    weights = initial_weights.copy()
    apm_counts = np.zeros((4, _MAP_CELLS))
    # Batch grams with the same context together to avoid overconfidence in a frequent byte.
    order = np.lexsort([grams, mix64(grams >> np.uint64(8))])
    for batch in np.array_split(order, math.ceil(len(order) / _GRAMS_PER_UPDATE)):
        slots, prefixes, bits = predictors.slots(grams[batch])
        # Use leave-one-out counts so that the inputs behave as they would on unseen text.
        inputs, gate = _compute_mixer_inputs(
            table.take(slots, axis=0) - np.column_stack([1 - bits, bits])
        )
        log_odds = _mix(inputs, weights, gate)
        frequencies = np.tile(gram_counts[batch], 8)
        prob = (1 + np.tanh(log_odds / 2)) / 2
        batch_counts = frequencies * np.array([bits, 1 - bits, prob, 1 - prob])
        apm_counts += _sum_by(
            _map_cell_indices(prefixes, log_odds), batch_counts, _MAP_CELLS
        )

        variance = frequencies * prob * (1 - prob)
        outer_products = (inputs[:, None] * inputs).reshape(n_inputs**2, -1) * variance
        hessian += _sum_by(gate, outer_products, _NUM_GATES).T.reshape(hessian.shape)
        gradient = _sum_by(gate, inputs * (frequencies * (bits - prob)), _NUM_GATES).T
        step = np.linalg.solve(hessian, gradient[..., None])[..., 0]
        weights += step / np.maximum(
            np.abs(step).max(axis=1, keepdims=True) / _MAX_STEP_SIZE, 1
        )
    weighted_delta = hessian @ (weights - initial_weights)[..., None]
    return np.concatenate(
        [(hessian - prior).ravel(), weighted_delta.ravel(), apm_counts.ravel()]
    )


def _learn_mixer(
    grams: DataFrame, table: Broadcast, predictors: PredictorConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the gated weights and APM corrections by sharding the grams across learners."""

    def train_shard(shard: pa.Table) -> pa.Table:
        features = shard["feature"].to_numpy().view(np.uint64)
        stats = _learn_online(
            features, shard["count"].to_numpy(), table.value, predictors
        )
        return pa.table({"place": np.arange(len(stats)), "amount": stats})

    n_learners = grams.count() // _GRAMS_PER_LEARNER + 1
    learner_id = pmod(xxhash64(shiftrightunsigned("feature", 8)), lit(n_learners))
    sums = (
        grams.withColumn("learner", learner_id)
        .repartition(n_learners, "learner")
        .groupBy("learner")
        .applyInArrow(train_shard, "place long, amount double")
        .groupBy("place")
        .sum("amount")
        .toArrow()
    )
    n_inputs = len(predictors.orders)
    ends = np.cumsum([_NUM_GATES * n_inputs**2, _NUM_GATES * n_inputs, 4 * _MAP_CELLS])
    totals = np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), ends[-1])
    hessian, weighted_delta, apm_counts = np.split(totals, ends[:-1])
    hessian = hessian.reshape(_NUM_GATES, n_inputs, n_inputs) + _WEIGHT_PRIOR * np.eye(
        n_inputs
    )
    weights = (
        1 / n_inputs
        + np.linalg.solve(hessian, weighted_delta.reshape(_NUM_GATES, n_inputs, 1))[
            ..., 0
        ]
    )
    ones, zeros, expected_ones, expected_zeros = apm_counts.reshape(4, -1) + _MAP_PRIOR
    corrections = np.log(ones / expected_ones) - np.log(zeros / expected_zeros)
    return weights.astype(np.float32), corrections.astype(np.float32)


@dataclass(frozen=True)
class ContextMixer:
    """A trained model. Scoring does not update it, so each text is scored independently."""

    predictors: PredictorConfig
    table: Broadcast
    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def train(
        cls, docs: DataFrame, predictors: PredictorConfig = PredictorConfig()
    ) -> ContextMixer:
        """Train on every byte of every row. Empty input yields a model with eight bits per byte."""
        grams = materialize_and_release_shuffles(
            count_features(docs, lambda column: predictors.grams(column)[0])
        )
        table = docs.sparkSession.sparkContext.broadcast(_count_bits(grams, predictors))
        return cls(predictors, table, *_learn_mixer(grams, table, predictors))

    def gram_bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each gram's last byte, given its context."""
        slots, prefixes, bits = self.predictors.slots(grams)
        inputs, gate = _compute_mixer_inputs(self.table.value.take(slots, axis=0))
        log_odds = _mix(inputs, self.weights, gate)
        log_odds += self.corrections.take(_map_cell_indices(prefixes, log_odds))
        error_log_odds = np.where(bits, -log_odds, log_odds)
        nats = np.maximum(error_log_odds, 0) + np.log1p(np.exp(-np.abs(error_log_odds)))
        return nats.reshape(8, -1).sum(axis=0, dtype=np.float64) / math.log(2)

    def cost(self, text: Column | str) -> Column:
        """Return a struct of a text's code length (`bits`) and `n_bytes`, including its terminator.

        For a null or empty text, only the terminator is scored.
        """

        def score_batch(column: pa.Array) -> pa.Array:
            grams, bounds = self.predictors.grams(column)
            unique_grams, inverse = factorize(grams)
            blocks = np.array_split(
                unique_grams, math.ceil(len(unique_grams) / _GRAMS_PER_BLOCK)
            )
            bits = np.concatenate([self.gram_bits(block) for block in blocks])
            return records(
                bits=segment_sums(bits.take(inverse), bounds), n_bytes=np.diff(bounds)
            )

        return make_text_udf(
            score_batch, "bits double, n_bytes long", piece_bytes=1 << 21
        )(text)
