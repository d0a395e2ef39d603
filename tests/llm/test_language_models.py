"""Test exact unigram scores and the normalization and quality of the context-mixing model."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cartlens.llm.context_mixing import ContextMixer, PredictorConfig
from cartlens.llm.queries import language_model_scores
from cartlens.llm.unigram import UnigramModel
from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_table, collect_sorted_rows

TRAINING_ROWS = [(n, generate_text(n, 300)) for n in range(80)]
SMALL_TABLE_PREDICTORS = PredictorConfig(table_bits=18)


def compute_baseline(rows, training_rows):
    def tokenize(text):
        return [*split_words(ascii_lower(text)), None]

    counts = Counter(token for row in training_rows for token in tokenize(row[1]))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return pa.Table.from_pylist(
        [
            {
                "doc_id": doc_id,
                "n_tokens": len(tokenize(text)),
                "n_known": sum(token in counts for token in tokenize(text)),
                "train_tokens": counts.total(),
                "base_score": sum(
                    math.log10((counts[x] + 0.5) / smoothed_total)
                    for x in tokenize(text)
                ),
            }
            for doc_id, text, *_ in rows
        ]
    )


@pytest.fixture(scope="module")
def mixer(spark):
    return ContextMixer.train(documents(spark, TRAINING_ROWS), SMALL_TABLE_PREDICTORS)


def bits_per_byte(mixer, text):
    return mixer.gram_bits(mixer.predictors.grams(pa.array([text]))[0]).mean()


def test_query_trains_only_on_training_fold(scattered, location):
    def is_held_out(doc_id):
        return doc_id is None or zlib.crc32(str(doc_id).encode()) % 5 == 1

    rows = TRAINING_ROWS[:30] + make_edge_case_rows()
    result = language_model_scores(scattered, location(documents=rows)).toArrow()
    expected = compute_baseline(rows, [row for row in rows if not is_held_out(row[0])])
    assert_same_table(result.select(expected.column_names), expected)
    for doc_id, held_out, score in collect_sorted_rows(
        result, "doc_id", "held_out", "score"
    ):
        assert held_out == is_held_out(doc_id) and -math.inf < score < 0

    held_out_rows = [
        (n, "other words entirely " * 50) for n in range(2000, 2100) if is_held_out(n)
    ]
    rescored = language_model_scores(
        scattered, location(documents=rows + held_out_rows)
    )
    assert_same_table(rescored.filter("doc_id < 2000 OR doc_id IS NULL"), result)


@pytest.mark.parametrize("count, most_frequent", [(9, 0), (9, 20), (0, 20)])
def test_baseline_is_independent_of_broadcast_size(spark, count, most_frequent):
    training_rows = TRAINING_ROWS[:count]
    model = UnigramModel.train(documents(spark, training_rows), most_frequent)
    columns = ["doc_id", "n_tokens", "n_known", "base_score"]
    rows = TRAINING_ROWS[5:15] + make_edge_case_rows()
    scores = model.score(documents(spark, rows)).select(columns)
    assert_same_table(scores, compute_baseline(rows, training_rows).select(columns))


@pytest.mark.parametrize("context", [b" the", b"\n\n\n\n", b"\xff\x00?!"])
def test_next_byte_probabilities_sum_to_one(mixer, context):
    grams = np.arange(256, dtype=np.uint64) + np.uint64(
        int.from_bytes(context, "big") << 8
    )
    assert (2 ** -mixer.gram_bits(grams)).sum() == pytest.approx(1, abs=1e-5)


def test_every_training_bit_is_counted_by_every_predictor(mixer):
    n_bytes = sum(len(text.encode()) + 1 for _, text in TRAINING_ROWS)
    assert mixer.table.value.sum(dtype=float) == 8 * n_bytes * len(
        SMALL_TABLE_PREDICTORS.orders
    )


def test_each_trained_stage_lowers_held_out_cost(mixer):
    text = generate_text(999, 20_000)
    zero_corrections = np.zeros_like(mixer.corrections)
    averaged = ContextMixer(
        SMALL_TABLE_PREDICTORS,
        mixer.table,
        np.full_like(mixer.weights, 1 / 4),
        zero_corrections,
    )
    uncorrected = ContextMixer(
        SMALL_TABLE_PREDICTORS, mixer.table, mixer.weights, zero_corrections
    )
    costs = [bits_per_byte(model, text) for model in (mixer, uncorrected, averaged)]
    assert costs == sorted(set(costs)) and costs[0] < 2


def test_out_of_distribution_text_has_higher_cost(mixer):
    # Synthetic text with its characters deliberately shuffled.
    scrambled = "".join(
        random.Random(0).sample(generate_text(998), k=len(generate_text(998)))
    )
    in_distribution_cost = bits_per_byte(mixer, generate_text(998))
    assert 2 * in_distribution_cost < min(
        bits_per_byte(mixer, x) for x in (scrambled, generate_text(998, lang="de"))
    )


def test_cost_is_independent_of_partitioning_and_adjacent_rows(spark, mixer):
    rows = [
        (1, generate_text(1)),
        (2, None),
        (3, f" {generate_text(1).upper()}\n"),
        (4, generate_text(4)),
    ]
    retrained = ContextMixer.train(
        documents(spark, TRAINING_ROWS[::-1], partitions=1), SMALL_TABLE_PREDICTORS
    )
    costs = documents(spark, rows, 1).select(
        "doc_id", retrained.cost("text").alias("cost")
    )
    for (_, text), (_, bits, n_bytes) in zip(
        rows, collect_sorted_rows(costs.select("doc_id", "cost.*"))
    ):
        assert n_bytes == len(" ".join(split_words(text))) + 1
        assert bits / n_bytes == pytest.approx(bits_per_byte(mixer, ascii_lower(text)))
