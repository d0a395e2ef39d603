"""Test quality filtering and check its counts against a pure Python reference."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from cartlens.llm.quality import (
    jensen_shannon_distance,
    evaluate_quality,
    build_reference_profiles,
)
from cartlens.llm.queries import document_quality
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words
from tests.support import collect_sorted_rows

COUNT_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
CLEAN_ROWS = [
    (n, generate_text(n, 60 + 7 * n, lang), lang)
    for n, lang in enumerate(["en", "de"] * 30)
]


def compute_expected_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_counts_match_reference_for_random_and_edge_case_texts(scattered):
    rng, fragments = random.Random(3), [
        "a",
        "A",
        "b",
        "é#",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        " ",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=4 * n))) for n in range(120)
    ] + make_edge_case_rows()
    result = collect_sorted_rows(
        evaluate_quality(documents(scattered, rows)), *COUNT_COLUMNS
    )
    assert Counter(result) == Counter(compute_expected_counts(*row[:2]) for row in rows)


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(n_distinct, n_repeated):
        return " ".join([*map(str, range(n_distinct)), *["again"] * n_repeated])

    rows = [
        (1, make_text(49, 0)),
        (2, make_text(50, 0)),
        (3, make_text(25, 25)),
        (4, make_text(25, 26)),
        (5, None),
    ]
    assert collect_sorted_rows(
        evaluate_quality(documents(spark, rows)), "doc_id", "kept", "reason"
    ) == [
        (1, False, "too_short"),
        (2, True, None),
        (3, True, None),
        (4, False, "repetitive"),
        (5, False, "too_short"),
    ]


def test_rejects_only_low_quality_text_even_when_its_duplicates_dominate(spark):
    # Synthetic, deliberately low-quality texts.
    uppercase_spam = generate_text(100, 200).upper().replace(" ", "!! ")
    keywords = " ".join(
        word for word in generate_text(101, 400).split() if len(word) > 4
    )
    low_quality_rows = [(100 + n, uppercase_spam, "en") for n in range(200)]
    low_quality_rows += [
        (300, keywords, "en"),
        (301, generate_text(102, 300, "de"), "en"),
        (302, uppercase_spam, None),
    ]
    unknown_lang_rows = [
        (400, generate_text(103), None),
        (401, generate_text(104), "rare"),
    ]
    result = evaluate_quality(
        documents(spark, CLEAN_ROWS + low_quality_rows + unknown_lang_rows)
    )
    assert dict(collect_sorted_rows(result.filter("NOT kept"), "doc_id", "reason")) == {
        **{row[0]: "odd_characters" for row in low_quality_rows},
        300: "odd_words",
        301: "odd_words",
    }


def test_evaluates_new_documents_against_precomputed_profiles(spark):
    references = build_reference_profiles(documents(spark, CLEAN_ROWS))
    assert collect_sorted_rows(references, "lang") == [(None,), ("de",), ("en",)]
    new_docs = documents(
        spark, [(1, generate_text(500)), (2, generate_text(501).upper())]
    )
    result = evaluate_quality(new_docs, references=references)
    assert collect_sorted_rows(result, "doc_id", "kept") == [(1, True), (2, False)]


def test_jensen_shannon_distance(spark):
    pairs = [([1, 3], [2, 6]), ([5, 0], [0, 2]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    distances = [
        jensen_shannon_distance(lit(left), lit(right)) for left, right in pairs
    ]
    expected = (0, 1, pytest.approx(0.5579230452841438), None)
    assert tuple(spark.range(1).select(*distances).first()) == expected


def test_predictions_agree_with_held_out_labels(spark, medium):
    predictions = (
        document_quality(spark, medium)
        .filter("NOT base_failed")
        .select("doc_id", "kept")
    )
    labelled = predictions.toArrow().join(
        pq.read_table(f"{medium}/labels.parquet"), "doc_id"
    )
    confusion_matrix = Counter(collect_sorted_rows(labelled, "quality", "kept"))
    assert confusion_matrix[1, True] > 100 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]
