"""Tests that exact and edited copies of benchmark items are detected and clean documents kept."""

import random
import re

import numpy as np
import pyarrow.parquet as pq

from cartlens.llm.alignment import find_best_alignment
from cartlens.llm.decontamination import find_leaks, remove_leaks
from cartlens.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_rows

BENCHMARK_ITEMS = [(n, generate_text(1000 + n, 20 + n)) for n in range(30)]


def items(spark, rows=BENCHMARK_ITEMS):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def compute_reference_score(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_token in item:
        row = [0]
        for i, passage_token in enumerate(passage):
            diagonal_score = prev_row[i] + (2 if item_token == passage_token else -1)
            row.append(max(0, diagonal_score, prev_row[i + 1] - 1, row[-1] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def test_alignment_matches_smith_waterman_reference():
    rng = random.Random(0)
    for _ in range(300):
        item, passage = (rng.choices(range(4), k=rng.randint(0, 25)) for _ in range(2))
        score, start, end = find_best_alignment(np.array(item), np.array(passage))
        assert (
            score
            == compute_reference_score(item, passage)
            == compute_reference_score(item, passage[start:end])
        )


def test_leaks_match_brute_force_pairwise_alignment(scattered):
    rows = [(n, generate_text(n, 40)) for n in range(20)]
    for n, text in BENCHMARK_ITEMS:
        words = replace_random_words(text, n, n % 4 * len(text.split()) // 12).split()
        words.insert(7, "inserted")
        del words[13]
        rows.append(
            (
                100 + n,
                f"{generate_text(100 + n, 25)} {' '.join(words)} {generate_text(200 + n, n)}",
            )
        )
        rows.append((200 + n, " ".join(text.split()[: 6 + n % 3 * 7])))
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in sorted(rows)
        for item_id, item in BENCHMARK_ITEMS
        if (score := compute_reference_score(tokenize(item), tokenize(text)))
        >= min(len(tokenize(item)), 40)
    ]
    leaks = find_leaks(documents(scattered, rows), items(scattered))
    assert len(expected) > 35
    assert collect_sorted_rows(leaks, "doc_id", "item_id", "score") == expected


def test_detects_reformatted_item_at_end_of_long_document(spark):
    item = "Größe of the café: 12 metres, or so they say in the old town"
    reformatted = "GRÖẞE\nOF “THE” CAFÉ — 12 metres or so | they say in the old town!!"
    docs = documents(spark, [(1, f"{generate_text(1, 40_000)} {reformatted}")])
    leaks = find_leaks(docs, items(spark, [(7, item)]))
    assert collect_sorted_rows(leaks) == [(1, 7, 28, 1.0, 40_000, 40_014)]


def test_ignores_shared_template_but_detects_frequently_copied_item(spark):
    shared_prefix = "which of the following is the right answer"
    questions = [(n, f"{shared_prefix} {text}") for n, text in BENCHMARK_ITEMS]
    rows = [(n, f"{shared_prefix} {generate_text(n)}") for n in range(100)]
    rows += [(100 + n, f"{generate_text(n)} {questions[3][1]}") for n in range(200)]
    leaks = find_leaks(documents(spark, rows), items(spark, questions))
    assert collect_sorted_rows(leaks, "doc_id", "item_id") == [
        (100 + n, 3) for n in range(200)
    ]


def test_removes_only_contaminated_rows_from_edge_case_inputs(spark):
    edge_case_items = [
        BENCHMARK_ITEMS[0],
        BENCHMARK_ITEMS[0],
        (0, BENCHMARK_ITEMS[1][1]),
        (None, BENCHMARK_ITEMS[2][1]),
        (5, None),
        (6, "one"),
    ]
    contaminated_rows = [
        (None, BENCHMARK_ITEMS[0][1]),
        (907, BENCHMARK_ITEMS[1][1]),
        (1, BENCHMARK_ITEMS[2][1]),
        (1, BENCHMARK_ITEMS[2][1]),
    ]
    clean_docs = remove_leaks(
        documents(spark, make_edge_case_rows() + contaminated_rows),
        items(spark, edge_case_items),
    )
    assert collect_sorted_rows(clean_docs) == collect_sorted_rows(
        documents(spark, make_edge_case_rows())
    )


def test_empty_benchmark_returns_no_leaks(spark):
    assert find_leaks(
        documents(spark, make_edge_case_rows()), items(spark, [])
    ).isEmpty()


def test_benchmark_leaks_match_substring_search_on_sample_data(spark, medium):
    def read_normalized_texts(table_name, id_col):
        rows = collect_sorted_rows(
            pq.read_table(f"{medium}/{table_name}.parquet"), id_col, "text"
        )
        return [(row_id, f" {' '.join(tokenize(text))} ") for row_id, text in rows]

    benchmark_items = read_normalized_texts("benchmark", "item_id")
    expected = [
        (d, i)
        for d, text in read_normalized_texts("documents", "doc_id")
        for i, item in benchmark_items
        if item in text
    ]
    assert (
        expected
        and collect_sorted_rows(benchmark_leaks(spark, medium), "doc_id", "item_id")
        == expected
    )
