"""Test that line deduplication retains each repeated line in only one document."""

import hashlib
import random

import pyarrow.parquet as pq

from cartlens.llm.line_dedup import build_keep_bitmaps, remove_repeated_lines
from cartlens.llm.queries import deduplicated_lines
from tests.llm.corpus import (
    run_reference_query,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import assert_same_table, simulate_executor_loss, collect_sorted_rows

FOOTER = "all rights reserved by the café's owners"


def test_line_removal_requires_forty_code_points_and_five_documents(spark):
    short, rare = "é" * 39, "b" * 40
    assert len(FOOTER) == 40
    rows = [
        (1, f"{short}\n{FOOTER}\n{rare}"),
        (2, f" \t{FOOTER.replace('all', 'ALL')}\r\n{short}\n{rare}\n{FOOTER}"),
        (3, f"{FOOTER}\n{short}\n{rare}\n{rare}"),
        (4, f"{FOOTER}\n{short}\n{rare}\n"),
        (5, f"{FOOTER}\n{short}\n{FOOTER}"),
        (6, FOOTER.upper()),
    ]
    assert collect_sorted_rows(
        remove_repeated_lines(documents(spark, rows)), "doc_id", "text"
    ) == [
        (1, f"{short}\n{rare}"),
        (2, f"{short}\n{rare}"),
        (3, f"{short}\n{rare}\n{rare}"),
        (4, f"{short}\n{rare}\n"),
        *rows[4:],
    ]


def test_document_frequency_ignores_duplicate_rows_and_null_ids(spark):
    rows = [
        (None, FOOTER),
        (1, FOOTER),
        (1, FOOTER),
        (2, FOOTER),
        (3, FOOTER),
        (4, FOOTER),
    ]
    assert (
        collect_sorted_rows(
            remove_repeated_lines(documents(spark, rows)), "doc_id", "text"
        )
        == rows
    )
    rows += [(1, "another text\nof the same id"), (5, FOOTER), (6, None)]
    assert collect_sorted_rows(
        remove_repeated_lines(documents(spark, rows)), "doc_id", "text"
    ) == [
        *[(None, ""), (1, ""), (1, ""), (1, "another text\nof the same id")],
        *[(2, ""), (3, ""), (4, ""), (5, FOOTER), (6, None)],
    ]


def test_keep_bitmap_stores_only_words_with_dropped_lines(spark):
    text = "\n".join(
        FOOTER if line_index in (0, 63, 640) else "" for line_index in range(1000)
    )
    bitmaps = build_keep_bitmaps(
        documents(spark, [(1, text), (2, FOOTER)]), min_documents=2
    ).collect()
    assert [(row.document.doc_id, row.keep) for row in bitmaps] == [
        (1, {0: 2**63 - 2, 10: -2})
    ]


def test_hot_keys_and_edge_cases_match_reference(scattered, location):
    rng = random.Random(1)
    line_pool = [generate_text(seed, 9) for seed in range(150)]
    rows = [(n, "\n".join([FOOTER, *rng.choices(line_pool, k=2)])) for n in range(400)]
    # This line is also a hot key, but appears in too few documents to be removed.
    rows += [
        (n, f"{generate_text(0, 10)}\n" * 200) for n in range(400, 404)
    ] + make_edge_case_rows()
    result = deduplicated_lines(scattered, location(documents=rows)).toArrow()
    assert_same_table(result, run_reference_query(table(rows), "deduplicated_lines"))
    assert (900, 1, 0, hashlib.sha256(b"").hexdigest()) in collect_sorted_rows(result)


def test_medium_dataset_matches_reference_under_executor_loss(spark, medium):
    expected = run_reference_query(
        pq.read_table(f"{medium}/documents.parquet"), "deduplicated_lines"
    )
    with simulate_executor_loss(spark):
        assert_same_table(deduplicated_lines(spark, medium), expected)
