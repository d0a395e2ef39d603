"""Test each corpus pipeline stage on the output of the previous stage."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest

import corpus_pipeline
from cartlens.llm import frames, jaccard, queries
from cartlens.sources.scratch import snapshot
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import collect_sorted_rows

FOOTER = "a footer that is long enough to count as a repeated line"
BENCHMARK = pa.table({"item_id": [1], "text": [generate_text(777, 30)]})


def add_extra_columns(rows):
    docs = table(rows)
    docs = docs.append_column("n_chars", pc.utf8_length(docs["text"]).cast(pa.int64()))
    for name in CONFLICTING_COLUMN_NAMES:
        docs = docs.append_column(name, pa.array([name] * len(rows), pa.string()))
    return docs


def test_each_stage_removes_expected_content_and_preserves_columns(scattered, location):
    rows = [
        (n, f"{generate_text(n)}\n{FOOTER}", "en", f"site{n % 3}") for n in range(30)
    ]
    # Synthetic low-quality text, an exact duplicate, a near-duplicate and a leaked benchmark item.
    rows += [
        (40, generate_text(40).upper()),
        (41, generate_text(1)),
        (42, replace_random_words(generate_text(2), 0, 1)),
    ]
    rows += [
        (43, f"{generate_text(43)} {generate_text(777, 30)}"),
        *make_edge_case_rows(),
    ]
    input_dir = location(documents=add_extra_columns(rows), benchmark=BENCHMARK)
    results = {
        "input": (docs := scattered.read.parquet(f"{input_dir}/documents.parquet"))
    }
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = snapshot(stage(scattered, docs, input_dir))
        assert docs.dtypes[: len(results["input"].columns)] == results["input"].dtypes
        assert collect_sorted_rows(
            docs.select(CONFLICTING_COLUMN_NAMES).distinct()
        ) == [tuple(CONFLICTING_COLUMN_NAMES)]

    ids = {
        name: {row[0] for row in collect_sorted_rows(df, "doc_id")}
        for name, df in results.items()
    }
    assert ids["input"] - ids["quality_rules"] == {
        40,
        900,
        901,
        902,
        903,
        905,
        -(2**63),
    }
    assert ids["line_dedup"] == ids["quality_rules"]
    texts = collect_sorted_rows(results["line_dedup"], "doc_id", "text", "n_chars")
    assert [doc_id for doc_id, text, _ in texts if FOOTER in text] == [29]
    assert all(n_chars == len(text) for _, text, n_chars in texts)
    assert ids["line_dedup"] - ids["near_duplicates"] == {41, 42}
    assert ids["near_duplicates"] - ids["decontamination"] == {43}
    assert results["decontamination"].columns == results["input"].columns
    assert ids["source_mixing"] <= ids["decontamination"]
    assert collect_sorted_rows(docs.select("copy_").distinct()) == [(1,), (2,)]


def test_shared_passage_is_looked_up_once_per_document(spark, monkeypatch):
    join_row_counts = []

    def spy_join_counted(*args):
        joined_df = frames.join_counted(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(jaccard, "join_counted", spy_join_counted)
    docs = documents(spark, [(n, f"{generate_text(1, 200)} {n}") for n in range(300)])
    assert collect_sorted_rows(
        corpus_pipeline.near_duplicates(spark, docs, ""), "doc_id"
    ) == [(0,)]
    assert join_row_counts == [300]


def test_cli_writes_empty_corpus_for_empty_input(spark, location, tmp_path):
    input_dir = location(documents=add_extra_columns([]), benchmark=BENCHMARK)
    corpus_pipeline.main([input_dir, f"{tmp_path}/corpus"])
    assert spark.read.parquet(f"{tmp_path}/corpus").collect() == []


@pytest.mark.parametrize("query", [queries.secret_spans, queries.language_model_scores])
def test_empty_input_returns_empty_result(spark, location, query):
    input_dir = location(documents=add_extra_columns([]), benchmark=BENCHMARK)
    assert query(spark, input_dir).collect() == []


@pytest.mark.parametrize(
    "query", [queries.deduplicated_lines, queries.secret_spans, queries.source_mix]
)
def test_query_plans_contain_no_python_udfs(spark, small, monkeypatch, query):
    captured_dfs = []
    monkeypatch.setattr(
        frames, "snapshot", lambda df: captured_dfs.append(df) or snapshot(df)
    )
    captured_dfs.append(query(spark, small))
    plans = " ".join(
        df._jdf.queryExecution().sparkPlan().toString() for df in captured_dfs
    )
    assert len(captured_dfs) > 2 and not any(
        keyword in plans for keyword in ("Python", "Arrow", "Pandas")
    )
