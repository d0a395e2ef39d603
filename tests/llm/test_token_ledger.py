"""Test that incrementally maintained token totals match a full recomputation."""

import base64
from collections import Counter

import pytest

from cartlens.llm.token_ledger import (
    LedgerError,
    TokenLedger,
    count_tokens,
    build_deletes,
    build_inserts,
    build_updates,
)
from cartlens.llm.tokenizing import byte_pair_tokenizer, word_tokenizer
from cartlens.sources import files
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words
from tests.support import collect_sorted_rows

ROWS = [
    (n, generate_text(n, n), ("en", "de")[n % 2], f"site{n % 3}") for n in range(30)
] + make_edge_case_rows()


def recompute_totals(rows):
    totals = {}
    for _, text, lang, source in rows:
        doc_counts = Counter(
            documents=1, tokens=len(split_words(text)), size=len((text or "").encode())
        )
        totals.setdefault((source, lang, "words"), Counter()).update(doc_counts)
    return Counter(
        (*key, x["documents"], x["tokens"], x["size"]) for key, x in totals.items()
    )


@pytest.fixture
def counted(spark):
    return lambda rows: count_tokens(documents(spark, rows), [word_tokenizer()])


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


def test_inserts_updates_and_deletes_are_applied_exactly_once(ledger, counted):
    updated_rows = [
        (n, f"{text} and more", "fr", source) for n, text, _, source in ROWS[:9]
    ]
    batches = [
        (build_inserts(counted([])), []),
        (build_inserts(counted(ROWS)), ROWS),
        (
            build_updates(counted(ROWS[:9]), counted(updated_rows)),
            updated_rows + ROWS[9:],
        ),
        (build_deletes(counted(ROWS[20:37])), updated_rows + ROWS[9:20] + ROWS[37:]),
    ]
    assert ledger.totals().collect() == []
    assert all(ledger.commit(changes, n) for n, (changes, _) in enumerate(batches))
    assert not any(ledger.commit(changes, n) for n, (changes, _) in enumerate(batches))
    assert ledger.version() == len(batches)
    for version, (_, rows) in enumerate(batches, 1):
        assert Counter(collect_sorted_rows(ledger.totals(version))) == recompute_totals(
            rows
        )


@pytest.mark.parametrize("note", [1, 2])
def test_failed_commit_has_no_effect_and_can_be_retried_out_of_order(
    ledger, counted, stop_at, note
):
    with stop_at(files, "write_note", note):
        ledger.commit(build_inserts(counted(ROWS[:10])), "first")
    assert ledger.version() == 0
    assert ledger.commit(build_inserts(counted(ROWS[10:])), "second")
    assert ledger.commit(build_inserts(counted(ROWS[:10])), "first")
    assert Counter(collect_sorted_rows(ledger.totals())) == recompute_totals(ROWS)


def test_rejects_deleting_rows_that_were_never_inserted(ledger, counted):
    ledger.commit(build_inserts(counted(ROWS[:1])), "load")
    with pytest.raises(LedgerError):
        ledger.commit(build_deletes(counted(ROWS[:2])), "mistake")
    assert Counter(collect_sorted_rows(ledger.totals())) == recompute_totals(ROWS[:1])


def test_bpe_token_counts_are_keyed_by_vocabulary_version(spark, tmp_path):
    def make_tokenizer(*merges):
        tokens = [bytes([byte]) for byte in range(256)] + list(merges)
        lines = [
            b"%s %d" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        ]
        (tmp_path / "tiny.tiktoken").write_bytes(b"\n".join(lines))
        return byte_pair_tokenizer(spark, str(tmp_path / "tiny.tiktoken"))

    byte_tokenizer = make_tokenizer()
    bpe_tokenizer = make_tokenizer(b"ab", b" ab")
    rows = [(1, "ab ab é"), (2, None), (3, "ab" * 400_000), (4, " " * 1_200_000)]
    counts = collect_sorted_rows(
        count_tokens(documents(spark, rows), [byte_tokenizer, bpe_tokenizer])
    )
    assert [row[4] for row in counts if row[3] == bpe_tokenizer.version] == [
        5,
        0,
        400_000,
        1_200_000,
    ]
    assert [row[4] for row in counts if row[3] == byte_tokenizer.version] == [
        8,
        0,
        800_000,
        1_200_000,
    ]
