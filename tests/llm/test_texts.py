"""Test executor-side tokenization and hashing against a pure Python reference."""

from collections import Counter
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlens.llm.texts import (
    CHARACTER_CLASSES,
    TextBatch,
    count_features,
    iter_chunk_slices,
)
from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "😀",
    "\x00",
    " ",
    "\n",
    "\x0c",
    "\x1c",
    " ",
    "abcdefgh",
    "z" * 31,
]
TEXT_BATCHES = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
)


def assert_one_to_one(values, hashes):
    pairs = set(zip(values, hashes.tolist(), strict=True))
    assert len(pairs) == len(set(values)) == len(set(hashes.tolist()))


@settings(deadline=None, database=None, derandomize=True)
@given(TEXT_BATCHES)
def test_word_and_ngram_hashes_are_one_to_one(batch):
    column = pa.array(["left out by the slice", *batch], pa.string())[1:]
    words = TextBatch.of(column).lower().words()
    expected = [split_words(ascii_lower(text)) for text in batch]
    assert words.counts.tolist() == list(map(len, expected))
    assert_one_to_one([word for text in expected for word in text], words.hashes)
    assert_one_to_one(
        [bigram for text in expected for bigram in pairwise(text)], words.ngrams(2)[0]
    )


def test_classifies_non_ascii_characters():
    batch = TextBatch.of(pa.array(["éÉ7 。«😀\x00你"]))
    names = [
        CHARACTER_CLASSES[class_id]
        for class_id in batch.classes()[batch.begins_character()]
    ]
    assert names == [*CHARACTER_CLASSES, "lower", "space"]


def test_chunks_cover_batch_without_splitting_texts():
    column = pa.array(["abc", None, "d" * 50, "", "efg", "hi"])
    chunks = [
        column[chunk_slice].to_pylist()
        for chunk_slice in iter_chunk_slices(column, piece_bytes=8)
    ]
    assert len(chunks) > 1 and sum(chunks, []) == column.to_pylist()


def test_feature_counts_are_complete_when_tasks_flush_partial_counts(spark):
    rows = [(n, generate_text(n)) for n in range(50)] + make_edge_case_rows()
    docs = documents(spark, rows)
    counts = count_features(
        docs, lambda column: TextBatch.of(column).words().hashes, most_held=3000
    )
    expected = Counter(word for row in rows for word in split_words(row[1]))
    assert sorted(counts.toArrow()["count"].to_pylist()) == sorted(expected.values())
