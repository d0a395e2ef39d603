"""Tokenize and hash Arrow batches of text within a task, without a Python object per word.

Words and n-grams are compared by 64-bit hashes. The probability of any collision among a million
distinct values is less than one in ten million.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Texts are processed in chunks of about this size so that the arrays fit in the CPU cache.
_CHUNK_BYTES = 1 << 20

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "stop",
    "punctuation",
    "symbol",
    "control",
)
LOWER, UPPER, DIGIT, SPACE, STOP, PUNCTUATION, SYMBOL, CONTROL = range(
    len(CHARACTER_CLASSES)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that distributes 64-bit values uniformly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and the index of each input value among them."""
    encoded = pc.dictionary_encode(pa.array(values))
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the offsets of contiguous segments."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each of the contiguous segments that cover `values`. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = offsets[:-1] < offsets[1:]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def build_hash_lists(
    hashes: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> pa.Array:
    """Group hashes into `n_rows` lists of signed values. Input must be sorted by row index."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _classify_character(character: str) -> int:
    if character.isspace():
        return SPACE
    if character in ".,、。，":
        return STOP
    if character in "#*%&@_\\":
        return SYMBOL
    category = unicodedata.category(character)
    class_by_category = {
        "L": LOWER,
        "M": LOWER,
        "N": DIGIT,
        "P": PUNCTUATION,
        "S": SYMBOL,
    }
    return (
        UPPER
        if category in ("Lu", "Lt")
        else class_by_category.get(category[0], CONTROL)
    )


_ASCII_CLASSES = bytes(_classify_character(chr(byte & 127)) for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class HashedWords:
    """Word hashes for a batch of texts. Text `i` spans `hashes[bounds[i] : bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def runs(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash the n-gram of `length` words beginning at each index in `starts`."""
        hashes = np.full(len(starts), length, np.uint64)
        for offset in range(length):
            hashes = hashes * _HASH_MULTIPLIER + self.hashes[offset:].take(starts)
        return mix64(hashes)

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, start and text index of every `length`-word n-gram within a text."""
        text_indices = segment_ids(self.bounds)
        end_text_indices = text_indices[length - 1 :]
        starts = np.flatnonzero(
            text_indices[: len(end_text_indices)] == end_text_indices
        )
        return self.runs(starts, length), starts, text_indices[starts]


@dataclass(frozen=True)
class TextBatch:
    """A buffer of newline-terminated UTF-8 texts and their start offsets."""

    content: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBatch:
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        sizes = pc.binary_length(terminated).to_numpy()
        offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        return cls(terminated.buffers()[2].slice(0, offsets[-1]).to_pybytes(), offsets)

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.content, np.uint8)

    def lower(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased."""
        return TextBatch(self.content.lower(), self.bounds)

    def in_word(self) -> np.ndarray:
        """Return a mask of the non-whitespace bytes."""
        return (self.data != 32) & (self.data - np.uint8(9) > 4)

    def begins_character(self) -> np.ndarray:
        """Return a mask of the bytes that start a code point."""
        return self.data & 0xC0 != 0x80

    def classes(self) -> np.ndarray:
        """Return the character class of each byte. Uncased letters count as lowercase."""
        classes = np.frombuffer(
            bytearray(self.content).translate(_ASCII_CLASSES), np.uint8
        )
        non_ascii = np.flatnonzero(self.data > 127)
        code_points = np.frombuffer(
            self.data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        distinct, indices = factorize(code_points)
        lookup = np.array(
            [_classify_character(chr(cp)) for cp in distinct.tolist()], np.uint8
        )
        classes[non_ascii] = np.repeat(
            lookup[indices], 2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
        )
        return classes

    def words(self, word_mask: np.ndarray | None = None) -> HashedWords:
        """Hash each run of non-whitespace bytes, or of the bytes selected by `word_mask`."""
        word_mask = self.in_word() if word_mask is None else word_mask
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        return HashedWords(
            self._hashes(starts, ends - starts), np.searchsorted(starts, self.bounds)
        )

    def _hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash words in vectorized 8-byte blocks; the few over 32 bytes are hashed individually."""
        uint64_view = np.ndarray(
            len(self.content), "<u8", self.content + bytes(8), strides=(1,)
        )
        first_block = uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = mix64(first_block + lengths.astype(np.uint64) * _HASH_MULTIPLIER)
        pending = np.flatnonzero(lengths > 8)
        for offset in (8, 16, 24):
            remaining = lengths[pending] - offset
            block = uint64_view[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for word_idx, start, length in zip(pending, starts[pending], lengths[pending]):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.content[start : start + length]
            )
        return hashes


def iter_chunk_slices(
    texts: pa.Array, piece_bytes: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Slice a batch into chunks of about `piece_bytes` bytes without splitting any text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    chunk_starts = np.flatnonzero(np.diff(end_offsets // piece_bytes, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(texts)])
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, piece_bytes: int = _CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` in chunks to a text column and any extra columns."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = iter_chunk_slices(columns[0], piece_bytes)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return arrow_udf(process_batch, return_type)


def count_features(
    docs: DataFrame,
    feature_fn: Callable[[pa.Array], np.ndarray],
    most_held: int = 1 << 21,
) -> DataFrame:
    """Return the occurrence `count` of each 64-bit `feature` extracted from the texts.

    Each task pre-aggregates its counts and flushes once it has buffered `most_held` entries, so it
    emits a frequent feature only a few times.
    """

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(tables).group_by("feature", use_threads=False)
        totals = grouped.aggregate([("count", "sum")]).select(["feature", "count_sum"])
        return totals.rename_columns(["feature", "count"]).to_batches(1 << 16)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], 2 * _CHUNK_BYTES):
                features, counts = np.unique(
                    feature_fn(batch["text"][chunk]), return_counts=True
                )
                buffer.append(
                    pa.table({"feature": features.view(np.int64), "count": counts})
                )
                if sum(map(len, buffer)) >= most_held:
                    yield from merge_counts(buffer)
                    buffer = []
        yield from merge_counts(buffer) if buffer else ()

    partial_counts_df = docs.select("text").mapInArrow(
        count_partition, "feature long, count long"
    )
    return partial_counts_df.groupBy("feature").agg(F.sum("count").alias("count"))
