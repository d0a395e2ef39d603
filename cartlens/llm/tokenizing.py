"""Count tokens with a given vocabulary."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from cartlens.llm.frames import word_count

# Pre-tokenization regex that published BPE vocabularies apply before merging bytes.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The encoder takes quadratic time on an unbroken run, and fails on a very long one.
_MAX_RUN_LENGTH = 10_000
_LONG_RUN_PATTERN = re.compile(
    rf"(?<!\S)\S{{{_MAX_RUN_LENGTH},}}|(?<!\s)\s{{{_MAX_RUN_LENGTH},}}"
)


@dataclass(frozen=True)
class Tokenizer:
    """A token `count` expression over the `text` column, and the `version` that keys its totals."""

    version: str
    count: Column


def word_tokenizer() -> Tokenizer:
    """Create a tokenizer that counts each word as one token."""
    return Tokenizer("words", word_count())


def _parts(text: str) -> list[str]:
    if len(text) <= _MAX_RUN_LENGTH:
        return [text]
    split_points = (
        pos
        for run in _LONG_RUN_PATTERN.finditer(text)
        for pos in range(*run.span(), _MAX_RUN_LENGTH)[1:]
    )
    return [text[start:end] for start, end in pairwise([0, *split_points, len(text)])]


def byte_pair_tokenizer(
    spark: SparkSession, ranks_file: str, pattern: str = _PRETOKENIZE_PATTERN
) -> Tokenizer:
    """Create a BPE tokenizer from a local `.tiktoken` file, which is only needed on the driver.

    The version includes a digest of the file, so counts from different vocabularies are never
    summed. Runs of whitespace or non-whitespace are encoded in chunks of at most 10,000 characters.
    """
    content = Path(ranks_file).read_bytes()
    vocab_broadcast = spark.sparkContext.broadcast(content)

    def count_bpe_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        entries = map(bytes.split, vocab_broadcast.value.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        encoder = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        for texts in batches:
            split_texts = (_parts(text.as_py() or "") for text in texts)
            counts = [
                sum(len(encoder.encode_ordinary(part)) for part in parts)
                for parts in split_texts
            ]
            yield pa.array(counts, pa.int64())

    digest = hashlib.sha256(content + pattern.encode()).hexdigest()
    return Tokenizer(
        f"{Path(ranks_file).stem}@{digest[:12]}",
        arrow_udf(count_bpe_tokens, "long")("text"),
    )
