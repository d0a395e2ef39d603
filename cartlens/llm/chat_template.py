"""Format conversations as training text with a loss mask, and parse them back.

A turn is serialized as `<turn>role<text>text</turn>` and a line feed. Roles and texts are escaped
by doubling backslashes and inserting one after the `<` of each of the three markers. Content
therefore cannot open or close a turn, and removing the escape backslashes restores the original.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    length,
    lit,
    replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlens.llm.texts import iter_chunk_slices

_OPEN, _BODY, _CLOSE = MARKERS = ("<turn>", "<text>", "</turn>")
_TURN_PATTERN = re.compile(f"{_OPEN}(.*?){_BODY}(.*?){_CLOSE}\n", re.DOTALL)
_CONVERSATION_KEY = ["tree_id", "branch"]
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_DIGESTS_PER_BATCH = 4096


def escape(text: Column) -> Column:
    """Escape backslashes and turn markers. Null is treated as an empty string."""
    text = replace(coalesce(text, lit("")), lit("\\"), lit("\\\\"))
    for marker in MARKERS:
        text = replace(text, lit(marker), lit(f"<\\{marker[1:]}"))
    return text


def unescape(text: str) -> str:
    """Reverse `escape` to recover the original text."""
    return re.sub(r"\\(.)", r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn. Raise ValueError on malformed or incomplete turns."""
    offset = 0
    while offset < len(formatted):
        if not (turn := _TURN_PATTERN.match(formatted, offset)):
            raise ValueError(f"No turn starts at character {offset}")
        yield unescape(turn[1]), unescape(turn[2])
        offset = turn.end()


def format_conversations(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    segment_turns: int = 1024,
) -> DataFrame:
    """Build the `formatted` text and `loss_mask` for each `tree_id` and `branch`.

    The mask lists the `start` and exclusive `end`, in code points, of each text of a trained role.
    A conversation longer than `segment_turns` turns is split into rows numbered by `segment` from
    0, so it need not fit in one task. Mask offsets are relative to each row's text.
    """
    segment_key = [*_CONVERSATION_KEY, "segment"]
    running_window = Window.partitionBy(*segment_key).orderBy("position")
    role = escape(col("role"))
    suffix = f"{_CLOSE}\n"
    formatted_turn = concat(lit(_OPEN), role, lit(_BODY), "text", lit(suffix))
    end = F.sum(length("written")).over(running_window) - len(suffix)
    span = struct((end - col("length")).alias("start"), end.alias("end"))
    sorted_turns = sort_array(collect_list(struct("position", "written"))).written
    return (
        turns.select(
            *_CONVERSATION_KEY, "position", "role", escape(col("text")).alias("text")
        )
        .select(
            *_CONVERSATION_KEY,
            floor((col("position") - 1) / segment_turns).alias("segment"),
            "position",
            formatted_turn.alias("written"),
            when(col("role").isin(*trained_roles), length("text")).alias("length"),
        )
        .withColumn("span", when(col("length").isNotNull(), span))
        .groupBy(*segment_key)
        .agg(
            array_join(sorted_turns, "").alias("formatted"),
            sort_array(collect_list("span")).alias("loss_mask"),
        )
    )


def _compute_digest(segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for segment in segments:
        formatted = segment["formatted"]
        formatted_chars += len(formatted)
        for role, text in parse_turns(formatted):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in segment["loss_mask"]:
            text = unescape(formatted[span["start"] : span["end"]])
            loss_chars += len(text)
            loss_hash.update(text.encode())
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }


def compute_conversation_digests(conversations: DataFrame) -> DataFrame:
    """Compute counts and checksums for validating each formatted conversation against its source.

    `turns_sha256` covers role, line feed, text and line feed of every turn. `loss_chars` and
    `loss_sha256` cover the unescaped text in the loss mask. Segments are streamed one at a time.
    """
    schema = StructType(
        [
            *conversations.select(_CONVERSATION_KEY).schema,
            *StructType.fromDDL(_DIGEST_SCHEMA),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[bounds]
            for batch in batches
            for bounds in iter_chunk_slices(batch["formatted"])
        )
        segments = (segment for chunk in chunks for segment in chunk.to_pylist())
        rows = (
            dict(zip(_CONVERSATION_KEY, key), **_compute_digest(group))
            for key, group in groupby(segments, itemgetter(*_CONVERSATION_KEY))
        )
        while batch_rows := list(islice(rows, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    partitioned = conversations.repartition(*_CONVERSATION_KEY)
    return partitioned.sortWithinPartitions(*_CONVERSATION_KEY, "segment").mapInArrow(
        digest_partition, schema
    )
