"""Distributed external merge sort: range-partition sorted runs and merge them with loser trees."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, chain, groupby, islice, pairwise
from operator import itemgetter
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from cartlens.llm.frames import get_shuffle_partitions, materialize_and_release_shuffles

Item = TypeVar("Item")

_SAMPLES_PER_RANGE = 32
_ROWS_PER_BATCH = 4096
_EXHAUSTED = object()


def loser_tree_merge(
    runs: Sequence[Iterator[Item]], key: Callable[[Item], Any]
) -> Iterator[Item]:
    """Merge sorted runs, breaking ties in favor of the earlier run.

    Each internal node stores the run that lost its comparison, so replacing the winner takes one
    comparison per level (Knuth, The Art of Computer Programming, section 5.4.1).
    """
    n_runs = len(runs)
    heads = [_EXHAUSTED] * n_runs
    sort_keys = [()] * n_runs

    def advance(run: int) -> None:
        heads[run] = head = next(runs[run], _EXHAUSTED)
        sort_keys[run] = (True, run) if head is _EXHAUSTED else (False, key(head), run)

    for run in range(n_runs):
        advance(run)
    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        child_winners = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = sorted(child_winners, key=sort_keys.__getitem__)

    winner = winners[1] if n_runs else None
    while n_runs and heads[winner] is not _EXHAUSTED:
        yield heads[winner]
        advance(winner)
        node = (n_runs + winner) // 2
        while node:
            if sort_keys[losers[node]] < sort_keys[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2


def _sample_range_boundaries(keys: DataFrame, n_ranges: int) -> list[str]:
    """Estimate boundary keys for `n_ranges` similarly sized partitions from a bounded sample."""
    sample_size = _SAMPLES_PER_RANGE * n_ranges
    sample = keys.sample(min(sample_size / max(keys.count(), 1), 1.0), seed=0).limit(
        2 * sample_size
    )
    sorted_keys = sorted(sample.toArrow()[0].to_pylist())
    return [
        sorted_keys[len(sorted_keys) * i // n_ranges]
        for i in range(1, n_ranges)
        if sorted_keys
    ]


def _generate_sorted_runs(
    batches: Iterable[pa.RecordBatch], run_rows: int
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= run_rows:
            yield pa.Table.from_batches(buffer).sort_by("key")
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer).sort_by("key")


def _split_run_into_blocks(
    run: pa.Table, run_id: int, boundaries: list[str], block_rows: int
) -> pa.RecordBatch:
    """Split a run into blocks per key range. A block is needed once its `after` key is merged."""
    keys = run["key"].to_pylist()
    offsets = [0, *(bisect_left(keys, boundary) for boundary in boundaries), len(keys)]
    blocks = [
        (
            partition_id,
            start,
            keys[start - 1] if start > first else None,
            start + block_rows >= end,
        )
        for partition_id, (first, end) in enumerate(pairwise(offsets))
        for start in range(first, end, block_rows)
    ]
    partition_ids, starts, previous_keys, is_last = zip(*blocks)
    rows = pa.ListArray.from_arrays(
        [*starts, len(keys)], run.to_struct_array().combine_chunks()
    )
    return pa.record_batch(
        {
            "part": pa.array(partition_ids, pa.int32()),
            "after": pa.array(previous_keys, pa.string()),
            "run": [run_id] * len(blocks),
            "start": starts,
            "is_last": is_last,
            "rows": rows,
        }
    )


def _merge_range(blocks: Iterator[dict]) -> Iterator[dict]:
    """Merge one key range, keeping one block per run in memory.

    Blocks arrive in the order the merge consumes them (Knuth's forecasting), so when a run exhausts
    its current block, the next block in the iterator belongs to that run.
    """
    first_blocks, remaining_blocks = [], iter(())
    for block in blocks:
        if block["after"] is not None:
            remaining_blocks = chain([block], blocks)
            break
        first_blocks.append(block)

    def iter_run(block: dict) -> Iterator[dict]:
        yield from block.pop("rows")
        while not block["is_last"]:
            block = next(remaining_blocks)
            yield from block.pop("rows")

    return loser_tree_merge(
        [iter_run(block) for block in first_blocks], itemgetter("key")
    )


def merge_sort(
    df: DataFrame, key: Column, run_rows: int = 100_000, block_rows: int = 128
) -> DataFrame:
    """Sort by a non-null string `key`, materialize the result and add a zero-based `position`.

    Each task sorts runs of about `run_rows` rows, which are then merged per key range. Rows with
    equal keys go to the same partition, so append a unique suffix to the key to avoid skew.
    """
    spark = df.sparkSession
    rows = materialize_and_release_shuffles(
        df.select(key.alias("key"), struct("*").alias("row"))
    )
    n_ranges = get_shuffle_partitions(spark)
    row_type = rows.schema.simpleString()
    boundaries = spark.sparkContext.broadcast(
        _sample_range_boundaries(rows.select("key"), n_ranges)
    )

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_run_id = TaskContext.get().partitionId() << 32
        for run_id, run in enumerate(
            _generate_sorted_runs(batches, run_rows), first_run_id
        ):
            yield _split_run_into_blocks(run, run_id, boundaries.value, block_rows)

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is None:
            return
        entry_type = first["rows"].type.value_type
        blocks = (
            x.as_py()
            for batch in chain([first], batches)
            for x in batch.to_struct_array()
        )
        for partition_id, partition_blocks in groupby(blocks, itemgetter("part")):
            merged = enumerate(_merge_range(partition_blocks))
            while chunk := list(islice(merged, _ROWS_PER_BATCH)):
                positions, entries = zip(*chunk)
                columns = [
                    [partition_id] * len(chunk),
                    positions,
                    pa.array(entries, entry_type),
                ]
                yield pa.record_batch(columns, ["part", "place", "entry"])

    block_schema = f"part int, after string, run long, start long, is_last boolean, rows array<{row_type}>"
    sorted_rows = materialize_and_release_shuffles(
        rows.mapInArrow(build_blocks, block_schema)
        .repartitionById(n_ranges, "part")
        .sortWithinPartitions("part", "after", "run", "start")
        .mapInArrow(merge_blocks, f"part long, place long, entry {row_type}")
        .select("part", "place", "entry.row")
    )
    partition_sizes = dict(sorted_rows.groupBy("part").count().collect())
    offsets = lit([0, *accumulate(partition_sizes.get(i, 0) for i in range(n_ranges))])
    return sorted_rows.select(
        "row.*", (offsets[col("part")] + col("place")).alias("position")
    )
