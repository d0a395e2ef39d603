"""Shared sources, sinks and query startup for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartlens.session import cached, map_concurrently, session_settings
from cartlens.sources import files
from cartlens.sources.schemas import RAW_SCHEMAS
from cartlens.sources.tables import require_tables, table_path, write_table

# Maps a micro-batch to its output DataFrames, keyed by table name.
BatchTransform = Callable[[DataFrame], Mapping[str, DataFrame]]

# Larger backlogs are split into several micro-batches to limit the work lost when a job stops.
MAX_BATCH_BYTES = 64 * 1024**3

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    """Default to RocksDB state stores, one per core in local mode, unless set on the session."""
    defaults = dict(_STATE_SETTINGS)
    context = spark.sparkContext
    if context.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(context.defaultParallelism)
    return {key: spark.conf.get(key, value) for key, value in defaults.items()}


def read_raw_stream(
    spark: SparkSession,
    location: str,
    name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a raw table as a stream of its existing and newly arriving files."""
    path = table_path(location, name)
    require_tables(spark, [path])
    if files.is_file(spark, path):
        # The file source requires a directory or a glob; this glob matches only the one file.
        path = table_path(location, f"{{{name}}}")
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(path)


def deduplicate_stream(stream: DataFrame, key: str | None = None) -> DataFrame:
    """Deduplicate a stream without a watermark. Pass a deduplication `key` to reduce state size.

    Spark's streaming deduplication shuffles every duplicate to the task that holds the row's state.
    Each Arrow batch is deduplicated first, so heavily duplicated rows do not overload that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [key] if key else None
    )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


@dataclass(frozen=True)
class StreamTarget:
    """Output location and trigger interval for a streaming job.

    Without an `interval`, such as '1 minute', the job processes all available data and then stops.
    """

    spark: SparkSession
    location: str
    interval: str | None = None

    def path(self, table: str) -> str:
        """Return the path of an output table."""
        return table_path(self.location, table)

    def read(self, table: str) -> DataFrame:
        """Read the current contents of an output table."""
        version, latest_path = self._versions(table)[-1]
        return self.spark.read.parquet(
            latest_path if version else self.path(table)
        ).drop("batch")

    def stash(self, name: str, rows: DataFrame) -> DataFrame:
        """Stage rows until the next micro-batch and read them back as a static DataFrame.

        Spark runs stateful micro-batches without adaptive query execution. Joins on the staged copy
        can split hot keys and broadcast a small batch, and rereading it does not update the state.
        """
        write_table(rows, self._stash_path(name))
        return self._stashed(name, rows)

    def append(
        self, name: str, rows: DataFrame, transform: BatchTransform, cache: bool = False
    ) -> StreamingQuery:
        """Append the outputs of `transform` to their tables. Set `cache` if it rereads the batch.

        Each micro-batch writes its own partition in each table, which a replay overwrites.
        """

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            def write_output(output: tuple[str, DataFrame]) -> None:
                table, output_df = output
                write_table(output_df, f"{self.path(table)}/batch={batch_id}")

            with cached(batch) if cache else nullcontext():
                map_concurrently(self.spark, write_output, transform(batch).items())

        if not files.exists(self.spark, self._checkpoint_path(name)):
            write_batch(self._no_rows(rows), 0)
        return self._start(name, rows, "append", write_batch)

    def keep_current(self, table: str, totals: DataFrame) -> StreamingQuery:
        """Overwrite a table with a streaming aggregation's complete result after each micro-batch.

        Intended for results whose size is bounded by the number of calendar periods.
        """
        self._create_if_missing(table, totals)
        return self._start(
            table, totals, "complete", lambda batch, _: self._replace(table, batch)
        )

    def accumulate(
        self,
        table: str,
        rows: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        finalize: Callable[[DataFrame], DataFrame],
        aggregate_batch: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    ) -> StreamingQuery:
        """Maintain a table incrementally from a running aggregate.

        `aggregate_batch` reduces a micro-batch, `merge` combines that with the running aggregate,
        and `finalize` converts the result to output rows. The aggregate alternates between two
        directories, so a replayed batch can still read the previous batch's aggregate.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            aggregate = aggregate_batch(self.stash(f"{table}/batch", batch))
            if batch_id > 0:
                aggregate = merge(
                    self._stashed(f"{table}/{(batch_id - 1) % 2}", aggregate), aggregate
                )
            self._replace(
                table, finalize(self.stash(f"{table}/{batch_id % 2}", aggregate))
            )

        self._create_if_missing(table, finalize(aggregate_batch(self._no_rows(rows))))
        return self._start(table, rows, "update", process_batch)

    def _start(
        self,
        name: str,
        rows: DataFrame,
        mode: str,
        batch_handler: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query or resume it from its checkpoint."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            rows.writeStream.outputMode(mode)
            .foreachBatch(batch_handler)
            .trigger(**trigger)
        )
        with session_settings(self.spark, _get_stream_settings(self.spark)):
            return writer.start(checkpointLocation=self._checkpoint_path(name))

    def _versions(self, table: str) -> list[tuple[int, str]]:
        """Return a table's two (version, path) pairs, oldest first. Version 0 means uncommitted."""
        paths = [f"{self.path(table)}/{name}" for name in ("version_a", "version_b")]
        return sorted(
            (files.read_metadata(self.spark, f"{path}/_number.json") or 0, path)
            for path in paths
        )

    def _replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite the older version, then commit its new number, so the table stays readable."""
        (_, older_path), (latest_version, _) = self._versions(table)
        write_table(rows, older_path)
        files.write_note(self.spark, f"{older_path}/_number.json", latest_version + 1)

    def _create_if_missing(self, table: str, template_df: DataFrame) -> None:
        """Create an empty table if none exists, so it can be read before the first micro-batch."""
        if not any(version for version, _ in self._versions(table)):
            self._replace(table, self._no_rows(template_df))

    def _no_rows(self, template_df: DataFrame) -> DataFrame:
        return self.spark.createDataFrame([], template_df.schema).limit(0)

    def _checkpoint_path(self, name: str) -> str:
        return f"{self.location}/_checkpoints/{name}"

    def _stash_path(self, name: str) -> str:
        return f"{self.location}/_stash/{name}"

    def _stashed(self, name: str, template_df: DataFrame) -> DataFrame:
        return self.spark.read.schema(template_df.schema).parquet(
            self._stash_path(name)
        )
