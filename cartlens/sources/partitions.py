"""Parquet tables that are updated incrementally by overwriting date partitions."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from cartlens.sources import files
from cartlens.sources.scratch import snapshot
from cartlens.sources.tables import MissingTableError, write_table

# The directory name Spark uses for null partition values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# The key index is hash-partitioned so that small lookups scan only the relevant buckets.
_INDEX_BUCKETS = 16


def build_date_filter(column: str, days: Collection[date | None]) -> Column:
    """Build a partition-pruning filter for `days`, which may include None to match nulls."""
    predicate = col(column).isin(sorted(day for day in days if day is not None))
    return predicate | col(column).isNull() if None in days else predicate


def collect_distinct_dates(df: DataFrame, column: str) -> set[date | None]:
    """Collect a column's distinct dates. Their low cardinality keeps the result small."""
    return {row[0] for row in df.select(column).distinct().collect()}


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by the date column `partition_by`.

    Spark overwrites partitions one at a time, so a failure mid-write could lose rows. Replacement
    rows are therefore fully staged first, and an interrupted overwrite is completed from the staged
    rows before the table is next used. Only one job may use a table at a time.

    If `key` is set, the table maintains an index of every partition each key has appeared in.
    """

    spark: SparkSession
    path: str
    partition_by: str
    key: str | None = None

    @property
    def _schema_note(self) -> str:
        return f"{self.path}/_schema.json"

    @property
    def _pending_note(self) -> str:
        return f"{self.path}/_pending.json"

    @property
    def _staged_rows(self) -> str:
        return f"{self.path}/_staged/rows"

    @property
    def _index(self) -> str:
        return f"{self.path}/_index/rows"

    def exists(self) -> bool:
        """Return whether the table has been fully created."""
        return files.read_metadata(self.spark, self._schema_note) is not None

    def create(self, rows: DataFrame) -> None:
        """Create the table from `rows`, overwriting any existing data."""
        written_df = write_table(rows, self.path, partition_by=[self.partition_by])
        if self.key:
            self._add_to_index(self._index_entries(written_df))
        files.write_note(self.spark, self._schema_note, rows.schema.jsonValue())

    def read(self) -> DataFrame:
        """Read the table after completing any pending overwrite."""
        schema = self._schema()
        self._apply_pending(schema)
        return self.spark.read.schema(schema).parquet(self.path).select(schema.names)

    def locate(self, keys_df: DataFrame, incoming_df: DataFrame) -> set[date | None]:
        """Return the partitions that may contain the given keys, plus those of the incoming rows.

        The table is only scanned if its index is missing. Incoming rows are indexed before they are
        written: after a failure, an extra index entry is harmless but a missing one is not.
        """
        if not files.exists(self.spark, f"{self._index}/_SUCCESS"):
            self._add_to_index(self._index_entries(self.read()))
        buckets = [
            row[0] for row in keys_df.select(self._bucket()).distinct().collect()
        ]
        incoming_entries_df = self._index_entries(incoming_df)
        index_df = self.spark.read.schema(incoming_entries_df.schema).parquet(
            self._index
        )
        pruned_index_df = index_df.filter(col("bucket").isin(buckets))
        existing_entries_df = snapshot(
            pruned_index_df.join(keys_df, self.key, "left_semi")
        )
        self._add_to_index(incoming_entries_df.subtract(existing_entries_df))
        return collect_distinct_dates(
            existing_entries_df.union(incoming_entries_df), self.partition_by
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(self.key), lit(_INDEX_BUCKETS)).alias("bucket")

    def _index_entries(self, rows: DataFrame) -> DataFrame:
        keyed_df = rows.filter(col(self.key).isNotNull())
        return keyed_df.select(self.key, self.partition_by, self._bucket()).distinct()

    def _add_to_index(self, entries_df: DataFrame) -> None:
        entries_df.hint("rebalance", "bucket").write.parquet(
            self._index, "append", ["bucket"]
        )

    def replace(self, partitions: Collection[date | None], rows: DataFrame) -> None:
        """Overwrite `partitions` with `rows`, truncating any that receive no rows.

        `rows` must all belong to those partitions, and may be derived from the table itself.
        """
        if not partitions:
            return
        schema = self._schema()
        self._apply_pending(schema)
        staged_df = write_table(rows.select(schema.names), self._staged_rows)
        partitions_to_truncate = set(partitions) - collect_distinct_dates(
            staged_df, self.partition_by
        )
        partition_values = [
            _NULL_PARTITION if day is None else day.isoformat()
            for day in partitions_to_truncate
        ]
        partition_values = [
            value
            for value in partition_values
            if files.exists(self.spark, self._partition(value))
        ]
        files.write_note(
            self.spark, self._pending_note, {"emptied": sorted(partition_values)}
        )
        self._apply_pending(schema)

    def _partition(self, partition_value: str) -> str:
        return f"{self.path}/{self.partition_by}={partition_value}"

    def _schema(self) -> StructType:
        schema_json = files.read_metadata(self.spark, self._schema_note)
        if schema_json is None:
            raise MissingTableError(f"Missing input tables: {self.path}")
        return StructType.fromJson(schema_json)

    def _apply_pending(self, schema: StructType) -> None:
        pending_overwrite = files.read_metadata(self.spark, self._pending_note)
        if pending_overwrite is None:
            return
        staged_df = self.spark.read.schema(schema).parquet(self._staged_rows)
        (
            staged_df.hint("rebalance", self.partition_by)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.partition_by)
            .parquet(self.path)
        )
        empty_df = staged_df.drop(self.partition_by).limit(0)
        for partition_value in pending_overwrite["emptied"]:
            write_table(empty_df, self._partition(partition_value))
        files.write_note(self.spark, self._pending_note, None)
