"""Incrementally maintain token totals by source, language and tokenizer version.

Each change is a signed row: +1 for an insert and -1 for a delete. An update deletes the old count
and inserts the new one. Totals are additive, so a batch only processes its own rows and the small
totals table, regardless of the length of the history.
"""

from __future__ import annotations

import hashlib
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    octet_length,
    struct,
    zeroifnull,
)

from cartlens.llm.frames import text_or_empty
from cartlens.llm.tokenizing import Tokenizer
from cartlens.sources import files

_GROUP_COLUMNS = ["source", "lang", "tokenizer"]
_MEASURE_COLUMNS = ["n_documents", "n_tokens", "n_bytes"]
_TOTALS_SCHEMA = ", ".join(
    [*(f"{x} string" for x in _GROUP_COLUMNS), *(f"{x} long" for x in _MEASURE_COLUMNS)]
)


class LedgerError(RuntimeError):
    """Raised when a batch cannot be committed. The totals are left unchanged."""


def count_tokens(docs: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Compute `n_tokens` and `n_bytes` per input row and `tokenizer` in one pass over the texts."""
    counts = [
        struct(
            lit(tokenizer.version).alias("tokenizer"), tokenizer.count.alias("n_tokens")
        )
        for tokenizer in tokenizers
    ]
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    return docs.select("doc_id", "source", "lang", inline(array(*counts)), n_bytes)


def build_inserts(counts_df: DataFrame) -> DataFrame:
    """Build change rows that insert the given document counts."""
    return counts_df.withColumn("sign", lit(1))


def build_deletes(counts_df: DataFrame) -> DataFrame:
    """Build change rows that delete documents, given their previously recorded counts."""
    return counts_df.withColumn("sign", lit(-1))


def build_updates(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Build change rows that replace counts. An update may also move a document between groups."""
    return build_deletes(before_df).unionByName(build_inserts(after_df))


@dataclass(frozen=True)
class TokenLedger:
    """Versioned totals stored in `folder`, supporting a single writer and concurrent readers.

    Each version's table is written first and then published by a small commit file. Readers never
    see a partial batch, and a writer that fails at any point can safely retry the same batch.
    """

    spark: SparkSession
    folder: str

    def _note(self, version: int) -> dict | None:
        return files.read_metadata(self.spark, f"{self.folder}/commits/{version}.json")

    def version(self) -> int:
        """Return the number of committed batches, using O(log n) metadata reads."""
        upper_bound = 1
        while self._note(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda version: not self._note(version)
        )

    def totals(self, version: int | None = None) -> DataFrame:
        """Return `n_documents`, `n_tokens` and `n_bytes` per group at `version` (default: latest).

        Null is treated as a distinct source or language. Groups whose totals are all 0 are omitted.
        """
        version = self.version() if version is None else version
        if version == 0:
            return self.spark.createDataFrame([], _TOTALS_SCHEMA).limit(0)
        if not (metadata := self._note(version)):
            raise LookupError(f"The ledger has no version {version}")
        return self.spark.read.schema(_TOTALS_SCHEMA).parquet(
            f"{self.folder}/{metadata['table']}"
        )

    def commit(self, changes_df: DataFrame, batch_id: str | int) -> bool:
        """Apply a batch idempotently by `batch_id` and return whether this call applied it.

        Rows are not deduplicated, and null measures count as 0. A batch is rejected if it would
        leave a negative total or tokens without a document. This method can be passed directly to
        `foreachBatch`.
        """
        batch_id = str(batch_id)
        marker_path = f"{self.folder}/batches/{hashlib.sha256(batch_id.encode()).hexdigest()}.json"
        marker = files.read_metadata(self.spark, marker_path)
        if marker and (self._note(marker["version"]) or {}).get("batch_id") == batch_id:
            return False

        version = self.version() + 1
        table = f"totals/{uuid.uuid4().hex}"
        sign = col("sign")
        deltas_df = changes_df.select(
            *_GROUP_COLUMNS, sign, sign * col("n_tokens"), sign * col("n_bytes")
        )
        (
            self.totals(version - 1)
            .union(deltas_df)
            .groupBy(*_GROUP_COLUMNS)
            .agg(*[zeroifnull(F.sum(name)).alias(name) for name in _MEASURE_COLUMNS])
            .filter(" OR ".join(f"{name} != 0" for name in _MEASURE_COLUMNS))
            .write.parquet(f"{self.folder}/{table}")
        )
        staged_df = self.spark.read.schema(_TOTALS_SCHEMA).parquet(
            f"{self.folder}/{table}"
        )
        if invalid_row := staged_df.filter(
            "n_documents <= 0 OR n_tokens < 0 OR n_bytes < 0"
        ).first():
            raise LedgerError(
                f"Batch {batch_id} removes what was never added: {invalid_row.asDict()}"
            )
        if self._note(version):
            raise LedgerError(
                f"Another writer has committed version {version} meanwhile"
            )
        files.write_note(self.spark, marker_path, {"version": version})
        metadata = {"batch_id": batch_id, "table": table}
        files.write_note(self.spark, f"{self.folder}/commits/{version}.json", metadata)
        return True
