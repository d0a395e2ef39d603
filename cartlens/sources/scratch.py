"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written there as Parquet, so they survive executor loss. A returned
DataFrame may still depend on them, so they are kept unless the caller uses `temporary_scratch`.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import cycle
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cartlens.sources import files

# Directories of the active `temporary_scratch` contexts in this process, innermost last.
_run_folders: list[str] = []


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="cartlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(Path(temp_dir).as_uri())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path under `spark.checkpoint.dir` that nothing else uses.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    base_dir = _run_folders[-1] if _run_folders else _get_checkpoint_dir(spark)
    return f"{base_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect all scratch data to a new temporary directory and delete it on exit.

    This applies to all threads in the process. Write any results elsewhere before exiting.
    """
    with files.temporary_folder(spark, _get_checkpoint_dir(spark)) as run_dir:
        _run_folders.append(run_dir)
        try:
            yield
        finally:
            _run_folders.remove(run_dir)


def _checkpoint_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def snapshot(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet and return a DataFrame that reads it back.

    This truncates the lineage. Unlike `DataFrame.checkpoint`, the output is columnar and has size
    statistics, so downstream reads prune columns and Spark picks join strategies from actual sizes.
    """
    return _checkpoint_to_parquet(df, new_scratch_path(df.sparkSession, "snapshot"))


def make_iteration_checkpointer(
    spark: SparkSession,
) -> Callable[[DataFrame], DataFrame]:
    """Return a `snapshot`-like function for loops that alternates between two new directories.

    Each iteration may read the previous iteration's output, but nothing older.
    """
    paths = cycle([new_scratch_path(spark, "round"), new_scratch_path(spark, "round")])
    return lambda df: _checkpoint_to_parquet(df, next(paths))
