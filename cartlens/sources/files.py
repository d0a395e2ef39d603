"""File utilities that use the Hadoop FileSystem API, so they work wherever Spark can write."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path, or any path matching a glob pattern, exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a file rather than a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def find_data_file(spark: SparkSession, pattern: str) -> str | None:
    """Return any non-empty data file at or under a path or glob pattern, or None if not found."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)

    def search(statuses: Any) -> str | None:
        for status in statuses or []:
            path = status.getPath()
            if path.getName().startswith(("_", ".")):
                continue
            if status.isDirectory():
                if data_file := search(fs.listStatus(path)):
                    return data_file
            elif status.getLen():
                return path.toString()
        return None

    return search(fs.globStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under `parent` and delete it on exit."""
    path = f"{parent}/run-{uuid.uuid4().hex}"
    fs, temp_dir = _get_filesystem_and_path(spark, path)
    fs.mkdirs(temp_dir)
    try:
        yield path
    finally:
        fs.delete(temp_dir, True)


def write_note(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON metadata file that records a job's progress."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()


def read_metadata(spark: SparkSession, path: str) -> Any:
    """Return the value written by `write_note`, or None if the file is missing or truncated."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
