"""File utilities that work on any Hadoop-compatible file system used by Spark."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def list_entry_names(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of the entries directly in ``folder``, or an empty set if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return set()
    return {entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)}


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the ``path``, ``modificationTime`` and ``length`` of data files without opening them."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .drop("content")
    )


def write_note(spark: SparkSession, path: str, content: Any) -> None:
    """Write a job's progress to a small JSON metadata file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(content).encode())


def read_metadata_file(spark: SparkSession, path: str) -> Any:
    """Parse a JSON metadata file. Return ``None`` if it is missing or was truncated by an interrupted write."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        raw_json = stream.readAllBytes()
    try:
        return json.loads(raw_json)
    except ValueError:
        return None


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a staging directory that is deleted if the block succeeds and kept for recovery if it fails."""
    staging_dir = f"{parent}/{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, staging_dir)
    file_system.mkdirs(hadoop_path)
    yield staging_dir
    file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
