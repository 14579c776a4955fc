"""Hadoop FileSystem helpers for operations that Spark's reader and writer do not provide."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def get_java_class(spark: SparkSession, class_name: str) -> Any:
    """Look up a class in the session's JVM."""
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as required by the catalog."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def get_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last `glob_paths` match, or None, without fetching the others from the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[-1].getPath().toString() if statuses else None


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Atomically rename a file or folder. The target must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path):
        raise FileExistsError(f"Another job wrote {target} first")
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file in place. Not atomic: readers may see a partial file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()


def create_json_atomically(spark: SparkSession, path: str, content: Any) -> None:
    """Create a new JSON file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    write_json(spark, temp_path, content)
    move(spark, temp_path, path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist, and return its path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a subfolder of `parent`. Only the subfolder is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/martworks-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a subfolder of `parent`. Only the subfolder is deleted when the block exits."""
    path = make_temporary_folder(spark, parent)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
