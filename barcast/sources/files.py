"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def _list_visible_names(spark: SparkSession, path: str) -> Iterator[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (status.getPath().getName() for status in statuses)
    return (name for name in names if not name.startswith(("_", ".")))


def children(spark: SparkSession, path: str) -> list[str]:
    """Return sorted entry names, excluding those Spark treats as hidden. Empty if the directory is missing."""
    return sorted(_list_visible_names(spark, path))


def has_children(spark: SparkSession, path: str) -> bool:
    """Return whether a directory exists and contains any non-hidden entries."""
    return any(_list_visible_names(spark, path))


def glob_parent_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the parent directory of each file that matches a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().getParent().toString()
        for status in fs.globStatus(hadoop_path) or []
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it on exit."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def move_into(spark: SparkSession, path: str, folder: str) -> None:
    """Move a file or directory into the existing directory ``folder``."""
    fs, source_path = _resolve_hadoop_path(spark, path)
    _, target_path = _resolve_hadoop_path(spark, f"{folder}/{source_path.getName()}")
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {path} into {folder}")
