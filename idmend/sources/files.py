"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark can read."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def any_child(spark: SparkSession, path: str) -> str | None:
    """Return the path of one directory entry without listing the rest, or None if the directory is empty."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    entries = fs.listStatusIterator(hadoop_path)
    return entries.next().getPath().toString() if entries.hasNext() else None


def siblings(spark: SparkSession, path: str, infix: str) -> list[str]:
    """Return the sibling names that start with the base name of `path` followed by `infix`."""
    _, hadoop_path = get_fs_and_path(spark, path)
    prefix = hadoop_path.getName() + infix
    return [
        name
        for name in child_names(spark, hadoop_path.getParent().toString() or ".")
        if name.startswith(prefix)
    ]


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. Raise OSError if `new_path` already exists or the rename fails."""
    fs, source = get_fs_and_path(spark, path)
    _, target = get_fs_and_path(spark, new_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Could not rename {path} to {new_path}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def any_match(spark: SparkSession, pattern: str) -> bool:
    return len(_glob(spark, pattern)) > 0


def _glob(spark: SparkSession, pattern: str):
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file via a temporary file and a rename, so readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    rename(spark, temp_path, path)
