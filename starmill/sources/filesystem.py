"""Hadoop FileSystem helpers for directory listings, marker files and renames."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the first data file found under a path or glob, or None, without listing the whole tree."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)

    def search(statuses: Iterable[JavaObject] | None) -> str | None:
        for status in statuses or ():
            entry_path = status.getPath()
            if entry_path.getName().startswith(("_", ".")):
                continue
            if file := (
                entry_path.toString()
                if status.isFile()
                else search(fs.listStatus(entry_path))
            ):
                return file
        return None

    return search(fs.globStatus(hadoop_path))


def list_data_files(spark: SparkSession, path: str) -> tuple[str, dict[str, int]]:
    """Return the qualified base directory, with a trailing slash, and data file sizes keyed by relative path.

    If ``path`` is a file, the base directory is its parent.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    root_status = fs.getFileStatus(hadoop_path)
    base_dir = (
        root_status.getPath().getParent()
        if root_status.isFile()
        else root_status.getPath()
    ).toString().rstrip("/") + "/"
    file_sizes = {}
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        status = files.next()
        relative_path = status.getPath().toString().removeprefix(base_dir)
        if not any(part.startswith(("_", ".")) for part in relative_path.split("/")):
            file_sizes[relative_path] = status.getLen()
    return base_dir, file_sizes


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, such as a commit marker."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the text of a file written by :func:`write_marker`, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class TemporaryFolder(NamedTuple):
    """A directory created by :func:`temporary_folder`."""

    spark: SparkSession
    path: str

    def publish(self, name: str, target: str) -> None:
        """Move the child ``name`` to ``target``, which must not already exist."""
        fs, source = _resolve_hadoop_path(self.spark, f"{self.path}/{name}")
        _, destination = _resolve_hadoop_path(self.spark, target)
        if fs.exists(destination) or not fs.rename(source, destination):
            raise FileExistsError(f"cannot publish {target}")


@contextmanager
def temporary_folder(
    spark: SparkSession, parent: str, prefix: str
) -> Iterator[TemporaryFolder]:
    """Create a uniquely named directory under ``parent`` and delete only that directory on exit."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, temp_dir = _resolve_hadoop_path(spark, path)
    fs.mkdirs(temp_dir)
    try:
        yield TemporaryFolder(spark, path)
    finally:
        fs.delete(temp_dir, True)
