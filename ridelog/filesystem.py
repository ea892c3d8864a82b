"""Filesystem operations not covered by the DataFrame API, using the session's Hadoop configuration."""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.exists(path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match the glob pattern."""
    return [
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    ]


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any path under ``folder`` matches the glob pattern."""
    return bool(_glob_status(spark, folder, pattern))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against the warehouse directory."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.makeQualified(path).toString()


def make_directory(spark: SparkSession, location: str) -> None:
    """Create the directory and its parents if they do not exist."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    filesystem.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one filesystem, creating the target's parent directory if needed."""
    filesystem, path = _get_filesystem_and_path(spark, target)
    filesystem.mkdirs(path.getParent())
    if not filesystem.rename(_get_filesystem_and_path(spark, source)[1], path):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def working_folder(spark: SparkSession, location: str) -> Iterator[None]:
    """Create a new directory and delete it if the ``with`` block succeeds. On failure, keep it for a later run."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    if filesystem.exists(path):
        raise FileExistsError(location)
    filesystem.mkdirs(path)
    yield
    filesystem.delete(path, True)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    with closing(filesystem.create(path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a small text file."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    with closing(filesystem.open(path)) as stream:
        return stream.readAllBytes().decode()


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    filesystem, path = _get_filesystem_and_path(
        spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder) + "/" + pattern
    )
    return filesystem.globStatus(path) or []


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
