"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_own_folders: set[str] = set()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the file or folder at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob ``pattern``."""
    fs, hadoop_path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def get_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map the path of each Parquet file under ``folder``, recursively, to its size in bytes."""
    fs, hadoop_path = _resolve(spark, folder)
    sizes = {}
    for status in fs.listStatus(hadoop_path):
        path = status.getPath().toString()
        if status.isDirectory():
            sizes |= get_file_sizes(spark, path)
        elif path.endswith(".parquet"):
            sizes[path] = status.getLen()
    return sizes


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, failing if ``new_path`` already exists."""
    fs, source = _resolve(spark, path)
    _, target = _resolve(spark, new_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(new_path)


def create_file_atomically(
    spark: SparkSession, path: str, content: str | bytes
) -> None:
    """Write a small file atomically, without overwriting an existing file."""
    fs, hadoop_path = _resolve(spark, path)
    _, temp_path = _resolve(
        spark, f"{hadoop_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(
            bytearray(content.encode() if isinstance(content, str) else content)
        )
    finally:
        stream.close()
    rename(spark, temp_path.toString(), path)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def create_unique_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder at ``prefix`` plus a random suffix, and return its path."""
    path = prefix + uuid.uuid4().hex
    ensure_folder(spark, path)
    _own_folders.add(path)
    return path


def is_owned_folder(path: str) -> bool:
    """Return whether :func:`create_unique_folder` created ``path`` in this run."""
    return path in _own_folders


def remove_owned_folder(spark: SparkSession, path: str, at_exit: bool = False) -> None:
    """Remove a folder created by :func:`create_unique_folder`, now or on application exit.

    Only this function and :func:`remove_owned_file` delete anything, so a wrong argument or setting
    cannot destroy data written by another run.
    """
    if not is_owned_folder(path):
        raise PermissionError(f"{path} was not made by this run")
    fs, hadoop_path = _resolve(spark, path)
    if at_exit:
        fs.deleteOnExit(hadoop_path)
    else:
        fs.delete(hadoop_path, True)
    _own_folders.discard(path)


def remove_owned_file(spark: SparkSession, path: str) -> bool:
    """Remove a file if :func:`create_unique_folder` created its parent; return True if removed."""
    fs, hadoop_path = _resolve(spark, path)
    return is_owned_folder(path.rpartition("/")[0]) and fs.delete(hadoop_path, False)
