"""Hadoop FileSystem helpers for HDFS, object stores and local disk."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit, substr, xxhash64, zeroifnull


@lru_cache(maxsize=1)
def _get_hadoop_handles(spark: SparkSession):
    """Return the Hadoop Path class and configuration. Cached, as the lookup costs more than most folder operations."""
    return spark._jvm.org.apache.hadoop.fs.Path, spark._jsc.hadoopConfiguration()


def _get_fs_and_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def from_uri(uri: str) -> str:
    """Normalize a file URI to the path format of listings. Scan URIs are URL-encoded and vary in slash count."""
    return unquote(uri.replace(":///", ":/", 1))


def literal_pattern(text: str) -> str:
    """Escape glob metacharacters so that `text` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", text)


def glob_paths(
    spark: SparkSession, pattern: str, folders_only: bool = False
) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return sorted(
        status.getPath().toString()
        for status in statuses
        if not folders_only or status.isDirectory()
    )


def list_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Recursively list the `path`, `length` and `modificationTime` of non-empty files without opening them."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .drop("content")
    )


def find_empty_files(listing_df: DataFrame) -> list[str]:
    """Return the zero-byte files omitted by `list_files`. Paths are collected only if such files exist."""
    if len(listing_df._jdf.inputFiles()) == listing_df.coalesce(1).count():
        return []
    return sorted(
        set(map(from_uri, listing_df.inputFiles()))
        - {row.path for row in listing_df.select("path").collect()}
    )


def compute_listing_digest(spark: SparkSession, path: str | list[str]) -> str:
    """Return a short hash of the listing of `path` that changes when a file is added, removed or rewritten."""
    digest = zeroifnull(bit_xor(xxhash64("path", "length", "modificationTime")))
    return list_files(spark, path).agg(F.hex(digest)).first()[0]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as it appears in listings."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return each scanned row's URL-encoded file path relative to `folder`, which is stable if the folder moves."""
    _, hadoop_path = _get_fs_and_path(spark, qualify_path(spark, folder))
    return substr(
        "_metadata.file_path", lit(len(hadoop_path.toUri().toString().rstrip("/")) + 2)
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def move_into_place(spark: SparkSession, staged: str, target: str) -> None:
    """Rename the `staged` folder to `target`, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, target)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, staged)[1], hadoop_path
    ):
        raise OSError(f"cannot move {staged} to {target}")


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist and return its fully qualified path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder in `parent` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders the caller named and wrote during this application."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


@contextmanager
def staging(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path next to `target` that is renamed to `target` on success and deleted on failure."""
    staging_path = f"{target.rpartition('/')[0]}/_incoming/{uuid.uuid4().hex}"
    try:
        yield staging_path
        move_into_place(spark, staging_path, target)
    finally:
        remove_folder(spark, staging_path)
