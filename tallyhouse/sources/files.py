"""Helpers for small control files and folder listings on any Hadoop-compatible file system."""

import re
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from tallyhouse.session import create_small_df

_SCHEME_PATTERN = r"^[^/]*(//[^/]*)?"
_LISTING_SCHEMA = "path string, size_bytes bigint, modified_at timestamp"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def _glob_status(spark: SparkSession, folder: str, pattern: str) -> Sequence[Any]:
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any direct child of a folder matches a glob, without fetching the names."""
    return len(_glob_status(spark, folder, pattern)) > 0


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted names of a folder's direct children that match a glob prefix.

    Each name requires JVM calls, so use this for date and table folders, not for data files.
    """
    return sorted(
        status.getPath().getName()
        for status in _glob_status(spark, folder, f"{prefix}*")
    )


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List `path` (without scheme), `size_bytes` and `modified_at` for data files under `paths`.

    Spark lists the files without reading their contents. It omits zero-byte files, so only
    those are looked up individually.
    """
    if not paths:
        return create_small_df(spark, [], _LISTING_SCHEMA)
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    columns = regexp_replace("path", _SCHEME_PATTERN, ""), "length", "modificationTime"
    listing = files_df.select(*columns).toDF("path", "size_bytes", "modified_at")

    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    if uris.length() == files_df.count():
        return listing
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    all_files = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
    non_empty_files = files_df.select(
        regexp_replace("_metadata.file_path", _SCHEME_PATTERN, "").alias("filled")
    )
    empty_files = all_files.join(
        non_empty_files,
        regexp_replace("value", _SCHEME_PATTERN, "") == col("filled"),
        "anti",
    )
    empty_file_metadata = [
        _get_file_metadata(spark, unquote(uri)) for (uri,) in empty_files.collect()
    ]
    return listing.union(create_small_df(spark, empty_file_metadata, _LISTING_SCHEMA))


def _get_file_metadata(spark: SparkSession, path: str) -> tuple[str, int, datetime]:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    modified_at = datetime.fromtimestamp(status.getModificationTime() / 1000, UTC)
    return re.sub(_SCHEME_PATTERN, "", path), status.getLen(), modified_at


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, as Spark reports it for input files."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file atomically via a rename. Returns False if the path already exists."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    write_text(spark, temp_path, text)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return not fs.exists(hadoop_path) and fs.rename(
        _get_fs_and_path(spark, temp_path)[1], hadoop_path
    )


def make_private_folder(spark: SparkSession, path: str) -> None:
    """Create a folder with owner-only access, if the file system supports permissions."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    permission = getattr(spark._jvm, "org.apache.hadoop.fs.permission.FsPermission")(
        "700"
    )
    fs.mkdirs(hadoop_path, permission)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder created by this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a temporary folder under `parent` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
