"""File system utilities for any Hadoop-compatible storage that Spark can access."""

from __future__ import annotations

import hashlib
import re
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape glob characters in ``path`` so that readers match it literally."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path)


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker regardless of the cluster default."""
    return df.write.option(SUCCESS_MARKER_OPTION, "true")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def ensure_directory(spark: SparkSession, directory: str) -> str:
    """Create ``directory`` and its parents if they do not exist, and return its path."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    fs.mkdirs(hadoop_path)
    return directory


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the direct children of ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    statuses = fs.listStatus(hadoop_path) if fs.isDirectory(hadoop_path) else []
    return sorted(status.getPath().getName() for status in statuses)


def list_committed_subdirs(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the subdirectories that contain a ``_SUCCESS`` marker."""
    return [
        child
        for child in list_directory(spark, directory)
        if exists(spark, f"{directory}/{child}/_SUCCESS")
    ]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating its parent directories. Fails if the file already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that equivalent paths compare equal."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a short hash of the qualified ``path`` that is safe to use in a SQL identifier."""
    return hashlib.sha256(qualify_path(spark, path).encode()).hexdigest()[:16]


def contains(spark: SparkSession, directory: str, path: str) -> bool:
    """Return whether ``path`` is ``directory`` or one of its descendants."""
    return f"{qualify_path(spark, path)}/".startswith(
        f"{qualify_path(spark, directory)}/"
    )


def size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under ``directory``."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()
