"""Hadoop FileSystem helpers for operations that PySpark does not expose."""

import hashlib

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(base_dir: str, *parts: str) -> str:
    """Join path components onto a base directory, which may be a URI."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_same_path(spark: SparkSession, left: str, right: str) -> bool:
    """Return whether two paths resolve to the same fully qualified path."""
    resolved = (_resolve_path(spark, str(path)) for path in (left, right))
    return (
        len({fs.makeQualified(hadoop_path).toString() for fs, hadoop_path in resolved})
        == 1
    )


def delete_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by this run."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)


def delete_dir_on_exit(spark: SparkSession, path: str) -> None:
    """Mark a directory created by this run for deletion by Hadoop on application exit."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def list_committed_dirs(
    spark: SparkSession, parent_dir: str, depth: int = 1
) -> list[str]:
    """Return the sorted names of subdirectories with a ``_SUCCESS`` marker at the given depth."""
    fs, marker_glob = _resolve_path(
        spark, join(parent_dir, *["[^_]*"] * depth, "_SUCCESS")
    )
    statuses = fs.globStatus(marker_glob) or []
    paths = (statuses[i].getPath().toString() for i in range(len(statuses)))
    return sorted({path.split("/")[-1 - depth] for path in paths})


def short_digest(*values: str) -> str:
    """Return a short hash of the strings that is safe to use in a directory name."""
    return hashlib.sha256("\n".join(values).encode()).hexdigest()[:16]
