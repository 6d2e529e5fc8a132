"""Path checks and removal on any Hadoop-compatible file system (local, HDFS, object stores).

These go through the session's Hadoop configuration, so they see the same
file system and credentials as Spark's readers and writers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """A dataset counts as complete only when its writer left the success marker."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Removes a folder this process created in the same run (staging data)."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small text file so that it appears whole or not at all (a temporary file, then a rename)."""
    fs, target = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    temporary = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    stream = fs.create(temporary, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if not fs.rename(temporary, target):
        fs.delete(temporary, False)
        raise OSError(f"could not publish {path}")


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]
