"""File listing through Hadoop's file system API (local, HDFS, S3, ...)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Data files under ``path`` (a file, folder or glob), in name order.

    Folders are searched recursively; names starting with ``_`` or ``.``
    (markers, checksums) are skipped.
    """
    fs, hpath = _fs_and_path(spark, path)
    matches = fs.globStatus(hpath)
    if matches is None:
        return []
    out: list[str] = []
    stack = list(matches)
    while stack:
        status = stack.pop()
        name = status.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        if status.isDirectory():
            stack.extend(fs.listStatus(status.getPath()))
        else:
            out.append(status.getPath().toString())
    return sorted(out)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))
