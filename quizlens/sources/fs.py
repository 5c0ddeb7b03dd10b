"""Folder listing through Hadoop's FileSystem API (local disk, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of folder ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def finished(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` completed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{folder}/_SUCCESS")
