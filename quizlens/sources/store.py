"""Versioned Parquet tables: the sink for every job that stores a result.

A table is a folder of versions ``v=<stamp>``.  Writing adds a new version
and never deletes anything; readers see only the newest version, so a
re-run replaces the table's content for every reader (overwrite semantics)
while older versions stay until an operator removes them on purpose.
Version stamps sort by write time; readers take the newest version whose
write completed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.session import new_job_folder, storage_root
from quizlens.sources.fs import children, finished

VERSION_COL = "v"
BROADCAST_ROWS = 1_000_000      # of a code and two numbers each: some 100 MB in memory


def default_table_path(spark: SparkSession, name: str) -> str:
    """Where a named job table lives under the session's shared storage folder."""
    return f"{storage_root(spark)}/quizlens/tables/{name}"


def new_version() -> str:
    seconds, nanos = divmod(time.time_ns(), 1_000_000_000)
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime(seconds))}{nanos:09d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``path``; return the version stamp."""
    version = new_version()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{VERSION_COL}={version}")
    return version


def finished_versions(spark: SparkSession, path: str) -> list[str]:
    """Stamps of the versions whose write completed, oldest first."""
    prefix = f"{VERSION_COL}="
    stamps = [name[len(prefix):] for name in children(spark, path) if name.startswith(prefix)]
    return sorted(stamp for stamp in stamps if finished(spark, f"{path}/{prefix}{stamp}"))


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest completed version of the table at ``path``.

    A version whose write did not finish (no ``_SUCCESS`` marker, for example
    after a lost job) is never read.
    """
    stamps = finished_versions(spark, path)
    if not stamps:
        raise FileNotFoundError(f"no completed version of the table at {path}")
    return read_version(spark, path, stamps[-1])


def read_version(spark: SparkSession, path: str, version: str, schema=None) -> DataFrame:
    """One named version of the table at ``path`` (``schema`` skips inference)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{path}/{VERSION_COL}={version}")


def store(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as the new version of table ``name`` and return that stored version."""
    target = path or default_table_path(spark, name)
    version = write_version(df, target)
    return read_version(spark, target, version, df.schema)


def lookup_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once, to be joined to a log: up to ``BROADCAST_ROWS`` rows go to all tasks, so that the log stays where it is."""
    stored = written_once(df, name)
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the session's shared storage and return the stored table.

    For results that several later steps read: they, and tasks that run again
    after a lost executor, read the files instead of repeating the work.
    """
    path = new_job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
