"""Exactly-once micro-batch outputs for ``foreachBatch`` sinks.

Each micro-batch ``e`` writes its rows to ``<table>/batch=<e>/attempt=<id>``.
Spark's output committer writes ``_SUCCESS`` only when a write finished, so
a batch is done when one of its attempt folders holds ``_SUCCESS``.  A batch
replayed after a restart finds its finished attempt and writes nothing; an
unfinished attempt is ignored by readers.  Nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quizlens.sources.fs import children, finished


def finished_attempt(spark: SparkSession, table: str, batch_id: int) -> str | None:
    """Path of the first finished attempt of ``batch_id``, or None."""
    folder = f"{table}/batch={batch_id}"
    done = sorted(name for name in children(spark, folder)
                  if name.startswith("attempt=") and finished(spark, f"{folder}/{name}"))
    return f"{folder}/{done[0]}" if done else None


def write_batch(spark: SparkSession, df: DataFrame, table: str, batch_id: int, *,
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the output of ``batch_id`` unless that batch already finished."""
    existing = finished_attempt(spark, table, batch_id)
    if existing:
        return existing
    # The 'a' prefix keeps the folder value text when partition values are inferred.
    path = f"{table}/batch={batch_id}/attempt=a{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def finished_batches(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """(batch id, path) of every finished batch, in batch order."""
    out = []
    for name in children(spark, table):
        if name.startswith("batch="):
            batch_id = int(name.split("=", 1)[1])
            path = finished_attempt(spark, table, batch_id)
            if path:
                out.append((batch_id, path))
    return sorted(out)


def _with_batch_columns(schema: T.StructType) -> T.StructType:
    """The stored schema plus the batch and attempt folder columns (empty batches have no files)."""
    return T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType()),
                                               T.StructField("attempt", T.StringType())])


def read_batches(spark: SparkSession, table: str, schema, *, before: int | None = None) -> DataFrame:
    """Union of the finished batches of ``table`` (only those below ``before`` when given)."""
    paths = [p for b, p in finished_batches(spark, table) if before is None or b < before]
    if not paths:
        return spark.createDataFrame([], schema)
    # Read relative to the table folder so the batch, attempt and any inner
    # partition folders are discovered consistently across batches.
    df = spark.read.schema(_with_batch_columns(schema)).option("basePath", table).parquet(*paths)
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_last_batch(spark: SparkSession, table: str, schema, *, before: int | None = None) -> DataFrame:
    """The newest finished batch of a snapshot table (below ``before`` when given)."""
    done = [(b, p) for b, p in finished_batches(spark, table) if before is None or b < before]
    if not done:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(_with_batch_columns(schema)).option("basePath", table).parquet(done[-1][1])
    return df.select(*[F.col(f.name) for f in schema.fields])
