"""Storage and join helpers of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlens.session import new_job_folder

# Rows of at most a few dozen bytes each: a broadcast within this bound stays
# in the tens of megabytes.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and return the stored table.

    Later steps, and tasks that run again after a lost executor, read the
    files instead of repeating the work behind them.
    """
    spark = df.sparkSession
    path = new_job_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checked_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast only if it is counted to hold at most ``max_rows``."""
    return F.broadcast(small) if small.count() <= max_rows else small


def hash_share(column, share: float):
    """True for about ``share`` of the distinct values of ``column``, the same ones in every run."""
    return F.pmod(F.xxhash64(column), F.lit(1 << 30)) < F.lit(int(min(1.0, share) * (1 << 30)))
