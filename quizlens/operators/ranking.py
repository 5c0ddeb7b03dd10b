"""Top-k and positional selections over per-learner summaries.

* :func:`top_k` is Spark's distributed top-k (``TakeOrderedAndProject``):
  each task keeps its best ``k`` rows, so only ``k`` rows per task move.
* :func:`position_band` picks the rows at given 0-based positions of a sort
  without sorting the table in one task: rows are first counted per sort
  value, those counts get running totals from a bucketed prefix, and only
  the few values whose position range meets the band are expanded back to
  rows.  Ties on the value are placed by a second prefix, over a unique id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizlens.operators.ordered import bucketed_prefix


def top_k(df: DataFrame, by: str, k: int, *, tie: str = "user_id", rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``by`` (ties by ascending ``tie``), ranked 1..k."""
    best = df.orderBy(F.col(by).desc(), F.col(tie).asc()).limit(k)
    # At most k rows remain, so a global window over them is cheap.
    rank_window = Window.orderBy(F.col(by).desc(), F.col(tie).asc())
    return best.withColumn(rank_col, F.row_number().over(rank_window).cast("int"))


def position_band(df: DataFrame, value: str, *, tie: str = "user_id", half_width: int = 5,
                  out: str = "position") -> DataFrame:
    """Rows at 0-based positions ``N//2 - half_width`` .. ``N//2 + half_width - 1``.

    Positions follow ascending ``value``, ties by ascending ``tie``; the band
    is clamped to ``0..N-1``.  ``value`` and ``tie`` must be numeric, and
    ``tie`` unique.
    """
    size = df.agg(F.count(F.lit(1)).alias("_N"))
    band = size.select(
        F.greatest(F.floor(F.col("_N") / 2) - half_width, F.lit(0)).cast("long").alias("_a"),
        F.least(F.floor(F.col("_N") / 2) + half_width - 1, F.col("_N") - 1).cast("long").alias("_b"))
    per_value = df.groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = bucketed_prefix(per_value, value, "_c", out="_before")
    # Only values whose position range meets the band survive: at most 2 * half_width rows.
    hit = (ranked.crossJoin(F.broadcast(band))
           .filter((F.col("_before") <= F.col("_b")) & (F.col("_before") + F.col("_c") - 1 >= F.col("_a")))
           .select(value, "_before", "_a", "_b"))
    candidates = df.join(F.broadcast(hit), [value], "inner").withColumn("_one", F.lit(1))
    # Any number of rows may share a value, so they are not sorted in one task either.
    placed = (bucketed_prefix(candidates, tie, "_one", groups=[value], out="_ahead")
              .withColumn(out, F.col("_before") + F.col("_ahead")))
    return (placed.filter((F.col(out) >= F.col("_a")) & (F.col(out) <= F.col("_b")))
            .withColumn(out, F.col(out).cast("long"))
            .drop("_before", "_a", "_b", "_one", "_ahead"))
