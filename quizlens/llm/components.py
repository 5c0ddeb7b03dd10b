"""Connected components of a link table by alternating star contractions.

Every step is a keyed aggregation and a join, so no task or driver ever holds
the links or members of a whole component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlens.llm.common import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node onto the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
    return (both.join(least, "high").where(F.col("low") > F.col("high"))
            .select(F.col("low").alias("high"), F.col("root").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours onto the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("root"))
    moved = (links.join(least, "high").where(F.col("low") != F.col("root"))
             .select(F.col("low").alias("high"), F.col("root").alias("low")))
    return moved.unionByName(least.select("high", F.col("root").alias("low"))).distinct()


def _summary(links: DataFrame):
    row = links.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("high", "low")).alias("x")).first()
    return row["n"], row["x"]


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every linked node but the roots.

    ``links`` has two columns of one orderable type, in any direction and
    with repeats; a link of a node with itself or with null says nothing.  A
    node that is absent from the result is its own root.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    links = stored(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .distinct(), "components")
    before = _summary(links)
    while before[0]:
        links = stored(_small_star(_large_star(links)), "components")
        after = _summary(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
