"""Join inside cells of a metric partition, in blocks of bounded size.

A partition sends each item to one home cell and to every further cell that
may hold a neighbour of it.  An item's neighbours are then all found in its
home cell.  ``deal_blocks`` cuts a cell that is too large for one task into a
grid of blocks, so that every pair still meets in exactly one block.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlens.llm.common import checked_broadcast, stored


def deal_blocks(members: DataFrame, cell: list[str], key: str, max_rows: int) -> DataFrame:
    """Add ``row_block``, ``column_block`` and ``as_row``, ``as_column`` to cell members.

    ``members`` has the ``cell`` columns, a ``key`` and a boolean ``home``.
    Home members are the rows of a cell's comparison, all members its
    columns.  A cell of up to ``max_rows`` members is one block; a larger one
    becomes a grid whose blocks hold about ``max_rows`` members each.
    """
    sizes = members.groupBy(*cell).agg(F.count(F.lit(1)).alias("_size"))
    large = checked_broadcast(stored(
        sizes.where(F.col("_size") > max_rows)
        .select(*cell, F.ceil(F.col("_size") / F.lit(max_rows)).cast("int").alias("_cuts")), "large_cells"))
    cuts = members.join(large, cell, "left")
    n = F.coalesce("_cuts", F.lit(1))
    row_at, column_at = F.pmod(F.xxhash64(F.col(key)), n).cast("int"), F.pmod(F.hash(F.col(key)), n).cast("int")
    every = F.sequence(F.lit(0), n - 1)

    def place(row, column, as_row, as_column):
        return F.struct(row.alias("row_block"), column.alias("column_block"),
                        as_row.alias("as_row"), as_column.alias("as_column"))

    whole = F.array(place(F.lit(0), F.lit(0), F.col("home"), F.lit(True)))
    rows = F.transform(every, lambda j: place(row_at, j, F.lit(True), F.lit(False)))
    columns = F.transform(every, lambda i: place(i, column_at, F.lit(False), F.lit(True)))
    places = (F.when(n == 1, whole).when(F.col("home"), F.concat(rows, columns)).otherwise(columns))
    return cuts.withColumn("_place", F.explode(places)).select(*members.columns, "_place.*")


def merge_labels(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of each linked pair in place; ``label[i]`` is the smallest index of i's group."""
    while True:
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while True:
            higher = label[label]
            if np.array_equal(higher, label):
                break
            label[:] = higher
