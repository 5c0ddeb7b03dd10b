"""Embedding near-duplicates by an exact metric range join.

Vectors of a label are parted by pivots: each belongs to the cell of its
nearest pivot.  A neighbour within distance r may lie in another cell, but by
the triangle inequality only if its distances to the two pivots differ by at
most 2r.  Such vectors also visit that cell, and the cells are joined on
their own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlens.llm.cells import deal_blocks, merge_labels
from quizlens.llm.common import hash_share, stored
from quizlens.llm.components import connected_components

LEAST_COSINE = 0.98
CELL_ROWS = 4_000           # vectors that a cell is meant to own
MOST_PIVOTS = 1 << 15       # over all labels, so that every task can hold them
BLOCK_ROWS = 20_000         # members of a cell that one task compares


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column without nulls as double precision."""
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _send_to_cells(pivots: dict, radius: float):
    def run(batches):
        pivots_of = pivots.value
        for batch in batches:
            keys = list(zip(batch.column(1).to_pylist(), pc.list_value_length(batch.column(2)).to_pylist()))
            groups: dict = {}
            for i, key in enumerate(keys):
                groups.setdefault(key, []).append(i)
            for key, index in groups.items():
                own, held = batch.take(pa.array(index)), pivots_of.get(key)
                if held is None:
                    yield from _members(own, np.zeros(len(index), int), np.arange(len(index)), np.ones(len(index), bool))
                    continue
                far = np.sqrt(np.maximum(0, 2 - 2 * _unit(matrix(own.column(2))) @ held.T))
                home = far.argmin(axis=1)
                row, cell = np.nonzero(far <= far.min(axis=1, keepdims=True) + 2 * radius + 1e-9)
                yield from _members(own, cell, row, home[row] == cell)

    return run


def _members(own: pa.RecordBatch, cell: np.ndarray, row: np.ndarray, home: np.ndarray):
    for start in range(0, len(row), 20_000):
        part = slice(start, start + 20_000)
        taken = own.take(pa.array(row[part]))
        yield pa.record_batch([*taken.columns, pa.array(cell[part].astype(np.int32)), pa.array(home[part])],
                              [*own.schema.names, "cell", "home"])


def _link_in_cell(least_cosine: float):
    def run(table: pa.Table) -> pa.Table:
        node, first = np.unique(table["node"].to_numpy(), return_index=True)
        place = np.searchsorted(node, table["node"].to_numpy())
        table = table.combine_chunks()
        vectors = matrix(table["vector"].combine_chunks().take(pa.array(first)))
        norms = np.linalg.norm(vectors, axis=1)
        copies = table["copies"].to_numpy()[first]
        rows, columns = (np.unique(place[table[c].to_numpy()]) for c in ("as_row", "as_column"))
        label, links = np.arange(len(node)), np.zeros(len(node), np.int64)
        step = max(1, (1 << 21) // max(1, len(columns)))
        for start in range(0, len(rows), step):
            block = rows[start:start + step]
            cosine = vectors[block] @ vectors[columns].T / (norms[block][:, None] * norms[columns])
            near = (cosine >= least_cosine) & (block[:, None] != columns)
            links[block] = near @ copies[columns]
            i, j = np.nonzero(near)
            merge_labels(label, block[i], columns[j])
        return pa.table({"node": node, "root": node[label], "links": links})

    return run


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 least_cosine: float = LEAST_COSINE) -> DataFrame:
    """One row per vector: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked if they have the same label and length and a cosine of
    at least ``least_cosine`` in double precision.  Those that are null,
    empty, zero or hold null or non-finite components link with nothing, nor
    do any without a label.  ``component_id`` is the smallest id that links
    reach.  Ids are whole numbers; rows that repeat an id are vectors of
    their own, and a null id names no component.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    # Equal vectors are one node that counts all its copies.
    digest = F.sha2(F.array_join(F.col("vector").cast("array<string>"), ","), 256)
    keyed = stored(rows.select("*", F.when(usable, digest).alias("digest")), "embedding_digests")
    nodes = stored(keyed.where("digest IS NOT NULL").groupBy("label", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"), F.first("vector").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id()), "embedding_nodes")
    total = nodes.count()
    share = 1 / max(CELL_ROWS, total / MOST_PIVOTS)
    large = nodes.groupBy("label").count().where(F.col("count") > 2 * CELL_ROWS).select("label")
    pivots: dict = {}
    for r in nodes.where(hash_share("digest", share)).join(large, "label", "left_semi").select("label", "vector").collect():
        pivots.setdefault((r["label"], len(r["vector"])), []).append(r["vector"])
    shared = spark.sparkContext.broadcast({k: _unit(np.array(v, np.float64)) for k, v in pivots.items()})
    kinds = {f.name: f.dataType.simpleString() for f in nodes.schema}
    members = nodes.select("node", "label", "vector", "copies").mapInArrow(
        _send_to_cells(shared, math.sqrt(2 - 2 * least_cosine)),
        f"node long, label {kinds['label']}, vector {kinds['vector']}, copies long, cell int, home boolean")
    members = members.withColumn("size", F.size("vector"))
    cell = ["label", "size", "cell"]
    found = stored(deal_blocks(members, cell, "node", BLOCK_ROWS).groupBy(*cell, "row_block", "column_block")
                   .applyInArrow(_link_in_cell(least_cosine), "node long, root long, links long")
                   .where("links > 0 OR node <> root"), "embedding_links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("node", "root"))
    grouped = (nodes.select("node", "label", "digest", "copies", "first_id").join(links, "node", "left")
               .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    named = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    answers = grouped.join(named, "root").select(
        "label", "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    own = F.when(F.col("digest").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return keyed.select("id", "label", "digest").join(answers, ["label", "digest"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        own.alias("component_id"), F.col("id").eqNullSafe(own).alias("kept"))
