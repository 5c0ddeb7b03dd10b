"""SimHash near-duplicates found exactly with vantage-point trees.

A fingerprint has one bit per majority among the hashes of a text's word
shingles.  Two fingerprints within ``max_bits`` differ by at most half of
that, rounded down, in one of their two halves.  So there is one tree per
half, which needs only half the radius and prunes far more than a tree over
whole fingerprints.  A node parts fingerprints by their Hamming distance to a
vantage point; by the triangle inequality only those near the boundary go to
both sides.  The leaves are shards that compare whole fingerprints on their
own.
"""

from __future__ import annotations

from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlens.llm.cells import deal_blocks, merge_labels
from quizlens.llm.common import hash_share, stored
from quizlens.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
SHARD_ROWS = 1_000          # distinct fingerprints that a leaf is meant to own
BLOCK_ROWS = 100_000        # members of a shard compared by one task
TREE_SAMPLE = 1 << 17       # fingerprints that shape a tree, 1 MB
VANTAGE_TRIES = 8


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased word shingles of ``text``, as an unsigned 64-bit number.

    Only A to Z are lowered and only ASCII white space parts words.  A text
    with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[start:start + (1 << 14)].astype(">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``bits`` (the fingerprint as a signed long) of every row."""
    def run(batches):
        for batch in batches:
            bits = [text_fingerprint(x.as_py(), shingle_words) for x in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(np.array(bits, np.uint64).view(np.int64))], ["id", "bits"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, bits long")


class Node(NamedTuple):
    """A split of a vantage-point tree; a leaf is a plain number."""
    vantage: int
    radius: int
    inside: object
    outside: object


def build_tree(points: np.ndarray, leaf_points: int, reach: int) -> tuple[object, int]:
    """A vantage-point tree over sampled 32-bit ``points``, and its number of leaves.

    Of a few candidate vantage points the one with the widest spread of
    distances is used, split at the median.  Points that no candidate can
    part well stay together.
    """
    leaves = 0

    def grow(own: np.ndarray):
        nonlocal leaves
        best = None
        if len(own) > leaf_points:
            for vantage in own[np.linspace(0, len(own) - 1, VANTAGE_TRIES).astype(int)]:
                far = np.bitwise_count(own ^ vantage)
                radius = int(np.median(far))
                doubled = np.mean((far > radius - reach) & (far <= radius + reach))
                uneven = abs(np.mean(far <= radius) - 0.5)
                if best is None or doubled + uneven < best[0]:
                    best = doubled + uneven, int(vantage), radius, far <= radius
        if best is None or best[0] > 0.7 or best[3].all():
            leaves += 1
            return leaves - 1
        return Node(best[1], best[2], grow(own[best[3]]), grow(own[~best[3]]))

    return grow(points), leaves


def visit_leaves(tree, points: np.ndarray, reach: int):
    """Yield (leaf, indexes of the points that must visit it, whether it is their home)."""
    def walk(node, index, home):
        if not isinstance(node, Node):
            yield node, index, home
            return
        far = np.bitwise_count(points[index] ^ np.uint32(node.vantage)).astype(np.int16)
        near = far <= node.radius
        for child, visits, own in ((node.inside, far <= node.radius + reach, near),
                                   (node.outside, far > node.radius - reach, ~near)):
            if visits.any():
                yield from walk(child, index[visits], (home & own)[visits])

    yield from walk(tree, np.arange(len(points)), np.ones(len(points), bool))


def halves(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    whole = bits.view(np.uint64)
    return (whole >> np.uint64(32)).astype(np.uint32), whole.astype(np.uint32)


def _send_to_shards(trees, reach: int):
    def run(batches):
        for batch in batches:
            bits = batch.column(0).to_numpy()
            shard = 0
            for (tree, leaves), points in zip(trees, halves(bits)):
                for leaf, index, home in visit_leaves(tree, points, reach):
                    yield pa.record_batch([pa.array(np.full(len(index), shard + leaf)), pa.array(bits[index]),
                                           pa.array(home)], ["shard", "bits", "home"])
                shard += leaves

    return run


def _link_in_shard(max_bits: int):
    """Groups of linked fingerprints of one block, each as links to its first member."""
    def run(table: pa.Table) -> pa.Table:
        bits, at = np.unique(table["bits"].to_numpy().view(np.uint64), return_inverse=True)
        rows, columns = (np.unique(at[table[c].to_numpy()]) for c in ("as_row", "as_column"))
        label = np.arange(len(bits))
        step = max(1, (1 << 20) // max(1, len(columns)))
        for start in range(0, len(rows), step):
            block = rows[start:start + step]
            i, j = np.nonzero(np.bitwise_count(bits[block][:, None] ^ bits[columns]) <= max_bits)
            merge_labels(label, block[i], columns[j])
        linked = np.flatnonzero(label != np.arange(len(bits)))
        return pa.table({"a": bits[linked].view(np.int64), "b": bits[label[linked]].view(np.int64)})

    return run


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that join all ``bits`` of ``distinct`` within ``max_bits`` of each other.

    Not every close pair is listed, but its members are always connected.
    """
    reach, count = max_bits // 2, distinct.count()
    sample = np.array([r["bits"] for r in distinct.where(hash_share("bits", TREE_SAMPLE / max(1, count))).collect()], np.int64)
    leaf_points = max(16, SHARD_ROWS * len(sample) // max(1, count))
    trees = [build_tree(np.sort(points), leaf_points, reach) for points in halves(sample)]
    members = distinct.select("bits").mapInArrow(_send_to_shards(trees, reach), "shard long, bits long, home boolean")
    dealt = deal_blocks(members, ["shard"], "bits", BLOCK_ROWS)
    return dealt.groupBy("shard", "row_block", "column_block").applyInArrow(_link_in_shard(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links
    between fingerprints of at most ``max_bits`` differing bits.  Null and
    wordless texts have fingerprint zero and link like any other.  A row with
    a null id links texts but names no component, unless all its ids are
    null.  Other columns of ``docs`` are ignored.
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle_words), "simhash_fingerprints")
    distinct = stored(rows.groupBy("bits").agg(F.min("id").alias("first_id")), "simhash_distinct")
    roots = connected_components(linked_fingerprints(distinct, max_bits)).withColumnRenamed("node", "bits")
    grouped = distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    named = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = grouped.select("bits", "root").join(named, "root").select("bits", "component_id")
    return rows.join(found, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
