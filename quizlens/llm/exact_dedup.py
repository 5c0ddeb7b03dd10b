"""Exact de-duplication of texts by a Golomb-coded fingerprint exchange.

1. Every scan task sorts the 64-bit fingerprints of its texts in blocks, and
   sends each owner of a fingerprint range one Golomb-coded list per block.
2. An owner decodes its lists, finds the fingerprints that occur in several
   blocks and answers each block with a bitmap over the list it sent.
3. Only texts whose bit is set, or that repeat inside their block, are
   shuffled and compared byte for byte.

Texts that occur once never leave their scan task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlens.llm.common import checked_broadcast, stored

# A run of white space that is not already one plain space.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
BLOCK_ROWS = 1 << 18


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space made one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " ")


def golomb_encode(values: np.ndarray, low: int) -> bytes:
    """Code sorted distinct ``values`` (uint64, none below ``low``) by their gaps.

    The Golomb parameter is a power of two near the mean gap.  Quotients are
    written in unary, remainders in a fixed number of bits after them.
    """
    gaps = np.diff(values, prepend=np.uint64(low))
    width = max(0, ((int(values[-1]) - low) // len(values)).bit_length() - 1)
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(values), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    shifts = np.arange(width, dtype=np.uint64)
    rest = ((gaps[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
    head = np.packbits(unary).tobytes()
    return bytes([width]) + len(head).to_bytes(4, "little") + head + np.packbits(rest).tobytes()


def golomb_decode(code: bytes, count: int, low: int) -> np.ndarray:
    """The ``count`` values that :func:`golomb_encode` coded."""
    width, head = code[0], int.from_bytes(code[1:5], "little")
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(code, np.uint8, head, 5)))[:count]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(width)
    rest = np.unpackbits(np.frombuffer(code, np.uint8, offset=5 + head))[:count * width]
    for bit, column in enumerate(rest.reshape(count, width).T):
        gaps |= column.astype(np.uint64) << np.uint64(bit)
    return np.cumsum(gaps, dtype=np.uint64) + np.uint64(low)


def range_start(owner: int, owners: int) -> int:
    """The smallest fingerprint of an owner; its range ends before the next owner's."""
    return -(-(owner << 64) // owners)


def _block_lists(owners: int):
    """Number each block's fingerprints by owner and slot, and add the coded lists as rows of their own."""
    starts = np.array([range_start(i, owners) for i in range(owners)], np.uint64)

    def flush(batches, block):
        table = pa.Table.from_batches(batches).combine_chunks()
        prints = table["fingerprint"].to_numpy().view(np.uint64)
        distinct, place, times = np.unique(prints, return_inverse=True, return_counts=True)
        owner = np.searchsorted(starts, distinct, side="right") - 1
        first = np.searchsorted(owner, np.arange(owners))
        slot = np.arange(len(distinct)) - first[owner]
        n = len(prints)
        yield pa.record_batch([
            pa.array(np.full(n, block)), pa.array(owner[place].astype(np.int32)), pa.array(slot[place].astype(np.int32)),
            pa.array(times[place] > 1), *(table[c].combine_chunks() for c in ("id", "fingerprint", "text_sha256")),
            pa.nulls(n, pa.binary())], names=OUT)
        held = np.unique(owner)
        lists = [distinct[owner == i] for i in held]
        n = len(held)
        yield pa.record_batch([
            pa.array(np.full(n, block)), pa.array(held.astype(np.int32)),
            pa.array(np.array([len(x) for x in lists], np.int32)), pa.nulls(n, pa.bool_()),
            pa.nulls(n, table["id"].type), pa.nulls(n, pa.int64()), pa.nulls(n, pa.string()),
            pa.array([golomb_encode(x, int(starts[i])) for i, x in zip(held, lists)], pa.binary())], names=OUT)

    def run(batches):
        block, waiting, rows = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= BLOCK_ROWS:
                yield from flush(waiting, block)
                block, waiting, rows = block + 1, [], 0
        if rows:
            yield from flush(waiting, block)

    return run


OUT = ["block", "owner", "slot", "repeated", "id", "fingerprint", "text_sha256", "code"]


def _answer_blocks(owners: int):
    """For one owner: which entries of each block's list also stand in another block's list."""

    def run(key: tuple, lists: pd.DataFrame) -> pd.DataFrame:
        low = range_start(int(key[0]), owners)
        decoded = [golomb_decode(c, n, low) for c, n in zip(lists["code"], lists["slot"])]
        values, times = np.unique(np.concatenate(decoded), return_counts=True)
        shared, blocks, bitmaps = values[times > 1], [], []
        for block, own in zip(lists["block"], decoded):
            bits = np.isin(own, shared, assume_unique=True)
            if bits.any():
                packed = np.packbits(np.pad(bits, (0, -len(bits) % 64)), bitorder="little")
                blocks.append(block)
                bitmaps.append(packed.view("<i8").tolist())
        return pd.DataFrame({"block": pd.Series(blocks, dtype="int64"), "owner": pd.Series([key[0]] * len(blocks), dtype="int32"),
                             "bits": pd.Series(bitmaps, dtype="object")})

    return run


def duplicate_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the group of equal texts that it belongs to.

    Returns ``id_col``, ``keep_id`` (smallest id of the group), ``group_size``,
    ``kept`` (the row carries ``keep_id``) and ``text_sha256`` of the
    normalised text (see :func:`normalised`).  A null text equals an empty
    one.  Rows with a null id count in their group but never name it, unless
    all its ids are null; then all are kept.  Rows that repeat an id and its
    text are all kept when that id is.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    prints = texts.select("id", F.xxhash64("text").alias("fingerprint"), F.sha2("text", 256).alias("text_sha256"))
    id_type = prints.schema["id"].dataType.simpleString()
    exchange = stored(prints.mapInArrow(
        _block_lists(owners), f"block long, owner int, slot int, repeated boolean, id {id_type}, "
                              "fingerprint long, text_sha256 string, code binary"), "fingerprint_lists")
    rows = exchange.where(F.col("code").isNull()).drop("code")
    answers = (exchange.where(F.col("code").isNotNull()).select("block", "owner", "slot", "code")
               .groupBy("owner").applyInPandas(_answer_blocks(owners), "block long, owner int, bits array<long>"))
    marked = F.getbit(F.get("bits", F.expr("slot div 64").cast("int")), F.expr("slot % 64")) == 1
    suspects = checked_broadcast(stored(
        rows.join(answers, ["block", "owner"], "left").where(F.col("repeated") | F.coalesce(marked, F.lit(False)))
        .select("fingerprint").distinct(), "duplicate_suspects"))
    groups = (texts.withColumn("fingerprint", F.xxhash64("text")).join(suspects, "fingerprint", "left_semi")
              .groupBy("text").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") > 1)
              .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    found = rows.join(groups, "text_sha256", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(F.col("id").alias(id_col), keep.alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256")
