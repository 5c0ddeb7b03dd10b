"""Fixity audit of WARC replicas with hash trees.

Every record is hashed, records are gathered in ordered offset ranges of
their file, and ranges in a tree up to one root per file.  Two replicas are
compared from the roots down; only the children of differing nodes are looked
at, so an audit of equal files reads one hash each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quizlens.llm.common import stored

RANGE_BYTES = 1 << 18       # offsets that one leaf covers
FAN_OUT = 64                # children of a node
LEVELS = 4                  # one root for files of up to 64 GB, a few for larger ones
FILE_RECORDS = 2_000


def warc_record(url: Column, body: Column) -> Column:
    """A WARC 1.1 resource record as bytes; null counts as empty."""
    content = F.encode(F.coalesce(body, F.lit("")), "UTF-8")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                    F.lit("\r\nWARC-Record-ID: <urn:sha1:"), F.sha1(content),
                    F.lit(">\r\nContent-Type: text/html\r\nContent-Length: "), F.length(content).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(F.encode(head, "UTF-8"), content, F.lit(b"\r\n\r\n"))


def archive(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
            file_records: int = FILE_RECORDS) -> DataFrame:
    """Pages as records of WARC files: ``file``, ``offset``, ``record_id`` and ``record``.

    A file takes about ``file_records`` pages, by hash of id and address, in
    the order of that hash.
    """
    files = max(1, -(-pages.count() // file_records))
    record = warc_record(F.col(url_col), F.col(html_col))
    rows = pages.select(F.col(id_col).alias("record_id"), record.alias("record"), F.xxhash64(id_col, url_col, html_col).alias("place"))
    before = Window.partitionBy("file").orderBy("place", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("file", F.pmod("place", F.lit(files)))
            .withColumn("offset", F.coalesce(F.sum(F.length("record")).over(before), F.lit(0)))
            .select("file", "offset", "record_id", "record"))


def record_digests(records: DataFrame) -> DataFrame:
    """One ``digest`` per ``file`` and ``offset``.

    A null record counts as empty, a null offset as -1.  Records that share
    an offset are summarised together.
    """
    one = F.sha2(F.coalesce(F.col("record"), F.lit(b"")), 256)
    return (records.select("file", F.coalesce("offset", F.lit(-1)).cast("long").alias("offset"), one.alias("one"))
            .groupBy("file", "offset").agg(F.count(F.lit(1)).alias("n"), F.min("one").alias("a"), F.max("one").alias("b"),
                                           F.sum(F.xxhash64("one").cast("decimal(38,0)")).alias("all"))
            .select("file", "offset", F.when(F.col("n") == 1, F.col("a")).otherwise(
                F.sha2(F.concat_ws(" ", "n", "a", "b", "all"), 256)).alias("digest")))


def hash_tree(digests: DataFrame) -> list[DataFrame]:
    """The levels of nodes over record digests, from ranges to roots: ``file``, ``node`` and ``digest``."""
    def gather(rows: DataFrame, node: Column, order: str) -> DataFrame:
        listed = F.array_sort(F.collect_list(F.struct(F.col(order).alias("at"), "digest")))
        content = F.array_join(F.transform(listed, lambda x: F.concat_ws(" ", x["at"], x["digest"])), ",")
        return rows.groupBy("file", node.alias("node")).agg(F.sha2(content, 256).alias("digest"))

    level = stored(gather(digests, F.floor(F.col("offset") / RANGE_BYTES), "offset"), "fixity_ranges")
    tree = [level]
    for _ in range(1, LEVELS):
        tree.append(stored(gather(tree[-1].withColumnRenamed("node", "child"), F.floor(F.col("child") / FAN_OUT), "child"),
                           "fixity_nodes"))
    return tree


def _differing(ours: DataFrame, theirs: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digest differs or that only one side has, with both digests."""
    a, b = ours.alias("a"), theirs.alias("b")
    same_key = None
    for k in keys:
        equal = F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}"))
        same_key = equal if same_key is None else same_key & equal
    return a.join(b, same_key, "full_outer").where(~F.col("a.digest").eqNullSafe(F.col("b.digest"))).select(
        *(F.coalesce(f"a.{k}", f"b.{k}").alias(k) for k in keys), F.col("a.digest").alias("digest"), F.col("b.digest").alias("replica_digest"))


def audit(records: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas: ``file``, ``offset``, ``state`` and both digests.

    ``state`` is *changed*, *missing* (from ``replica``) or *added*.  Both
    tables have ``file``, ``offset`` and ``record``; other columns are
    ignored.  Equal replicas give no rows.
    """
    leaves = [stored(record_digests(x), "fixity_records") for x in (records, replica)]
    trees = [hash_tree(x) for x in leaves]
    suspects = None
    for level in reversed(range(LEVELS)):
        sides = [t[level] for t in trees]
        if suspects is not None:
            sides = [_below(side, F.floor(F.col("node") / FAN_OUT), suspects) for side in sides]
        suspects = stored(_differing(*sides, ["file", "node"]).select("file", "node"), "fixity_suspects")
    sides = [_below(x, F.floor(F.col("offset") / RANGE_BYTES), suspects) for x in leaves]
    state = (F.when(F.col("replica_digest").isNull(), "missing").when(F.col("digest").isNull(), "added").otherwise("changed"))
    return _differing(*sides, ["file", "offset"]).select("file", "offset", state.alias("state"), "digest", "replica_digest")


def _below(rows: DataFrame, parent: Column, suspects: DataFrame) -> DataFrame:
    """The rows whose parent node differs."""
    wanted = suspects.select(F.col("file").alias("of_file"), F.col("node").alias("of_node"))
    return rows.withColumn("parent", parent).join(
        wanted, F.col("file").eqNullSafe(F.col("of_file")) & (F.col("parent") == F.col("of_node")), "left_semi").drop("parent")
