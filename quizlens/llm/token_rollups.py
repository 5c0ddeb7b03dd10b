"""Token totals by source, language and tokenizer version, kept current by signed changes.

A change feed has a row for each inserted or deleted text; a revised text is
its old form deleted and its new form inserted.  Each batch becomes a few
signed sums that are added to the stored totals, so no earlier text is read
again.  The ids of applied batches are stored together with the totals:
committing a batch once more changes nothing.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.llm.secret_scan import load_ranks
from quizlens.sources.store import finished_versions, read_latest, write_version

KEYS = ["source", "lang", "tokenizer"]
# How each type of change counts, as table formats with a change feed name them.
SIGNS = {"insert": 1, "update_postimage": 1, "delete": -1, "update_preimage": -1}


def count_tokens(changes: DataFrame, ranks_path: str, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``changes`` with ``tokenizer`` (the version's name) and ``n_tokens`` of the whole text; null has none."""
    with open(ranks_path, "rb") as file:
        shared = changes.sparkSession.sparkContext.broadcast(file.read())
    kept = ["source", "lang", "change_type"]

    def run(batches):
        encoding = load_ranks(shared.value)
        for batch in batches:
            counts = [len(encoding.encode_ordinary(t.as_py() or "")) for t in batch.column(3)]
            yield pa.record_batch([*batch.columns[:3], pa.array(counts, pa.int64())], [*kept, "n_tokens"])

    rows = changes.select(*(F.col(c).cast("string") for c in kept), F.col(text_col).cast("string").alias("text_"))
    return rows.mapInArrow(run, "source string, lang string, change_type string, n_tokens long").withColumn(
        "tokenizer", F.lit(tokenizer))


def signed_totals(counted: DataFrame) -> DataFrame:
    """Documents and tokens that a batch of counted changes adds to each group.

    Null is a source or language like any other.  A null or unknown type of
    change adds nothing.
    """
    sign = F.coalesce(*(F.when(F.col("change_type") == kind, F.lit(sign)) for kind, sign in SIGNS.items()), F.lit(0))
    return counted.groupBy(*KEYS).agg(F.sum(sign).cast("long").alias("documents"),
                                      F.coalesce(F.sum(sign * F.col("n_tokens")), F.lit(0)).cast("long").alias("tokens"))


def commit_batch(spark: SparkSession, path: str, batch_id: str, counted: DataFrame) -> bool:
    """Add a batch to the totals at ``path``; False if it was committed before.

    Totals and batch ids are one new version of the table, visible only once
    it is written in full.  Batches of one table are committed by one writer.
    """
    new = signed_totals(counted).withColumn("batch_id", F.lit(None).cast("string"))
    applied = spark.createDataFrame([(batch_id,)], "batch_id string")
    if finished_versions(spark, path):
        before = read_latest(spark, path)
        if before.where(F.col("batch_id") == batch_id).limit(1).count():
            return False
        applied = applied.unionByName(before.where("batch_id IS NOT NULL").select("batch_id"))
        new = new.unionByName(before.where("batch_id IS NULL").select(new.columns))
    totals = new.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    write_version(totals.unionByName(applied, allowMissingColumns=True), path)
    return True


def current_totals(spark: SparkSession, path: str) -> DataFrame:
    """``source``, ``lang``, ``tokenizer``, ``documents`` and ``tokens`` of every group with documents."""
    return read_latest(spark, path).where("batch_id IS NULL AND documents <> 0").select(*KEYS, "documents", "tokens")
