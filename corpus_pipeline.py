"""Prepare a document corpus for training a language model.

``run`` takes the ``documents`` table through all stages: language
identification, exact and near de-duplication, source mixing and BPE
encoding.  Each stage works on everything that its predecessor kept, and is
stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.llm import bpe_codec, exact_dedup, language_id, simhash_dedup, source_mixing
from quizlens.llm.common import checked_broadcast, stored
from quizlens.sources.tables import read_table

# A document whose best language has a lower mean chance than this over its
# letters is in no language that the model knows.
LEAST_SCORE = 0.4


def _without(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """``docs`` but those marked as ``gone``.

    Rows that share a ``doc_id``, or have none, leave only if all of them are
    marked, so that no text is lost with another one's copy.
    """
    gone = marked.groupBy(F.col("doc_id").alias("dropped_id")).agg(F.every("gone").alias("gone")).where("gone")
    dropped = checked_broadcast(stored(gone.select("dropped_id"), "dropped_documents"))
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["dropped_id"]), "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no known language."""
    own = {c: f"document_{c}" for c in ("lang_pred", "score") if c in docs.columns}
    found = language_id.identify(docs.withColumnsRenamed(own), language_id.fit(docs))
    known = found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_SCORE))
    return known.drop("lang_pred", "score").withColumnsRenamed({new: old for old, new in own.items()})


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _without(docs, exact_dedup.duplicate_texts(docs).select("doc_id", (~F.col("kept")).alias("gone")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    found = simhash_dedup.near_duplicates(docs)
    return _without(docs, found.select("doc_id", (~F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("gone")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Raise small sources towards equal weights by repeating their documents.

    The budget lets even the most lowered source pass once, so that every
    document stays in the corpus.  Rows that share a ``doc_id``, or have none,
    are repeated alike.  The rows are stored in the order of the plan: block
    after block, each in its random order.
    """
    plan = source_mixing.mixing_plan(docs, entropy_gain=0.2, max_passes=1.5, budget_ratio=None)
    passes = plan.groupBy(F.col("doc_id").alias("planned_id"), F.col("copy").alias("planned_copy")).agg(F.min(F.struct("block", "place")).alias("planned_at"))
    mixed = docs.join(passes, docs["doc_id"].eqNullSafe(passes["planned_id"]))
    ordered = mixed.repartitionByRange(passes["planned_at"]).sortWithinPartitions(passes["planned_at"])
    return ordered.select(*(docs[c] for c in docs.columns))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return bpe_codec.encode(docs, bpe_codec.tokenizer_file())


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("BPE encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the ``documents`` of ``sf_dir`` through all stages; the last one's stored result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline_" + name.lower().replace(" ", "_"))
    return docs
