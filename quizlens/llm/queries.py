"""The corpus operators applied to the whole tables of a data folder.

Each function takes a session and the folder of the tables and returns the
operator's result for every row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.llm import (bpe_codec, exact_dedup, language_id, passage_quality, secret_scan, simhash_dedup, source_mixing, token_alignment,
                          vector_dedup)
from quizlens.sources.tables import read_table


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of equal texts of every document, and the document that stays of it."""
    return exact_dedup.duplicate_texts(read_table(spark, base_dir, "documents"))


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    path = bpe_codec.tokenizer_file()
    encoded = bpe_codec.encode(read_table(spark, base_dir, "documents"), path)
    return bpe_codec.decode(encoded, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def simhash_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates that it belongs to."""
    return simhash_dedup.near_duplicates(read_table(spark, base_dir, "documents"))


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed number from 0 to ``folds`` - 1 for every document."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, left out of training."""
    return fold(doc_id, 4) == 2


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language and score of every document, learned from three quarters of the labels."""
    docs = read_table(spark, base_dir, "documents")
    model = language_id.fit(docs.where(~is_held_out(F.col("doc_id"))))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents of every source in a stream of blocks with tempered source weights."""
    return source_mixing.mixing_plan(read_table(spark, base_dir, "documents"))


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = secret_scan.scan(read_table(spark, base_dir, "documents"), bpe_codec.tokenizer_file(name="byte_bpe_50k.tiktoken"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    shaped = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", counted("assign"), counted("access"), counted("hex"),
                        F.sha2(listed(shaped), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def embedding_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings with the same label."""
    return vector_dedup.near_vectors(read_table(spark, base_dir, "embeddings"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four fifths of them.

    ``predicted`` is 1 from a score of 0.3 on: only clear junk is marked 0.
    """
    docs, held_out = read_table(spark, base_dir, "documents"), fold(F.col("doc_id"), 5) == 0
    model = passage_quality.fit(docs, read_table(spark, base_dir, "labels").where(~held_out), "quality")
    return passage_quality.score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers lie on each other in every document, and how common their links are."""
    index = token_alignment.link_index(read_table(spark, base_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return token_alignment.document_links(index, token_alignment.pair_counts(index))
