"""Predictions in the feed stream: complete, the same for any batches, blind to the answers, and good."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck_for
from quizlens.plans import ingestion
from quizlens.sources.tables import read_table
from quizlens.streaming import predictions
from quizlens.streaming.feed_stream import FeedStreamJob, feed_stream


def by_id(df):
    return {r["feed_id"]: tuple(r)[1:] for r in df.collect()}


def test_any_batches_and_restarts_give_the_same_rows(spark, tmp_path):
    folder = data_dir("odd")
    whole = by_id(predictions.stream_answer_predictions(spark, folder, str(tmp_path / "whole")))
    kept = duck_for(folder).execute(ingestion.INGEST_ATTEMPT_FEED_SQL).df()
    assert whole.keys() == set(kept.feed_id) and all(0 <= r[3] <= 1 for r in whole.values())
    # In three parts with a stop after each; every answer is turned round.
    feed, incoming = read_table(spark, folder, "attempt_feed"), tmp_path / "incoming"
    incoming.mkdir()
    turned = F.when(F.trim("answer_code") == "0", "1").when(F.trim("answer_code") == "1", "0").otherwise(F.col("answer_code"))
    predictor = predictions.AnswerPredictor.train(read_table(spark, folder, "attempts"), str(tmp_path / "whole" / "model"))
    edges = feed.approxQuantile("feed_id", [0.3, 0.7], 0.01)
    for i, (low, high) in enumerate(zip([-1, *edges], [*edges, 1 << 60])):
        part = tmp_path / f"part{i}"
        feed.where((F.col("feed_id") > low) & (F.col("feed_id") <= high)).withColumn("answer_code", turned).coalesce(1).write.parquet(str(part))
        (file,) = part.glob("*.parquet")
        os.symlink(file, incoming / f"{i}.parquet")
        job = FeedStreamJob(spark, str(tmp_path / "parts"), ("attempts",), predict=predictor)
        job.run(feed_stream(spark, str(incoming))).awaitTermination()
    parts = by_id(predictions.predicted_attempts(job))
    assert parts.keys() == whole.keys()
    for feed_id, (user, item, answer, score) in parts.items():
        assert (user, item, 1 - answer) == whole[feed_id][:3] and score == pytest.approx(whole[feed_id][3], abs=1e-12)
