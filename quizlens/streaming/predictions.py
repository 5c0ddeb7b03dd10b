"""Predict the answers of attempts while they stream in.

The model and the totals behind its features come from the training log and
are stored before the stream starts.  No score depends on the feed's own answers,
so neither batch borders nor restarts can change one, and an answer can't
leak into its own prediction.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quizlens.operators import model
from quizlens.session import new_job_folder, table_path
from quizlens.sources.store import finished_versions, read_latest, store
from quizlens.sources.tables import read_table
from quizlens.streaming import batches
from quizlens.streaming.feed_stream import FeedStreamJob, feed_stream

SCORE_SCHEMA = T.StructType([T.StructField("feed_id", T.LongType()), T.StructField("score", T.DoubleType())])


class AnswerPredictor:
    """A stored answer model with the totals of the log that it was trained on."""

    def __init__(self, spark: SparkSession, root: str):
        self.totals = {name: read_latest(spark, f"{root}/{name}") for name in [*model.TOTAL_KEYS, "overall"]}
        self.fitted = PipelineModel.load(read_latest(spark, f"{root}/ready").first()["path"])

    @classmethod
    def train(cls, log: DataFrame, root: str) -> AnswerPredictor:
        """Train on ``log`` and store everything under ``root``; a model that is complete there is used as it is."""
        spark = log.sparkSession
        if not finished_versions(spark, f"{root}/ready"):
            totals = model.log_totals(log)
            for name, table in totals.items():
                store(spark, table, name, f"{root}/{name}")
            rows = model.training_rows(log, totals).select(*model.TOTAL_FEATURES, "label").persist(StorageLevel.MEMORY_AND_DISK)
            try:
                fitted = model.fit_classifier(rows, features=model.TOTAL_FEATURES)
            finally:
                rows.unpersist()
            path = f"{root}/classifier-{uuid.uuid4().hex}"
            fitted.save(path)
            # Written last: a training that was cut short leaves no model.
            store(spark, spark.createDataFrame([(path,)], "path string"), "ready", f"{root}/ready")
        return cls(spark, root)

    def __call__(self, attempts: DataFrame) -> DataFrame:
        """``feed_id`` and ``score``, the chance of a correct answer, for every attempt."""
        return model.predict(self.fitted, model.rows_from_totals(attempts, self.totals)).select("feed_id", "score")


def predicted_attempts(job: FeedStreamJob) -> DataFrame:
    """The kept attempts so far with their scores."""
    scores = batches.read_batches(job.spark, job.table("predictions"), SCORE_SCHEMA)
    return job.attempts().join(scores, "feed_id").select("feed_id", "user_id", "item_id", "answer", F.col("score"))


def stream_answer_predictions(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Score every attempt of the feed stream with a model trained on the training log.

    A second run with the same ``out_root`` goes on where the first one stopped.
    """
    root = out_root or new_job_folder(spark, "stream_answer_predictions")
    predictor = AnswerPredictor.train(read_table(spark, base_dir, "attempts"), f"{root}/model")
    job = FeedStreamJob(spark, root, ("attempts",), predict=predictor)
    job.run(feed_stream(spark, table_path(base_dir, "attempt_feed"), max_files_per_trigger=1000)).awaitTermination()
    return predicted_attempts(job)
