"""Feed streaming: results equal the batch jobs across batch splits, stops and replays."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import data_dir, duck_for
from helpers import assert_same_rows
from quizlens.plans import ingestion
from quizlens.sources.tables import FEED_SCHEMA, read_table
from quizlens.streaming import feed_stream
from quizlens.streaming.feed_stream import FeedStreamJob


def _split_feed(spark, folder, target, parts):
    """Write the feed as ``parts`` single-file pieces by feed_id range, oldest first."""
    feed = read_table(spark, folder, "attempt_feed")
    bounds = feed.agg(F.min("feed_id"), F.max("feed_id")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        part = feed.filter((F.col("feed_id") >= lo + i * step) & (F.col("feed_id") < lo + (i + 1) * step))
        folder_i = os.path.join(target, f"part_{i:03d}")
        part.coalesce(1).write.parquet(folder_i)
        (data_file,) = [f for f in os.listdir(folder_i) if f.endswith(".parquet")]
        paths.append(os.path.join(folder_i, data_file))
    return paths


def test_stream_survives_stop_and_replay(spark, tmp_path):
    folder = data_dir("sf0.001")
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    parts = _split_feed(spark, folder, str(staged), 4)
    job = FeedStreamJob(spark, str(tmp_path / "job"))
    # The first two files arrive, the stream runs and stops.
    for i, path in enumerate(parts[:2]):
        os.symlink(path, incoming / f"attempt_feed_{i:03d}.parquet")
    job.run(feed_stream.feed_stream(spark, str(incoming))).awaitTermination()
    # A replay of an already finished batch writes nothing new.
    replay = spark.read.schema(FEED_SCHEMA).parquet(parts[0])
    job.process(replay, 0)
    # The remaining files arrive and the stream restarts from its checkpoint.
    for i, path in enumerate(parts[2:], start=2):
        os.symlink(path, incoming / f"attempt_feed_{i:03d}.parquet")
    job.run(feed_stream.feed_stream(spark, str(incoming))).awaitTermination()

    duck = duck_for(folder)
    assert_same_rows(job.attempts(), duck.execute(ingestion.INGEST_ATTEMPT_FEED_SQL).df())
    duck.register("kept", duck.execute(ingestion.INGEST_ATTEMPT_FEED_SQL).df())
    rates = duck.execute("""
        SELECT user_id, count(*)::BIGINT AS n_attempts,
               sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::BIGINT AS n_correct,
               sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END) / count(*) AS answer_rate, max(ts) AS last_ts
        FROM kept GROUP BY user_id""").df()
    assert_same_rows(job.user_rates(), rates)
    windows = duck.execute("""
        SELECT date_trunc('hour', ts) AS window_start, count(*)::BIGINT AS n_rows,
               count(DISTINCT user_id)::BIGINT AS n_users,
               sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END) / count(*) AS answer_rate
        FROM kept WHERE epoch_us(received_at) - epoch_us(ts) <= 86400000000 GROUP BY 1""").df()
    assert_same_rows(job.hourly_windows(flush=True), windows)
    # Windows emitted before the end of input were final: none is emitted twice.
    emitted = job.hourly_windows()
    assert emitted.count() == emitted.select("window_start").distinct().count()


def test_stream_merge_equals_batch_merge(spark):
    folder = data_dir("sf0.001")
    streamed = feed_stream.stream_merge_feed_into_log(spark, folder)
    batch = ingestion.merge_feed_into_log(spark, folder)
    assert_same_rows(streamed, batch.toPandas())


def test_batch_of_only_copies_keeps_nothing_new(spark, tmp_path):
    folder = data_dir("sf0.001")
    raw = spark.read.schema(FEED_SCHEMA).parquet(os.path.join(folder, "attempt_feed.parquet"))
    job = FeedStreamJob(spark, str(tmp_path / "job"), ("attempts", "user_rates"))
    job.process(raw, 0)
    first = job.attempts().count()
    # The same records sent again as a new batch: every one is a copy.
    job.process(raw, 1)
    assert job.attempts().count() == first
    assert job.user_rates().agg(F.sum("n_attempts")).first()[0] == first


def test_feed_folder_in_any_order_equals_the_batch_load(spark, tmp_path):
    """Newest files first: the best copy of each attempt and every window are still the same."""
    folder = data_dir("odd")
    (tmp_path / "feed").mkdir()
    parts = _split_feed(spark, folder, str(tmp_path / "staged"), 3)
    job = FeedStreamJob(spark, str(tmp_path / "job"))
    for i, path in enumerate(reversed(parts)):
        os.symlink(path, tmp_path / "feed" / f"part-{i}.parquet")
        job.run(feed_stream.feed_stream(spark, str(tmp_path / "feed"))).awaitTermination()
    duck = duck_for(folder)
    assert_same_rows(job.attempts(), duck.execute(feed_stream.STREAM_ATTEMPT_FEED_SQL).df())
    assert_same_rows(job.user_rates(), duck.execute(feed_stream.STREAMING_USER_RATES_SQL).df())
    assert_same_rows(job.hourly_windows(flush=True), duck.execute(feed_stream.HOURLY_FEED_WINDOWS_SQL).df())
