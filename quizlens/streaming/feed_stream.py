"""Structured Streaming over the raw attempt feed.

One micro-batch processor (:class:`FeedStreamJob`) runs inside
``foreachBatch`` and maintains any of these stored outputs under a job root:

* ``attempts``   typed, valid, de-duplicated attempts (append per batch);
* ``quarantine`` invalid records with a reason;
* ``late``       kept attempts that arrived more than a day after they happened;
* ``user_rates`` per-learner totals, one snapshot per batch;
* ``hourly``     hourly windows of on-time attempts, written once final;
* ``predictions`` a score for every kept attempt, from a given model.

Restarts: the stream's checkpoint records which input files were consumed,
and every output of batch ``e`` is written at most once (see
:mod:`quizlens.streaming.batches`), so a batch replayed after a crash writes
nothing twice.  De-duplication compares each batch with every attempt kept
by earlier batches, so copies of an attempt are found however far apart
they arrive.  The copy with the smallest ``feed_id`` wins, in whatever order
files arrive: a better copy is stored too, and readers take the best one.
If attempts for a final hourly window turn up out of order, the window is
written again and readers take its newest row.

The stored training log for continuous upserts is merge-on-read: the log as
first loaded plus every kept feed row; reading it applies
:func:`~quizlens.operators.feed.merge_into_log`, which gives the same table
as a batch merge of the whole feed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quizlens.functions.columns import wall_clock_micros
from quizlens.operators import feed
from quizlens.plans import ingestion as ingestion_sql
from quizlens.plans.ingestion import TYPED_COLUMNS, late_rows
from quizlens.session import new_job_folder, table_path
from quizlens.sources.fs import is_folder
from quizlens.sources.store import finished_versions, read_latest, write_version
from quizlens.sources.tables import FEED_SCHEMA, read_table
from quizlens.streaming import batches

WINDOW_SECONDS = 3600
LATE_AFTER_SECONDS = 24 * 3600

KEPT_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()), T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()), T.StructField("item_id", T.StringType()),
    T.StructField("test_id", T.StringType()), T.StructField("answer", T.IntegerType()),
    T.StructField("ts", T.TimestampNTZType()), T.StructField("tag", T.IntegerType()),
])
RATES_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("n_attempts", T.LongType()),
    T.StructField("n_correct", T.LongType()), T.StructField("answer_rate", T.DoubleType()),
    T.StructField("last_ts", T.TimestampNTZType()),
])
WINDOWS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("n_rows", T.LongType()),
    T.StructField("n_users", T.LongType()), T.StructField("answer_rate", T.DoubleType()),
])
STORED_WINDOWS_SCHEMA = T.StructType(WINDOWS_SCHEMA.fields + [T.StructField("version", T.LongType())])
CLOCK_SCHEMA = T.StructType([T.StructField("clock", T.TimestampNTZType())])
# Kept attempts are stored partitioned by the month of ``ts`` (first day of
# the month), so a batch reads back only the months it touches.
# ``replaces`` marks a better copy of an attempt that an earlier batch kept.
STORED_SCHEMA = T.StructType(KEPT_SCHEMA.fields + [T.StructField("replaces", T.BooleanType()),
                                                   T.StructField("event_month", T.DateType())])

ALL_OUTPUTS = ("attempts", "quarantine", "late", "user_rates", "hourly")


def feed_stream(spark: SparkSession, path: str, *, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream the raw feed at ``path``, a Parquet file or a folder that files arrive in."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    # File streams read folders only: take the one file of its folder.
    folder, _, name = path.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or ".")


def _new_or_better(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidates that no stored copy beats, with ``replaces`` where they beat one."""
    columns = ["event_month", *feed.ATTEMPT_COLUMNS]
    best = stored.groupBy(*[F.col(c).alias(f"_s_{c}") for c in columns]).agg(F.min("feed_id").alias("_best"))
    cond = None
    for c in columns:
        part = F.col(c).eqNullSafe(F.col(f"_s_{c}"))
        cond = part if cond is None else cond & part
    return (candidates.join(best, cond, "left").filter(F.col("_best").isNull() | (F.col("feed_id") < F.col("_best")))
            .select(*KEPT_SCHEMA.fieldNames(), F.col("_best").isNotNull().alias("replaces"), "event_month"))


def hour_start(ts: F.Column) -> F.Column:
    """The whole hour containing ``ts``, built from its fields (no time zone involved)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def on_time(rows: DataFrame) -> DataFrame:
    lateness = wall_clock_micros(F.col("received_at")) - wall_clock_micros(F.col("ts"))
    return rows.filter(lateness <= F.lit(LATE_AFTER_SECONDS * 1_000_000))


def best_copies(stored: DataFrame) -> DataFrame:
    """The stored attempts, each as its copy with the smallest ``feed_id``."""
    return feed.dedupe_attempts(stored.select(*KEPT_SCHEMA.fieldNames())).select(*KEPT_SCHEMA.fieldNames())


def window_counts(rows: DataFrame) -> DataFrame:
    """Hourly windows of attempts: rows, distinct learners, answer rate."""
    return (rows.groupBy(hour_start(F.col("ts")).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("user_id").alias("n_users"),
                 (F.sum(F.when(F.col("answer") == 1, 1).otherwise(0)).cast("double")
                  / F.count(F.lit(1))).alias("answer_rate")))


class FeedStreamJob:
    """Micro-batch processor for the feed; ``outputs`` picks what it maintains.

    ``predict`` turns attempts into rows of ``feed_id`` and ``score``, which are stored as well.
    """

    def __init__(self, spark: SparkSession, root: str, outputs: Iterable[str] = ALL_OUTPUTS,
                 predict: Callable[[DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.predict = predict
        self.outputs = set(outputs) | {"attempts"}

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.spark
        parsed = feed.parse_feed(batch_df).persist()
        try:
            if "quarantine" in self.outputs:
                batches.write_batch(spark, parsed.filter(~F.col("valid")).select(*TYPED_COLUMNS, "reason"),
                                    self.table("quarantine"), batch_id)
            valid = parsed.filter(F.col("valid")).select(*TYPED_COLUMNS)
            candidates = feed.dedupe_attempts(valid).withColumn("event_month", F.trunc(F.to_date("ts"), "month"))
            # The months of one micro-batch: a short list (a valid ts is never NULL).
            months = [r[0] for r in candidates.select("event_month").distinct().collect()]
            earlier = (batches.read_batches(spark, self.table("attempts"), STORED_SCHEMA, before=batch_id)
                       .filter(F.col("event_month").isin(months)))
            fresh = _new_or_better(candidates, earlier)
            # One writer per month keeps the batch to one file per month.
            kept_path = batches.write_batch(spark, fresh.repartition("event_month"), self.table("attempts"),
                                            batch_id, partition_by=["event_month"])
            kept = (spark.read.schema(STORED_SCHEMA).option("basePath", kept_path).parquet(kept_path)
                    .drop("event_month"))
            if self.predict:
                batches.write_batch(spark, self.predict(kept), self.table("predictions"), batch_id)
            if "late" in self.outputs:
                batches.write_batch(spark, late_rows(kept.drop("replaces")), self.table("late"), batch_id)
            if "user_rates" in self.outputs:
                # A better copy differs only in its record id and arrival.
                self._update_rates(kept.filter(~F.col("replaces")), batch_id)
            if "hourly" in self.outputs:
                self._emit_final_windows(parsed, kept, months, batch_id)
        finally:
            parsed.unpersist()

    def _update_rates(self, kept: DataFrame, batch_id: int) -> None:
        previous = batches.read_last_batch(self.spark, self.table("user_rates"), RATES_SCHEMA, before=batch_id)
        delta = kept.groupBy("user_id").agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(F.when(F.col("answer") == 1, 1).otherwise(0)).cast("long").alias("_c"),
            F.max("ts").alias("_t"))
        merged = previous.join(delta, ["user_id"], "full")
        n = (F.coalesce(F.col("n_attempts"), F.lit(0)) + F.coalesce(F.col("_n"), F.lit(0))).cast("long")
        c = (F.coalesce(F.col("n_correct"), F.lit(0)) + F.coalesce(F.col("_c"), F.lit(0))).cast("long")
        snapshot = merged.select(
            "user_id", n.alias("n_attempts"), c.alias("n_correct"), (c / n).alias("answer_rate"),
            F.greatest(F.col("last_ts"), F.col("_t")).alias("last_ts"))
        batches.write_batch(self.spark, snapshot, self.table("user_rates"), batch_id)

    def _emit_final_windows(self, parsed: DataFrame, kept: DataFrame, months: list[dt.date], batch_id: int) -> None:
        spark = self.spark
        previous = batches.read_last_batch(spark, self.table("clock"), CLOCK_SCHEMA, before=batch_id)
        clock = (parsed.agg(F.max("received_at").alias("_m"))
                 .crossJoin(previous.agg(F.max("clock").alias("_p")))
                 .select(F.greatest("_m", "_p").alias("clock"), F.col("_p").alias("prev_clock")))
        batches.write_batch(spark, clock.select("clock"), self.table("clock"), batch_id)
        # A window [s, s + 1h) is final once the arrival clock passes s + 1h + 24h.
        # Windows that became final in this batch start in [prev - 25h, clock - 25h).
        bounds = clock.first()
        if bounds["clock"] is None:
            return
        lag = dt.timedelta(seconds=WINDOW_SECONDS + LATE_AFTER_SECONDS)
        hi = bounds["clock"] - lag
        lo = bounds["prev_clock"] - lag if bounds["prev_clock"] is not None else None
        stored = batches.read_batches(spark, self.table("attempts"), STORED_SCHEMA, before=batch_id + 1)
        # Windows are whole hours, so a row's window start is within an hour before its ts.
        in_range = F.col("event_month") <= F.lit(hi.date().replace(day=1))
        if lo is not None:
            in_range = in_range & (F.col("event_month") >= F.lit(lo.date().replace(day=1)))
        # Windows that were final before and get attempts now are counted anew.
        in_range = in_range | F.col("event_month").isin(months)
        done_by = F.expr(f"window_start + INTERVAL {WINDOW_SECONDS + LATE_AFTER_SECONDS} SECONDS")
        windows = window_counts(on_time(best_copies(stored.filter(in_range)))).filter(done_by <= F.lit(bounds["clock"]))
        touched = kept.select(hour_start(F.col("ts")).alias("window_start"), F.lit(True).alias("_touched")).distinct()
        changed = windows.join(touched, ["window_start"], "full").filter(
            (done_by <= F.lit(bounds["clock"]))
            & (F.lit(lo is None) | (done_by > F.lit(bounds["prev_clock"])) | F.col("_touched")))
        # A window whose only attempt turned out to be late is stored as empty.
        batches.write_batch(spark, changed.select("window_start", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                                                  "n_users", "answer_rate", F.lit(batch_id).cast("long").alias("version")),
                            self.table("hourly"), batch_id)

    def run(self, source: DataFrame, *, checkpoint: str | None = None, available_now: bool = True):
        """Start the stream; with ``available_now`` it stops after consuming what exists."""
        writer = (source.writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", checkpoint or self.table("_checkpoint")))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    # Readers of the stored outputs.

    def attempts(self) -> DataFrame:
        return best_copies(batches.read_batches(self.spark, self.table("attempts"), STORED_SCHEMA))

    def user_rates(self) -> DataFrame:
        return batches.read_last_batch(self.spark, self.table("user_rates"), RATES_SCHEMA)

    def hourly_windows(self, *, flush: bool = False) -> DataFrame:
        """Windows emitted so far; with ``flush``, also the still-open windows (end of input)."""
        versions = batches.read_batches(self.spark, self.table("hourly"), STORED_WINDOWS_SCHEMA)
        newest = versions.groupBy("window_start").agg(F.max_by(F.struct("n_rows", "n_users", "answer_rate"), "version").alias("_w"))
        emitted = newest.select("window_start", "_w.*").filter(F.col("n_rows") > 0)
        if not flush:
            return emitted
        pending = window_counts(on_time(self.attempts())).join(
            emitted.select("window_start"), ["window_start"], "left_anti")
        return emitted.unionByName(pending.select(*WINDOWS_SCHEMA.fieldNames()))


def _run_to_end(spark: SparkSession, base_dir: str, job: FeedStreamJob) -> None:
    query = job.run(feed_stream(spark, table_path(base_dir, "attempt_feed"), max_files_per_trigger=1000))
    query.awaitTermination()


def stream_attempt_feed(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Stream the feed into the typed attempt table (with quarantine and late rows); return the table."""
    job = FeedStreamJob(spark, out_root or new_job_folder(spark, "stream_attempt_feed"),
                        ("attempts", "quarantine", "late"))
    _run_to_end(spark, base_dir, job)
    return job.attempts()


def streaming_user_rates(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Per-learner totals kept current as feed batches arrive; return the latest snapshot."""
    job = FeedStreamJob(spark, out_root or new_job_folder(spark, "streaming_user_rates"), ("user_rates",))
    _run_to_end(spark, base_dir, job)
    return job.user_rates()


def hourly_feed_windows(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Hourly windows of on-time feed attempts, each emitted once final; flushed at end of input."""
    job = FeedStreamJob(spark, out_root or new_job_folder(spark, "hourly_feed_windows"), ("hourly",))
    _run_to_end(spark, base_dir, job)
    return job.hourly_windows(flush=True)


def stored_log(spark: SparkSession, job: FeedStreamJob) -> DataFrame:
    """The merge-on-read training log of a streaming upsert job."""
    base = read_latest(spark, job.table("base_log"))
    return feed.merge_into_log(base, job.attempts()).drop("revision")


def stream_merge_feed_into_log(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Continuously upsert the feed into the stored log; return the log after the whole feed."""
    job = FeedStreamJob(spark, out_root or new_job_folder(spark, "stream_merge_feed_into_log"),
                        ("attempts", "quarantine"))
    if not finished_versions(spark, job.table("base_log")):
        write_version(read_table(spark, base_dir, "attempts"), job.table("base_log"))
    _run_to_end(spark, base_dir, job)
    return stored_log(spark, job)


# Reference SQL: the final results of the streams, stated over the whole feed.
STREAM_ATTEMPT_FEED_SQL = ingestion_sql.INGEST_ATTEMPT_FEED_SQL

STREAM_MERGE_FEED_INTO_LOG_SQL = ingestion_sql.MERGE_FEED_INTO_LOG_SQL

_KEPT = ingestion_sql._PARSED + """
, k AS (SELECT min(feed_id) AS feed_id, arg_min(received_at, feed_id) AS received_at,
               user_id, item_id, test_id, answer, ts::TIMESTAMP AS ts, tag
        FROM v WHERE valid GROUP BY user_id, item_id, test_id, answer, ts, tag)
"""

STREAMING_USER_RATES_SQL = _KEPT + """
SELECT user_id, count(*)::BIGINT AS n_attempts, sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::BIGINT AS n_correct,
       sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END) / count(*) AS answer_rate, max(ts) AS last_ts
FROM k GROUP BY user_id
"""

HOURLY_FEED_WINDOWS_SQL = _KEPT + """
SELECT date_trunc('hour', ts) AS window_start, count(*)::BIGINT AS n_rows,
       count(DISTINCT user_id)::BIGINT AS n_users,
       sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END) / count(*) AS answer_rate
FROM k WHERE epoch_us(received_at) - epoch_us(ts) <= 86400000000 GROUP BY 1
"""
