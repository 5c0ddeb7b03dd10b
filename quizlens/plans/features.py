"""Which engineered features separate right from wrong answers?

Feature-engineering jobs over the training log (calendar, retry, time,
level and history features, the stored feature table) and the exploratory
questions asked of the delivered feature table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.functions.columns import drop_hidden, seconds_between
from quizlens.operators import features, quantiles, sequence, stats
from quizlens.sources.store import store
from quizlens.sources.tables import read_table

FEATURE_VALUE_COLUMNS = ("test_lvl_cat", "wday", "month", "retry")


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "attempts")


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekday (Monday = 0) and month of every attempt."""
    return features.calendar_features(_log(spark, base_dir)).select("row_id", "user_id", "ts", "wday", "month")


def retry_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flags attempts at a question the learner had attempted before."""
    return sequence.retry_flag(_log(spark, base_dir)).select("row_id", "user_id", "item_id", "retry")


def time_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap before each attempt and its class (0 quick, else quartile 1-4 of slower gaps)."""
    return features.time_features(_log(spark, base_dir)).select("row_id", "time", "time_class")


def level_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learner level and sheet difficulty class on every attempt."""
    return features.level_features(_log(spark, base_dir)).select("row_id", "user_lvl", "test_lvl_cat")


def combined_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training and test logs as one, with a ``split`` column ('train' / 'test')."""
    train = _log(spark, base_dir).withColumn("split", F.lit("train"))
    test = read_table(spark, base_dir, "test_attempts").withColumn("split", F.lit("test"))
    return train.unionByName(test)


def combine_splits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of both logs, marked with its split."""
    return combined_log(spark, base_dir).select(
        "row_id", "user_id", "item_id", "test_id", "answer", "ts", "tag", "split")


def memory_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answered and correct counts and rate before each row, per learner and per learner and tag."""
    mem = sequence.memory_features(combined_log(spark, base_dir), keys=("split", "user_id"))
    return mem.select("split", "row_id", "user_id", "prior_n", "prior_correct", "prior_rate",
                      "prior_tag_n", "prior_tag_correct", "prior_tag_rate")


def build_feature_table(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """The feature-engineering job: writes the feature table and returns the stored version."""
    table = features.feature_table(_log(spark, base_dir))
    return store(spark, table, "feature_table", out_path)


def holdout_feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """History features of each hidden test attempt plus its item's training answer rate."""
    test = read_table(spark, base_dir, "test_attempts")
    hidden = test.filter(F.col("answer") == -1)
    prior = features.prior_summary(test, hidden)
    items = stats.item_stats(_log(spark, base_dir)).select(
        F.col("item_id").alias("_item"), F.col("answer_rate").alias("item_rate"))
    rows = hidden.select("row_id", "user_id", "item_id", "tag", "ts").join(
        prior.select("row_id", "user_id", "prior_n", "prior_correct", "prior_tag_n",
                     "prior_tag_correct", "prev_ts"), ["row_id", "user_id"], "inner")
    rows = rows.join(items, rows["item_id"] == items["_item"], "left")
    return rows.select(
        "row_id", "user_id", "item_id", "tag", "prior_n", "prior_correct",
        F.when(F.col("prior_n") > 0, F.col("prior_correct") / F.col("prior_n")).alias("prior_rate"),
        "prior_tag_n",
        F.when(F.col("prior_tag_n") > 0, F.col("prior_tag_correct") / F.col("prior_tag_n")).alias("prior_tag_rate"),
        F.coalesce(seconds_between(F.col("prev_ts"), F.col("ts")), F.lit(0.0)).alias("elapsed"),
        "item_rate")


def _feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feature_rows")


def rate_by_feature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean answer per value of sheet class, weekday, month and retry."""
    return stats.rate_by_feature(_feature_rows(spark, base_dir), FEATURE_VALUE_COLUMNS)


def feature_time_quartiles(spark: SparkSession, base_dir: str, quick_seconds: float = 5.0) -> DataFrame:
    """Quartile ranges, and rows in them, of the feature table's times above ``quick_seconds``."""
    slow = read_table(spark, base_dir, "feature_rows").filter(F.col("time") > quick_seconds)
    per_time = slow.groupBy("time").agg(F.count(F.lit(1)).alias("n"))
    edges = quantiles.quantile_edges(per_time, "time", 4, weight="n")
    counts = (per_time.crossJoin(F.broadcast(edges))
              .groupBy(quantiles.right_closed_bin(F.col("time"), F.col("edges")).alias("bin")).agg(F.sum("n").alias("n_rows")))
    return quantiles.bin_spine(edges, 4).join(counts, ["bin"], "left").select(
        F.col("bin").cast("int").alias("bin"), "lo", "hi", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


def retry_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each retry value occurs, most frequent first."""
    return stats.value_counts(_feature_rows(spark, base_dir), "retry").select("retry", "n_rows", "rank")


def level_quintile_rows(feature_rows: DataFrame, q: int = 5) -> DataFrame:
    """Labelled feature rows with a known level, binned by row-weighted level quantiles."""
    rows = drop_hidden(feature_rows).filter(F.col("user_lvl").isNotNull())
    return quantiles.quantile_bins(rows, "user_lvl", q)


def rate_by_level_quintile(spark: SparkSession, base_dir: str, q: int = 5) -> DataFrame:
    """Mean answer per quintile of learner level (edges over rows, so active learners weigh more).

    Rows are counted per distinct level first; edges (weighted by those
    counts) and bins are computed on that per-level table.
    """
    rows = drop_hidden(_feature_rows(spark, base_dir)).filter(F.col("user_lvl").isNotNull())
    per_level = rows.groupBy("user_lvl").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("answer")).alias("_s"), F.count("answer").alias("_k"))
    edges = quantiles.quantile_edges(per_level, "user_lvl", q, weight="_n")
    binned = (per_level.crossJoin(F.broadcast(edges))
              .withColumn("bin", quantiles.right_closed_bin(F.col("user_lvl"), F.col("edges"))))
    agg = binned.groupBy("bin").agg(F.sum("_n").alias("n_rows"),
                                    F.when(F.sum("_k") > 0, F.sum("_s").cast("double") / F.sum("_k"))
                                    .alias("mean_answer"))
    return (quantiles.bin_spine(edges, q).join(agg, ["bin"], "left")
            .select("bin", "lo", "hi", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
                    "mean_answer"))


def feature_separation_report(spark: SparkSession, base_dir: str, q: int = 5) -> DataFrame:
    """Mean answer per value of every engineered feature (level by quintile bin), in one pass."""
    rows = drop_hidden(_feature_rows(spark, base_dir))
    edges = quantiles.quantile_edges(rows.filter(F.col("user_lvl").isNotNull()), "user_lvl", q)
    with_bin = (rows.crossJoin(F.broadcast(edges))
                .withColumn("user_lvl_bin", quantiles.right_closed_bin(F.col("user_lvl"), F.col("edges")))
                .drop("edges"))
    report = stats.rate_by_feature(
        with_bin, ["time_class", "test_lvl_cat", "wday", "month", "retry", "user_lvl_bin"])
    return report.withColumn(
        "feature", F.when(F.col("feature") == "user_lvl_bin", F.lit("user_lvl")).otherwise(F.col("feature")))


def filter_time_above(spark: SparkSession, base_dir: str, threshold: float = 5.0) -> DataFrame:
    """Feature rows whose time before the attempt is strictly above ``threshold`` seconds."""
    return stats.filter_above(_feature_rows(spark, base_dir), "time", threshold)


CALENDAR_FEATURES_SQL = """
SELECT row_id, user_id, ts, (isodow(ts) - 1)::INT AS wday, month(ts)::INT AS month FROM attempts
"""

RETRY_FLAG_SQL = """
SELECT row_id, user_id, item_id,
       CASE WHEN item_id IS NULL THEN NULL
            WHEN row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts ASC NULLS LAST, row_id) > 1
            THEN 1 ELSE 0 END::INT AS retry
FROM attempts
"""

COMBINE_SPLITS_SQL = """
SELECT *, 'train' AS split FROM attempts UNION ALL SELECT *, 'test' AS split FROM test_attempts
"""

RATE_BY_FEATURE_SQL = """
WITH f AS (SELECT * FROM feature_rows WHERE answer IS DISTINCT FROM -1),
l AS (
  SELECT 'test_lvl_cat' AS feature, test_lvl_cat AS value, answer FROM f
  UNION ALL SELECT 'wday', wday, answer FROM f
  UNION ALL SELECT 'month', month, answer FROM f
  UNION ALL SELECT 'retry', retry, answer FROM f)
SELECT feature, value::INT AS value, count(*)::BIGINT AS n_rows, avg(answer::DOUBLE) AS mean_answer
FROM l WHERE value IS NOT NULL GROUP BY feature, value
"""

RETRY_VALUE_COUNTS_SQL = """
SELECT retry, count(*)::BIGINT AS n_rows,
       row_number() OVER (ORDER BY count(*) DESC, retry)::INT AS rank
FROM feature_rows WHERE retry IS NOT NULL GROUP BY retry
"""

RATE_BY_LEVEL_QUINTILE_SQL = """
WITH r AS (SELECT * FROM feature_rows WHERE answer IS DISTINCT FROM -1 AND user_lvl IS NOT NULL),
e AS (SELECT quantile_cont(user_lvl, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS edges FROM r),
b AS (SELECT r.*, 1 + len(list_filter(edges[2:5], lambda x: x < r.user_lvl)) AS bin FROM r, e),
s AS (SELECT range::INT AS bin FROM range(1, 6))
SELECT s.bin, (SELECT edges[s.bin] FROM e) AS lo, (SELECT edges[s.bin + 1] FROM e) AS hi,
       count(b.row_id)::BIGINT AS n_rows, avg(b.answer::DOUBLE) AS mean_answer
FROM s LEFT JOIN b ON b.bin = s.bin GROUP BY s.bin
"""

FILTER_TIME_ABOVE_SQL = "SELECT * FROM feature_rows WHERE time > 5"

FEATURE_SEPARATION_REPORT_SQL = """
WITH f AS (SELECT * FROM feature_rows WHERE answer IS DISTINCT FROM -1),
e AS (SELECT quantile_cont(user_lvl, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS edges FROM f WHERE user_lvl IS NOT NULL),
l AS (
  SELECT 'time_class' AS feature, time_class AS value, answer FROM f
  UNION ALL SELECT 'test_lvl_cat', test_lvl_cat, answer FROM f
  UNION ALL SELECT 'wday', wday, answer FROM f
  UNION ALL SELECT 'month', month, answer FROM f
  UNION ALL SELECT 'retry', retry, answer FROM f
  UNION ALL SELECT 'user_lvl',
         CASE WHEN user_lvl IS NOT NULL THEN 1 + len(list_filter(edges[2:5], lambda x: x < f.user_lvl)) END,
         answer FROM f, e)
SELECT feature, value::INT AS value, count(*)::BIGINT AS n_rows, avg(answer::DOUBLE) AS mean_answer
FROM l WHERE value IS NOT NULL GROUP BY feature, value
"""

MEMORY_FEATURES_SQL = """
WITH c AS (SELECT *, 'train' AS split FROM attempts UNION ALL SELECT *, 'test' AS split FROM test_attempts),
o AS (
  SELECT *,
    coalesce(sum(CASE WHEN answer IN (0, 1) THEN 1 ELSE 0 END) OVER wu, 0) AS prior_n,
    coalesce(sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END) OVER wu, 0) AS prior_correct,
    CASE WHEN tag IS NOT NULL THEN coalesce(sum(CASE WHEN answer IN (0, 1) THEN 1 ELSE 0 END) OVER wt, 0) END
      AS prior_tag_n,
    CASE WHEN tag IS NOT NULL THEN coalesce(sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END) OVER wt, 0) END
      AS prior_tag_correct
  FROM c
  WINDOW wu AS (PARTITION BY split, user_id ORDER BY ts ASC NULLS LAST, row_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         wt AS (PARTITION BY split, user_id, tag ORDER BY ts ASC NULLS LAST, row_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT split, row_id, user_id, prior_n::BIGINT AS prior_n, prior_correct::BIGINT AS prior_correct,
       CASE WHEN prior_n > 0 THEN prior_correct / prior_n END AS prior_rate,
       prior_tag_n::BIGINT AS prior_tag_n, prior_tag_correct::BIGINT AS prior_tag_correct,
       CASE WHEN prior_tag_n > 0 THEN prior_tag_correct / prior_tag_n END AS prior_tag_rate
FROM o
"""

HOLDOUT_FEATURE_ROWS_SQL = """
WITH o AS (
  SELECT *,
    coalesce(sum(CASE WHEN answer IN (0, 1) THEN 1 ELSE 0 END) OVER wu, 0) AS prior_n,
    coalesce(sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END) OVER wu, 0) AS prior_correct,
    CASE WHEN tag IS NOT NULL THEN coalesce(sum(CASE WHEN answer IN (0, 1) THEN 1 ELSE 0 END) OVER wt, 0) END
      AS prior_tag_n,
    CASE WHEN tag IS NOT NULL THEN coalesce(sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END) OVER wt, 0) END
      AS prior_tag_correct,
    coalesce((epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id ORDER BY ts ASC NULLS LAST, row_id)))
             / 1e6, 0) AS elapsed
  FROM test_attempts
  WINDOW wu AS (PARTITION BY user_id ORDER BY ts ASC NULLS LAST, row_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         wt AS (PARTITION BY user_id, tag ORDER BY ts ASC NULLS LAST, row_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
i AS (SELECT item_id, sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS item_rate
      FROM attempts WHERE answer IS DISTINCT FROM -1 AND item_id IS NOT NULL GROUP BY item_id)
SELECT o.row_id, o.user_id, o.item_id, o.tag, prior_n::BIGINT AS prior_n, prior_correct::BIGINT AS prior_correct,
       CASE WHEN prior_n > 0 THEN prior_correct / prior_n END AS prior_rate,
       prior_tag_n::BIGINT AS prior_tag_n,
       CASE WHEN prior_tag_n > 0 THEN prior_tag_correct / prior_tag_n END AS prior_tag_rate,
       elapsed, i.item_rate
FROM o LEFT JOIN i ON o.item_id = i.item_id WHERE o.answer = -1
"""

_GAPS = """
  SELECT *, coalesce((epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id
                      ORDER BY ts ASC NULLS LAST, row_id))) / 1e6, 0) AS time
  FROM {rows}
"""

TIME_FEATURES_SQL = """
WITH e AS (""" + _GAPS.format(rows="attempts") + """),
q AS (SELECT quantile_cont(time, [0.0, 0.25, 0.5, 0.75, 1.0]) AS edges FROM e WHERE time > 5)
SELECT row_id, time,
       (CASE WHEN time <= 5 THEN 0 ELSE 1 + len(list_filter(edges[2:4], lambda x: x < e.time)) END)::INT
         AS time_class
FROM e, q
"""

_LEVELS = """
u AS (SELECT user_id, sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS user_lvl
      FROM r GROUP BY user_id),
s AS (SELECT test_id, sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS sr
      FROM r WHERE test_id IS NOT NULL GROUP BY test_id),
se AS (SELECT quantile_cont(sr, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS edges FROM s),
c AS (SELECT test_id, (1 + len(list_filter(edges[2:5], lambda x: x < s.sr)))::INT AS test_lvl_cat FROM s, se)
"""

LEVEL_FEATURES_SQL = """
WITH r AS (SELECT * FROM attempts WHERE answer IS DISTINCT FROM -1),
""" + _LEVELS + """
SELECT r.row_id, u.user_lvl, c.test_lvl_cat
FROM r JOIN u ON r.user_id = u.user_id LEFT JOIN c ON r.test_id = c.test_id
"""

BUILD_FEATURE_TABLE_SQL = """
WITH r AS (SELECT * FROM attempts WHERE answer IS DISTINCT FROM -1),
t AS (""" + _GAPS.format(rows="r") + """),
tq AS (SELECT quantile_cont(time, [0.0, 0.25, 0.5, 0.75, 1.0]) AS edges FROM t WHERE time > 5),
tc AS (SELECT row_id, time,
              (CASE WHEN time <= 5 THEN 0 ELSE 1 + len(list_filter(edges[2:4], lambda x: x < t.time)) END)::INT
                AS time_class
       FROM t, tq),
""" + _LEVELS + """,
rt AS (SELECT row_id,
              CASE WHEN item_id IS NULL THEN NULL
                   WHEN row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts ASC NULLS LAST, row_id) > 1
                   THEN 1 ELSE 0 END::INT AS retry
       FROM r)
SELECT r.row_id, r.user_id, r.item_id, r.test_id, r.answer, r.ts, r.tag, tc.time, tc.time_class,
       u.user_lvl, c.test_lvl_cat, (isodow(r.ts) - 1)::INT AS wday, month(r.ts)::INT AS month, rt.retry
FROM r JOIN tc ON r.row_id = tc.row_id JOIN u ON r.user_id = u.user_id
     LEFT JOIN c ON r.test_id = c.test_id JOIN rt ON r.row_id = rt.row_id
"""


def user_sequence_segments(spark: SparkSession, base_dir: str, segment_length: int = 500) -> DataFrame:
    """Both logs as per-learner sequences of items, tags and answers, in bounded segments."""
    segments = sequence.sequence_segments(combined_log(spark, base_dir), keys=("split", "user_id"),
                                          segment_length=segment_length)
    return segments.select("split", "user_id", "segment", "first_seq", "n", "items", "tags", "answers")


USER_SEQUENCE_SEGMENTS_SQL = """
WITH c AS (SELECT *, 'train' AS split FROM attempts UNION ALL SELECT *, 'test' AS split FROM test_attempts),
o AS (SELECT *, row_number() OVER (PARTITION BY split, user_id ORDER BY ts ASC NULLS LAST, row_id) AS seq FROM c)
SELECT split, user_id, (seq - 1) // 500 AS segment, min(seq) AS first_seq, count(*)::BIGINT AS n,
       list(item_id ORDER BY seq) AS items, list(tag ORDER BY seq) AS tags, list(answer ORDER BY seq) AS answers
FROM o GROUP BY split, user_id, (seq - 1) // 500
"""

FEATURE_TIME_QUARTILES_SQL = """
WITH t AS (SELECT time FROM feature_rows WHERE time > 5),
e AS (SELECT quantile_cont(time, [0.0, 0.25, 0.5, 0.75, 1.0]) AS edges FROM t)
SELECT b.range::INT AS bin, edges[b.range] AS lo, edges[b.range + 1] AS hi,
       (SELECT count(*) FROM t WHERE 1 + len(list_filter(edges[2:4], lambda q: q < t.time)) = b.range)::BIGINT AS n_rows
FROM e, range(1, 5) b
"""
