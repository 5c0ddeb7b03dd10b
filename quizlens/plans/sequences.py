"""Do learners improve as they go?  Jobs over each learner's ordered history.

Learning curves, rolling rates, gaps between attempts and what they say
about answer rates, plus the positional selections used to pick learners
for plotting (most active, median by count or by rate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.functions.columns import drop_hidden
from quizlens.operators import quantiles, ranking, sequence, stats, trend
from quizlens.operators.ordered import log_positions, ordered_prefix
from quizlens.plans import activity
from quizlens.session import new_job_folder
from quizlens.sources.store import store
from quizlens.sources.tables import read_table

ROLLING_WINDOWS = (70, 100, 120)


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "attempts")


def running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempt number and running correct answers of every row."""
    return sequence.running_totals(_log(spark, base_dir)).select(
        "row_id", "user_id", "seq", "cum_correct")


def learning_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative answer rate after every attempt of every learner."""
    return sequence.cumulative_rate(_log(spark, base_dir)).select(
        "row_id", "user_id", "seq", "cum_correct", "cum_rate")


def rolling_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer rate over each learner's last 70, 100 and 120 attempts."""
    rolled = sequence.rolling_rate(_log(spark, base_dir), ROLLING_WINDOWS)
    return rolled.select("row_id", "user_id", "seq", *[f"rate_{w}" for w in ROLLING_WINDOWS])


def user_history(spark: SparkSession, base_dir: str, user: int = 1) -> DataFrame:
    """One learner's attempts in time order, numbered (default: the shared account)."""
    rows = _log(spark, base_dir).filter(F.col("user_id") == user)
    numbered = ordered_prefix(rows, ["user_id"])
    return numbered.select("seq", "row_id", "item_id", "test_id", "answer", "ts", "tag")


def order_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log in (learner, time, input) order with each row's global position."""
    positioned = log_positions(_log(spark, base_dir))
    return positioned.select("position", "row_id", "user_id", "item_id", "test_id", "answer", "ts", "tag")


def elapsed_seconds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds since the learner's previous attempt, for every row."""
    return sequence.elapsed_seconds(_log(spark, base_dir)).select("row_id", "user_id", "ts", "elapsed")


def _elapsed_points(log: DataFrame, min_support: int, bucket_seconds: float | None = None) -> DataFrame:
    gaps = drop_hidden(sequence.elapsed_seconds(log))
    if bucket_seconds:
        # Coarser points: each gap falls to the start of its bucket.
        gaps = gaps.withColumn("elapsed", F.floor(F.col("elapsed") / bucket_seconds) * float(bucket_seconds))
    return (gaps.groupBy("elapsed")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 (F.sum(F.when(F.col("answer") == 1, 1).otherwise(0)).cast("double")
                  / F.count(F.lit(1))).alias("answer_rate"))
            .filter(F.col("n_rows") > min_support))


def rate_by_elapsed(spark: SparkSession, base_dir: str, min_support: int = 100,
                    bucket_seconds: float | None = None) -> DataFrame:
    """Answer rate per exact gap before an attempt, for gaps seen more than ``min_support`` times.

    With ``bucket_seconds``, gaps are grouped into buckets of that width first
    (useful when times carry sub-second precision and exact gaps rarely repeat).
    """
    return _elapsed_points(_log(spark, base_dir), min_support, bucket_seconds)


def elapsed_trend(spark: SparkSession, base_dir: str, min_support: int = 100,
                  bucket_seconds: float | None = None) -> DataFrame:
    """Linear trend of answer rate on the gap, without the largest well-supported gap."""
    points = _elapsed_points(_log(spark, base_dir), min_support, bucket_seconds)
    largest = points.agg(F.max("elapsed").alias("_top"))
    kept = points.crossJoin(F.broadcast(largest)).filter(F.col("elapsed") < F.col("_top"))
    return trend.linear_fit(kept, "elapsed", "answer_rate").select("n", "slope", "intercept", "r2")


def plot_trend_bands(spark: SparkSession, base_dir: str, min_support: int = 100) -> DataFrame:
    """Fitted lines with 95% bands of answer rate on gap, attempt count and count-bin midpoint.

    The gaps are those seen more than ``min_support`` times, without the largest.
    """
    gaps = _elapsed_points(_log(spark, base_dir), min_support)
    largest = gaps.agg(F.max("elapsed").alias("_top"))
    parts = [("elapsed", gaps.crossJoin(F.broadcast(largest)).filter(F.col("elapsed") < F.col("_top")), "elapsed", "answer_rate"),
             ("attempt_count", activity.rate_by_attempt_count(spark, base_dir), "n_attempts", "mean_rate"),
             ("count_bin", activity.rate_by_count_bins(spark, base_dir), "mid", "mean_rate")]
    points = [rows.select(F.lit(subject).alias("subject"), F.col(x).cast("double").alias("x"), F.col(y).alias("y"))
              for subject, rows, x, y in parts]
    return trend.confidence_band(points[0].unionByName(points[1]).unionByName(points[2]), "x", "y", groups=["subject"])


def gap_quartile_bins(spark: SparkSession, base_dir: str, threshold: float = 5.0) -> DataFrame:
    """Quartile classes of gaps longer than ``threshold`` seconds with counts and answer rates.

    The rows are first counted per distinct gap (one aggregation over the
    log); edges and bins are then computed on that much smaller table,
    since a row's class depends only on its gap.
    """
    gaps = drop_hidden(sequence.elapsed_seconds(_log(spark, base_dir))).filter(
        F.col("elapsed") > threshold)
    per_gap = gaps.groupBy("elapsed").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.when(F.col("answer") == 1, 1).otherwise(0)).alias("_c"))
    edges = quantiles.quantile_edges(per_gap, "elapsed", 4, weight="_n")
    binned = (per_gap.crossJoin(F.broadcast(edges))
              .withColumn("bin", quantiles.right_closed_bin(F.col("elapsed"), F.col("edges"))))
    agg = binned.groupBy("bin").agg(
        F.sum("_n").alias("n_rows"), (F.sum("_c").cast("double") / F.sum("_n")).alias("answer_rate"))
    return (quantiles.bin_spine(edges, 4).join(agg, ["bin"], "left")
            .select("bin", "lo", "hi", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
                    "answer_rate"))


def approx_gap_quartiles(spark: SparkSession, base_dir: str, threshold: float = 5.0) -> DataFrame:
    """Approximate quartiles of gaps longer than ``threshold`` seconds (one sketch pass)."""
    gaps = sequence.elapsed_seconds(_log(spark, base_dir)).filter(F.col("elapsed") > threshold)
    probs = [0.25, 0.5, 0.75]
    sketch = gaps.agg(F.percentile_approx("elapsed", probs, 100000).alias("_q"))
    return sketch.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("value"))).alias("_z")
    ).select(F.col("_z.p").alias("p"), F.col("_z.value").cast("double").alias("value"))


def top_active_users(spark: SparkSession, base_dir: str, k: int = 9) -> DataFrame:
    """The ``k`` learners with the most attempts."""
    users = stats.user_stats(_log(spark, base_dir))
    return ranking.top_k(users, "n_attempts", k).select("rank", "user_id", "n_attempts")


def _stored_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The learner summary, stored once because the positional selections read it several times."""
    return store(spark, stats.user_stats(_log(spark, base_dir)), "learner_summary", new_job_folder(spark, "learner_summary"))


def median_users_by_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten learners around the median attempt count."""
    return ranking.position_band(_stored_users(spark, base_dir), "n_attempts").select(
        "position", "user_id", "n_attempts", "answer_rate")


def median_users_by_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten learners around the median answer rate."""
    return ranking.position_band(_stored_users(spark, base_dir), "answer_rate").select(
        "position", "user_id", "n_attempts", "answer_rate")


def median_cohort_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learning curves of the ten median-count and the ten median-rate learners."""
    log, users = _log(spark, base_dir), _stored_users(spark, base_dir)
    chosen = (ranking.position_band(users, "n_attempts").select(F.lit("by_count").alias("cohort"), "user_id")
              .unionByName(ranking.position_band(users, "answer_rate")
                           .select(F.lit("by_rate").alias("cohort"), "user_id")))
    # At most twenty learners: a proven-small broadcast.
    return sequence.cohort_curves(log, chosen).select("cohort", "user_id", "row_id", "seq", "cum_rate")


def top_user_rolling_curves(spark: SparkSession, base_dir: str, k: int = 9) -> DataFrame:
    """Cumulative and rolling curves of the ``k`` most active learners."""
    log = _log(spark, base_dir)
    top = ranking.top_k(stats.user_stats(log), "n_attempts", k).select("rank", "user_id")
    rows = log.join(F.broadcast(top.select("user_id")), ["user_id"], "left_semi")
    rolled = sequence.rolling_rate(rows, ROLLING_WINDOWS)
    return (rolled.join(F.broadcast(top), ["user_id"], "inner")
            .select("rank", "user_id", "row_id", "seq", "cum_rate",
                    *[f"rate_{w}" for w in ROLLING_WINDOWS]))


# Reference SQL: the same results with plain window functions.
_ORDERED = """
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts ASC NULLS LAST, row_id) AS seq
  FROM attempts WHERE answer IS DISTINCT FROM -1
"""

RUNNING_TOTALS_SQL = """
SELECT row_id, user_id,
       row_number() OVER w AS seq,
       sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END) OVER w AS cum_correct
FROM attempts WHERE answer IS DISTINCT FROM -1
WINDOW w AS (PARTITION BY user_id ORDER BY ts ASC NULLS LAST, row_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

LEARNING_CURVES_SQL = """
SELECT row_id, user_id, row_number() OVER w AS seq,
       sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END) OVER w AS cum_correct,
       (sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END) OVER w)::DOUBLE / row_number() OVER w AS cum_rate
FROM attempts WHERE answer IS DISTINCT FROM -1
WINDOW w AS (PARTITION BY user_id ORDER BY ts ASC NULLS LAST, row_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ROLLING_RATE_SQL = """
WITH o AS (""" + _ORDERED + """)
SELECT row_id, user_id, seq,
  CASE WHEN seq >= 70 AND count(answer) OVER w70 = 70
       THEN sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END) OVER w70 / 70.0 END AS rate_70,
  CASE WHEN seq >= 100 AND count(answer) OVER w100 = 100
       THEN sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END) OVER w100 / 100.0 END AS rate_100,
  CASE WHEN seq >= 120 AND count(answer) OVER w120 = 120
       THEN sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END) OVER w120 / 120.0 END AS rate_120
FROM o
WINDOW w70 AS (PARTITION BY user_id ORDER BY seq ROWS BETWEEN 69 PRECEDING AND CURRENT ROW),
       w100 AS (PARTITION BY user_id ORDER BY seq ROWS BETWEEN 99 PRECEDING AND CURRENT ROW),
       w120 AS (PARTITION BY user_id ORDER BY seq ROWS BETWEEN 119 PRECEDING AND CURRENT ROW)
"""

USER_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY ts ASC NULLS LAST, row_id) AS seq,
       row_id, item_id, test_id, answer, ts, tag
FROM attempts WHERE user_id = 1
"""

ORDER_INTERACTIONS_SQL = """
SELECT row_number() OVER (ORDER BY user_id, ts ASC NULLS LAST, row_id) AS position,
       row_id, user_id, item_id, test_id, answer, ts, tag
FROM attempts
"""

_ELAPSED = """
  SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id
                      ORDER BY ts ASC NULLS LAST, row_id)), 0) / 1e6 AS elapsed
  FROM attempts
"""

ELAPSED_SECONDS_SQL = "SELECT row_id, user_id, ts, elapsed FROM (" + _ELAPSED + ")"

RATE_BY_ELAPSED_SQL = """
SELECT elapsed, count(*)::BIGINT AS n_rows,
       sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS answer_rate
FROM (""" + _ELAPSED + """) WHERE answer IS DISTINCT FROM -1
GROUP BY elapsed HAVING count(*) > 100
"""

PLOT_TREND_BANDS_SQL = """
WITH e AS (""" + RATE_BY_ELAPSED_SQL + """),
p AS (SELECT 'elapsed' AS subject, elapsed::DOUBLE AS x, answer_rate AS y FROM e WHERE elapsed < (SELECT max(elapsed) FROM e)
      UNION ALL SELECT 'attempt_count', n_attempts::DOUBLE, mean_rate FROM (""" + activity.RATE_BY_ATTEMPT_COUNT_SQL + """)
      UNION ALL SELECT 'count_bin', mid::DOUBLE, mean_rate FROM (""" + activity.RATE_BY_COUNT_BINS_SQL + """) WHERE n_counts > 0),
""" + activity.BAND_SQL

ELAPSED_TREND_SQL = """
WITH p AS (
  SELECT elapsed AS x, sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS y
  FROM (""" + _ELAPSED + """) WHERE answer IS DISTINCT FROM -1
  GROUP BY elapsed HAVING count(*) > 100),
k AS (SELECT * FROM p WHERE x < (SELECT max(x) FROM p))
SELECT count(*)::BIGINT AS n,
       CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0
            THEN CASE WHEN regr_syy(y, x) = 0 THEN 1.0 ELSE regr_r2(y, x) END END AS r2
FROM k
"""

GAP_QUARTILE_BINS_SQL = """
WITH g AS (SELECT * FROM (""" + _ELAPSED + """) WHERE answer IS DISTINCT FROM -1 AND elapsed > 5),
e AS (SELECT quantile_cont(elapsed, [0.0, 0.25, 0.5, 0.75, 1.0]) AS edges FROM g),
b AS (SELECT g.*, 1 + len(list_filter(edges[2:4], lambda x: x < g.elapsed)) AS bin FROM g, e),
s AS (SELECT range::INT AS bin FROM range(1, 5))
SELECT s.bin, (SELECT edges[s.bin] FROM e) AS lo, (SELECT edges[s.bin + 1] FROM e) AS hi,
       count(b.row_id)::BIGINT AS n_rows,
       sum(CASE WHEN b.answer = 1 THEN 1 ELSE 0 END)::DOUBLE / nullif(count(b.row_id), 0) AS answer_rate
FROM s LEFT JOIN b ON b.bin = s.bin GROUP BY s.bin
"""

TOP_ACTIVE_USERS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, user_id)::INT AS rank, user_id,
       count(*)::BIGINT AS n_attempts
FROM attempts WHERE answer IS DISTINCT FROM -1 GROUP BY user_id
ORDER BY rank LIMIT 9
"""

_BAND = """
WITH u AS (
  SELECT user_id, count(*)::BIGINT AS n_attempts,
         sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS answer_rate
  FROM attempts WHERE answer IS DISTINCT FROM -1 GROUP BY user_id),
r AS (SELECT *, row_number() OVER (ORDER BY {col}, user_id) - 1 AS position,
             count(*) OVER () AS n FROM u)
SELECT position::BIGINT AS position, user_id, n_attempts, answer_rate FROM r
WHERE position BETWEEN greatest(n // 2 - 5, 0) AND least(n // 2 + 4, n - 1)
"""

MEDIAN_USERS_BY_COUNT_SQL = _BAND.format(col="n_attempts")
MEDIAN_USERS_BY_RATE_SQL = _BAND.format(col="answer_rate")

_USERS = """
lab AS (SELECT * FROM attempts WHERE answer IS DISTINCT FROM -1),
u AS (SELECT user_id, count(*) AS n, sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS r
      FROM lab GROUP BY user_id),
curve AS (
  SELECT row_id, user_id, row_number() OVER w AS seq,
         (sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END) OVER w)::DOUBLE / row_number() OVER w AS cum_rate,
         count(answer) OVER w70 AS k70, sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END) OVER w70 AS c70,
         count(answer) OVER w100 AS k100, sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END) OVER w100 AS c100,
         count(answer) OVER w120 AS k120, sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END) OVER w120 AS c120
  FROM lab
  WINDOW w AS (PARTITION BY user_id ORDER BY ts ASC NULLS LAST, row_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w70 AS (PARTITION BY user_id ORDER BY ts ASC NULLS LAST, row_id ROWS BETWEEN 69 PRECEDING AND CURRENT ROW),
         w100 AS (PARTITION BY user_id ORDER BY ts ASC NULLS LAST, row_id ROWS BETWEEN 99 PRECEDING AND CURRENT ROW),
         w120 AS (PARTITION BY user_id ORDER BY ts ASC NULLS LAST, row_id ROWS BETWEEN 119 PRECEDING AND CURRENT ROW))
"""

MEDIAN_COHORT_CURVES_SQL = """
WITH """ + _USERS + """,
bc AS (SELECT user_id, row_number() OVER (ORDER BY n, user_id) - 1 AS p, count(*) OVER () AS cnt FROM u),
br AS (SELECT user_id, row_number() OVER (ORDER BY r, user_id) - 1 AS p, count(*) OVER () AS cnt FROM u),
ch AS (SELECT 'by_count' AS cohort, user_id FROM bc
         WHERE p BETWEEN greatest(cnt // 2 - 5, 0) AND least(cnt // 2 + 4, cnt - 1)
       UNION ALL SELECT 'by_rate', user_id FROM br
         WHERE p BETWEEN greatest(cnt // 2 - 5, 0) AND least(cnt // 2 + 4, cnt - 1))
SELECT ch.cohort, c.user_id, c.row_id, c.seq, c.cum_rate FROM curve c JOIN ch ON c.user_id = ch.user_id
"""

TOP_USER_ROLLING_CURVES_SQL = """
WITH """ + _USERS + """,
top AS (SELECT user_id, row_number() OVER (ORDER BY n DESC, user_id)::INT AS rank FROM u
        ORDER BY rank LIMIT 9)
SELECT top.rank, c.user_id, c.row_id, c.seq, c.cum_rate,
       CASE WHEN c.seq >= 70 AND c.k70 = 70 THEN c.c70 / 70.0 END AS rate_70,
       CASE WHEN c.seq >= 100 AND c.k100 = 100 THEN c.c100 / 100.0 END AS rate_100,
       CASE WHEN c.seq >= 120 AND c.k120 = 120 THEN c.c120 / 120.0 END AS rate_120
FROM curve c JOIN top ON c.user_id = top.user_id
"""


def skill_learning_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Do learners get better at a skill with practice?  Answer rate by attempt number within each tag.

    For every tag and k = 1, 2, ...: how many learners made a k-th attempt at
    the tag (in user order, hidden rows left out, NULL tags left out) and
    the share of those k-th attempts that were correct (NULL answers wrong).
    The attempt number comes from the chunked running count per (learner,
    tag), and the curve is one aggregation over (tag, k).
    """
    rows = drop_hidden(_log(spark, base_dir)).filter(F.col("tag").isNotNull())
    numbered = ordered_prefix(rows, ["user_id", "tag"])
    return (numbered.groupBy("tag", F.col("seq").alias("attempt_no"))
            .agg(F.count(F.lit(1)).alias("n_learners"),
                 (F.sum(F.when(F.col("answer") == 1, 1).otherwise(0)).cast("double")
                  / F.count(F.lit(1))).alias("answer_rate")))


SKILL_LEARNING_CURVES_SQL = """
WITH o AS (
  SELECT tag, answer,
         row_number() OVER (PARTITION BY user_id, tag ORDER BY ts ASC NULLS LAST, row_id) AS attempt_no
  FROM attempts WHERE answer IS DISTINCT FROM -1 AND tag IS NOT NULL)
SELECT tag, attempt_no, count(*)::BIGINT AS n_learners,
       sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS answer_rate
FROM o GROUP BY tag, attempt_no
"""


def sheet_sittings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sittings of the training log: who worked through which sheet when, with what result, and for the how-manieth time."""
    return sequence.sittings(read_table(spark, base_dir, "attempts"))


SHEET_SITTINGS_SQL = """
WITH rows AS (SELECT min(row_id) AS row_id, user_id, item_id, test_id, answer, ts, tag FROM attempts
              WHERE ts IS NOT NULL AND test_id IS NOT NULL AND answer IS DISTINCT FROM -1
              GROUP BY user_id, item_id, test_id, answer, ts, tag),
marked AS (SELECT *, CASE WHEN lag(test_id) OVER w = test_id AND epoch_us(ts) - epoch_us(lag(ts) OVER w) <= 3600000000 THEN 0 ELSE 1 END AS opens
           FROM rows WINDOW w AS (PARTITION BY user_id ORDER BY ts, row_id)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts, row_id ROWS UNBOUNDED PRECEDING)::BIGINT AS sitting FROM marked),
found AS (SELECT user_id, sitting, max(test_id) AS test_id, min(ts) AS started_at, max(ts) AS ended_at, count(*)::BIGINT AS n_attempts,
                 count(DISTINCT item_id)::BIGINT AS n_items, sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END) / count(*) AS answer_rate
          FROM numbered GROUP BY user_id, sitting)
SELECT *, row_number() OVER (PARTITION BY user_id, test_id ORDER BY sitting)::BIGINT AS take FROM found
"""
