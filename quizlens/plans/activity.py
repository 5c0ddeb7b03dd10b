"""Does more practice go with a higher answer rate?

Jobs over the per-learner summary (attempts and answer rate of every
learner): activity cohorts, equal-frequency deciles of attempt counts,
histograms and densities of rates, correlation and trend lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.operators import binning, quantiles, stats, trend
from quizlens.sources.tables import read_table


def _users(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.user_stats(read_table(spark, base_dir, "attempts"))


def cohort_by_mean(summary: DataFrame, col: str = "n_attempts") -> DataFrame:
    """Cohort 'high' when ``col`` is at least its mean over all keys, else 'low'."""
    threshold = summary.agg(F.avg(col).alias("_t"))
    return (summary.crossJoin(F.broadcast(threshold))
            .withColumn("cohort", F.when(F.col(col) >= F.col("_t"), "high").otherwise("low"))
            .drop("_t"))


def cohort_by_quartiles(summary: DataFrame, col: str = "n_attempts") -> DataFrame:
    """'low' below the first quartile, 'high' above the third, 'mid' between (inclusive)."""
    q = quantiles.exact_quantiles(summary, col, [0.25, 0.75], out="_q")
    return (summary.crossJoin(F.broadcast(q))
            .withColumn("cohort",
                        F.when(F.col(col) < F.col("_q")[0], "low")
                        .when(F.col(col) > F.col("_q")[1], "high")
                        .otherwise("mid"))
            .drop("_q"))


def user_cohort_by_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learners split at the mean number of attempts."""
    return cohort_by_mean(_users(spark, base_dir)).select(
        "user_id", "n_attempts", "answer_rate", "cohort")


def user_cohort_by_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learners split at the quartiles of attempt counts."""
    return cohort_by_quartiles(_users(spark, base_dir)).select(
        "user_id", "n_attempts", "answer_rate", "cohort")


def attempt_count_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-frequency decile of each learner's attempt count, with its bounds."""
    users = _users(spark, base_dir)
    return quantiles.quantile_bins(users, "n_attempts", 10).select(
        "user_id", "n_attempts", "bin", "lo", "hi")


def decile_means(users: DataFrame, x: str = "n_attempts", y: str = "answer_rate",
                 q: int = 10) -> DataFrame:
    """Per equal-frequency bin of ``x``: bounds, member count and mean ``y`` (all bins)."""
    edges = quantiles.quantile_edges(users, x, q)
    binned = (users.crossJoin(F.broadcast(edges))
              .withColumn("bin", quantiles.right_closed_bin(F.col(x).cast("double"), F.col("edges"))))
    agg = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n_users"), F.avg(y).alias("mean_rate"))
    spine = quantiles.bin_spine(edges, q)
    return (spine.join(agg, ["bin"], "left")
            .select("bin", "lo", "hi",
                    F.coalesce(F.col("n_users"), F.lit(0)).cast("long").alias("n_users"),
                    "mean_rate"))


def rate_by_activity_decile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean learner answer rate per decile of attempt counts."""
    return decile_means(_users(spark, base_dir))


def rate_by_count(users: DataFrame) -> DataFrame:
    """Learners and their mean rate for each distinct attempt count."""
    return users.groupBy("n_attempts").agg(
        F.count(F.lit(1)).alias("n_users"), F.avg("answer_rate").alias("mean_rate"))


def rate_by_attempt_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean learner answer rate for each distinct number of attempts."""
    return rate_by_count(_users(spark, base_dir))


def rate_by_count_bins(spark: SparkSession, base_dir: str, bins: int = 300) -> DataFrame:
    """The rate-by-count curve coarsened into integer bins with midpoints."""
    points = rate_by_count(_users(spark, base_dir))
    return binning.integer_count_bins(points, "n_attempts", "mean_rate", bins)


def attempts_per_user_histogram(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    """Attempts per learner in equal-width bins, with the mean."""
    hist = binning.histogram(_users(spark, base_dir), "n_attempts", bins, count_col="n_users")
    return hist.select("bin", "lo", "hi", "n_users", F.col("mean").alias("mean_attempts"))


ENTITY_HISTOGRAM_BINS = {"user": 30, "item": 20, "test": 20}


def entity_rate_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer-rate histograms across learners (30 bins), items (20) and sheets (20)."""
    log = read_table(spark, base_dir, "attempts")
    stacked = stats.stacked_entity_stats(
        log, {"user": "user_id", "item": "item_id", "test": "test_id"})
    bins = F.when(F.col("entity") == "user", F.lit(ENTITY_HISTOGRAM_BINS["user"])) \
            .when(F.col("entity") == "item", F.lit(ENTITY_HISTOGRAM_BINS["item"])) \
            .otherwise(F.lit(ENTITY_HISTOGRAM_BINS["test"]))
    hist = binning.histogram(stacked, "answer_rate", bins, groups=["entity"], count_col="n_keys")
    return hist.select("entity", "bin", "lo", "hi", "n_keys", F.col("mean").alias("mean_rate"))


def _split_members(log: DataFrame) -> DataFrame:
    users = stats.user_stats(log)
    tags = stats.tag_stats(log)
    by_mean = cohort_by_mean(users).select(F.lit("user_mean").alias("split"), "cohort", "answer_rate")
    by_quart = cohort_by_quartiles(users).select(
        F.lit("user_quartile").alias("split"), "cohort", "answer_rate")
    tag_mean = cohort_by_mean(tags).select(F.lit("tag_mean").alias("split"), "cohort", "answer_rate")
    return by_mean.unionByName(by_quart).unionByName(tag_mean)


def cohort_rate_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Density histograms of answer rates per activity cohort, each on its own range."""
    members = _split_members(read_table(spark, base_dir, "attempts"))
    bins = F.when(F.col("split") == "tag_mean", F.lit(15)).otherwise(F.lit(20))
    dens = binning.density_histogram(members, "answer_rate", bins, groups=["split", "cohort"])
    return dens.select("split", "cohort", "bin", "lo", "hi", "n_members", "density")


def decile_rate_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learner answer rates per attempt-count decile on shared, automatically sized bins."""
    users = _users(spark, base_dir)
    deciled = quantiles.quantile_bins(users, "n_attempts", 10, out="decile")
    hist = binning.grouped_histogram(deciled, "answer_rate", "decile", F.sequence(F.lit(1), F.lit(10)),
                                     bins="auto", count_col="n_users", range_from=users)
    return hist.select("decile", "bin", "lo", "hi", "n_users")


def time_class_histogram(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    """The time-class feature in equal-width bins."""
    features = read_table(spark, base_dir, "feature_rows")
    hist = binning.histogram(features, "time_class", bins, count_col="n_rows")
    return hist.select("bin", "lo", "hi", "n_rows")


def count_rate_points(log: DataFrame) -> DataFrame:
    """Practice-volume points: (subject, x = attempts, y = answer rate) per learner and per tag."""
    users = stats.user_stats(log).select(
        F.lit("user").alias("subject"), F.col("n_attempts").cast("double").alias("x"),
        F.col("answer_rate").alias("y"))
    tags = stats.tag_stats(log).select(
        F.lit("tag").alias("subject"), F.col("n_attempts").cast("double").alias("x"),
        F.col("answer_rate").alias("y"))
    return users.unionByName(tags)


def count_rate_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of attempt count and answer rate, across learners and tags."""
    points = count_rate_points(read_table(spark, base_dir, "attempts"))
    return trend.correlation(points, "x", "y", groups=["subject"]).select("subject", "n", "r")


def count_rate_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares lines of answer rate on practice volume."""
    log = read_table(spark, base_dir, "attempts")
    points = count_rate_points(log)
    by_count = rate_by_count(stats.user_stats(log)).select(
        F.lit("attempt_count").alias("subject"), F.col("n_attempts").cast("double").alias("x"),
        F.col("mean_rate").alias("y"))
    fits = trend.linear_fit(points.unionByName(by_count), "x", "y", groups=["subject"])
    return fits.select("subject", "n", "slope", "intercept", "r2")


def count_bin_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of answer rate on the midpoints of the non-empty attempt-count bins."""
    points = rate_by_count_bins(spark, base_dir).select(F.col("mid").cast("double").alias("x"), F.col("mean_rate").alias("y"))
    return trend.linear_fit(points, "x", "y").select("n", "slope", "intercept", "r2")


def trend_band(spark: SparkSession, base_dir: str, points_on_grid: int = 100) -> DataFrame:
    """Fitted line with a 95% confidence band on a grid, for learners and tags."""
    points = count_rate_points(read_table(spark, base_dir, "attempts"))
    return trend.confidence_band(points, "x", "y", groups=["subject"], grid=points_on_grid)


def activity_rate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation, trend line and decile means of rate on attempts in one row."""
    users = _users(spark, base_dir)
    pts = users.select(F.col("n_attempts").cast("double").alias("x"), F.col("answer_rate").alias("y"))
    fit = trend.linear_fit(pts, "x", "y")
    corr = trend.correlation(pts, "x", "y")
    deciles = decile_means(users).agg(
        F.sort_array(F.collect_list(F.struct("bin", "mean_rate"))).alias("_d"))
    return (corr.select(F.col("n").alias("n_users"), "r")
            .crossJoin(fit.select("slope", "intercept"))
            .crossJoin(deciles)
            .select("n_users", "r", "slope", "intercept",
                    F.transform("_d", lambda s: s["mean_rate"]).alias("decile_means")))


USER_COHORT_BY_MEAN_SQL = """
WITH u AS (
  SELECT user_id, count(*)::BIGINT AS n_attempts,
         sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS answer_rate
  FROM attempts WHERE answer IS DISTINCT FROM -1 GROUP BY user_id)
SELECT user_id, n_attempts, answer_rate,
       CASE WHEN n_attempts >= (SELECT avg(n_attempts) FROM u) THEN 'high' ELSE 'low' END AS cohort
FROM u
"""

USER_COHORT_BY_QUARTILES_SQL = """
WITH u AS (
  SELECT user_id, count(*)::BIGINT AS n_attempts,
         sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS answer_rate
  FROM attempts WHERE answer IS DISTINCT FROM -1 GROUP BY user_id),
q AS (SELECT quantile_cont(n_attempts, 0.25) AS q25, quantile_cont(n_attempts, 0.75) AS q75 FROM u)
SELECT user_id, n_attempts, answer_rate,
       CASE WHEN n_attempts < q25 THEN 'low' WHEN n_attempts > q75 THEN 'high' ELSE 'mid' END AS cohort
FROM u, q
"""

_USERS_CTE = """
WITH u AS (
  SELECT user_id, count(*)::BIGINT AS n_attempts,
         sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS answer_rate
  FROM attempts WHERE answer IS DISTINCT FROM -1 GROUP BY user_id),
e AS (SELECT quantile_cont(n_attempts, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS edges FROM u),
b AS (
  SELECT u.*, edges,
         1 + len(list_filter(edges[2:10], lambda x: x < u.n_attempts)) AS bin
  FROM u, e)
"""

ATTEMPT_COUNT_DECILES_SQL = _USERS_CTE + """
SELECT user_id, n_attempts, bin::INT AS bin, edges[bin] AS lo, edges[bin + 1] AS hi FROM b
"""

RATE_BY_ACTIVITY_DECILE_SQL = _USERS_CTE + """
, s AS (SELECT range::INT AS bin FROM range(1, 11))
SELECT s.bin, (SELECT edges[s.bin] FROM e) AS lo, (SELECT edges[s.bin + 1] FROM e) AS hi,
       count(b.user_id)::BIGINT AS n_users, avg(b.answer_rate) AS mean_rate
FROM s LEFT JOIN b ON b.bin = s.bin GROUP BY s.bin
"""

RATE_BY_ATTEMPT_COUNT_SQL = """
WITH u AS (
  SELECT user_id, count(*)::BIGINT AS n_attempts,
         sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS answer_rate
  FROM attempts WHERE answer IS DISTINCT FROM -1 GROUP BY user_id)
SELECT n_attempts, count(*)::BIGINT AS n_users, avg(answer_rate) AS mean_rate FROM u GROUP BY n_attempts
"""

RATE_BY_COUNT_BINS_SQL = """
WITH u AS (
  SELECT user_id, count(*)::BIGINT AS n_attempts,
         sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS answer_rate
  FROM attempts WHERE answer IS DISTINCT FROM -1 GROUP BY user_id),
c AS (SELECT n_attempts AS c, avg(answer_rate) AS m FROM u GROUP BY n_attempts),
r AS (SELECT max(c) - min(c) AS r FROM c),
s AS (SELECT range AS bin, ((range - 1) * r) // 300 AS lo, (range * r) // 300 AS hi FROM range(1, 300), r)
SELECT s.bin::INT AS bin, s.lo::BIGINT AS lo, s.hi::BIGINT AS hi, ((s.lo + s.hi) // 2)::BIGINT AS mid,
       count(c.c)::BIGINT AS n_counts, avg(c.m) AS mean_rate
FROM s LEFT JOIN c ON c.c > s.lo AND c.c <= s.hi GROUP BY s.bin, s.lo, s.hi
"""

ATTEMPTS_PER_USER_HISTOGRAM_SQL = """
WITH u AS (SELECT user_id, count(*)::DOUBLE AS x FROM attempts
           WHERE answer IS DISTINCT FROM -1 GROUP BY user_id),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS a,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS b, avg(x) AS m FROM u),
s AS (SELECT range::INT AS bin, a + (range - 1) * ((b - a) / 20) AS lo, a + range * ((b - a) / 20) AS hi, m
      FROM range(1, 21), r)
SELECT s.bin, s.lo, s.hi,
       (SELECT count(*) FROM u WHERE u.x >= s.lo AND (u.x < s.hi OR (s.bin = 20)))::BIGINT AS n_users,
       s.m AS mean_attempts
FROM s
"""

TIME_CLASS_HISTOGRAM_SQL = """
WITH f AS (SELECT time_class::DOUBLE AS x FROM feature_rows WHERE time_class IS NOT NULL),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS a,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS b FROM f),
s AS (SELECT range::INT AS bin, a + (range - 1) * ((b - a) / 10) AS lo, a + range * ((b - a) / 10) AS hi
      FROM range(1, 11), r)
SELECT s.bin, s.lo, s.hi,
       (SELECT count(*) FROM f WHERE f.x >= s.lo AND (f.x < s.hi OR s.bin = 10))::BIGINT AS n_rows
FROM s
"""

COUNT_RATE_CORRELATION_SQL = """
WITH p AS (
  SELECT 'user' AS subject, count(*)::DOUBLE AS x,
         sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS y
  FROM attempts WHERE answer IS DISTINCT FROM -1 GROUP BY user_id
  UNION ALL
  SELECT 'tag', count(*)::DOUBLE, sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*)
  FROM attempts WHERE answer IS DISTINCT FROM -1 AND tag IS NOT NULL GROUP BY tag)
SELECT subject, count(*)::BIGINT AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS r
FROM p GROUP BY subject
"""

_RATES = """
lab AS (SELECT * FROM attempts WHERE answer IS DISTINCT FROM -1),
u AS (SELECT user_id, count(*) AS n, sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS x
      FROM lab GROUP BY user_id),
t AS (SELECT tag, count(*) AS n, sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS x
      FROM lab WHERE tag IS NOT NULL GROUP BY tag)
"""

ENTITY_RATE_HISTOGRAMS_SQL = """
WITH """ + _RATES + """,
k AS (
  SELECT 'user' AS entity, x FROM u
  UNION ALL SELECT 'item', sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*)
    FROM lab WHERE item_id IS NOT NULL GROUP BY item_id
  UNION ALL SELECT 'test', sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*)
    FROM lab WHERE test_id IS NOT NULL GROUP BY test_id),
b AS (SELECT entity, CASE WHEN entity = 'user' THEN 30 ELSE 20 END AS nb,
             CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS a,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS b, avg(x) AS m
      FROM k GROUP BY entity),
s AS (SELECT entity, r.range::INT AS bin, nb, a + (r.range - 1) * ((b - a) / nb) AS lo,
             a + r.range * ((b - a) / nb) AS hi, m
      FROM b, range(1, 31) r WHERE r.range <= nb)
SELECT s.entity, s.bin, s.lo, s.hi,
       (SELECT count(*) FROM k WHERE k.entity = s.entity AND k.x >= s.lo AND (k.x < s.hi OR s.bin = s.nb))::BIGINT
         AS n_keys,
       s.m AS mean_rate
FROM s
"""

COHORT_RATE_DENSITY_SQL = """
WITH """ + _RATES + """,
uq AS (SELECT quantile_cont(n, 0.25) AS q25, quantile_cont(n, 0.75) AS q75 FROM u),
m AS (
  SELECT 'user_mean' AS split, CASE WHEN n >= (SELECT avg(n) FROM u) THEN 'high' ELSE 'low' END AS cohort, x FROM u
  UNION ALL SELECT 'user_quartile', CASE WHEN n < q25 THEN 'low' WHEN n > q75 THEN 'high' ELSE 'mid' END, x
    FROM u, uq
  UNION ALL SELECT 'tag_mean', CASE WHEN n >= (SELECT avg(n) FROM t) THEN 'high' ELSE 'low' END, x FROM t),
b AS (SELECT split, cohort, CASE WHEN split = 'tag_mean' THEN 15 ELSE 20 END AS nb, count(*) AS size,
             CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS a,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS b
      FROM m GROUP BY split, cohort),
s AS (SELECT split, cohort, r.range::INT AS bin, nb, size, a + (r.range - 1) * ((b - a) / nb) AS lo,
             a + r.range * ((b - a) / nb) AS hi
      FROM b, range(1, 21) r WHERE r.range <= nb),
c AS (SELECT s.*, (SELECT count(*) FROM m WHERE m.split = s.split AND m.cohort = s.cohort
                     AND m.x >= s.lo AND (m.x < s.hi OR s.bin = s.nb))::BIGINT AS n_members FROM s)
SELECT split, cohort, bin, lo, hi, n_members, n_members / (size * (hi - lo)) AS density FROM c
"""

_FIT = """
SELECT subject, count(*)::BIGINT AS n,
       CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN regr_sxy(y, x) / regr_sxx(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0
            THEN regr_avgy(y, x) - regr_sxy(y, x) / regr_sxx(y, x) * regr_avgx(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0
            THEN CASE WHEN regr_syy(y, x) <= 0 THEN 1.0
                      ELSE regr_sxy(y, x) * regr_sxy(y, x) / (regr_sxx(y, x) * regr_syy(y, x)) END END AS r2
FROM p GROUP BY subject
"""

COUNT_RATE_TRENDS_SQL = """
WITH """ + _RATES + """,
p AS (
  SELECT 'user' AS subject, n::DOUBLE AS x, x AS y FROM u
  UNION ALL SELECT 'tag', n::DOUBLE, x FROM t
  UNION ALL SELECT 'attempt_count', n::DOUBLE, avg(x) FROM u GROUP BY n)
""" + _FIT

COUNT_BIN_TREND_SQL = """
WITH p AS (SELECT mid::DOUBLE AS x, mean_rate AS y FROM (""" + RATE_BY_COUNT_BINS_SQL + """) WHERE n_counts > 0)
SELECT count(*)::BIGINT AS n,
       CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN
         CASE WHEN regr_syy(y, x) <= 0 THEN 1.0 ELSE regr_r2(y, x) END END AS r2
FROM p
"""

# Fitted line and band on a grid over points p(subject, x, y).
BAND_SQL = """
f AS (SELECT subject, count(*) AS n, min(x) AS xmin, max(x) AS xmax, regr_sxx(y, x) AS sxx,
             regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy, regr_avgx(y, x) AS mx, regr_avgy(y, x) AS my
      FROM p GROUP BY subject),
g AS (SELECT f.*, r.range::INT AS j, xmin + r.range * (xmax - xmin) / 99 AS gx FROM f, range(0, 100) r),
v AS (SELECT subject, j, gx AS x,
             CASE WHEN n >= 2 AND sxx > 0 THEN my + sxy / sxx * (gx - mx) END AS fit,
             CASE WHEN n >= 3 AND sxx > 0
                  THEN sqrt(greatest(syy - sxy * sxy / sxx, 0.0) / (n - 2))
                       * sqrt(1.0 / n + pow(gx - mx, 2) / sxx) END AS se
      FROM g)
SELECT subject, j, x, fit, se, fit - 1.96 * se AS lo, fit + 1.96 * se AS hi FROM v
"""

TREND_BAND_SQL = """
WITH """ + _RATES + """,
p AS (SELECT 'user' AS subject, n::DOUBLE AS x, x AS y FROM u UNION ALL SELECT 'tag', n::DOUBLE, x FROM t),
""" + BAND_SQL

DECILE_RATE_HISTOGRAM_SQL = """
WITH """ + _RATES + """,
e AS (SELECT quantile_cont(n, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS edges FROM u),
d AS (SELECT u.*, (1 + len(list_filter(edges[2:10], lambda q: q < u.n)))::INT AS decile FROM u, e),
sh AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS cnt,
              quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM u),
w AS (SELECT *, (hi - lo) / (log2(cnt) + 1) AS sturges, 2.0 * iqr * pow(cnt, -1.0 / 3.0) AS fd FROM sh),
k AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a,
             CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b,
             CASE WHEN hi = lo THEN 1
                  ELSE greatest(1, ceil((hi - lo) / CASE WHEN iqr > 0 THEN least(sturges, fd) ELSE sturges END))
             END::INT AS nb
      FROM w),
s AS (SELECT dd.range::INT AS decile, r.range::INT AS bin, nb, a + (r.range - 1) * ((b - a) / nb) AS lo,
             a + r.range * ((b - a) / nb) AS hi
      FROM k, range(1, 1000) r, range(1, 11) dd WHERE r.range <= nb)
SELECT s.decile, s.bin, s.lo, s.hi,
       (SELECT count(*) FROM d WHERE d.decile = s.decile AND d.x >= s.lo AND (d.x < s.hi OR s.bin = s.nb))::BIGINT
         AS n_users
FROM s
"""

ACTIVITY_RATE_REPORT_SQL = """
WITH """ + _RATES + """,
e AS (SELECT quantile_cont(n, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS edges FROM u),
d AS (SELECT u.*, (1 + len(list_filter(edges[2:10], lambda q: q < u.n)))::INT AS decile FROM u, e),
dm AS (SELECT list(m ORDER BY s.range) AS decile_means
       FROM range(1, 11) s LEFT JOIN (SELECT decile, avg(x) AS m FROM d GROUP BY decile) g ON g.decile = s.range),
f AS (SELECT count(*)::BIGINT AS n_users,
             CASE WHEN count(*) >= 2 AND stddev_samp(n) > 0 AND stddev_samp(x) > 0
                  THEN covar_samp(n, x) / (stddev_samp(n) * stddev_samp(x)) END AS r,
             CASE WHEN count(*) >= 2 AND regr_sxx(x, n) > 0 THEN regr_sxy(x, n) / regr_sxx(x, n) END AS slope,
             CASE WHEN count(*) >= 2 AND regr_sxx(x, n) > 0
                  THEN regr_avgy(x, n) - regr_sxy(x, n) / regr_sxx(x, n) * regr_avgx(x, n) END AS intercept
      FROM u)
SELECT f.n_users, f.r, f.slope, f.intercept, dm.decile_means FROM f, dm
"""
