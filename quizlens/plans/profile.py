"""Profiling jobs over the training log: headline figures, entity summaries, id checks.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame.  The ``*_SQL`` constants state the same results in plain SQL over
tables registered under their names; the test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.functions.columns import order_struct
from quizlens.operators import stats
from quizlens.sources.tables import read_table


def attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "attempts")


def user_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts and answer rate per learner."""
    return stats.user_stats(attempts(spark, base_dir))


def item_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts and answer rate per question."""
    return stats.item_stats(attempts(spark, base_dir))


def sheet_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts and answer rate per test sheet."""
    return stats.sheet_stats(attempts(spark, base_dir))


def tag_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts and answer rate per knowledge tag."""
    return stats.tag_stats(attempts(spark, base_dir))


def user_tag_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skill mastery per learner and tag: attempts, correct answers and rate."""
    return stats.user_tag_stats(attempts(spark, base_dir))


def dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct learners, items, sheets and tags and the overall answer rate."""
    return stats.dataset_profile(attempts(spark, base_dir))


def approx_dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile with sketch-based distinct counts, for a fast look at cluster scale."""
    return stats.approx_dataset_profile(attempts(spark, base_dir))


def describe_entity_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of attempts and rates per entity type."""
    return stats.describe_entity_stats(attempts(spark, base_dir))


def item_id_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """First characters of item codes, to check the code format."""
    return stats.item_id_prefixes(attempts(spark, base_dir))


def id_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose item and sheet codes agree on grade and sheet number."""
    return stats.id_consistency(attempts(spark, base_dir))


def sheet_id_middles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Middle parts of sheet codes."""
    return stats.sheet_id_middles(attempts(spark, base_dir))


NULL_PROFILE_TABLES = ("attempts", "test_attempts", "feature_rows", "model_scores", "attempt_feed")


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of every input table."""
    return stats.null_profile({name: read_table(spark, base_dir, name) for name in NULL_PROFILE_TABLES})


def test_log_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checks of the test log: learners, hidden answers and their placement, labelled rate."""
    log = read_table(spark, base_dir, "test_attempts")
    last = (log.filter(F.col("ts").isNotNull())
            .groupBy("user_id").agg(F.max(order_struct()).alias("_last"))
            .select(F.col("_last.row_id").alias("_last_row_id")))
    hidden = F.col("answer") == -1
    per_user = log.groupBy("user_id").agg(F.sum(F.when(hidden, 1).otherwise(0)).alias("_h"))
    flagged = log.join(last, log["row_id"] == last["_last_row_id"], "left")
    main = flagged.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.coalesce(F.sum(F.when(hidden, 1).otherwise(0)), F.lit(0)).cast("long").alias("n_hidden"),
        F.coalesce(F.sum(F.when(hidden & F.col("_last_row_id").isNull(), 1).otherwise(0)),
                   F.lit(0)).cast("long").alias("n_hidden_not_last"),
        (F.lit(100.0) * F.sum(F.when(F.col("answer") == 1, 1).otherwise(0))
         / F.nullif(F.sum(F.when(~F.col("answer").eqNullSafe(-1), 1).otherwise(0)), F.lit(0))
         ).alias("rate_percent"),
    )
    one_hidden = per_user.agg(
        F.coalesce(F.sum(F.when(F.col("_h") == 1, 1).otherwise(0)), F.lit(0)).cast("long")
        .alias("n_users_one_hidden"))
    return main.crossJoin(one_hidden).select(
        "n_rows", "n_users", "n_hidden", "n_users_one_hidden", "n_hidden_not_last", "rate_percent")


USER_STATS_SQL = """
SELECT user_id, count(*)::BIGINT AS n_attempts,
       sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS answer_rate
FROM attempts WHERE answer IS DISTINCT FROM -1 AND user_id IS NOT NULL GROUP BY user_id
"""

ITEM_STATS_SQL = """
SELECT item_id, count(*)::BIGINT AS n_attempts,
       sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS answer_rate
FROM attempts WHERE answer IS DISTINCT FROM -1 AND item_id IS NOT NULL GROUP BY item_id
"""

SHEET_STATS_SQL = """
SELECT test_id, count(*)::BIGINT AS n_attempts,
       sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS answer_rate
FROM attempts WHERE answer IS DISTINCT FROM -1 AND test_id IS NOT NULL GROUP BY test_id
"""

TAG_STATS_SQL = """
SELECT tag, count(*)::BIGINT AS n_attempts,
       sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS answer_rate
FROM attempts WHERE answer IS DISTINCT FROM -1 AND tag IS NOT NULL GROUP BY tag
"""

USER_TAG_STATS_SQL = """
SELECT user_id, tag, count(*)::BIGINT AS n_attempts,
       sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::BIGINT AS n_correct,
       sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS answer_rate
FROM attempts WHERE answer IS DISTINCT FROM -1 AND tag IS NOT NULL GROUP BY user_id, tag
"""

DATASET_PROFILE_SQL = """
SELECT count(*)::BIGINT AS n_rows,
       count(DISTINCT user_id)::BIGINT AS n_users, count(DISTINCT item_id)::BIGINT AS n_items,
       count(DISTINCT test_id)::BIGINT AS n_tests, count(DISTINCT tag)::BIGINT AS n_tags,
       100.0 * sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)
         / nullif(sum(CASE WHEN answer IS DISTINCT FROM -1 THEN 1 ELSE 0 END), 0) AS rate_percent
FROM attempts
"""

DESCRIBE_ENTITY_STATS_SQL = """
WITH lab AS (SELECT * FROM attempts WHERE answer IS DISTINCT FROM -1),
ent AS (
  SELECT 'user' AS entity, CAST(user_id AS VARCHAR) AS k, count(*) AS n,
         sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS r
    FROM lab WHERE user_id IS NOT NULL GROUP BY user_id
  UNION ALL SELECT 'item', item_id, count(*), sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*)
    FROM lab WHERE item_id IS NOT NULL GROUP BY item_id
  UNION ALL SELECT 'test', test_id, count(*), sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*)
    FROM lab WHERE test_id IS NOT NULL GROUP BY test_id
  UNION ALL SELECT 'tag', CAST(tag AS VARCHAR), count(*), sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*)
    FROM lab WHERE tag IS NOT NULL GROUP BY tag
), long AS (
  SELECT entity, 'n_attempts' AS measure, n::DOUBLE AS v FROM ent
  UNION ALL SELECT entity, 'answer_rate', r FROM ent
)
SELECT entity, measure, count(v)::BIGINT AS n, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY entity, measure
"""

ITEM_ID_PREFIXES_SQL = """
SELECT substring(item_id, 1, 1) AS prefix, count(*)::BIGINT AS n_rows
FROM attempts WHERE item_id IS NOT NULL GROUP BY 1
"""

SHEET_ID_MIDDLES_SQL = """
SELECT substring(test_id, 5, 3) AS middle, count(*)::BIGINT AS n_rows
FROM attempts WHERE test_id IS NOT NULL GROUP BY 1
"""

ID_CONSISTENCY_SQL = """
SELECT count(*)::BIGINT AS n_rows,
       coalesce(sum(CASE WHEN item_id IS NOT NULL AND test_id IS NOT NULL
                 AND substring(item_id, 2, 6) = substring(test_id, 2, 3) || substring(test_id, 8)
                 THEN 1 ELSE 0 END), 0)::BIGINT AS n_consistent
FROM attempts
"""

TEST_LOG_PROFILE_SQL = """
WITH last AS (
  SELECT user_id, arg_max(row_id, (ts, row_id)) AS last_row FROM test_attempts
  WHERE ts IS NOT NULL GROUP BY user_id
), per_user AS (
  SELECT user_id, sum(CASE WHEN answer = -1 THEN 1 ELSE 0 END) AS h FROM test_attempts GROUP BY user_id
)
SELECT count(*)::BIGINT AS n_rows, count(DISTINCT t.user_id)::BIGINT AS n_users,
       coalesce(sum(CASE WHEN answer = -1 THEN 1 ELSE 0 END), 0)::BIGINT AS n_hidden,
       (SELECT count(*) FROM per_user WHERE h = 1)::BIGINT AS n_users_one_hidden,
       coalesce(sum(CASE WHEN answer = -1 AND t.row_id NOT IN (SELECT last_row FROM last) THEN 1 ELSE 0 END), 0)::BIGINT
         AS n_hidden_not_last,
       100.0 * sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)
         / nullif(sum(CASE WHEN answer IS DISTINCT FROM -1 THEN 1 ELSE 0 END), 0) AS rate_percent
FROM test_attempts t
"""


# Columns of the profiled tables, in table order.
_PROFILED_COLUMNS = {
    "attempts": ["row_id", "user_id", "item_id", "test_id", "answer", "ts", "tag"],
    "test_attempts": ["row_id", "user_id", "item_id", "test_id", "answer", "ts", "tag"],
    "feature_rows": ["row_id", "user_id", "item_id", "test_id", "answer", "tag", "time", "time_class",
                     "user_lvl", "test_lvl_cat", "wday", "month", "retry"],
    "model_scores": ["score_id", "model", "user_id", "score", "scored_at"],
    "attempt_feed": ["feed_id", "received_at", "user_code", "item_code", "test_code", "answer_code",
                     "event_time", "tag_code"],
}

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*)::BIGINT AS n_rows, "
    f"(count(*) - count({column}))::BIGINT AS n_null, "
    f"CASE WHEN count(*) > 0 THEN (count(*) - count({column})) / count(*) END AS null_rate FROM {table}"
    for table, columns in _PROFILED_COLUMNS.items() for column in columns
)


def item_difficulty_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer rate of every question per calendar month, with the change since its previous month.

    Hidden rows, rows without an item and rows without a time are left out.
    ``prev_rate`` is the rate in the item's previous month with attempts
    (NULL for its first month) and ``change = answer_rate - prev_rate``.
    The window runs over the per-month summary, at most one row per month
    and item, so even a very popular item is a tiny window partition.
    """
    from pyspark.sql import Window

    log = attempts(spark, base_dir)
    rows = (log.filter(~F.col("answer").eqNullSafe(-1) & F.col("item_id").isNotNull() & F.col("ts").isNotNull())
            .withColumn("month_start", F.trunc(F.to_date("ts"), "month")))
    monthly = rows.groupBy("item_id", "month_start").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        (F.sum(F.when(F.col("answer") == 1, 1).otherwise(0)).cast("double") / F.count(F.lit(1))).alias("answer_rate"))
    previous = F.lag("answer_rate").over(Window.partitionBy("item_id").orderBy("month_start"))
    return (monthly.withColumn("prev_rate", previous)
            .withColumn("change", F.col("answer_rate") - F.col("prev_rate"))
            .select("item_id", "month_start", "n_attempts", "answer_rate", "prev_rate", "change"))


ITEM_DIFFICULTY_DRIFT_SQL = """
WITH m AS (
  SELECT item_id, CAST(date_trunc('month', ts) AS DATE) AS month_start, count(*)::BIGINT AS n_attempts,
         sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS answer_rate
  FROM attempts WHERE answer IS DISTINCT FROM -1 AND item_id IS NOT NULL AND ts IS NOT NULL
  GROUP BY 1, 2)
SELECT item_id, month_start, n_attempts, answer_rate,
       lag(answer_rate) OVER (PARTITION BY item_id ORDER BY month_start) AS prev_rate,
       answer_rate - lag(answer_rate) OVER (PARTITION BY item_id ORDER BY month_start) AS change
FROM m
"""


def train_test_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Does the training log resemble the test log?  Unseen values and distance of the distributions, per feature."""
    return stats.distribution_shift(read_table(spark, base_dir, "attempts"), read_table(spark, base_dir, "test_attempts"))


TRAIN_TEST_SHIFT_SQL = """
WITH logs AS (SELECT 1 AS train, * FROM attempts UNION ALL SELECT 0, * FROM test_attempts),
long AS (SELECT train, answer, unnest(['item_id', 'test_id', 'tag', 'wday', 'month', 'hour']) AS feature,
                unnest([item_id, test_id, tag::VARCHAR, (isodow(ts) - 1)::VARCHAR, month(ts)::VARCHAR, hour(ts)::VARCHAR]) AS value FROM logs),
by_value AS (SELECT feature, value, sum(train) AS a, sum(1 - train) AS b, sum(CASE WHEN answer = -1 THEN 1 ELSE 0 END) AS hidden
             FROM long WHERE value IS NOT NULL GROUP BY feature, value),
sized AS (SELECT *, sum(a) OVER (PARTITION BY feature) AS all_a, sum(b) OVER (PARTITION BY feature) AS all_b FROM by_value)
SELECT f.feature, count(*) FILTER (a > 0) AS n_train_values, count(*) FILTER (b > 0) AS n_test_values, count(*) FILTER (b > 0 AND a = 0) AS n_unseen_values,
       CASE WHEN sum(b) > 0 THEN coalesce(sum(b) FILTER (a = 0), 0) / sum(b) END AS unseen_share,
       coalesce(sum(hidden) FILTER (a = 0), 0)::BIGINT AS n_unseen_hidden,
       CASE WHEN sum(a) > 0 AND sum(b) > 0 THEN sum(abs(a / all_a - b / all_b)) / 2 END AS distance
FROM (SELECT unnest(['item_id', 'test_id', 'tag', 'wday', 'month', 'hour']) AS feature) f LEFT JOIN sized USING (feature) GROUP BY f.feature
"""
