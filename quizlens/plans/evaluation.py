"""Predicting hidden answers and judging the predictions.

The test log hides each learner's last answer (``answer = -1``); the truth
is kept apart in ``holdout_labels``.  Jobs here pick the current score of
every model, compute both evaluation metrics (exact AUROC and accuracy at
0.5), blend models into one submission, score a rule-based baseline, and
validate that baseline on the training log by hiding its last answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.functions.columns import order_struct
from quizlens.operators import evaluation, features
from quizlens.sources.store import store
from quizlens.sources.tables import read_table


def _scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_scores")


def _labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "holdout_labels")


def latest_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current score of each model for each test learner."""
    return evaluation.latest_scores(_scores(spark, base_dir)).select(
        "model", "user_id", "score_id", "score", "scored_at")


def auroc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact AUROC of each model's current scores against the hidden answers."""
    scored = evaluation.current_scored(_scores(spark, base_dir), _labels(spark, base_dir))
    return evaluation.auroc(scored, groups=["model"]).select("model", "n", "n_pos", "auroc")


def accuracy(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Accuracy of each model's current scores at ``threshold``."""
    scored = evaluation.current_scored(_scores(spark, base_dir), _labels(spark, base_dir))
    return evaluation.accuracy(scored, threshold=threshold, groups=["model"]).select("model", "n", "accuracy")


def evaluate_model_scores(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """The scoring job: metrics and coverage per model, written as a results table."""
    metrics = evaluation.model_metrics(_scores(spark, base_dir), _labels(spark, base_dir))
    return store(spark, metrics, "model_metrics", out_path)


def ensemble_submission(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Blend the models' current scores per hidden test attempt and write the submission."""
    hidden = read_table(spark, base_dir, "test_attempts").filter(F.col("answer") == -1)
    blended = evaluation.blend(_scores(spark, base_dir), hidden)
    return store(spark, blended, "submission", out_path)


def prior_rate_scores(log: DataFrame, targets: DataFrame, *, default: float = 0.5) -> DataFrame:
    """Score each target row by its learner's earlier answer rate (``default`` without history)."""
    prior = features.prior_summary(log, targets)
    return prior.select("row_id", "user_id", F.when(
        F.col("prior_n") > 0, F.col("prior_correct") / F.col("prior_n")).otherwise(F.lit(default)).alias("score"))


def rule_based_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule-based baseline: the learner's earlier answer rate for each hidden attempt."""
    test = read_table(spark, base_dir, "test_attempts")
    return prior_rate_scores(test, test.filter(F.col("answer") == -1))


def validation_auroc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hide each training learner's last answer, score it by the earlier rate, measure both metrics."""
    log = read_table(spark, base_dir, "attempts")
    last = (log.filter(F.col("ts").isNotNull())
            .groupBy("user_id").agg(F.max(order_struct()).alias("_last"))
            .select(F.col("_last.row_id").alias("_last_row")))
    targets = log.join(last, log["row_id"] == last["_last_row"], "left_semi")
    targets = targets.filter(F.col("answer").isin(0, 1))
    scored = (prior_rate_scores(log, targets)
              .join(targets.select("row_id", F.col("answer").alias("label")), ["row_id"], "inner"))
    auc = evaluation.auroc(scored)
    acc = evaluation.accuracy(scored)
    return auc.crossJoin(acc.select("accuracy")).select(
        F.col("n").alias("n_users"), "n_pos", "auroc", "accuracy")


LATEST_MODEL_SCORES_SQL = """
SELECT model, user_id, arg_max_null(score_id, (scored_at, score_id)) AS score_id,
       arg_max_null(score, (scored_at, score_id)) AS score, max(scored_at) AS scored_at
FROM model_scores GROUP BY model, user_id
"""

_CURRENT = """
WITH cur AS (
  SELECT model, user_id, arg_max_null(score, (scored_at, score_id)) AS score
  FROM model_scores GROUP BY model, user_id),
s AS (SELECT c.model, c.score, l.label FROM cur c JOIN holdout_labels l USING (user_id)
      WHERE c.score IS NOT NULL)
"""

AUROC_SQL = _CURRENT + """
, pairs AS (
  SELECT p.model,
         sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS wins
  FROM s p JOIN s n ON p.model = n.model AND p.label = 1 AND n.label = 0 GROUP BY p.model),
cnt AS (SELECT model, count(*) AS n, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS n_pos FROM s GROUP BY model)
SELECT cnt.model, cnt.n::BIGINT AS n, cnt.n_pos::BIGINT AS n_pos,
       CASE WHEN cnt.n_pos > 0 AND cnt.n_pos < cnt.n THEN coalesce(pairs.wins, 0) / (cnt.n_pos * (cnt.n - cnt.n_pos)) END AS auroc
FROM cnt LEFT JOIN pairs USING (model)
"""

ACCURACY_SQL = _CURRENT + """
SELECT model, count(*)::BIGINT AS n,
       avg(CASE WHEN (score >= 0.5) = (label = 1) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM s GROUP BY model
"""

ENSEMBLE_SUBMISSION_SQL = """
WITH cur AS (
  SELECT model, user_id, arg_max_null(score, (scored_at, score_id)) AS score
  FROM model_scores GROUP BY model, user_id),
u AS (SELECT user_id, count(score) AS n_models, avg(score) AS prediction FROM cur GROUP BY user_id)
SELECT t.row_id, t.user_id, coalesce(u.n_models, 0)::BIGINT AS n_models, u.prediction
FROM test_attempts t LEFT JOIN u USING (user_id) WHERE t.answer = -1
"""

RULE_BASED_SCORES_SQL = """
WITH o AS (
  SELECT *, sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END) OVER w AS c,
            sum(CASE WHEN answer IN (0, 1) THEN 1 ELSE 0 END) OVER w AS n
  FROM test_attempts
  WINDOW w AS (PARTITION BY user_id ORDER BY ts ASC NULLS LAST, row_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT row_id, user_id, CASE WHEN coalesce(n, 0) > 0 THEN c / n ELSE 0.5 END AS score
FROM o WHERE answer = -1
"""

VALIDATION_AUROC_SQL = """
WITH o AS (
  SELECT *, sum(CASE WHEN answer = 1 THEN 1 ELSE 0 END) OVER w AS c,
            sum(CASE WHEN answer IN (0, 1) THEN 1 ELSE 0 END) OVER w AS n
  FROM attempts
  WINDOW w AS (PARTITION BY user_id ORDER BY ts ASC NULLS LAST, row_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
last AS (SELECT user_id, arg_max(row_id, (ts, row_id)) AS r FROM attempts WHERE ts IS NOT NULL GROUP BY user_id),
s AS (SELECT o.answer AS label, CASE WHEN coalesce(n, 0) > 0 THEN c / n ELSE 0.5 END AS score
      FROM o JOIN last ON o.row_id = last.r WHERE o.answer IN (0, 1)),
pairs AS (SELECT sum(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0 END) AS wins
          FROM s p JOIN s q ON p.label = 1 AND q.label = 0)
SELECT count(*)::BIGINT AS n_users, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END)::BIGINT AS n_pos,
       CASE WHEN sum(label) > 0 AND sum(label) < count(*)
            THEN (SELECT coalesce(wins, 0) FROM pairs) / (sum(label) * (count(*) - sum(label))) END AS auroc,
       avg(CASE WHEN (score >= 0.5) = (label = 1) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM s
"""

EVALUATE_MODEL_SCORES_SQL = """
WITH cur AS (
  SELECT model, user_id, arg_max_null(score, (scored_at, score_id)) AS score
  FROM model_scores GROUP BY model, user_id),
lab AS (SELECT user_id, label FROM holdout_labels WHERE label IS NOT NULL),
nu AS (SELECT count(DISTINCT user_id) AS n_users FROM lab),
s AS (SELECT c.model, c.score, l.label FROM cur c JOIN lab l ON c.user_id = l.user_id WHERE c.score IS NOT NULL),
pairs AS (
  SELECT p.model,
         sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS wins
  FROM s p JOIN s n ON p.model = n.model AND p.label = 1 AND n.label = 0 GROUP BY p.model),
cnt AS (SELECT model, count(*) AS n, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS n_pos,
               avg(CASE WHEN (score >= 0.5) = (label = 1) THEN 1.0 ELSE 0.0 END) AS acc
        FROM s GROUP BY model),
models AS (SELECT DISTINCT model FROM model_scores)
SELECT m.model, nu.n_users::BIGINT AS n_users, coalesce(cnt.n, 0)::BIGINT AS n_scored,
       CASE WHEN cnt.n_pos > 0 AND cnt.n_pos < cnt.n
            THEN coalesce(pairs.wins, 0) / (cnt.n_pos * (cnt.n - cnt.n_pos)) END AS auroc,
       cnt.acc AS accuracy,
       CASE WHEN nu.n_users > 0 THEN coalesce(cnt.n, 0) / nu.n_users END AS coverage
FROM models m CROSS JOIN nu LEFT JOIN cnt ON m.model = cnt.model LEFT JOIN pairs ON m.model = pairs.model
"""


def select_ensemble(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which models to blend: steps of a greedy search for the blend with the highest AUROC."""
    return evaluation.select_blend(read_table(spark, base_dir, "model_scores"), read_table(spark, base_dir, "holdout_labels"))
