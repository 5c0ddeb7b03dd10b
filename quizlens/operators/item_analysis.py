"""What first answers and answers on return say about questions and skills."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizlens.functions.columns import order_struct, seconds_between
from quizlens.operators.feed import dedupe_attempts
from quizlens.operators.ordered import ordered_prefix

SECONDS_PER_DAY = 24 * 3600


def _first_answers(rows: DataFrame, key: str) -> DataFrame:
    """The first row of every learner and ``key``: ``user_id``, ``key`` and ``first`` (its place in the learner's order, and ``answer``)."""
    return rows.groupBy("user_id", key).agg(F.min(F.struct(order_struct().alias("place"), "answer")).alias("first"))


def forgetting_curve(log: DataFrame) -> DataFrame:
    """Answer rate on questions met again, by whole ``days`` since the last answer and by its result.

    Rows without a question or time and rows whose answer isn't 0 or 1 are left
    out, and repeated rows count once.
    """
    rows = log.where(F.col("answer").isin(0, 1) & F.col("item_id").isNotNull() & F.col("ts").isNotNull())
    met = ordered_prefix(dedupe_attempts(rows, id_col="row_id"), ["user_id", "item_id"], with_prev_ts=True, previous=["answer"])
    days = F.floor(seconds_between(F.col("prev_ts"), F.col("ts")) / SECONDS_PER_DAY).cast("int")
    return met.where("seq > 1").groupBy(days.alias("days"), F.col("prev_answer").alias("last_answer")).agg(
        F.count(F.lit(1)).alias("n_returns"), F.avg("answer").alias("answer_rate"))


def question_discrimination(log: DataFrame) -> DataFrame:
    """How well each question tells strong learners from weak ones.

    ``discrimination`` correlates learners' first answers to a question with
    their rate of right first answers to all other questions.  It is null when one of the two
    doesn't vary.  Learners who answered one question only are left out.
    """
    rows = log.where(F.col("answer").isin(0, 1) & F.col("item_id").isNotNull())
    # A learner has at most one first answer per question of the bank.
    learner = Window.partitionBy("user_id")
    answers = _first_answers(rows, "item_id").select("item_id", F.col("first.answer").alias("answer"), F.count(F.lit(1)).over(learner).alias("n"),
                                                     F.sum("first.answer").over(learner).alias("n_right"))
    judged = answers.where("n > 1").select("item_id", "answer", ((F.col("n_right") - F.col("answer")) / (F.col("n") - 1)).alias("rest_rate"))
    varies = (F.min("answer") < F.max("answer")) & (F.min("rest_rate") < F.max("rest_rate"))
    # Spark's corr() fails where nothing varies, so its parts are divided behind the check.
    link = F.covar_pop("answer", "rest_rate") / (F.stddev_pop("answer") * F.stddev_pop("rest_rate"))
    return judged.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_learners"), F.avg("answer").alias("answer_rate"),
                                         F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), link))).alias("discrimination"))


def skill_prerequisites(log: DataFrame) -> DataFrame:
    """For ordered pairs of skills, how the first answer in one goes with the later first answer in the other.

    ``lift`` is the share of right starts in ``next_tag`` among learners whose
    start in ``first_tag`` was right, minus that share among the others.  A
    learner adds one pair for any two skills started, so the pairs are bounded by the list of skills, not by
    the log, and tasks add them up before the shuffle.
    """
    rows = log.where(F.col("answer").isin(0, 1) & F.col("tag").isNotNull() & F.col("ts").isNotNull())
    start = F.struct(F.col("first.place").alias("place"), "tag", F.col("first.answer").alias("answer"))
    learners = _first_answers(rows, "tag").groupBy("user_id").agg(F.array_sort(F.collect_list(start)).alias("starts"))
    # Only what the pairs need goes through the two explodes.
    plain = learners.select(F.transform("starts", lambda s: F.struct(s["tag"].alias("tag"), s["answer"].alias("answer"))).alias("starts"))
    firsts = plain.select("starts", F.posexplode("starts").alias("at", "first"))
    pairs = firsts.select("first", F.explode(F.slice("starts", F.col("at") + 2, F.size("starts"))).alias("next"))
    first_right, next_right = F.col("first.answer") == 1, F.col("next.answer")
    rated = pairs.groupBy(F.col("first.tag").alias("first_tag"), F.col("next.tag").alias("next_tag")).agg(
        F.count(F.lit(1)).alias("n_learners"), F.sum("first.answer").alias("n_first_right"),
        F.avg(F.when(first_right, next_right)).alias("rate_after_right"), F.avg(F.when(~first_right, next_right)).alias("rate_after_wrong"))
    return rated.select("*", (F.col("rate_after_right") - F.col("rate_after_wrong")).alias("lift"))
