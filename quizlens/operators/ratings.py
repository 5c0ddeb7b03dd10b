"""Rate learners and questions on one scale, so that ability is judged by the difficulty of the questions met.

A learner with rating a answers a question with rating d correctly with chance
a / (a + d).  The ratings maximise the chance of all answers, less half the sum
of the squared logarithms of all ratings, which has exactly one maximum.

The solver alternates: a Newton step for all learners with the questions
fixed, then one for all questions.  Each is a sum over the answered pairs, so
a learner with very many answers costs no task more than others.  Every new
start is the mix of the last results that cancels their remaining movement
(Anderson's acceleration), which keeps the number of rounds near a dozen.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlens.sources.store import written_once

TOLERANCE = 1e-5            # largest movement of a logarithm in the last round
MOST_ROUNDS = 300
MEMORY = 5                  # earlier rounds that a new start is mixed from
SETTLE = 3                  # rounds before mixing starts


def _step(own: DataFrame, key: str, pairs: DataFrame, others: DataFrame, other_key: str, sign: int) -> DataFrame:
    """``own`` (``key``, n_correct, value) with ``moved``: a Newton step towards the best values, ``others`` being fixed."""
    value, other = F.col("value"), F.col("other_value")
    chance = 1 / (1 + F.exp(sign * (other - value)))
    met = pairs.join(own.select(key, "value"), key).join(others.select(other_key, F.col("value").alias("other_value")), other_key)
    sums = met.select(key, (F.col("n") * chance).alias("expected"), (F.col("n") * chance * (1 - chance)).alias("slope")).groupBy(key).agg(
        F.sum("expected").alias("expected"), F.sum("slope").alias("slope"))
    pull = sign * (F.col("n_correct") - F.col("expected")) - value
    return own.join(sums, key).select(*own.columns, F.greatest(F.least(pull / (F.col("slope") + 1), F.lit(1.0)), F.lit(-1.0)).alias("moved"))


def _mixed(shares: list[float]) -> Column:
    """The new value from the last results, each with its share."""
    return sum((F.col("past")[i]["result"] * F.lit(float(share)) for i, share in enumerate(shares)), F.lit(0.0))


def fit_ratings(log: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``kind`` (learner or question), ``id``, ``n_answers``, ``n_correct`` and ``rating`` of everyone and everything in ``log``.

    Only answers 0 or 1 to a known question count, repeated rows each time.
    """
    answered = log.where(F.col("answer").isin(0, 1) & F.col("item_id").isNotNull() & F.col("user_id").isNotNull())
    pairs = written_once(answered.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("n"), F.sum("answer").alias("c")), "answered_pairs")
    entry = "struct<result:double,moved:double>"

    def start(kind: str, key: str) -> DataFrame:
        ids = [F.col(k) if k == key else F.lit(None).cast(t).alias(k) for k, t in (("user_id", "long"), ("item_id", "string"))]
        return pairs.groupBy(key).agg(F.sum("n").alias("n_answers"), F.sum("c").alias("n_correct")).select(
            F.lit(kind).alias("kind"), *ids, "n_answers", "n_correct", F.lit(0.0).alias("value"), F.array().cast(f"array<{entry}>").alias("past"))

    state = written_once(start("learner", "user_id").unionByName(start("question", "item_id")), "ratings")
    if state.isEmpty():
        return state.select("kind", F.lit("").alias("id"), "n_answers", "n_correct", F.exp("value").alias("rating"))
    moves = F.transform("past", lambda p: p["moved"])
    for round_ in range(MOST_ROUNDS):
        questions = state.where("kind = 'question'")
        learners = written_once(_step(state.where("kind = 'learner'"), "user_id", pairs, questions, "item_id", 1), "ratings")
        ahead = learners.select("user_id", (F.col("value") + F.col("moved")).alias("value"))
        both = learners.unionByName(_step(questions, "item_id", pairs, ahead, "user_id", -1))
        newest = F.array(F.struct((F.col("value") + F.col("moved")).alias("result"), F.col("moved").alias("moved")))
        kept = MEMORY if round_ >= SETTLE else 1
        state = written_once(both.select(*state.columns[:-1], F.slice(F.concat(newest, "past"), 1, kept).alias("past")), "ratings")
        # At most MEMORY * MEMORY products of movements, summed over all rows.
        size = min(kept, round_ - SETTLE + 2) if round_ >= SETTLE else 1
        sums = state.agg(F.max(F.abs(moves[0])).alias("most"), *(F.sum(moves[i] * moves[j]).alias(f"p{i}_{j}") for i in range(size) for j in range(size))).first()
        if sums["most"] < tolerance:
            break
        products = np.array([[sums[f"p{i}_{j}"] for j in range(size)] for i in range(size)])
        shares = np.linalg.solve(products + np.eye(size) * np.trace(products) * 1e-12, np.ones(size))
        state = state.withColumn("value", _mixed((shares / shares.sum()).tolist()))
    return state.select("kind", F.coalesce(F.col("user_id").cast("string"), "item_id").alias("id"), "n_answers", "n_correct",
                        F.exp(F.col("past")[0]["result"]).alias("rating"))
