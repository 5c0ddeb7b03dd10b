"""Answering times measured from the client's log of questions on screen.

The gap between two attempts mixes answering with breaks.  The screen log
knows better: a visit runs from the opening of a question to its submission,
and the time away from the screen is taken out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlens.functions.columns import epoch_seconds, wall_clock_micros
from quizlens.operators.feed import dedupe_attempts
from quizlens.operators.ordered import ordered_prefix
from quizlens.operators.quantiles import exact_quantiles

SCREEN_EVENTS = ["open", "leave", "return", "submit"]


def visits(events: DataFrame) -> DataFrame:
    """Every finished visit: ``user_id``, ``item_id``, ``submitted`` (``at`` and ``event_id``), ``seconds`` and ``n_leaves``.

    Unknown events and those without a question or time are left out, and
    repeated ones count once.  A question opened again without an answer
    starts a new visit, and events outside visits say nothing.
    """
    known = events.where(F.col("event").isin(SCREEN_EVENTS) & F.col("item_id").isNotNull() & F.col("at").isNotNull())
    rows = dedupe_attempts(known.select("event_id", "user_id", "item_id", "event", "at"), id_col="event_id", columns=["user_id", "item_id", "event", "at"])
    opens, submits = ((F.col("event") == kind).cast("int") for kind in ("open", "submit"))
    ordered = ordered_prefix(rows, ["user_id", "item_id"], {"opened": opens, "submitted": submits}, ts="at", row_id="event_id",
                             with_prev_ts=True, previous=["event"])
    # Between an 'open' and the next 'submit', neither count of earlier events changes.
    away = F.when((F.col("prev_event") == "leave") & (F.col("event") != "open"), wall_clock_micros("at") - wall_clock_micros("prev_ts")).otherwise(0)
    found = ordered.groupBy("user_id", "item_id", "opened", (F.col("submitted") - submits).alias("earlier")).agg(
        F.max(F.when(opens == 1, wall_clock_micros("at"))).alias("start"), F.max(F.when(submits == 1, F.struct("at", "event_id"))).alias("submitted"),
        F.sum(away).alias("away"), F.sum((F.col("event") == "leave").cast("long")).alias("n_leaves"))
    seconds = (wall_clock_micros(F.col("submitted.at")) - F.col("start") - F.col("away")) / 1_000_000
    return found.where("start IS NOT NULL AND submitted IS NOT NULL").select("user_id", "item_id", "submitted", seconds.alias("seconds"), "n_leaves")


def measured_attempts(log: DataFrame, events: DataFrame) -> DataFrame:
    """Attempts with the ``seconds`` their question was on screen and how often the learner left it.

    An attempt belongs to the visit that was submitted in its second, the last
    one if there are several.  Attempts without a visit are left out.
    """
    second = epoch_seconds(F.col("submitted.at"))
    last = visits(events).groupBy("user_id", "item_id", second.alias("second")).agg(F.max_by(F.struct("seconds", "n_leaves"), "submitted").alias("visit"))
    rows = log.select("row_id", "user_id", "item_id", "answer", epoch_seconds("ts").alias("second"))
    return rows.join(last, ["user_id", "item_id", "second"]).select("row_id", "user_id", "item_id", "answer", "visit.seconds", "visit.n_leaves")


def answer_time_report(measured: DataFrame) -> DataFrame:
    """Typical answering time of every question, over all answers and over right and wrong ones."""
    rows = measured.where(F.col("answer").isin(0, 1))
    kind = F.explode(F.array(F.lit("all"), F.when(F.col("answer") == 1, "right").otherwise("wrong")))
    medians = exact_quantiles(rows.select("item_id", kind.alias("kind"), "seconds"), "seconds", [0.5], groups=["item_id", "kind"])
    wide = medians.groupBy("item_id").agg(*(F.max(F.when(F.col("kind") == k, F.col("quantiles")[0])).alias(out) for k, out in (
        ("all", "median_seconds"), ("right", "median_right_seconds"), ("wrong", "median_wrong_seconds"))))
    return rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_timed"), F.avg("answer").alias("answer_rate")).join(wide, "item_id")
