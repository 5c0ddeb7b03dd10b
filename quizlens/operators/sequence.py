"""Per-learner sequence operators: running totals, learning curves, rolling
rates, gaps between attempts, retries and history (memory) features.

A learner's history is ordered by ``ts`` (NULL last) then ``row_id``.  All
running quantities go through :func:`~quizlens.operators.ordered.ordered_prefix`,
which never sorts one learner's whole history in a single task.  Rolling
windows are differences of running sums, looked up with an equi-join on
(learner, position), so their cost does not grow with the window size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizlens.functions.columns import (
    answer_rate,
    answered_flag,
    correct_flag,
    drop_hidden,
    order_struct,
    seconds_between,
)
from quizlens.operators.feed import ATTEMPT_COLUMNS, dedupe_attempts
from quizlens.operators.ordered import nested_prefix, ordered_prefix
from quizlens.sources.store import written_once

SEGMENT_VALUES = {"items": "item_id", "tags": "tag", "answers": "answer"}


def running_totals(log: DataFrame, *, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """``seq`` (1-based position) and ``cum_correct`` (correct answers so far, inclusive)."""
    return ordered_prefix(drop_hidden(log), keys, {"cum_correct": correct_flag()})


def cumulative_rate(log: DataFrame) -> DataFrame:
    """Learning curve: ``cum_rate = cum_correct / seq``, including the current row."""
    totals = running_totals(log)
    return totals.withColumn("cum_rate", F.col("cum_correct") / F.col("seq"))


def rolling_rate(log: DataFrame, windows: Sequence[int] = (70, 100, 120)) -> DataFrame:
    """Rate over the last ``w`` attempts for each window size ``w``.

    ``rate_w`` is NULL until the learner has ``w`` attempts, and when the
    frame holds a NULL answer.  Besides ``rate_w`` the result keeps ``seq``,
    ``cum_correct`` and ``cum_rate``.

    ``rate_w`` is a difference of running sums: the sums at this row minus
    those ``w`` rows earlier.  Each row sends its own record under key
    (learner, seq) and its running sums under keys (learner, seq + w); one
    aggregation on that key brings every row together with the sums it
    needs.  Groups hold at most ``1 + len(windows)`` entries, and the
    running sums are computed once.
    """
    windows = [int(w) for w in windows]
    base = ordered_prefix(drop_hidden(log), ["user_id"], {
        "cum_correct": correct_flag(),
        "cum_missing": F.when(F.col("answer").isNull(), 1).otherwise(0),
    })
    base = base.select("*", (F.col("cum_correct") / F.col("seq")).alias("cum_rate"))
    row_struct = F.struct(*[F.col(c) for c in base.columns])
    row_type = base.select(row_struct.alias("r")).schema["r"].dataType
    entries = [F.struct(F.col("seq").alias("_key"), F.lit(0).alias("_w"), row_struct.alias("_row"),
                        F.lit(None).cast("long").alias("_c"), F.lit(None).cast("long").alias("_m"))]
    entries += [F.struct((F.col("seq") + w).alias("_key"), F.lit(w).alias("_w"),
                         F.lit(None).cast(row_type).alias("_row"),
                         F.col("cum_correct").alias("_c"), F.col("cum_missing").alias("_m"))
                for w in windows]
    sent = base.select(F.col("user_id").alias("_u"), F.explode(F.array(*entries)).alias("_e")).select(
        "_u", "_e.*")
    # A window over (learner, key) gathers each group without a map-side
    # pre-aggregation: keys are nearly unique, so there is nothing to combine.
    meet = Window.partitionBy("_u", "_key")
    met = (sent.select("_w", "_row",
                       *[F.max(F.when(F.col("_w") == w, F.col("_c"))).over(meet).alias(f"_c{w}") for w in windows],
                       *[F.max(F.when(F.col("_w") == w, F.col("_m"))).over(meet).alias(f"_m{w}") for w in windows])
           .filter(F.col("_w") == 0))
    rates = []
    for w in windows:
        full = F.col("_row.seq") >= w
        clean = (F.col("_row.cum_missing") - F.coalesce(F.col(f"_m{w}"), F.lit(0))) == 0
        rates.append(F.when(full & clean, (F.col("_row.cum_correct") - F.coalesce(F.col(f"_c{w}"), F.lit(0)))
                            .cast("double") / w).alias(f"rate_{w}"))
    keep = [c for c in base.columns if c != "cum_missing"]
    return met.select(*[F.col(f"_row.{c}").alias(c) for c in keep], *rates)


def elapsed_seconds(log: DataFrame, *, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """``elapsed``: seconds since the previous row of the learner (0 on the first or a NULL time)."""
    ordered = ordered_prefix(log, keys, with_prev_ts=True)
    gap = seconds_between(F.col("prev_ts"), F.col("ts"))
    return ordered.withColumn("elapsed", F.coalesce(gap, F.lit(0.0))).drop("prev_ts")


def retry_flag(log: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """``retry`` = 1 when the learner attempted the same item earlier, 0 on the first attempt.

    The first attempt of each (learner, item) is found with a ``min``
    aggregation (map-side combined, so hot learners are pre-aggregated) and
    joined back on the unique ``row_id``.  NULL items get a NULL flag.
    ``source`` (default ``log``) is the log the first attempts are taken
    from, when ``log`` is that log with extra columns already computed.
    """
    firsts = ((source if source is not None else log).filter(F.col("item_id").isNotNull())
              .groupBy("user_id", "item_id")
              .agg(F.min(order_struct()).alias("_first"))
              .select(F.col("_first.row_id").alias("_first_row")))
    flagged = log.join(firsts, log["row_id"] == firsts["_first_row"], "left")
    return flagged.withColumn(
        "retry",
        F.when(F.col("item_id").isNull(), F.lit(None).cast("int"))
        .when(F.col("_first_row").isNotNull(), F.lit(0)).otherwise(F.lit(1))).drop("_first_row")


def memory_features(log: DataFrame, *, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """History known before each row: answered and correct counts and their rate.

    Counted over earlier rows only, and only answers 0 or 1, per learner
    (``prior_*``) and per learner and tag (``prior_tag_*``; NULL for a NULL
    tag).  A row's own answer never affects its own features.
    """
    both = nested_prefix(log, keys, "tag", {"n": answered_flag(), "correct": correct_flag()})
    has_tag = F.col("tag").isNotNull()
    n, correct = F.col("before_n"), F.col("before_correct")
    tag_n, tag_c = F.when(has_tag, F.col("before_n_in_part")), F.when(has_tag, F.col("before_correct_in_part"))
    return both.select(
        *log.columns, n.alias("prior_n"), correct.alias("prior_correct"),
        F.when(n > 0, correct / n).alias("prior_rate"),
        tag_n.alias("prior_tag_n"), tag_c.alias("prior_tag_correct"),
        F.when(tag_n > 0, tag_c / tag_n).alias("prior_tag_rate"))


def last_rows(log: DataFrame, *, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """``row_id`` of each learner's last row with a time (latest ts, ties by larger row_id)."""
    return (log.filter(F.col("ts").isNotNull())
            .groupBy(*keys).agg(F.max(order_struct()).alias("_last"))
            .select(*keys, F.col("_last.row_id").alias("last_row_id")))


def latest_rows(log: DataFrame) -> DataFrame:
    """Each learner's last row with a time, whole: the log is summed up per learner and never joined."""
    last = F.max(F.struct(order_struct().alias("at"), F.struct(*log.columns).alias("row"))).alias("last")
    return log.filter(F.col("ts").isNotNull()).groupBy("user_id").agg(last).select("last.row.*")


def sequence_segments(log: DataFrame, *, keys: Sequence[str] = ("user_id",),
                      segment_length: int = 500, values: Mapping[str, str] = SEGMENT_VALUES) -> DataFrame:
    """Each learner's history as ordered arrays, cut into segments of ``segment_length`` rows.

    One row per (keys, segment): ``items``, ``tags`` and ``answers`` in user
    order, with every row kept (repeats, NULLs as NULL elements, hidden -1
    answers), ``first_seq`` (the position of the first element) and ``n``.
    Concatenating a learner's segments in order gives the whole history, and
    no row holds more than ``segment_length`` attempts, however active the
    learner.  ``values`` maps the names of the arrays to their columns.
    """
    keys = list(keys)
    numbered = ordered_prefix(log, keys).withColumn(
        "segment", F.floor((F.col("seq") - 1) / segment_length).cast("long"))
    grouped = numbered.groupBy(*keys, "segment").agg(
        F.sort_array(F.collect_list(F.struct("seq", *(F.col(column).alias(name) for name, column in values.items())))).alias("_rows"))
    return grouped.select(
        *keys, "segment",
        F.col("_rows")[0]["seq"].alias("first_seq"),
        F.size("_rows").cast("long").alias("n"),
        *(F.col(f"_rows.{name}").alias(name) for name in values))


def cohort_curves(log: DataFrame, cohort: DataFrame) -> DataFrame:
    """Learning curves of the learners in ``cohort`` (columns ``user_id`` and ``cohort``).

    The cohort is a handful of chosen learners, so it is broadcast and the
    log is cut to their rows with a semi join before any ordering; a learner
    in several cohorts appears under each.
    """
    chosen = cohort.select("user_id", "cohort")
    rows = log.join(F.broadcast(chosen.select("user_id").distinct()), ["user_id"], "left_semi")
    curves = cumulative_rate(rows)
    return curves.join(F.broadcast(chosen), ["user_id"], "inner")


def sittings(log: DataFrame, *, break_seconds: int = 3600) -> DataFrame:
    """Each time a learner works through a test sheet: consecutive rows of one sheet without a long break.

    Rows without a time or sheet and hidden answers are left out, and repeated
    rows count once.  ``sitting`` numbers a learner's sittings, ``take`` those of
    one sheet.  A null answer counts as wrong.
    """
    counted = drop_hidden(log).where(F.col("ts").isNotNull() & F.col("test_id").isNotNull()).withColumn("day", F.to_date("ts"))
    # Copies share learner and day.  Rows that stay together in that way make the steps below move less.
    days = dedupe_attempts(counted.repartition("user_id", "day"), id_col="row_id", columns=["user_id", "day", *(c for c in ATTEMPT_COLUMNS if c != "user_id")])
    rows = written_once(days.drop("day", "tag"), "distinct_attempts")
    ordered = ordered_prefix(rows, ["user_id"], with_prev_ts=True, previous=["test_id"])
    opens = (F.col("prev_ts").isNull() | (F.col("prev_test_id") != F.col("test_id"))
             | (seconds_between(F.col("prev_ts"), F.col("ts")) > break_seconds))
    marked = written_once(ordered.select("row_id", "user_id", "test_id", "item_id", "answer", "ts", opens.cast("int").alias("opens")), "sitting_starts")
    numbered = ordered_prefix(marked, ["user_id"], {"sitting": F.col("opens")})
    found = numbered.groupBy("user_id", "sitting").agg(
        F.max("test_id").alias("test_id"), F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("n_attempts"),
        F.size(F.collect_set("item_id")).cast("long").alias("n_items"), answer_rate().alias("answer_rate"))
    takes = ordered_prefix(found, ["user_id", "test_id"], ts="started_at", row_id="sitting")
    return takes.select("user_id", "sitting", "test_id", F.col("seq").alias("take"), "started_at", "ended_at", "n_attempts", "n_items", "answer_rate")
