"""Jobs about questions and skills: answering times, forgetting, discrimination and prerequisites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quizlens.operators import item_analysis, screen_time
from quizlens.sources.store import written_once
from quizlens.sources.tables import read_table


def forgetting_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """How fast do learners forget?  Answer rate on questions met again, by days since the last answer."""
    return item_analysis.forgetting_curve(read_table(spark, base_dir, "attempts"))


def question_discrimination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which questions fail to tell strong learners from weak ones?"""
    return item_analysis.question_discrimination(read_table(spark, base_dir, "attempts"))


def skill_prerequisites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which skills prepare for which?"""
    return item_analysis.skill_prerequisites(read_table(spark, base_dir, "attempts"))


def measure_answer_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each question was on screen before its answer, without the time away from it."""
    return screen_time.measured_attempts(read_table(spark, base_dir, "attempts"), read_table(spark, base_dir, "screen_events"))


def answer_time_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Does the time taken to solve a question go with the result?"""
    return screen_time.answer_time_report(written_once(measure_answer_times(spark, base_dir), "answer_times"))


FORGETTING_CURVE_SQL = """
WITH rows AS (SELECT min(row_id) AS row_id, user_id, item_id, test_id, answer, ts, tag FROM attempts
              WHERE answer IN (0, 1) AND item_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, item_id, test_id, answer, ts, tag),
met AS (SELECT answer, lag(answer) OVER w AS last_answer, epoch_us(ts) - epoch_us(lag(ts) OVER w) AS gap
        FROM rows WINDOW w AS (PARTITION BY user_id, item_id ORDER BY ts, row_id))
SELECT (gap // 86400000000)::INT AS days, last_answer, count(*)::BIGINT AS n_returns, avg(answer) AS answer_rate
FROM met WHERE gap IS NOT NULL GROUP BY 1, 2
"""

QUESTION_DISCRIMINATION_SQL = """
WITH firsts AS (SELECT user_id, item_id, answer FROM attempts WHERE answer IN (0, 1) AND item_id IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts NULLS LAST, row_id) = 1),
judged AS (SELECT a.item_id, a.answer, (t.c - a.answer)::DOUBLE / (t.n - 1) AS rest
           FROM firsts a JOIN (SELECT user_id, count(*) AS n, sum(answer) AS c FROM firsts GROUP BY user_id) t ON a.user_id = t.user_id WHERE t.n > 1)
SELECT item_id, count(*)::BIGINT AS n_learners, avg(answer) AS answer_rate,
       CASE WHEN min(answer) < max(answer) AND min(rest) < max(rest) THEN corr(answer, rest) END AS discrimination
FROM judged GROUP BY item_id
"""

SKILL_PREREQUISITES_SQL = """
WITH s AS (SELECT user_id, tag, answer, ts, row_id FROM attempts WHERE answer IN (0, 1) AND tag IS NOT NULL AND ts IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY user_id, tag ORDER BY ts, row_id) = 1),
r AS (SELECT a.tag AS first_tag, b.tag AS next_tag, count(*)::BIGINT AS n_learners, sum(a.answer)::BIGINT AS n_first_right,
             avg(b.answer) FILTER (a.answer = 1) AS rate_after_right, avg(b.answer) FILTER (a.answer = 0) AS rate_after_wrong
      FROM s a JOIN s b ON a.user_id = b.user_id AND (a.ts, a.row_id) < (b.ts, b.row_id) GROUP BY 1, 2)
SELECT *, rate_after_right - rate_after_wrong AS lift FROM r
"""

MEASURE_ANSWER_TIMES_SQL = """
WITH e AS (SELECT min(event_id) AS event_id, user_id, item_id, event, "at" AS t FROM screen_events
           WHERE event IN ('open', 'leave', 'return', 'submit') AND item_id IS NOT NULL AND "at" IS NOT NULL GROUP BY user_id, item_id, event, "at"),
o AS (SELECT *, row_number() OVER w AS k, lead(t) OVER w AS next_t FROM e WINDOW w AS (PARTITION BY user_id, item_id ORDER BY t, event_id)),
b AS (SELECT *, lag(event) OVER w AS before, lag(k) OVER w AS start_k, lag(t) OVER w AS start_t
      FROM o WHERE event IN ('open', 'submit') WINDOW w AS (PARTITION BY user_id, item_id ORDER BY k)),
v AS (SELECT b.user_id, b.item_id, b.t, b.event_id, count(o.k)::BIGINT AS n_leaves,
             (epoch_us(b.t) - epoch_us(b.start_t) - coalesce(sum(epoch_us(o.next_t) - epoch_us(o.t)), 0)) / 1e6 AS seconds
      FROM b LEFT JOIN o ON o.user_id = b.user_id AND o.item_id = b.item_id AND o.event = 'leave' AND o.k > b.start_k AND o.k < b.k
      WHERE b.event = 'submit' AND b.before = 'open' GROUP BY b.user_id, b.item_id, b.t, b.event_id, b.start_t)
SELECT a.row_id, a.user_id, a.item_id, a.answer, v.seconds, v.n_leaves
FROM attempts a JOIN v ON a.user_id = v.user_id AND a.item_id = v.item_id AND date_trunc('second', a.ts) = date_trunc('second', v.t)
QUALIFY row_number() OVER (PARTITION BY a.row_id ORDER BY v.t DESC, v.event_id DESC) = 1
"""

ANSWER_TIME_REPORT_SQL = f"""
WITH timed AS ({MEASURE_ANSWER_TIMES_SQL})
SELECT item_id, count(*)::BIGINT AS n_timed, avg(answer) AS answer_rate, median(seconds) AS median_seconds,
       median(seconds) FILTER (answer = 1) AS median_right_seconds, median(seconds) FILTER (answer = 0) AS median_wrong_seconds
FROM timed WHERE answer IN (0, 1) GROUP BY item_id
"""
