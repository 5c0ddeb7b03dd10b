"""Answering times, discrimination and skill pairs on small logs made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quizlens.operators import item_analysis, screen_time

LOG = "row_id long, user_id long, item_id string, test_id string, answer int, ts timestamp_ntz, tag int"
EVENTS = "event_id long, user_id long, item_id string, event string, at timestamp_ntz"
NOON = dt.datetime(2023, 1, 1, 12)


def at(seconds: float) -> dt.datetime:
    return NOON + dt.timedelta(seconds=seconds)


def screen(spark, *events):
    return spark.createDataFrame([(k, 1, "q", e, at(s)) for k, (e, s) in enumerate(events)], EVENTS)


def test_time_away_and_open_questions_do_not_count(spark):
    events = screen(spark, ("submit", 1), ("open", 10), ("leave", 11), ("open", 20), ("leave", 22), ("leave", 25), ("return", 30), ("submit", 30.5),
                    ("submit", 31), ("leave", 40), ("open", 3590), ("blink", 3595), ("submit", 3601.25), ("open", 3601.5), ("submit", 3601.75))
    found = [(r["submitted"]["at"], r["seconds"], r["n_leaves"]) for r in screen_time.visits(events.union(events.withColumn("event_id", F.col("event_id") + 100))).orderBy("submitted").collect()]
    assert found == [(at(30.5), 2.5, 2), (at(3601.25), 11.25, 0), (at(3601.75), 0.25, 0)]
    log = spark.createDataFrame([(1, 1, "q", "t", 1, at(30), 1), (2, 1, "q", "t", None, at(3601), 1), (3, 1, "q", "t", None, at(3601), 1),
                                 (4, 1, None, "t", 1, at(30), 1), (5, 2, "q", "t", 1, at(30), 1), (6, 1, "q", "t", 0, None, 1)], LOG)
    rows = screen_time.measured_attempts(log, events).orderBy("row_id").collect()
    assert [(r["row_id"], r["answer"], r["seconds"], r["n_leaves"]) for r in rows] == [(1, 1, 2.5, 2), (2, None, 0.25, 0), (3, None, 0.25, 0)]


def test_discrimination_tells_good_from_bad_questions(spark):
    # Learner k answers questions 0 to 9 right below k; "odd" is right for weak learners only.
    rows = [(k, f"q{i}", int(i < k)) for k in range(11) for i in range(10)] + [(k, "odd", int(k < 5)) for k in range(11)] + [(99, "q1", 1)]
    rows += [(k, "odd", 1) for k in range(11)]          # retries say nothing
    log = spark.createDataFrame([(n, u, i, "t", a, at(n), 1) for n, (u, i, a) in enumerate(rows)], LOG)
    found = {r["item_id"]: r for r in item_analysis.question_discrimination(log).collect()}
    assert found["odd"]["discrimination"] < -0.8 < 0.4 < found["q5"]["discrimination"]
    assert found["q1"]["n_learners"] == 11


def test_skill_pairs_follow_the_first_answers(spark):
    rows = [(1, 1, 5), (1, 0, 6), (1, 1, 6), (2, 0, 6), (2, 1, 5), (3, 0, 5), (3, 1, 6), (4, 1, 5), (4, None, 6), (4, 1, None)]
    log = spark.createDataFrame([(n, u, "q", "t", a, at(0), tag) for n, (u, a, tag) in enumerate(rows)], LOG)
    found = {tuple(r) for r in item_analysis.skill_prerequisites(log).collect()}
    assert found == {(5, 6, 2, 1, 0.0, 1.0, -1.0), (6, 5, 1, 0, None, 1.0, None)}


def test_empty_tables(spark):
    log, events = spark.createDataFrame([], LOG), spark.createDataFrame([], EVENTS)
    for found in (item_analysis.forgetting_curve(log), item_analysis.question_discrimination(log), item_analysis.skill_prerequisites(log),
                  screen_time.answer_time_report(screen_time.measured_attempts(log, events))):
        assert found.collect() == []
