"""Hand-made inputs with known answers: ties, gaps, retries, edge vectors.

The nine-row log below is made up for the test.  It has a timestamp tie
(rows 1 and 2), a day-long gap (3), a retry (4), rows out of input order
(5 and 6) and a one-row learner whose ids disagree (8).
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from quizlens.operators import binning, ranking, sequence, stats, trend
from quizlens.operators.ordered import log_positions, ordered_prefix
from quizlens.sources.tables import LOG_SCHEMA

ROWS = [
    (0, 1, "A010001001", "A010000001", 1, "2020-03-02 09:00:00", 10),
    (1, 1, "A010001002", "A010000001", 0, "2020-03-02 09:00:20", 10),
    (2, 1, "A010001003", "A010000001", 1, "2020-03-02 09:00:20", 11),
    (3, 1, "A020002001", "A020000002", 1, "2020-03-03 09:00:20", 12),
    (4, 1, "A010001002", "A010000001", 1, "2020-03-03 09:00:50", 10),
    (5, 2, "A010001002", "A010000001", 0, "2020-04-05 10:00:30", 10),
    (6, 2, "A010001001", "A010000001", 0, "2020-04-05 10:00:00", 10),
    (7, 2, "A010001003", "A010000001", 1, "2020-04-05 10:00:50", 11),
    (8, 3, "A020002001", "A020000009", 1, "2020-04-06 08:00:00", 12),
]


def _ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if text else None


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame([(*r[:5], _ts(r[5]), r[6]) for r in ROWS], LOG_SCHEMA)


def by_row(df, *cols):
    return {r["row_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_entity_stats(log):
    users = {r["user_id"]: (r["n_attempts"], round(r["answer_rate"], 6)) for r in stats.user_stats(log).collect()}
    assert users == {1: (5, 0.8), 2: (3, 0.333333), 3: (1, 1.0)}
    tests = {r["test_id"]: (r["n_attempts"], round(r["answer_rate"], 6)) for r in stats.sheet_stats(log).collect()}
    assert tests == {"A010000001": (7, 0.571429), "A020000002": (1, 1.0), "A020000009": (1, 1.0)}
    profile = stats.dataset_profile(log).first()
    assert (profile.n_rows, profile.n_users, profile.n_items, profile.n_tests, profile.n_tags) == (9, 3, 4, 3, 3)
    assert math.isclose(profile.rate_percent, 66.666667, rel_tol=1e-6)
    assert stats.id_consistency(log).first().n_consistent == 8


def test_memory_features_look_only_backwards(log):
    mem = by_row(sequence.memory_features(log), "prior_rate")
    expected = {0: None, 1: 1.0, 2: 0.5, 3: 2 / 3, 4: 0.75, 6: None, 5: 0.0, 7: 0.0, 8: None}
    for row_id, value in expected.items():
        got = mem[row_id][0]
        assert (got is None and value is None) or math.isclose(got, value)
    # Flipping a row's answer never changes that row's own features.
    flipped = log.withColumn("answer", F.when(F.col("row_id") == 3, 0).otherwise(F.col("answer")))
    assert by_row(sequence.memory_features(flipped), "prior_rate")[3] == mem[3]


def test_chunking_does_not_change_results(log):
    wide = by_row(ordered_prefix(log, ["user_id"], {"c": F.col("answer")}), "seq", "c")
    narrow = by_row(ordered_prefix(log, ["user_id"], {"c": F.col("answer")}, chunk_seconds=1,
                                   null_chunk_rows=1), "seq", "c")
    assert wide == narrow
    pos = by_row(log_positions(log), "position")
    assert sorted(v[0] for v in pos.values()) == list(range(1, 10))
    assert pos[6][0] == 6 and pos[5][0] == 7 and pos[8][0] == 9


def test_null_times_sort_last(spark):
    rows = [(0, 1, "A", "T", 1, _ts("2021-01-01 00:00:05"), 1),
            (1, 1, "A", "T", 0, None, 1),
            (2, 1, "B", "T", 1, _ts("2021-01-01 00:00:00"), 1)]
    df = spark.createDataFrame(rows, LOG_SCHEMA)
    got = by_row(sequence.elapsed_seconds(df), "seq", "elapsed")
    assert got == {2: (1, 0.0), 0: (2, 5.0), 1: (3, 0.0)}


def _hist(spark, values, bins):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    return binning.histogram(df, "x", bins).orderBy("bin").collect()


def test_histogram_edges(spark):
    assert [r["n"] for r in _hist(spark, [0, 1, 2, 3, 4], 2)] == [2, 3]
    tenths = [i / 10 for i in range(11)]
    assert [r["n"] for r in _hist(spark, tenths, 10)] == [1, 1, 2, 0, 1, 2, 1, 0, 1, 2]
    const = _hist(spark, [3, 3], 2)
    assert [(r["lo"], r["hi"], r["n"]) for r in const] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]


def test_density_integrates_to_one(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [0, 1, 2, 3, 4]], "g string, x double")
    dens = binning.density_histogram(df, "x", 2, groups=["g"]).orderBy("bin").collect()
    assert [round(r["density"], 6) for r in dens] == [0.2, 0.3]
    assert math.isclose(sum(r["density"] * (r["hi"] - r["lo"]) for r in dens), 1.0)


def test_integer_count_bins(spark):
    df = spark.createDataFrame([(v, 1.0) for v in [1, 3, 4, 9, 10, 13]], "c long, y double")
    got = binning.integer_count_bins(df, "c", "y", bins=4).orderBy("bin").collect()
    assert [(r["lo"], r["hi"], r["n_counts"]) for r in got] == [(0, 3, 2), (3, 6, 1), (6, 9, 1)]


def test_constant_x_gives_nulls(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "x double, y double")
    assert trend.correlation(df, "x", "y").first()["r"] is None
    fit = trend.linear_fit(df, "x", "y").first()
    assert fit["slope"] is None and fit["r2"] is None


def test_two_point_fit_has_no_band(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0)], "x double, y double")
    band = trend.confidence_band(df, "x", "y", grid=3).orderBy("j").collect()
    assert [r["fit"] for r in band] == [1.0, 2.0, 3.0]
    assert all(r["se"] is None for r in band)


def test_gaps_ignore_the_session_time_zone(spark, log):
    before = by_row(sequence.elapsed_seconds(log), "elapsed")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        # A zone with a daylight-saving change inside the fixture's dates.
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        after = by_row(sequence.elapsed_seconds(log), "elapsed")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_gap_across_a_daylight_saving_change(spark):
    rows = [(0, 1, "A", "T", 1, _ts("2022-03-27 01:30:00"), 1),
            (1, 1, "B", "T", 1, _ts("2022-03-27 03:30:00"), 1)]
    df = spark.createDataFrame(rows, LOG_SCHEMA)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        gaps = by_row(sequence.elapsed_seconds(df), "elapsed")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    # Times are taken as written: two hours of wall clock.
    assert gaps[1][0] == 7200.0


def test_median_band_inside_one_tied_value(spark):
    df = spark.createDataFrame([(i, 3 if i < 40 else 7) for i in range(41)], "user_id long, n int").repartition(5)
    got = ranking.position_band(df, "n", half_width=2).select("position", "user_id").collect()
    assert sorted(map(tuple, got)) == [(18, 18), (19, 19), (20, 20), (21, 21)]
