"""CSV round trip, invariance under repartitioning, and the shape of physical plans."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from conftest import data_dir
from helpers import assert_same_rows
from quizlens.operators import feed, sequence, stats
from quizlens.plans import ingestion, profile, sequences
from quizlens.sources import tables
from quizlens.sources.tables import FEATURE_SCHEMA, read_feature_table, read_interactions, read_table, write_csv

# A made-up log in the competition CSV layout, columns in an unusual order.
CSV_TEXT = """KnowledgeTag,Timestamp,answerCode,testId,assessmentItemID,userID,row_id
10,2020-03-02 09:00:00,1,A010000001,A010001001,1,0
10,2020-03-02 09:00:20,0,A010000001,A010001002,1,1
11,2020-03-02 09:00:20,1,A010000001,A010001003,1,2
,2020-04-05 10:00:30,,A010000001,A010001002,2,3
"""


def test_csv_log_binds_columns_by_name(spark, tmp_path):
    path = tmp_path / "log.csv"
    path.write_text(CSV_TEXT)
    log = read_interactions(spark, str(path)).orderBy("row_id").collect()
    assert [r.user_id for r in log] == [1, 1, 1, 2]
    assert log[0].item_id == "A010001001" and log[0].test_id == "A010000001"
    assert log[1].ts == dt.datetime(2020, 3, 2, 9, 0, 20)
    assert log[3].answer is None and log[3].tag is None


def test_parquet_log_round_trips_through_csv(spark, tmp_path):
    original = read_table(spark, data_dir("sf0.001"), "attempts")
    write_csv(original, str(tmp_path / "out"))
    again = read_interactions(spark, str(tmp_path / "out"))
    assert_same_rows(stats.user_stats(again), stats.user_stats(original).toPandas())


def test_feature_csv_with_declared_schema(spark, tmp_path):
    rows = read_table(spark, data_dir("sf0.001"), "feature_rows")
    write_csv(rows, str(tmp_path / "features"))
    again = read_feature_table(spark, str(tmp_path / "features"), FEATURE_SCHEMA)
    assert again.schema == FEATURE_SCHEMA
    assert again.count() == rows.count()


def test_results_survive_repartitioning(spark):
    log = read_table(spark, data_dir("sf0.001"), "attempts")
    shuffled = log.repartition(7, F.rand(3))
    a = sequence.rolling_rate(log, (5, 20)).select("row_id", "seq", "rate_5", "rate_20")
    b = sequence.rolling_rate(shuffled, (5, 20)).select("row_id", "seq", "rate_5", "rate_20")
    assert_same_rows(a, b.toPandas())


def test_last_cumulative_rate_is_the_user_rate(spark):
    log = read_table(spark, data_dir("sf0.001"), "attempts")
    curves = sequence.cumulative_rate(log)
    last = curves.groupBy("user_id").agg(F.max_by("cum_rate", "seq").alias("last_rate"))
    joined = last.join(stats.user_stats(log), "user_id")
    assert joined.filter(F.abs(F.col("last_rate") - F.col("answer_rate")) > 1e-12).count() == 0


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sequence_plans_have_no_python_and_no_global_window(spark):
    df = sequences.learning_curves(spark, data_dir("sf0.001"))
    plan = _plan_text(df)
    assert "Python" not in plan and "ArrowEval" not in plan
    # Every window is partitioned: none sorts the whole log in one task.
    assert "SinglePartition" not in plan
    # Columns the curves do not need are pruned at the Parquet scan.
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("item_id" not in line and "test_id" not in line for line in scans)


def test_unfinished_versions_are_never_read(spark, tmp_path):
    from quizlens.sources.store import read_latest, write_version
    table = str(tmp_path / "table")
    write_version(spark.createDataFrame([(1,)], "x int"), table)
    # A later version whose write never finished: data files but no completion marker.
    broken = tmp_path / "table" / "v=99999999T999999999999999-broken"
    broken.mkdir(parents=True)
    spark.createDataFrame([(2,)], "x int").write.parquet(str(tmp_path / "elsewhere"))
    for f in (tmp_path / "elsewhere").iterdir():
        if f.name.endswith(".parquet"):
            (broken / f.name).write_bytes(f.read_bytes())
    assert [r.x for r in read_latest(spark, table).collect()] == [1]


def test_csv_rows_keep_the_order_of_files_and_lines(spark, tmp_path):
    """The second file is larger, so scan tasks read it first."""
    for name, first, n in (("a", 0, 50), ("b", 50, 4000)):
        (tmp_path / f"{name}.csv").write_text("userID,assessmentItemID,testId,answerCode,Timestamp,KnowledgeTag\n" + "".join(
            f"{i},A010001001,A010000001,1,2022-03-01 00:00:00,5\n" for i in range(first, first + n)))
    rows = tables.read_interactions(spark, str(tmp_path)).select("row_id", "user_id").collect()
    assert len(rows) == 4050 and all(r["row_id"] == r["user_id"] for r in rows)


def test_values_that_end_in_a_line_break_are_invalid(spark):
    good = (1, None, "12", "A010001001", "A010000001", "1", "2022-03-01 10:00:00", "5")
    rows = [good] + [good[:i] + (good[i] + "\n",) + good[i + 1:] for i in (2, 3, 4, 5, 6, 7)]
    parsed = feed.parse_feed(spark.createDataFrame(rows, tables.FEED_SCHEMA))
    assert [r["valid"] for r in parsed.collect()] == [True] + [False] * 6


def test_sketches_stay_near_the_exact_results(spark):
    folder = data_dir("sf0.01")
    exact, near = profile.dataset_profile(spark, folder).first(), profile.approx_dataset_profile(spark, folder).first()
    assert near["n_rows"] == exact["n_rows"] and abs(near["rate_percent"] - exact["rate_percent"]) < 1e-9
    for c in ("n_users", "n_items", "n_tests", "n_tags"):
        assert abs(near[c] - exact[c]) <= 0.05 * exact[c]
    gaps = sorted(r["elapsed"] for r in sequences.elapsed_seconds(spark, folder).where("elapsed > 5").collect())
    found = {r["p"]: r["value"] for r in sequences.approx_gap_quartiles(spark, folder).collect()}
    assert sorted(found) == [0.25, 0.5, 0.75]
    for p, value in found.items():
        first, last = bisect_left(gaps, value) + 1, bisect_right(gaps, value)
        assert first <= last and first - 0.01 * len(gaps) <= p * len(gaps) <= last + 0.01 * len(gaps)


def test_feeds_loaded_in_turn_add_up(spark, tmp_path):
    """A made-up log of one attempt; the second feed corrects an attempt that the first one brought."""
    ids, log = ("A010001001", "A010000001"), str(tmp_path / "log")
    day = [dt.datetime(2022, 3, d) for d in range(1, 5)]
    feeds = {"a": [(1, day[1], "1", *ids, "1", "2022-03-01 00:00:00", "5"), (2, day[1], "2", *ids, "0", "2022-03-01 00:00:00", "5")],
             "b": [(3, day[2], "2", *ids, "1", "2022-03-01 00:00:00", "6")]}
    for name, rows in feeds.items():
        spark.createDataFrame([(0, 1, *ids, 0, day[0], 5)], tables.LOG_SCHEMA).write.parquet(str(tmp_path / name / "attempts.parquet"))
        spark.createDataFrame(rows, tables.FEED_SCHEMA).write.parquet(str(tmp_path / name / "attempt_feed.parquet"))
    columns = ["row_id", "user_id", "answer", "tag", "source"]

    def load(name):
        return sorted(map(tuple, ingestion.merge_feed_into_log(spark, str(tmp_path / name), out_root=log).select(columns).collect()))

    assert load("a") == [(0, 1, 1, 5, "updated"), (3, 2, 0, 5, "feed")]
    both = [(0, 1, 1, 5, "updated"), (3, 2, 1, 6, "feed")]
    assert load("b") == both
    # The older feed once more: nothing changes.
    assert load("a") == both
