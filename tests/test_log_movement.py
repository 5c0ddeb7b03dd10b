"""Jobs over the log sort and move its rows no more often than they need to, with the same results."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quizlens.operators import  sequence
from quizlens.operators.ordered import bucket_bounds, bucketed_prefix, ordered_prefix
from quizlens.sources.monthly import MonthlyLog
from quizlens.streaming.predictions import AnswerPredictor

SCHEMA = "row_id long, user_id long, item_id string, test_id string, answer int, ts timestamp_ntz, tag int"
START = dt.datetime(2022, 5, 31, 22, 0)


def made_up_log(spark, folder):
    """Stored rows of four learners, over two months, with missing tags and times."""
    rows = [(i, i % 4, f"A00000000{i % 7}", f"A00000000{i % 3}", i % 5 % 2, None if i % 11 == 0 else START + dt.timedelta(minutes=17 * i),
             None if i % 6 == 0 else i % 3) for i in range(120)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(folder))
    return spark.read.schema(SCHEMA).parquet(str(folder))


@pytest.fixture
def log(spark, tmp_path):
    """The made-up log in a session that plans its joins as for a large one."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield made_up_log(spark, tmp_path / "log")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def bucket_sizes(values, bounds) -> list[int]:
    return np.bincount(np.searchsorted(bounds, [r["x"] for r in values.select("x").collect()])).tolist()


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_running_sums_move_the_rows_once(log):
    sums = ordered_prefix(log, ["user_id", "tag"], {"right": F.col("answer")})
    # The rows once, their totals per chunk, in order, and back to the rows.
    assert plan_of(sums).count("Exchange hashpartitioning") == 4
    seen = {}
    for r in sorted(log.collect(), key=lambda r: (r["ts"] is None, r["ts"] or START, r["row_id"])):
        seen.setdefault((r["user_id"], r["tag"]), []).append(r)
    want = {r["row_id"]: (r["user_id"], r["tag"], k + 1, sum(x["answer"] for x in rows[:k + 1])) for rows in seen.values() for k, r in enumerate(rows)}
    assert {r["row_id"]: (r["user_id"], r["tag"], r["seq"], r["right"]) for r in sums.collect()} == want


def test_sittings_stay_with_their_learner_and_day(log, monkeypatch):
    plans = []
    monkeypatch.setattr(sequence, "written_once", lambda df, name: plans.append(plan_of(df)) or df)
    found = sequence.sittings(log)
    # Copies are found where one shuffle has put the days of a learner.
    assert plans[0].count("Exchange") == 1
    assert found.agg(F.sum("n_attempts")).first()[0] == log.where("ts IS NOT NULL").count()


def test_loads_of_a_month_are_written_where_they_were_merged(spark, log, tmp_path, monkeypatch):
    gathered = []
    plain = type(log).hint
    monkeypatch.setattr(type(log), "hint", lambda self, name, *a: gathered.append(name) or plain(self, name, *a))
    monthly = MonthlyLog(spark, str(tmp_path / "monthly"))
    monthly.start(log)
    feed = log.where("row_id IN (7, 8, 100)").select(
        F.col("row_id").alias("feed_id"), F.lit(START).alias("received_at"), "user_id", "item_id", "test_id", (1 - F.col("answer")).alias("answer"), "ts", "tag")
    monthly.merge(feed, dt.date(2022, 6, 1))
    assert gathered == ["rebalance"]        # only the first version, whose rows come in any order
    assert monthly.account().agg(F.sum("n_changed")).first()[0] == 3
    assert monthly.read().count() == 120


def test_rows_in_another_order_each_time_get_the_same_buckets(spark):
    def shuffled(batches):
        rows = pa.Table.from_batches(batches)
        yield from rows.take(pa.array(np.random.default_rng().permutation(len(rows)))).to_batches()

    values = spark.range(300_000, numPartitions=2).select(F.sqrt("id").alias("x"), F.lit(1).alias("w"), "id").mapInArrow(shuffled, "x double, w int, id long")
    reuse = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")     # the bounds are worked out for the rows and again for the totals
    try:
        assert bucketed_prefix(values, "x", "w").where("before <> id").count() == 0
        sizes = bucket_sizes(values, bucket_bounds(values, "x", 64).first()["_bounds"])
    finally:
        spark.conf.set("spark.sql.exchange.reuse", reuse)
    assert len(sizes) == 64 and max(sizes) < 4 * 300_000 / 64
