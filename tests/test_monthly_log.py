"""The log in monthly parts: same rows as one merge, untouched files, honest account."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import assert_same_rows
from quizlens.plans import ingestion
from quizlens.sources.monthly import MonthlyLog
from quizlens.sources.tables import read_table

VALUES = ["user_id", "item_id", "test_id", "answer", "ts", "tag"]


def plain_account(spark, folder):
    """Load after load over Python dictionaries."""
    log = {r["row_id"]: r.asDict() | {"new": False} for r in read_table(spark, folder, "attempts").collect()}
    kept = [r.asDict() for r in ingestion.kept_feed_attempts(ingestion.read_feed(spark, folder)).collect()]
    by_key, out = {}, {}
    for r in log.values():
        by_key.setdefault((r["user_id"], r["item_id"], r["test_id"], r["ts"]), []).append(r)
    for load in sorted({r["received_at"].date().replace(day=1) for r in kept}):
        latest = {}
        for r in sorted((r for r in kept if r["received_at"].date().replace(day=1) == load), key=lambda r: (r["received_at"], r["feed_id"])):
            latest[r["user_id"], r["item_id"], r["test_id"], r["ts"]] = r
        for key, r in latest.items():
            part = out.setdefault((load, r["ts"].date().replace(day=1)), [0, 0, 0])
            for own in by_key.get(key, []):
                tag = r["tag"] if own["new"] else own["tag"]
                part[0] += (own["answer"], own["tag"]) != (r["answer"], tag)
                own["answer"], own["tag"] = r["answer"], tag
            if key not in by_key:
                part[1] += 1
                by_key[key] = [r | {"new": True}]
        for (own_load, month), part in out.items():
            if own_load == load:
                part[2] = sum(len(rows) for key, rows in by_key.items() if key[3] is not None and key[3].date().replace(day=1) == month)
    return {(*k, *v) for k, v in out.items() if v[0] + v[1]}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_account_and_final_log(spark, tmp_path, folder):
    root = str(tmp_path / "log")
    account = ingestion.merge_feed_by_month(spark, data_dir(folder), root)
    assert {tuple(r) for r in account.collect()} == plain_account(spark, data_dir(folder))
    final = MonthlyLog(spark, root).read()
    assert_same_rows(final.select(*VALUES), ingestion.merge_feed_into_log(spark, data_dir(folder)).select(*VALUES).toPandas())
    assert final.select("row_id").distinct().count() == final.count()
    before = MonthlyLog(spark, root).parts()
    ingestion.merge_feed_by_month(spark, data_dir(folder), root)
    assert MonthlyLog(spark, root).parts() == before, "a repeated run changes nothing"


def test_small_load_leaves_other_months_alone(spark, tmp_path):
    log = MonthlyLog(spark, str(tmp_path / "log"))
    log.start(read_table(spark, data_dir("sf0.001"), "attempts"))
    before = log.parts()
    row = log.read().where("ts IS NOT NULL AND item_id IS NOT NULL AND test_id IS NOT NULL AND answer = 1").orderBy("row_id").first()
    month, arrival = row["ts"].date().replace(day=1), dt.datetime(2023, 5, 1)
    change = spark.createDataFrame([(1, arrival, row["user_id"], row["item_id"], row["test_id"], 0, row["ts"], 5)],
                                   "feed_id long, received_at timestamp_ntz, user_id long, item_id string, test_id string, answer int, ts timestamp_ntz, tag int")
    log.merge(change, dt.date(2023, 5, 1))
    after = log.parts()
    assert {m for m in after if after[m] != before[m]} == {month}
    same = change.withColumn("received_at", F.lit(dt.datetime(2023, 6, 1)).cast("timestamp_ntz"))
    log.merge(same, dt.date(2023, 6, 1))
    assert log.parts() == after, "a load without changes rewrites no part"
    assert log.account().count() == 1
