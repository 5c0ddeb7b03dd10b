"""Sittings, shifts between logs and the choice of a blend on small made-up rows."""

from __future__ import annotations

import random

import pytest

from helpers import assert_same_rows
from quizlens.operators import sequence, stats
from quizlens.plans import sequences
from quizlens.sources.tables import LOG_SCHEMA


def test_sittings_across_chunk_borders(spark):
    """Random logs around full hours, where the histories are cut for processing."""
    import datetime as dt

    import duckdb

    rng, rows = random.Random(7), []
    for user in range(30):
        at = dt.datetime(2022, 5, 1, 9, 59, 50)
        for _ in range(60):
            at += dt.timedelta(seconds=rng.choice([0, 0, 5, 10, 3590, 3600, 3601, 7200]))
            rows.append((len(rows), user, rng.choice(["A1", "A2", None]), rng.choice(["T1", "T1", "T1", "T2", None]), rng.choice([0, 1, None, -1]), rng.choice([at, at, at, None]), 1))
    rows += [(len(rows) + i, *r[1:]) for i, r in enumerate(rows[::9])]
    rng.shuffle(rows)
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    duck = duckdb.connect()
    duck.register("attempts", log.toPandas().astype({"answer": "Int64"}))
    assert_same_rows(sequence.sittings(log), duck.execute(sequences.SHEET_SITTINGS_SQL).df())
    assert sequence.sittings(log.limit(0)).collect() == []


def test_shift_of_equal_disjoint_and_empty_logs(spark):
    one = spark.createDataFrame([(1, 1, "A", "T", 1, None, 3), (2, 1, "A", "U", -1, None, 3)], LOG_SCHEMA)
    other = spark.createDataFrame([(1, 1, "B", "T", -1, None, None)], LOG_SCHEMA)
    same = {r["feature"]: r for r in stats.distribution_shift(one, one).collect()}
    assert len(same) == 6 and same["item_id"]["distance"] == 0 and same["hour"]["distance"] is None
    apart = {r["feature"]: r for r in stats.distribution_shift(one, other).collect()}
    assert (apart["item_id"]["distance"], apart["item_id"]["unseen_share"], apart["item_id"]["n_unseen_hidden"]) == (1, 1, 1)
    assert apart["test_id"]["distance"] == 0.5 and apart["tag"]["distance"] is None and apart["tag"]["unseen_share"] is None
    assert {r["distance"] for r in stats.distribution_shift(one.limit(0), other).collect()} == {None}


def area(pairs):
    right, wrong = [s for s, y in pairs if y], [s for s, y in pairs if not y]
    return sum((a > b) + 0.5 * (a == b) for a in right for b in wrong) / (len(right) * len(wrong))
