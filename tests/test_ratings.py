"""Ratings against a plain optimiser, and the laws that hold at the maximum."""

from __future__ import annotations

import numpy as np
import pytest
from quizlens.operators import ratings


def best_logs(u, i, right):
    """Newton's method on all ratings at once."""
    n, m = u.max() + 1, i.max() + 1
    z = np.zeros(n + m)
    design = np.zeros((len(u), n + m))
    design[np.arange(len(u)), u], design[np.arange(len(u)), n + i] = 1, -1
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ z))
        z += np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + np.eye(n + m), design.T @ (right - p) - z)
    return z[:n], z[n:]


def test_ratings_equal_a_plain_optimiser(spark):
    rng = np.random.default_rng(2)
    u, i = rng.integers(0, 12, 400), rng.integers(0, 9, 400)
    u, i = np.r_[u, [12] * 30, 13], np.r_[i, [9] * 30, 0]      # a pair apart from all others, and a learner with one answer
    right = np.r_[rng.random(400) < 0.3 + 0.05 * u[:400], [True] * 30, False].astype(int)
    rows = [(int(a), f"q{b}", int(c)) for a, b, c in zip(u, i, right)] + [(1, None, 1), (1, "q1", None), (50, "q1", -1)]
    got = {(r["kind"], r["id"]): r for r in ratings.fit_ratings(spark.createDataFrame(rows, "user_id long, item_id string, answer int")).collect()}
    x, y = best_logs(u, i, right)
    assert len(got) == 14 + 10
    for kind, name, logs, key in (("learner", "{}", x, u), ("question", "q{}", y, i)):
        for k, best in enumerate(logs):
            r = got[kind, name.format(k)]
            assert (r["n_answers"], r["n_correct"]) == ((key == k).sum(), right[key == k].sum())
            assert np.log(r["rating"]) == pytest.approx(best, abs=1e-3)
    assert ratings.fit_ratings(spark.createDataFrame([], "user_id long, item_id string, answer int")).collect() == []
