"""Errors per fold against plain Python, with a movie table too large to be sent to every task."""

import random
from collections import defaultdict

import pytest

from ratings_engine.operators import cross_validation


def _expected(rows, fitting, lam):
    """``fold: (n_scored, sse, mean_sse)`` by the formulas of the additive model."""
    out = {}
    for held, others in fitting.items():
        fit = [r for r in rows if r[3] in others]
        mu = sum(r[2] for r in fit) / len(fit)
        movies, users = defaultdict(list), defaultdict(list)
        for _, movie, rating, _ in fit:
            movies[movie].append(rating - mu)
        effect = {m: sum(d) / (len(d) + lam) for m, d in movies.items()}
        for user, movie, rating, _ in fit:
            users[user].append(rating - mu - effect[movie])
        scored = [(r[2] - mu, r[2] - mu - effect[r[1]] - sum(users[r[0]]) / (len(users[r[0]]) + lam))
                  for r in rows if r[3] == held and r[1] in movies and r[0] in users]
        if scored:
            out[held] = len(scored), sum(e * e for _, e in scored), sum(d * d for d, _ in scored)
    return out


@pytest.mark.parametrize("size", [3, 1000])
def test_each_rating_is_shuffled_once_for_all_folds(spark, monkeypatch, size):
    monkeypatch.setattr(cross_validation, "SLICE", size)  # users go on in the next slice
    monkeypatch.setattr(cross_validation, "DEFAULT_BROADCAST_ROWS", 0)
    draw = random.Random(2)
    rows = [(u, m, draw.randint(1, 10) / 2, draw.choice([2001, 2002, 2004, 2007])) for u in range(25) for m in draw.sample(range(30), draw.randint(1, 9))]
    table = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, fold long")
    for fitting in ({2002: [2001], 2004: [2001, 2002], 2007: [2001, 2002, 2004]}, {2001: [2002, 2004], 2002: [2001]}):
        errors = cross_validation.fold_errors(table, fitting, [0.0, 2.5])
        assert "Generate" not in errors._jdf.queryExecution().executedPlan().toString()  # no copy of a rating per fold
        got = {(r.held_fold, r.lam): (r.n_scored, r.sse, r.mean_sse) for r in errors.collect()}
        want = {(fold, lam): found for lam in (0.0, 2.5) for fold, found in _expected(rows, fitting, lam).items()}
        assert got.keys() == want.keys()
        assert all(got[k] == pytest.approx(want[k], abs=1e-9) for k in want)
