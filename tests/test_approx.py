"""Approximate queries stay within their error bounds on the given tables."""

import os
from pathlib import Path

import pytest

from ratings_engine.plans import queries as q


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


def test_approx_entity_counts_within_five_percent(spark, folder):
    exact = q.entity_counts(spark, folder).first()
    approx = q.approx_entity_counts(spark, folder).first()
    assert abs(approx.n_users - exact.n_users) <= 0.05 * exact.n_users
    assert abs(approx.n_movies - exact.n_movies) <= 0.05 * exact.n_movies


def test_approx_strata_equal_exact_on_half_stars(spark, folder):
    exact = sorted(tuple(r) for r in q.rating_strata(spark, folder).collect())
    approx = sorted(tuple(r) for r in q.approx_rating_strata(spark, folder).collect())
    assert approx == exact


def test_approx_box_stats_within_rank_tolerance(spark, folder):
    rows = [(r.title, r.rating) for r in q.filter_by_popularity(spark, folder).collect()]
    for r in q.approx_rating_box_stats(spark, folder).collect():
        xs = sorted(v for t, v in rows if t == r.title)
        n = len(xs)
        assert r.n == n
        for value, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
            h = 1 + (n - 1) * p
            ranks = [i + 1 for i, x in enumerate(xs) if x == value]
            assert ranks and min(abs(k - h) for k in ranks) <= 0.01 * n
        lo = r.q1 - 1.5 * (r.q3 - r.q1)
        hi = r.q3 + 1.5 * (r.q3 - r.q1)
        assert r.whisker_lo == min(x for x in xs if x >= lo)
        assert r.whisker_hi == max(x for x in xs if x <= hi)
        assert r.n_outliers == sum(1 for x in xs if x < lo or x > hi)
