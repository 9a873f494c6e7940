"""Box statistics and histograms against hand-worked values and brute force."""

import random

import pytest

from ratings_engine.operators import distribution


def test_box_stats_fixture_with_null_and_merged_titles(spark):
    values = [0.5, 3, 3.5, 3.5, 4, 4, 4.5, 5]
    rows = [("A", float(v)) for v in values] + [(None, 2.0), (None, 4.0), ("B", 1.0)]
    df = spark.createDataFrame(rows, "title string, rating double")
    got = {r.title: tuple(r)[1:] for r in distribution.box_stats(df).collect()}
    assert got["A"] == (8, 3.0, 3.375, 3.75, 4.125, 5.0, 1)
    assert got[None] == (2, 2.0, 2.5, 3.0, 3.5, 4.0, 0)
    assert got["B"] == (1, 1.0, 1.0, 1.0, 1.0, 1.0, 0)


def test_approx_box_stats_quartiles_are_group_values_near_their_rank(spark):
    rng = random.Random(7)
    rows = [("t%d" % (i % 3), float(rng.randint(1, 10)) / 2) for i in range(3000)]
    df = spark.createDataFrame(rows, "title string, rating double")
    for r in distribution.approx_box_stats(df).collect():
        xs = sorted(v for t, v in rows if t == r.title)
        n = len(xs)
        assert r.n == n
        for q, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
            h = 1 + (n - 1) * p
            ranks = [i + 1 for i, x in enumerate(xs) if x == q]
            assert ranks and min(abs(k - h) for k in ranks) <= 0.01 * n
        lo = r.q1 - 1.5 * (r.q3 - r.q1)
        hi = r.q3 + 1.5 * (r.q3 - r.q1)
        assert r.whisker_lo == min(x for x in xs if x >= lo)
        assert r.whisker_hi == max(x for x in xs if x <= hi)
        assert r.n_outliers == sum(1 for x in xs if x < lo or x > hi)


def test_histogram_fixture(spark):
    df = spark.createDataFrame([(5 / 8,), (-0.5,), (1.5,), (-3.0,), (0.5,)], "movie_effect double")
    got = [(r.bin, r.n_movies) for r in distribution.histogram(df).collect()]
    assert [b for b, _ in got] == list(range(-6, 4))
    assert [n for _, n in got] == [1, 0, 0, 0, 0, 1, 0, 2, 0, 1]
    first = distribution.histogram(df).first()
    assert (first.lo, first.hi) == pytest.approx((-3.25, -2.75))


def test_histogram_of_constant_and_empty_input(spark):
    const = spark.createDataFrame([(0.25,), (0.25,)], "movie_effect double")
    assert [tuple(r) for r in distribution.histogram(const).collect()] == [(0, 0.25, 0.25, 2)]
    empty = spark.createDataFrame([], "movie_effect double")
    assert distribution.histogram(empty).collect() == []
