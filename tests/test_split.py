"""The stratified draw against a brute-force ranking, its quotas, and the warm-start laws."""

import datetime as dt
import hashlib
import math
import random

import numpy as np
import pytest

from ratings_engine.operators import split

T0 = dt.datetime(2001, 1, 1)
SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp"


def _ratings(spark, n=1500, seed=3, scale=(0.5, 1.0, 2.0, 3.0, 3.5, 4.0, 4.5, 5.0)):
    rng = random.Random(seed)
    keys = set()
    while len(keys) < n:
        keys.add((rng.randint(1, 120), rng.randint(1, 90)))
    rows = [(u, m, rng.choice(scale), T0) for u, m in sorted(keys)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def _brute_force(rows, p=0.1, seed=1):
    ratings = sorted(r[2] for r in rows)
    n = len(ratings)

    def q(prob):
        h = (n - 1) * prob
        lo = math.floor(h)
        hi = min(lo + 1, n - 1)
        return ratings[lo] + (h - lo) * (ratings[hi] - ratings[lo])

    breaks = sorted({q(x) for x in (0, 0.25, 0.5, 0.75, 1)})
    strata = {}
    for u, m, r, _ in rows:
        s = max(1, sum(1 for b in breaks if b < r))
        digest = hashlib.md5(f"{seed}:{u}:{m}".encode()).hexdigest()
        strata.setdefault(s, []).append((digest, u, m))
    held = set()
    for members in strata.values():
        members.sort()
        quota = -(-len(members) * 1 // 10)
        held |= {(u, m) for _, u, m in members[:quota]}
    return breaks, held


@pytest.mark.parametrize("max_rows_per_task", [1_000_000, 2])
def test_draw_matches_brute_force(spark, max_rows_per_task):
    rows, df = _ratings(spark)
    _, want = _brute_force(rows)
    drawn = split.stratified_split(df, max_rows_per_task=max_rows_per_task)
    got = {(r.user_id, r.movie_id) for r in drawn.filter("is_holdout").collect()}
    assert got == want
    assert drawn.count() == len(rows)


def test_draw_ignores_partitioning_and_the_histogram_shortcut(spark):
    rows, df = _ratings(spark, seed=5)
    base = {(r.user_id, r.movie_id) for r in split.stratified_split(df).filter("is_holdout").collect()}
    shuffled = df.repartition(7, "rating").sortWithinPartitions("movie_id")
    again = {(r.user_id, r.movie_id) for r in split.stratified_split(shuffled).filter("is_holdout").collect()}
    sketch = {(r.user_id, r.movie_id)
              for r in split.stratified_split(df, approx_accuracy=100_000).filter("is_holdout").collect()}
    assert base == again == sketch


def test_strata_quotas_are_exact(spark):
    rows, df = _ratings(spark, seed=9)
    strata = {r.stratum: r for r in split.rating_strata(df).collect()}
    drawn = split.stratified_split(df)
    held = {r["stratum"]: r["n"] for r in drawn.filter("is_holdout").groupBy("stratum").count()
            .withColumnRenamed("count", "n").collect()}
    assert {s: r.n_holdout for s, r in strata.items()} == held
    assert all(r.n_holdout == -(-r.n_rows // 10) for r in strata.values())
    breaks, _ = _brute_force(rows)
    assert split.rating_breaks(df) == pytest.approx(breaks)


def test_constant_ratings_and_one_row_strata(spark):
    const = spark.createDataFrame([(u, 1, 4.0, T0) for u in range(1, 12)], SCHEMA)
    strata = [tuple(r) for r in split.rating_strata(const).collect()]
    assert strata == [(1, 4.0, 4.0, 11, 2)]
    tiny = spark.createDataFrame([(1, 1, 1.0, T0), (2, 1, 3.0, T0), (3, 1, 5.0, T0)], SCHEMA)
    drawn = split.stratified_split(tiny)
    assert drawn.filter("is_holdout").count() == 3
    empty = spark.createDataFrame([], SCHEMA)
    assert split.rating_strata(empty).collect() == []
    assert split.stratified_split(empty).count() == 0


def test_warm_start_laws(spark):
    rows, df = _ratings(spark, n=400, seed=11)
    drawn = split.stratified_split(df)
    sets = split.warm_start_split(drawn)
    assert sets.count() == len(rows)
    train = sets.filter("NOT is_test")
    test = sets.filter("is_test")
    train_users = {r.user_id for r in train.select("user_id").collect()}
    train_movies = {r.movie_id for r in train.select("movie_id").collect()}
    assert all(r.user_id in train_users and r.movie_id in train_movies for r in test.collect())
    warm = {(r.user_id, r.movie_id) for r in split.warm_holdout_rows(drawn).collect()}
    cold = split.cold_holdout_rows(drawn).collect()
    assert warm == {(r.user_id, r.movie_id) for r in test.collect()}
    assert all(r.cold_user or r.cold_movie for r in cold)
    assert len(warm) + len(cold) == drawn.filter("is_holdout").count()
    summary = split.split_summary(sets).first()
    assert summary.n_train + summary.n_test == summary.n_rows == len(rows)
    assert summary.n_moved == len(cold)


def test_breaks_of_continuous_ratings_are_exact(spark):
    draw = random.Random(13)
    values = [draw.gauss(0, 1) for _ in range(3000)] + [1e6, -1e6, 0.0, 1.0, math.nextafter(1.0, 2)] * 3
    df = spark.createDataFrame([(i, 1, v, T0) for i, v in enumerate(values)], SCHEMA)
    assert split.rating_breaks(df) == pytest.approx(np.quantile(values, [0, 0.25, 0.5, 0.75, 1]).tolist(), rel=1e-15)
    places = set(range(0, len(values), 500)) | {0, len(values) - 1}
    assert split._values_at(df, places, -1e6, 1e6) == {i: sorted(values)[i] for i in places}
    strata = {r.stratum: r.n_holdout for r in split.rating_strata(df).collect()}
    held = split.stratified_split(df, max_rows_per_task=5).filter("is_holdout").groupBy("stratum").count()
    assert {r["stratum"]: r["count"] for r in held.collect()} == strata
