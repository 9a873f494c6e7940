"""Profiling operators: counts, sketches, samples, pivots and popularity filters."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ratings_engine.operators import cleaning, profile, sampling

T0 = dt.datetime(2005, 5, 5)


def _usable(spark, n=3000, seed=2):
    rng = random.Random(seed)
    rows = {(rng.randint(1, 700), rng.randint(1, 300)): rng.randint(1, 10) / 2 for _ in range(n)}
    return spark.createDataFrame([(u, m, r, T0, T0) for (u, m), r in rows.items()],
                                 "user_id bigint, movie_id bigint, rating double, rated_at timestamp, "
                                 "loaded_at timestamp")


def test_cleaning_keeps_latest_valid_row_per_pair(spark):
    t = [dt.datetime(2004, 1, d) for d in range(1, 6)]
    rows = [(1, 1, 3.0, t[1], t[1]), (1, 1, 3.0, t[1], t[1]), (1, 1, 5.0, t[0], t[4]),
            (1, 1, 4.0, t[1], t[2]), (2, 1, None, t[3], t[3]), (2, 1, 2.0, t[2], t[2]),
            (3, 1, 3.3, t[1], t[1]), (3, 2, 10.0, t[1], t[1]), (3, 2, float("nan"), t[2], t[2])]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, rated_at timestamp, "
                                     "loaded_at timestamp")
    got = sorted((r.user_id, r.movie_id, r.rating) for r in cleaning.clean_ratings(df).collect())
    assert got == [(1, 1, 4.0), (2, 1, 2.0)]
    assert cleaning.invalid_ratings(df).count() == 4


def test_approx_counts_within_five_percent(spark):
    usable = _usable(spark)
    exact = profile.entity_counts(usable).first()
    approx = profile.approx_entity_counts(usable).first()
    assert abs(approx.n_users - exact.n_users) <= 0.05 * exact.n_users
    assert abs(approx.n_movies - exact.n_movies) <= 0.05 * exact.n_movies
    dens = profile.rating_matrix_density(usable).first()
    assert dens.density == dens.n_ratings / (dens.n_users * dens.n_movies)
    empty = usable.limit(0)
    assert tuple(profile.entity_counts(empty).first()) == (0, 0)
    assert profile.rating_matrix_density(empty).first().density is None


def test_samples_ignore_partitioning_and_cover_small_inputs(spark):
    usable = _usable(spark)
    a = {r.user_id for r in sampling.sample_keys(usable, "user_id", 100, 1).collect()}
    b = {r.user_id for r in sampling.sample_keys(usable.repartition(5), "user_id", 100, 1).collect()}
    assert a == b and len(a) == 100
    assert a != {r.user_id for r in sampling.sample_keys(usable, "user_id", 100, 2).collect()}
    small = usable.filter("user_id <= 3")
    n_small = small.select("user_id").distinct().count()
    assert sampling.sample_keys(small, "user_id", 100).count() == n_small
    grid = sampling.sparsity_sample(usable, 100, 100, 1)
    users = grid.select("user_id").distinct().count()
    movies = grid.select("movie_id").distinct().count()
    assert grid.count() == users * movies and users == 100 and movies == 100
    rated = {(r.user_id, r.movie_id) for r in usable.select("user_id", "movie_id").collect()}
    assert all(r.rated == ((r.user_id, r.movie_id) in rated) for r in grid.collect())


def test_pivot_schema_is_fixed(spark):
    usable = _usable(spark)
    wide = profile.presence_pivot(usable, range(1, 11))
    assert wide.columns == ["user_id"] + [f"movie_{k}" for k in range(1, 11)]
    empty = profile.presence_pivot(usable.limit(0), range(1, 11))
    assert empty.columns == wide.columns and empty.count() == 0
    assert dict(empty.dtypes)["movie_1"] == "int"


def test_item_counts_match_a_window_count(spark):
    usable = _usable(spark)
    got = sorted(tuple(r) for r in profile.attach_item_counts(usable).collect())
    want = usable.select("user_id", "movie_id", "rating",
                         F.count(F.lit(1)).over(Window.partitionBy("movie_id")).alias("n_ratings"))
    assert got == sorted(tuple(r) for r in want.collect())


def test_popularity_filter_rule(spark):
    rows = [(u, 1, 4.0) for u in range(1, 6)] + [(u, 2, 3.0) for u in range(1, 3)] + \
           [(u, 3, 2.0) for u in range(1, 4)] + [(u, 9, 1.0) for u in range(1, 6)]
    usable = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    movies = spark.createDataFrame([(1, "One"), (9, "Nine")], "movie_id bigint, title string")
    kept = profile.filter_by_popularity(usable, movies, min_count=4, exact_counts=(2,), exclude=(9,))
    assert sorted({(r.movie_id, r.n_ratings, r.title) for r in kept.collect()}) == [(1, 5, "One"), (2, 2, None)]


def test_fused_upsert_equals_clean_then_merge(spark):
    from ratings_engine.operators import upsert
    t = [dt.datetime(2006, 1, d) for d in range(1, 6)]
    facts = spark.createDataFrame(
        [(1, 1, 3.0, t[1], t[1]), (1, 1, 4.0, t[1], t[2]), (2, 2, 2.0, t[3], t[3]), (3, 3, None, t[4], t[4]),
         (4, 4, 1.0, t[0], t[0])],
        "user_id bigint, movie_id bigint, rating double, rated_at timestamp, loaded_at timestamp")
    lines = spark.createDataFrame(
        [("b1", 1, 1, 1, 5.0, t[1]), ("b0", 9, 2, 2, 1.0, t[3]), ("b1", 2, 2, 2, 1.5, t[3]),
         ("b1", 3, 3, 3, 2.5, t[0]), ("b2", 1, 4, 4, 0.5, t[0]), ("b2", 1, 4, 4, 0.5, t[0])],
        "batch string, line_no bigint, user_id bigint, movie_id bigint, rating double, rated_at timestamp")
    fused = sorted(tuple(r) for r in upsert.upsert_ratings_from_facts(facts, lines).collect())
    staged = sorted(tuple(r) for r in upsert.upsert_ratings(cleaning.clean_ratings(facts), lines).collect())
    assert fused == staged
    assert [r[2] for r in fused] == [5.0, 1.5, 2.5, 0.5]
