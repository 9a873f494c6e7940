"""Exact model fixture: effects, predictions, scores and both sweeps on a hand-worked holdout."""

import datetime as dt
from fractions import Fraction

import pytest

from ratings_engine.operators import tuning
from ratings_engine.plans.analysis import RatingAnalysis

T0 = dt.datetime(2000, 1, 1)
TRAIN = [(1, 10, 5.0), (1, 20, 3.0), (1, 30, 5.0), (2, 10, 4.0), (2, 20, 2.0), (3, 10, 4.5), (3, 20, 4.0),
         (3, 40, 0.5)]
HOLDOUT = [(2, 30, 4.0), (1, 40, 2.5), (2, 40, 1.5), (3, 30, 4.5), (4, 10, 3.0), (1, 50, 4.0)]


@pytest.fixture(scope="module")
def fixture_analysis(spark):
    rows = [(u, m, r, T0, False) for u, m, r in TRAIN] + [(u, m, r, T0, True) for u, m, r in HOLDOUT]
    drawn = spark.createDataFrame(
        rows, "user_id bigint, movie_id bigint, rating double, rated_at timestamp, is_holdout boolean")
    movies = spark.createDataFrame([(10, "Ten"), (20, "Twenty"), (30, None), (40, "Forty")],
                                   "movie_id bigint, title string")
    return RatingAnalysis.from_holdout(drawn, movies, lams=[0.0, 0.5, 1.0, 1.5, 2.0])


def _by_key(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_repair_moves_cold_rows_back_to_train(fixture_analysis):
    sets = fixture_analysis.sets
    test = {(r.user_id, r.movie_id) for r in sets.filter("is_test").collect()}
    assert test == {(2, 30), (1, 40), (2, 40), (3, 30)}
    assert sets.filter("NOT is_test").count() == 10
    assert fixture_analysis.mu == 3.5


def test_effects_at_zero_and_one(fixture_analysis):
    exact = {10: Fraction(5, 8), 20: Fraction(-1, 2), 30: Fraction(3, 2), 40: Fraction(-3), 50: Fraction(1, 2)}
    got = _by_key(fixture_analysis.movie_effects, "movie_id", "movie_effect")
    assert got == pytest.approx({k: float(v) for k, v in exact.items()})
    shrunk = _by_key(fixture_analysis.regularized_movie_effects(1.0), "movie_id", "movie_effect")
    assert shrunk == pytest.approx({10: 0.5, 20: -0.375, 30: 0.75, 40: -1.5, 50: 0.25})
    users = _by_key(fixture_analysis.user_effects, "user_id", "user_effect")
    assert users == pytest.approx({1: 7 / 32, 2: -9 / 16, 3: 11 / 24, 4: -9 / 8})
    users1 = _by_key(fixture_analysis.regularized_user_effects(1.0), "user_id", "user_effect")
    assert users1 == pytest.approx({1: 3 / 8, 2: -3 / 8, 3: -1 / 32, 4: -1 / 2})


def test_scores_and_unclipped_prediction(fixture_analysis):
    board = {r.step: r.rmse for r in fixture_analysis.baseline_leaderboard().collect()}
    assert board == pytest.approx({1: 1.25, 2: 1.25, 3: 1.296540}, abs=1e-6)
    preds = {(r.user_id, r.movie_id): r.prediction
             for r in fixture_analysis.predictions(("movie", "user")).collect()}
    assert preds[(2, 40)] == pytest.approx(-0.0625)


def test_sweeps_choose_one_and_match_direct_refits(fixture_analysis):
    item = _by_key(fixture_analysis.movie_curve, "lam", "rmse")
    joint = _by_key(fixture_analysis.joint_curve, "lam", "rmse")
    assert item[0.0] == pytest.approx(1.25) and item[1.0] == pytest.approx(0.395285, abs=1e-6)
    assert joint[0.0] == pytest.approx(1.296540, abs=1e-6) and joint[1.0] == pytest.approx(0.177466, abs=1e-6)
    assert fixture_analysis.movie_choice[0] == 1.0
    assert fixture_analysis.joint_choice[0] == 1.0
    final = fixture_analysis.final_model_predictions()
    err = [(r.rating - r.prediction) ** 2 for r in final.collect()]
    assert (sum(err) / len(err)) ** 0.5 == pytest.approx(fixture_analysis.joint_choice[1])


def test_rankings_break_ties_by_id(fixture_analysis):
    best = fixture_analysis.ranked(fixture_analysis.movie_effects, ascending=False).collect()
    assert [r.movie_id for r in best] == [30, 10, 50, 20, 40]
    assert [r.place for r in best] == [1, 2, 3, 4, 5]
    assert best[0].title is None
    worst = fixture_analysis.ranked(fixture_analysis.movie_effects, ascending=True, k=2).collect()
    assert [r.movie_id for r in worst] == [40, 20]


def test_shrinkage_never_grows_an_effect(fixture_analysis):
    for r in fixture_analysis.shrinkage_comparison().collect():
        assert abs(r.regularized) <= abs(r.original) + 1e-15
        assert r.regularized * r.original >= 0
        assert r.size == pytest.approx(r.n_ratings ** 0.5)


def test_unseen_key_gives_null_score(spark):
    train = spark.createDataFrame([(1, 10, 4.0), (2, 10, 3.0)], "user_id bigint, movie_id bigint, rating double")
    test = spark.createDataFrame([(1, 10, 5.0), (3, 10, 2.0)], "user_id bigint, movie_id bigint, rating double")
    stats = spark.createDataFrame([(10, 0.5, 2)], "movie_id bigint, residual_sum double, n_ratings bigint")
    curve = tuning.sweep_joint_lambda(train, stats, test, 3.5, [0.0, 1.0]).collect()
    assert all(r.rmse is None for r in curve)
    assert tuning.best_lambda(spark.createDataFrame([(0.0, None)], "lam double, rmse double")) == (None, None)


def test_flat_loss_curve_picks_lowest_penalty(spark):
    curve = spark.createDataFrame([(0.5, 1.0), (0.0, 1.0 + 1e-15), (1.0, 1.0)], "lam double, rmse double")
    assert tuning.best_lambda(curve) == (0.0, 1.0)


def test_penalty_grid(spark):
    from ratings_engine.functions.grid import lambda_grid, lambda_values
    values = [r.lam for r in lambda_grid(spark).collect()]
    assert len(values) == 41 and values[0] == 0.0 and values[-1] == 10.0 and values[1] == 0.25
    assert lambda_values(0, 1, 0.1)[-1] == 1.0 and len(lambda_values(0, 1, 0.1)) == 11
    with pytest.raises(ValueError):
        lambda_values(-1, 1, 0.5)


def test_filter_users_by_list_and_table(spark):
    from ratings_engine.operators.profile import filter_users
    rows = spark.createDataFrame([(1, 10, 4.0), (2, 10, 3.0), (3, 20, 2.0)],
                                 "user_id bigint, movie_id bigint, rating double")
    assert sorted(r.user_id for r in filter_users(rows, [1, 3]).collect()) == [1, 3]
    users = spark.createDataFrame([(2,), (2,), (5,)], "user_id bigint")
    assert [r.user_id for r in filter_users(rows, users).collect()] == [2]


def test_shrunk_effects_at_zero_equal_unshrunk_and_shrink_monotonically(fixture_analysis):
    raw = _by_key(fixture_analysis.movie_effects, "movie_id", "movie_effect")
    assert _by_key(fixture_analysis.regularized_movie_effects(0.0), "movie_id", "movie_effect") == raw
    previous = raw
    for lam in (0.5, 1.0, 4.0, 10.0):
        shrunk = _by_key(fixture_analysis.regularized_movie_effects(lam), "movie_id", "movie_effect")
        assert all(abs(shrunk[k]) <= abs(previous[k]) for k in raw)
        previous = shrunk
