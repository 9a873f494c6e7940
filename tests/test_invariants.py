"""Sweeps equal direct refits, and model outputs do not depend on partitioning."""

import pytest

from ratings_engine.operators import metrics, model
from ratings_engine.plans import queries as q
from ratings_engine.plans.analysis import RatingAnalysis


@pytest.fixture(scope="module")
def analysis(spark, tables_dir):
    return q.analysis(spark, tables_dir)


@pytest.mark.parametrize("lam", [0.0, 2.5, 7.75])
def test_sweeps_equal_direct_refits(analysis, lam):
    train, test, mu = analysis.train, analysis.test, analysis.mu
    item_curve = {r.lam: r.rmse for r in analysis.movie_curve.collect()}
    joint_curve = {r.lam: r.rmse for r in analysis.joint_curve.collect()}
    item_only = model.BiasModel.fit(train, lam=lam, terms=("movie",), mu=mu)
    both = model.BiasModel.fit(train, lam=lam, mu=mu)
    assert metrics.rmse(item_only.transform(test)).first().rmse == pytest.approx(item_curve[lam], rel=1e-12)
    assert metrics.rmse(both.transform(test)).first().rmse == pytest.approx(joint_curve[lam], rel=1e-12)


def test_outputs_survive_repartitioning(spark, tables_dir, analysis):
    shuffled = q.usable_ratings(spark, tables_dir).repartition(5, "movie_id")
    other = RatingAnalysis(shuffled, None)
    assert {(r.user_id, r.movie_id) for r in other.test.collect()} == \
        {(r.user_id, r.movie_id) for r in analysis.test.collect()}
    a = {r.user_id: r.user_effect for r in analysis.user_effects.collect()}
    b = {r.user_id: r.user_effect for r in other.user_effects.collect()}
    assert a.keys() == b.keys()
    assert all(a[k] == pytest.approx(b[k], rel=1e-12, abs=1e-12) for k in a)
    assert other.joint_choice[0] == analysis.joint_choice[0]
    assert other.joint_choice[1] == pytest.approx(analysis.joint_choice[1], rel=1e-12)
