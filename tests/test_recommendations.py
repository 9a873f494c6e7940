"""Recommendation lists, latent tastes and saved models against plain Python."""

import random

from pyspark.sql import functions as F

from ratings_engine.operators import factors, recommend, similarity
from ratings_engine.operators.genres import genre_names
from ratings_engine.operators.metrics import batch_errors
from ratings_engine.operators.model import BiasModel
from ratings_engine.plans import queries as q


def test_lists_skip_rated_movies(spark):
    draw = random.Random(1)
    scores = {m: draw.choice([1.0, 1.0 + 1e-12, 0.5, -2.0, draw.random()]) for m in range(30)}
    rated = {u: draw.sample(range(32), draw.choice([1, 3, 28, 32])) for u in range(60)}  # 30 and 31 are not ranked
    ranked = recommend.rank_movies(spark.createDataFrame(list(scores.items()), "movie_id long, s double"), "s")
    ratings = spark.createDataFrame([(u, m) for u, movies in rated.items() for m in movies], "user_id long, movie_id long")
    got = {}
    for r in recommend.first_unrated(ratings.union(ratings), ranked, 5).orderBy("user_id", "place").collect():
        got.setdefault(r.user_id, []).append((r.place, r.movie_id))
    order = sorted(scores, key=lambda m: (-round(scores[m], 9), m))
    want = {u: list(enumerate([m for m in order if m not in movies][:5], start=1)) for u, movies in rated.items()}
    assert got == {u: picks for u, picks in want.items() if picks}


def test_no_cross_join_for_lists(spark, tables_dir):
    plan = q.recommend_movies(spark, tables_dir)._jdf.queryExecution().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_latent_tastes_learn_without_overfitting(spark, tables_dir):
    tastes = q.latent_factor_predictions(spark, tables_dir)
    base = q.analysis(spark, tables_dir)
    base = base.final_model().transform(base.sets.select("user_id", "movie_id")).select("user_id", "movie_id", F.col("prediction").alias("b"))
    square = lambda c: F.sqrt(F.avg(F.pow(F.col("rating") - F.col(c), 2)))
    train, test = tastes.join(base, ["user_id", "movie_id"]).groupBy("is_test").agg(
        (square("prediction") / square("b")).alias("ratio"), F.count_if(F.col("prediction").isNull()).alias("nulls")).orderBy("is_test").collect()
    assert train.ratio <= 0.98 and test.ratio <= 1.05 and train.nulls == test.nulls == 0


def test_factors_take_any_ids_and_no_rows(spark):
    rows = spark.createDataFrame([(2**40 + u, -m, (-1.0) ** (u + m)) for u in range(9) for m in range(9)],
                                 "user_id long, movie_id long, residual double")
    users, movies = factors.latent_factors(rows, penalty=0.01)
    fitted = factors.add_tastes(rows.withColumn("prediction", F.lit(0.0)), users, movies)
    assert fitted.where("abs(prediction - residual) > 0.2").count() == 0
    assert [t.count() for t in factors.latent_factors(rows.limit(0))] == [0, 0]


def test_saved_model_scores_files(spark, tmp_path):
    train = spark.createDataFrame([(1, 1, 4.0), (1, 2, 2.0), (2, 1, 5.0)], "user_id long, movie_id long, rating double")
    fitted = BiasModel.fit(train, lam=1.0)
    fitted.save(str(tmp_path / "model"), spark)
    saved = BiasModel.load(str(tmp_path / "model"), spark)
    key = ["user_id", "movie_id"]
    assert saved.transform(train).orderBy(key).collect() == fitted.transform(train).orderBy(key).collect()
    new = spark.createDataFrame([("a", 1, 1, 3.0), ("a", 1, 1, 3.0), ("a", 9, 1, 3.0), ("b", 1, 9, 3.0)], "batch string, " + train.schema.simpleString()[7:-1].replace(":", " "))
    got = {r.batch: r for r in batch_errors(saved.transform(new), spark.createDataFrame([("a",), ("b",), ("c",)], "batch string"), saved.mu).collect()}
    assert [(got[b].n_ratings, got[b].n_scored) for b in "abc"] == [(3, 2), (1, 0), (0, 0)]
    assert abs(got["a"].mean_rmse - 2 / 3) < 1e-12 and got["b"].rmse is got["c"].mean_rmse is None


def test_genre_names(spark):
    texts = ["A|B|A", "", None, "||", " a|A", "(no genres listed)"]
    got = spark.createDataFrame([(t,) for t in texts], "g string").select(genre_names(F.col("g")).alias("n")).collect()
    assert [r.n for r in got] == [["A", "B"], [""], [""], [""], [" a", "A"], ["(no genres listed)"]]


def test_solver_has_a_block_per_core_however_many_shuffle_partitions(spark, monkeypatch):
    asked, partitions = {}, spark.conf.get("spark.sql.shuffle.partitions")
    solver = factors.ALS
    monkeypatch.setattr(factors, "ALS", lambda **settings: asked.update(settings) or solver(**settings))
    rows = spark.createDataFrame([(u, m, float(u - m)) for u in range(6) for m in range(6)], "user_id long, movie_id long, residual double")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        factors.latent_factors(rows, iterations=1)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert asked["numUserBlocks"] == asked["numItemBlocks"] == spark.sparkContext.defaultParallelism


def test_pairs_of_movies_are_dealt_out_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PAIRS_PER_TASK", 100)
    rows = spark.createDataFrame([(u, m, 1.0 + (u * m) % 5) for u in range(20) for m in range(10)], "user_id long, movie_id long, rating double")
    plan = similarity.similar_movies(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [user_id" in plan and "], 10" in plan  # 20 users with 45 pairs each
