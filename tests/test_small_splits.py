"""Splits without test rows, and tables that change within a session."""

import pytest

from ratings_engine.plans import queries

REGULARIZED = ["predict_regularized", "final_model_predictions", "regularized_item_effects", "regularized_user_effects",
               "shrinkage_comparison", "best_items_regularized", "worst_items_regularized"]


def write_tables(spark, folder, rows):
    """Ratings made up for the test, with a catalogue of one movie."""
    spark.createDataFrame(
        [(u, m, r) for u, m, r in rows], "user_id long, movie_id long, rating double").selectExpr(
        "*", "timestamp'2010-01-01' AS rated_at", "timestamp'2010-01-02' AS loaded_at").coalesce(1) \
        .write.mode("overwrite").parquet(f"{folder}/movie_ratings.parquet")
    spark.createDataFrame([(10, "A (1999)", "Drama")], "movie_id long, title string, genres string") \
        .write.mode("overwrite").parquet(f"{folder}/movies.parquet")


@pytest.mark.parametrize("rows", [[], [(1, 10, 4.0)]], ids=["empty", "one row"])
def test_regularized_queries_without_test_rows(spark, tmp_path, rows):
    write_tables(spark, tmp_path, rows)
    for name in REGULARIZED:
        got = getattr(queries, name)(spark, str(tmp_path)).collect()
        assert len(got) == (0 if "predict" in name else len(rows)), name
        for column in ("movie_effect", "user_effect", "regularized"):
            assert all(r[column] is None for r in got if column in r), name


def test_counts_follow_a_replaced_table(spark, tmp_path):
    write_tables(spark, tmp_path, [(u, 10, 4.0) for u in range(41)])
    assert {r.n_ratings for r in queries.attach_item_counts(spark, str(tmp_path)).collect()} == {41}
    assert queries.rating_box_stats(spark, str(tmp_path)).first().n == 41
    write_tables(spark, tmp_path, [(u, 10, 3.0) for u in range(400)])
    spark.catalog.refreshByPath(str(tmp_path))
    got = queries.attach_item_counts(spark, str(tmp_path)).collect()
    assert len(got) == 400 and {r.n_ratings for r in got} == {400}
    assert queries.rating_box_stats(spark, str(tmp_path)).first().n == 400
    assert [r.n_ratings for r in queries.item_frequency(spark, str(tmp_path)).collect()] == [400]
