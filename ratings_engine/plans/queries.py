"""Named queries over a folder of input tables.

Each function takes a SparkSession and the folder holding ``movie_ratings``,
``movies``, ``rating_lines`` and ``movie_lines`` as Parquet, and returns the
result as a DataFrame.  "Usable ratings" are the validated, de-duplicated
ratings of ``clean_movie_ratings``; "train" and "test" are the two sides of
``warm_start_split`` drawn from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_engine.functions.grid import lambda_values
from ratings_engine.operators import (
    cleaning, cross_validation, distribution, genres, joins, listings, model, profile, sampling, similarity, split,
    upsert)
from ratings_engine.operators.metrics import batch_errors, rmse
from ratings_engine.plans.analysis import RatingAnalysis
from ratings_engine.plans.rating_store import run_refresh
from ratings_engine.session import scratch_path
from ratings_engine.sources.tables import read_table, spread_for_cpu, stream_location
from ratings_engine.storage import write_intermediate
from ratings_engine.streaming import catalogue, latest_ratings, movie_counts
from ratings_engine.streaming import rating_lines as rating_line_stream

SEED = 1
HOLDOUT_FRACTION = 0.1
SAMPLE_SIZE = 100
PIVOT_MOVIES = list(range(1, 11))
# Popularity rule of the box-plot view: at least 320 ratings or exactly 41, except movie 2085.
POPULAR_MIN_COUNT = 320
POPULAR_EXACT_COUNTS = (41,)
POPULAR_EXCLUDED = (2085,)


def rating_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_for_cpu(read_table(spark, tables_dir, "movie_ratings"))


def usable_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_ratings(rating_facts(spark, tables_dir))


def valid_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-scale rating facts, repeats included: they hold the same users, movies and pairs as the usable ratings."""
    return read_table(spark, tables_dir, "movie_ratings").filter(cleaning.valid_rating())


def stored_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usable ratings, written once for queries that read them several times."""
    return write_intermediate(usable_ratings(spark, tables_dir).select("user_id", "movie_id", "rating"), "usable-ratings")


def analysis(spark: SparkSession, tables_dir: str) -> RatingAnalysis:
    return RatingAnalysis(usable_ratings(spark, tables_dir), read_table(spark, tables_dir, "movies"),
                          HOLDOUT_FRACTION, SEED)


def rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_for_cpu(read_table(spark, tables_dir, "rating_lines"))


def clean_movie_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usable_ratings(spark, tables_dir)


def invalid_movie_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.invalid_ratings(read_table(spark, tables_dir, "movie_ratings"))


def enrich_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    usable = usable_ratings(spark, tables_dir).select("user_id", "movie_id", "rating", "rated_at")
    return joins.enrich_ratings(usable, read_table(spark, tables_dir, "movies"))


def merge_double_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable ratings with one id per movie; the map of replaced ids is written beside them."""
    replaced = write_intermediate(listings.double_listings(read_table(spark, tables_dir, "movies")), "replaced-movie-ids")
    return listings.unite_listings(usable_ratings(spark, tables_dir), replaced)


def unmatched_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.unmatched_rated_movies(usable_ratings(spark, tables_dir),
                                        read_table(spark, tables_dir, "movies"))


def refresh_rating_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched ratings of a store that starts from the given tables and merges the arrived lines."""
    return run_refresh(spark, tables_dir, scratch_path(spark, "rating-store"))


# -- profile ---------------------------------------------------------------------------
def entity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.entity_counts(valid_facts(spark, tables_dir))


def approx_entity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_entity_counts(valid_facts(spark, tables_dir))


def rating_matrix_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.rating_matrix_density(usable_ratings(spark, tables_dir))


def sample_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.sample_keys(usable_ratings(spark, tables_dir), "user_id", SAMPLE_SIZE, SEED)


def sparsity_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.sparsity_sample(stored_ratings(spark, tables_dir), SAMPLE_SIZE, SAMPLE_SIZE, SEED)


def presence_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.presence_pivot(valid_facts(spark, tables_dir), PIVOT_MOVIES)


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.rating_histogram(usable_ratings(spark, tables_dir))


def item_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.item_frequency(usable_ratings(spark, tables_dir))


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.movie_rating_stats(usable_ratings(spark, tables_dir))


def attach_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.attach_item_counts(stored_ratings(spark, tables_dir))


def genre_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.genre_rating_stats(usable_ratings(spark, tables_dir), read_table(spark, tables_dir, "movies"))


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.user_activity(usable_ratings(spark, tables_dir))


def distinct_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.distinct_titles(usable_ratings(spark, tables_dir), read_table(spark, tables_dir, "movies"))


def filter_by_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.filter_by_popularity(
        stored_ratings(spark, tables_dir), read_table(spark, tables_dir, "movies"),
        POPULAR_MIN_COUNT, POPULAR_EXACT_COUNTS, POPULAR_EXCLUDED)


def rating_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    hist = profile.popular_rating_histogram(
        usable_ratings(spark, tables_dir), read_table(spark, tables_dir, "movies"),
        POPULAR_MIN_COUNT, POPULAR_EXACT_COUNTS, POPULAR_EXCLUDED)
    return distribution.box_stats(hist, "title", "rating", weight="n")


def approx_rating_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distribution.approx_box_stats(filter_by_popularity(spark, tables_dir), "title", "rating")


# -- split -----------------------------------------------------------------------------
def rating_strata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split.rating_strata(usable_ratings(spark, tables_dir), HOLDOUT_FRACTION)


def approx_rating_strata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split.rating_strata(usable_ratings(spark, tables_dir), HOLDOUT_FRACTION,
                               approx_accuracy=100_000)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis(spark, tables_dir).drawn.select("user_id", "movie_id", "rating", "stratum", "is_holdout")


def warm_holdout_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split.warm_holdout_rows(analysis(spark, tables_dir).drawn)


def cold_holdout_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split.cold_holdout_rows(analysis(spark, tables_dir).drawn)


def warm_start_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis(spark, tables_dir).sets.select("user_id", "movie_id", "rating", "rated_at", "is_test")


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split.split_summary(analysis(spark, tables_dir).sets)


def holdout_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split.holdout_coverage(analysis(spark, tables_dir).sets)


# -- models ----------------------------------------------------------------------------
def global_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.global_mean(analysis(spark, tables_dir).train)


def item_residual_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis(spark, tables_dir).stats


def item_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis(spark, tables_dir).movie_effects


def item_effect_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis(spark, tables_dir).effect_range()


def effect_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis(spark, tables_dir).effect_histogram()


def user_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis(spark, tables_dir).user_effects


def user_effect_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis(spark, tables_dir).user_effect_histogram()


def attach_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = analysis(spark, tables_dir)
    return a.fitted(("movie", "user")).attach_effects(a.test) \
        .select("user_id", "movie_id", "rating", "movie_effect", "user_effect")


def predict_global_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis(spark, tables_dir).predictions(())


def predict_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis(spark, tables_dir).predictions(("movie",))


def predict_item_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis(spark, tables_dir).predictions(("movie", "user"))


def score_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rmse(predict_item_user(spark, tables_dir))


def item_effects_with_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis(spark, tables_dir).effects_with_titles()


def best_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = analysis(spark, tables_dir)
    return a.ranked(a.movie_effects, ascending=False)


def worst_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = analysis(spark, tables_dir)
    return a.ranked(a.movie_effects, ascending=True)


def baseline_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis(spark, tables_dir).baseline_leaderboard()


# -- tuning ----------------------------------------------------------------------------
def sweep_item_lambda(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis(spark, tables_dir).movie_curve


def sweep_joint_lambda(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis(spark, tables_dir).joint_curve


def best_lambdas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis(spark, tables_dir).best_lambdas()


def regularized_item_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis(spark, tables_dir).regularized_movie_effects()


def regularized_user_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis(spark, tables_dir).regularized_user_effects()


def predict_regularized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis(spark, tables_dir).predict_regularized()


def final_model_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis(spark, tables_dir).final_model_predictions()


def latent_factor_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis(spark, tables_dir).latent_factor_predictions()


def cross_validate_penalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis(spark, tables_dir).cross_validated_curve()


def backtest_final_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cross_validation.backtest(usable_ratings(spark, tables_dir), lambda_values())


def recommend_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis(spark, tables_dir).recommendations()


def evaluate_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis(spark, tables_dir).evaluate_recommendations()


def genre_taste_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis(spark, tables_dir).genre_taste_predictions()


def similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most similar movies of every movie, written as a table."""
    found = similarity.similar_movies(stored_ratings(spark, tables_dir))
    titles = read_table(spark, tables_dir, "movies").select(F.col("movie_id").alias("similar_movie_id"), "title")
    return write_intermediate(found.join(titles, "similar_movie_id", "left").select(
        "movie_id", "place", "similar_movie_id", "title", "n_common", "similarity"), "similar-movies")


def shrinkage_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis(spark, tables_dir).shrinkage_comparison()


def best_items_regularized(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = analysis(spark, tables_dir)
    return a.ranked(a.regularized_movie_effects().drop("lam"), ascending=False)


def worst_items_regularized(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = analysis(spark, tables_dir)
    return a.ranked(a.regularized_movie_effects().drop("lam"), ascending=True)


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis(spark, tables_dir).model_leaderboard()


# -- streams (run until the present input is processed, then read the result) ------------
def stream_ingest_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = scratch_path(spark, "stream-rating-lines")
    source, glob = stream_location(spark, tables_dir, "rating_lines")
    rating_line_stream.ingest_rating_line_stream(
        spark, source, f"{work}/out", f"{work}/checkpoint", file_glob=glob, files_per_trigger=None)
    return rating_line_stream.read_ingested(spark, f"{work}/out")


def stream_latest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = scratch_path(spark, "stream-latest-ratings")
    source, glob = stream_location(spark, tables_dir, "movie_ratings")
    latest_ratings.latest_rating_stream(spark, source, f"{work}/out", f"{work}/checkpoint", file_glob=glob, files_per_trigger=None)
    return latest_ratings.read_latest(spark, f"{work}/out")


def stream_movie_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = scratch_path(spark, "stream-movie-counts")
    source, glob = stream_location(spark, tables_dir, "movie_ratings")
    movie_counts.movie_count_stream(spark, source, f"{work}/out", f"{work}/checkpoint", file_glob=glob, files_per_trigger=None)
    return movie_counts.read_movie_counts(spark, f"{work}/out")


def stream_upsert_movie_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = scratch_path(spark, "stream-catalogue")
    source, glob = stream_location(spark, tables_dir, "movie_lines")
    catalogue.catalogue_update_stream(spark, read_table(spark, tables_dir, "movies"), source, f"{work}/out", f"{work}/checkpoint",
                                      file_glob=glob, files_per_trigger=None)
    return catalogue.read_catalogue(spark, f"{work}/out")
