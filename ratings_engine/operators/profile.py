"""Profiling of the usable ratings: counts, densities, activity, popularity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratings_engine.operators.joins import bounded_broadcast, catalogue_side
from ratings_engine.storage import write_intermediate


def filter_users(ratings: DataFrame, users: DataFrame | Sequence[int],
                 max_broadcast_rows: int | None = None) -> DataFrame:
    """Ratings of the given users: a literal list becomes an ``IN`` filter that reaches the scan;
    a DataFrame of ``user_id`` becomes a left-semi join, broadcast when its size allows."""
    if not isinstance(users, DataFrame):
        return ratings.filter(F.col("user_id").isin(*[int(u) for u in users]))
    keys = users.select("user_id").distinct()
    keys = bounded_broadcast(keys) if max_broadcast_rows is None else bounded_broadcast(keys, max_broadcast_rows)
    return ratings.join(keys, "user_id", "left_semi")


def entity_counts(ratings: DataFrame) -> DataFrame:
    """Exact numbers of distinct users and distinct rated movies."""
    return ratings.agg(F.count_distinct("user_id").alias("n_users"),
                       F.count_distinct("movie_id").alias("n_movies"))


def approx_entity_counts(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts; deterministic for a given input.

    With ``rsd = 0.01`` the error stays well inside 5% of the exact count.
    """
    return ratings.agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("n_users"),
        F.approx_count_distinct("movie_id", rsd).cast("long").alias("n_movies"))


def rating_matrix_density(ratings: DataFrame) -> DataFrame:
    """Users, rated movies, ratings and the filled fraction of the user-by-movie matrix."""
    counts = ratings.agg(F.count_distinct("user_id").alias("n_users"),
                         F.count_distinct("movie_id").alias("n_movies"),
                         F.count(F.lit(1)).alias("n_ratings"))
    cells = F.col("n_users").cast("double") * F.col("n_movies").cast("double")
    return counts.withColumn(
        "density", F.when(cells > 0, F.col("n_ratings").cast("double") / cells))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Usable ratings per rating value, with each value's share of all ratings."""
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n_ratings"))
    # The window spans the aggregated table (one row per rating value), not the ratings.
    total = F.sum("n_ratings").over(Window.partitionBy())
    return counts.select("rating", "n_ratings",
                         (F.col("n_ratings").cast("double") / total).alias("share"))


def item_frequency(ratings: DataFrame) -> DataFrame:
    """Ratings per movie, uncatalogued ids included."""
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie: number of ratings and their mean."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: number of ratings and their mean."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))


def attach_item_counts(ratings: DataFrame, max_broadcast_rows: int | None = None) -> DataFrame:
    """Each rating with its movie's rating count.

    A count over a window partitioned by movie would send a featured movie's
    rows to one task; aggregating first and joining back keeps the hot movie
    combined map-side.
    """
    counts = item_frequency(ratings)
    counts = bounded_broadcast(counts) if max_broadcast_rows is None \
        else bounded_broadcast(counts, max_broadcast_rows)
    return ratings.join(counts, "movie_id", "inner") \
        .select("user_id", "movie_id", "rating", "n_ratings")


def filter_by_popularity(ratings: DataFrame, movies: DataFrame, min_count: int = 320,
                         exact_counts: Sequence[int] = (41,),
                         exclude: Sequence[int] = (2085,)) -> DataFrame:
    """Ratings of movies with ``n >= min_count`` or ``n`` in ``exact_counts``, minus ``exclude``.

    Output carries ``n_ratings`` and the catalogue title.
    """
    counts = item_frequency(ratings)
    keep = F.col("n_ratings") >= min_count
    if exact_counts:
        keep = keep | F.col("n_ratings").isin(*exact_counts)
    if exclude:
        keep = keep & ~F.col("movie_id").isin(*exclude)
    popular = bounded_broadcast(counts.filter(keep))
    rows = ratings.filter(~F.col("movie_id").isin(*exclude)) if exclude else ratings
    kept = rows.join(popular, "movie_id", "inner")
    return kept.join(catalogue_side(movies, ["title"]), "movie_id", "left") \
        .select("user_id", "movie_id", "rating", "n_ratings", "title")


def popular_rating_histogram(ratings: DataFrame, movies: DataFrame, min_count: int = 320,
                             exact_counts: Sequence[int] = (41,),
                             exclude: Sequence[int] = (2085,)) -> DataFrame:
    """``(movie_id, title, rating, n)`` counts of the ratings ``filter_by_popularity`` keeps.

    One pass reduces the ratings to a (movie, rating) histogram; the
    popularity rule and the titles are then applied to that small table, so
    statistics over the popular ratings never move or join rating rows.
    """
    hist = ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    hist = write_intermediate(hist, "rating-histogram")
    counts = hist.groupBy("movie_id").agg(F.sum("n").alias("n_ratings"))
    keep = F.col("n_ratings") >= min_count
    if exact_counts:
        keep = keep | F.col("n_ratings").isin(*exact_counts)
    if exclude:
        keep = keep & ~F.col("movie_id").isin(*exclude)
    popular = bounded_broadcast(counts.filter(keep).select("movie_id"))
    kept = hist.join(popular, "movie_id", "left_semi")
    return kept.join(catalogue_side(movies, ["title"]), "movie_id", "left") \
        .select("movie_id", "title", "rating", "n")


def presence_pivot(ratings: DataFrame, movie_ids: Sequence[int]) -> DataFrame:
    """One row per user who rated any listed movie; ``movie_<id>`` is 1 if rated, else null.

    The pivot values are given, so the schema is fixed and no extra job is run
    to discover them.
    """
    ids = [int(i) for i in movie_ids]
    wide = (ratings.filter(F.col("movie_id").isin(*ids))
            .groupBy("user_id").pivot("movie_id", ids).agg(F.max(F.lit(1))))
    return wide.select("user_id", *[F.col(str(i)).cast("int").alias(f"movie_{i}") for i in ids])
