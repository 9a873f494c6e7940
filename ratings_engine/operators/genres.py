"""Genres of movies and statistics over them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratings_engine.storage import write_intermediate


def genre_names(genres: Column) -> Column:
    """Distinct non-empty names between '|' marks, exactly as stored; without any, the empty name."""
    names = F.array_distinct(F.filter(F.split(F.coalesce(genres, F.lit("")), r"\|", -1), lambda name: name != ""))
    return F.when(F.size(names) > 0, names).otherwise(F.array(F.lit("")))


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: rated movies, their ratings and the mean rating; a rating counts in each genre of its movie.

    Ratings are summed per movie before genres multiply the rows.
    """
    sums = write_intermediate(ratings.groupBy("movie_id").agg(F.sum("rating").alias("total"), F.count(F.lit(1)).alias("n")),
                              "movie-sums")
    named = sums.join(movies.select("movie_id", "genres"), "movie_id", "left") \
        .select("total", "n", F.explode(genre_names(F.col("genres"))).alias("genre"))
    return named.groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies"), F.sum("n").alias("n_ratings"),
                                      (F.sum("total") / F.sum("n")).alias("mean_rating"))


def genre_weights(movie_sums: DataFrame, movies: DataFrame, mu: float | None, penalty: float = 10.0,
                  max_genres: int = 5_000) -> DataFrame:
    """``genre`` and ``weight``: ridge regression of ratings, less ``mu``, on the genres of their movies.

    ``movie_sums`` holds ``rating_sum`` and ``n_ratings`` per movie.  The normal
    equations are summed by Spark and have one row per genre; more than
    ``max_genres`` would be no genre list, and raise an error.
    """
    named = write_intermediate(
        movie_sums.join(movies.select("movie_id", "genres"), "movie_id", "left")
        .select(genre_names(F.col("genres")).alias("names"), "n_ratings",
                (F.col("rating_sum") - F.col("n_ratings") * F.lit(mu).cast("double")).alias("residual_sum")), "movie-genres")
    sums = {r.genre: r.s for r in named.select(F.explode("names").alias("genre"), "residual_sum")
            .groupBy("genre").agg(F.sum("residual_sum").alias("s")).limit(max_genres + 1).collect()}
    if len(sums) > max_genres:
        raise ValueError(f"more than {max_genres} genres")
    names = sorted(sums)
    place = {genre: i for i, genre in enumerate(names)}
    normal = np.eye(len(names)) * penalty
    for r in (named.select("names", F.explode("names").alias("a"), "n_ratings").select("a", F.explode("names").alias("b"), "n_ratings")
              .groupBy("a", "b").agg(F.sum("n_ratings").alias("n")).toLocalIterator()):
        normal[place[r.a], place[r.b]] += r.n
    weights = np.linalg.solve(normal, np.array([sums[g] for g in names])) if names else []
    return movie_sums.sparkSession.createDataFrame([(g, float(w)) for g, w in zip(names, weights)], "genre string, weight double")


def predict_by_genres(movies: DataFrame, weights: DataFrame, mu: float | None) -> DataFrame:
    """``movies`` (one row per id) with ``prediction``: ``mu`` plus the weights of their genres; unknown ones weigh 0."""
    found = (movies.select("movie_id", F.explode(genre_names(F.col("genres"))).alias("genre")).join(weights, "genre")
             .groupBy("movie_id").agg(F.array_sort(F.collect_list(F.struct("genre", "weight"))).alias("parts")))
    # Added in the order of names, so that equal sets of genres give equal sums.
    total = F.aggregate("parts", F.lit(0.0), lambda total, part: total + part["weight"])
    return movies.join(found, "movie_id", "left") \
        .select(*movies.columns, (F.lit(mu).cast("double") + F.coalesce(total, F.lit(0.0))).alias("prediction"))


def genre_residuals(rows: DataFrame) -> DataFrame:
    """Per user and genre the sum ``s`` and number ``n`` of residuals ``rating - base`` in rows with ``names`` of genres."""
    return (rows.select("user_id", F.explode("names").alias("genre"), (F.col("rating") - F.col("base")).alias("residual"))
            .groupBy("user_id", "genre").agg(F.sum("residual").alias("s"), F.count(F.lit(1)).alias("n")))


def known_tastes(rows: DataFrame, residuals: DataFrame) -> DataFrame:
    """``rows`` with ``known``: sum and number of their user's residuals for each genre of the movie that the user rated."""
    of_user = residuals.groupBy("user_id").agg(F.map_from_entries(F.collect_list(
        F.struct("genre", F.struct("s", "n")))).alias("tastes"))
    known = F.filter(F.transform("names", lambda name: F.try_element_at("tastes", name)), lambda taste: taste.isNotNull())
    return rows.join(of_user, "user_id", "left").select(*rows.columns, F.coalesce(known, F.array()).alias("known"))


def mean_taste(lam: Column) -> Column:
    """Mean taste over a movie's genres at a penalty; genres that the user never rated count as 0."""
    total = F.aggregate("known", F.lit(0.0), lambda total, taste: total + taste["s"] / (taste["n"] + lam))
    return total / F.size("names")
