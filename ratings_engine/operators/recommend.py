"""Recommendation lists: the first movies of a ranking that a user has not rated.

An additive model orders movies alike for every user, so nobody needs a score
for each pair of user and movie.  All users share one ranking, and a user's
picks are the first ranks missing from the ranks of the movies they rated: with
those sorted, ``rank - position`` counts the gaps passed before each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratings_engine.operators.joins import bounded_broadcast


def rank_movies(scores: DataFrame, score: str) -> DataFrame:
    """``movie_id`` and ``movie_rank`` from 1, highest score first; ties at 9 decimals go to the lower id.

    The window sees one row per movie, never a rating.
    """
    order = Window.orderBy(F.desc(F.round(score, 9)), "movie_id")
    return scores.select("movie_id", F.row_number().over(order).alias("movie_rank"))


def first_unrated(ratings: DataFrame, ranked: DataFrame, k: int = 5) -> DataFrame:
    """``user_id, place, movie_id``: per user of ``ratings`` the first ``k`` ranked movies they lack.

    Users lacking fewer than ``k`` movies get those; ratings of unranked movies don't matter.
    """
    ranked = bounded_broadcast(ranked)
    rows = ratings.select("user_id", "movie_id").join(ranked, "movie_id", "left")
    ranks = rows.groupBy("user_id").agg(F.sort_array(F.collect_set("movie_rank")).alias("ranks"))

    def gap(place):
        passed = F.filter("ranks", lambda rank, at: rank - at - 1 < place)
        return F.struct(F.lit(place).alias("place"), (F.size(passed) + place).alias("movie_rank"))

    picks = ranks.select("user_id", F.inline(F.array(*[gap(i) for i in range(1, k + 1)])))
    return picks.join(ranked, "movie_rank").select("user_id", "place", "movie_id")


def list_quality(lists: DataFrame, test: DataFrame, liked_above: float | None) -> DataFrame:
    """One row: how many liked test rows (rating above ``liked_above``) are on their users' lists.

    ``n_users`` (with test rows), ``n_liked``, ``n_hits``, ``precision`` (hits
    per list entry) and ``recall`` (hits per liked row); a ratio over 0 is null.
    """
    liked = F.coalesce(F.col("rating") > F.lit(liked_above).cast("double"), F.lit(False))
    rows = test.select("user_id", "movie_id", liked.alias("liked")) \
        .join(lists.select("user_id", "movie_id", F.lit(True).alias("listed")), ["user_id", "movie_id"], "full_outer")
    tested = F.col("liked").isNotNull()
    found = rows.agg(F.count_distinct(F.when(tested, F.col("user_id"))).alias("n_users"), F.count_if("liked").alias("n_liked"),
                     F.count_if(F.col("liked") & F.col("listed")).alias("n_hits"), F.count("listed").alias("n_listed"))
    return found.select("n_users", "n_liked", "n_hits",
                        F.when(F.col("n_listed") > 0, F.col("n_hits") / F.col("n_listed")).alias("precision"),
                        F.when(F.col("n_liked") > 0, F.col("n_hits") / F.col("n_liked")).alias("recall"))
