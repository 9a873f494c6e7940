"""Movies that the same users judged alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratings_engine.operators.joins import bounded_broadcast
from ratings_engine.storage import write_intermediate

#: Pairs of movies rated by one user that a task sums up, some 200 MB of its memory.
PAIRS_PER_TASK = 2_000_000


def similar_movies(ratings: DataFrame, k: int = 5, damping: float = 10.0) -> DataFrame:
    """``movie_id, place, similar_movie_id, n_common, similarity``: per movie its ``k`` most similar ones.

    The similarity is the cosine of the ratings, each less its user's mean,
    times ``n_common / (n_common + damping)``, so that few common users count
    little.  Only positive ones are listed; they are compared at 9 decimals and
    ties go to the lower id.  ``ratings`` hold a user's rating of a movie once.
    """
    means = ratings.groupBy("user_id").agg(F.avg("rating").alias("mean"), F.count(F.lit(1)).alias("n_rated"))
    rows = write_intermediate(ratings.join(means, "user_id").select(
        "user_id", "movie_id", (F.col("rating") - F.col("mean")).alias("d"), "n_rated"), "centred-ratings")
    norms = bounded_broadcast(rows.groupBy("movie_id").agg(F.sqrt(F.sum(F.col("d") * F.col("d"))).alias("norm")).where("norm > 0"))

    # A user's pairs are summed per pair of movies where they arise, before anything is shuffled.  Users are dealt out by
    # the number of pairs, which is far larger than the ratings' own size suggests.
    n_pairs = (rows.agg(F.sum(F.col("n_rated") - 1)).first()[0] or 0) // 2
    rows = rows.select("user_id", "movie_id", "d").repartition(1 + n_pairs // PAIRS_PER_TASK, "user_id")
    other = rows.select("user_id", F.col("movie_id").alias("other_id"), F.col("d").alias("other_d"))
    pairs = (rows.join(other, "user_id").where("movie_id < other_id").groupBy("movie_id", "other_id")
             .agg(F.sum(F.col("d") * F.col("other_d")).alias("products"), F.count(F.lit(1)).alias("n_common")))
    cosine = F.col("products") / (F.col("norm") * F.col("other_norm"))
    scored = (pairs.join(norms, "movie_id")
              .join(norms.select(F.col("movie_id").alias("other_id"), F.col("norm").alias("other_norm")), "other_id")
              .select("movie_id", "other_id", "n_common",
                      (cosine * F.col("n_common") / (F.col("n_common") + F.lit(damping))).alias("similarity"))
              .where(F.round("similarity", 9) > 0))
    both = F.array(F.struct("movie_id", F.col("other_id").alias("similar_movie_id")),
                   F.struct(F.col("other_id").alias("movie_id"), F.col("movie_id").alias("similar_movie_id")))
    order = Window.partitionBy("movie_id").orderBy(F.desc(F.round("similarity", 9)), "similar_movie_id")
    return (scored.select(F.inline(both), "n_common", "similarity").withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= k).select("movie_id", "place", "similar_movie_id", "n_common", "similarity"))
