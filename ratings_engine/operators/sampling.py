"""Seeded uniform samples of keys, and the sparsity grid built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratings_engine.functions.hashing import draw_key


def sample_keys(df: DataFrame, key: str, n: int = 100, seed: int = 1) -> DataFrame:
    """``min(n, #distinct keys)`` distinct keys, uniformly without replacement.

    Keys are ordered by ``md5("seed:key")`` and the first ``n`` taken; the
    ``orderBy().limit()`` plans as a distributed top-n, so no task ever holds
    more than ``n`` candidates, and the result depends only on the seed and
    the set of keys.
    """
    keys = df.select(key).distinct()
    draw = draw_key(seed, key)
    return keys.orderBy(draw, F.col(key)).limit(n)


def sparsity_sample(ratings: DataFrame, n_users: int = 100, n_movies: int = 100,
                    seed: int = 1) -> DataFrame:
    """Presence grid ``(user_id, movie_id, rated)`` of sampled users by sampled movies.

    Movies are drawn from those the sampled users rated.  Both samples are
    bounded by ``n_users`` and ``n_movies``, so the movie sample is carried to
    the executors as a literal array and the grid is one explode per sampled
    user, then a left join to the users' ratings.
    """
    users = sample_keys(ratings, "user_id", n_users, seed)
    users_b = F.broadcast(users)
    their = ratings.select("user_id", "movie_id").join(users_b, "user_id", "left_semi")
    movie_ids = [r["movie_id"] for r in sample_keys(their, "movie_id", n_movies, seed).collect()]
    grid = users.select("user_id", F.explode(F.array(*[F.lit(m).cast("long") for m in movie_ids])
                                             if movie_ids else F.array().cast("array<bigint>")).alias("movie_id"))
    rated = their.filter(F.col("movie_id").isin(*movie_ids)).select("user_id", "movie_id").distinct() \
        .withColumn("rated", F.lit(True)) if movie_ids else None
    if rated is None:
        return grid.withColumn("rated", F.lit(False))
    return grid.join(rated, ["user_id", "movie_id"], "left") \
        .select("user_id", "movie_id", F.coalesce("rated", F.lit(False)).alias("rated"))
