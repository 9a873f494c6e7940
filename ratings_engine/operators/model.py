"""Additive bias models: ``prediction = mu + b_i + b_u``.

``mu`` is the mean training rating.  The movie effect is
``b_i(lam) = sum(r - mu) / (n_i + lam)`` over the movie's training rows, and
the user effect, fitted once after the movies, is
``b_u(lam) = sum(r - mu - b_i(lam)) / (n_u + lam)``.  ``lam = 0`` gives the
unshrunk means.  Predictions are not clipped, and a row whose movie or user
has no effect gets a null prediction rather than a guess.

``mu`` is a scalar computed once and inlined as a literal.  Per-movie sums
are ``sum(r) - n * mu``: sums of half-star ratings are exact in any order,
so the statistics do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_engine.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast


def global_mean(train: DataFrame) -> DataFrame:
    """One row: ``mu`` (null for empty train) and ``n_train``."""
    return train.agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n_train"))


def mean_rating(train: DataFrame) -> float | None:
    """``mu`` as a Python float, for use as a literal in later plans."""
    return global_mean(train).first()["mu"]


def item_residual_stats(train: DataFrame, mu: float) -> DataFrame:
    """Per movie: ``residual_sum = sum(rating - mu)`` and ``n_ratings``; independent of lam."""
    sums = train.groupBy("movie_id").agg(F.sum("rating").alias("_sum"),
                                         F.count(F.lit(1)).alias("n_ratings"))
    return sums.select("movie_id",
                       (F.col("_sum") - F.col("n_ratings") * F.lit(mu)).alias("residual_sum"),
                       "n_ratings")


def item_effects(stats: DataFrame, lam: float = 0.0) -> DataFrame:
    """``movie_effect = residual_sum / (n_ratings + lam)`` with ``n_ratings``."""
    _check_lam(lam)
    return stats.select("movie_id",
                        (F.col("residual_sum") / (F.col("n_ratings") + F.lit(lam))).alias("movie_effect"),
                        "n_ratings")


def user_effects(train: DataFrame, movie_effects: DataFrame, mu: float, lam: float = 0.0,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per user: ``user_effect = sum(r - mu - b_i) / (n_u + lam)`` and ``n_ratings``."""
    _check_lam(lam)
    fx = bounded_broadcast(movie_effects.select("movie_id", "movie_effect"), max_broadcast_rows)
    rows = train.join(fx, "movie_id", "left")
    resid = F.col("rating") - F.lit(mu) - F.col("movie_effect")
    sums = rows.groupBy("user_id").agg(F.sum(resid).alias("_sum"), F.count(F.lit(1)).alias("n_ratings"))
    return sums.select("user_id", (F.col("_sum") / (F.col("n_ratings") + F.lit(lam))).alias("user_effect"),
                       "n_ratings")


_SCALARS = "mu double, lam double, has_movies boolean, has_users boolean"


@dataclass
class BiasModel:
    """A fitted model: the intercept and optional movie and user effect tables."""

    mu: float | None
    movie_effects: DataFrame | None = None
    user_effects: DataFrame | None = None
    lam: float = 0.0
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS

    @classmethod
    def fit(cls, train: DataFrame, lam: float = 0.0, terms: Sequence[str] = ("movie", "user"),
            mu: float | None = None, stats: DataFrame | None = None,
            max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> "BiasModel":
        """Fits ``mu``, then movie effects, then user effects (one pass each, no iteration)."""
        unknown = set(terms) - {"movie", "user"}
        if unknown or ("user" in terms and "movie" not in terms):
            raise ValueError(f"terms must be (), ('movie',) or ('movie', 'user'), got {terms}")
        if mu is None:
            mu = mean_rating(train)
        movie_fx = user_fx = None
        if "movie" in terms:
            if stats is None:
                stats = item_residual_stats(train, mu)
            movie_fx = item_effects(stats, lam)
        if "user" in terms:
            user_fx = user_effects(train, movie_fx, mu, lam, max_broadcast_rows)
        return cls(mu, movie_fx, user_fx, lam, max_broadcast_rows)

    def save(self, folder: str, spark: SparkSession) -> None:
        """Writes the effect tables and then the scalars to a new ``folder``."""
        for name, effects in (("movie_effects", self.movie_effects), ("user_effects", self.user_effects)):
            if effects is not None:
                effects.write.parquet(f"{folder}/{name}")
        row = (self.mu, self.lam, self.movie_effects is not None, self.user_effects is not None)
        spark.createDataFrame([row], _SCALARS).coalesce(1).write.parquet(f"{folder}/scalars")

    @classmethod
    def load(cls, folder: str, spark: SparkSession) -> "BiasModel":
        """The model that ``save`` wrote to ``folder``; a half-written one fails for lack of scalars."""
        row = spark.read.schema(_SCALARS).parquet(f"{folder}/scalars").first()
        return cls(row.mu, spark.read.parquet(f"{folder}/movie_effects") if row.has_movies else None,
                   spark.read.parquet(f"{folder}/user_effects") if row.has_users else None, row.lam)

    def attach_effects(self, rows: DataFrame) -> DataFrame:
        """Looks up ``movie_effect`` and ``user_effect``; missing keys give nulls, no row is lost."""
        out = rows
        if self.movie_effects is not None:
            fx = bounded_broadcast(self.movie_effects.select("movie_id", "movie_effect"),
                                   self.max_broadcast_rows)
            out = out.join(fx, "movie_id", "left")
        if self.user_effects is not None:
            # Users grow with the data: a shuffle join, which adaptive execution
            # turns into a broadcast when the measured table is small.
            out = out.join(self.user_effects.select("user_id", "user_effect"), "user_id", "left")
        return out

    def transform(self, rows: DataFrame) -> DataFrame:
        """Adds ``prediction = mu + movie_effect + user_effect`` (terms the model has)."""
        out = self.attach_effects(rows)
        pred = F.lit(self.mu).cast("double")
        if self.movie_effects is not None:
            pred = pred + F.col("movie_effect")
        if self.user_effects is not None:
            pred = pred + F.col("user_effect")
        return out.withColumn("prediction", pred)


def _check_lam(lam: float) -> None:
    if lam is None or lam < 0:
        raise ValueError("the shrinkage penalty must be a non-negative number")
