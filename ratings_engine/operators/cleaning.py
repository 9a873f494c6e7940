"""Validation and de-duplication of the rating fact table.

Rows arrive with re-ratings (same user and movie, later ``rated_at``),
re-sent copies (later ``loaded_at`` only), exact duplicates, nulls and
off-scale values.  The usable ratings keep one current, on-scale row per
(user, movie): latest ``rated_at``, then latest ``loaded_at``, then higher
rating.  The rule is a max over a struct, so it is a plain hash aggregate
with map-side combine; a late-loaded row can never displace a later rating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratings_engine.functions.scale import is_half_star, is_off_scale

KEY = ("user_id", "movie_id")


def valid_rating(rating: Column | None = None) -> Column:
    return is_half_star(F.col("rating") if rating is None else rating)


def invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Quarantine: every row whose rating is null or off the half-star scale, duplicates kept."""
    return ratings.filter(is_off_scale(F.col("rating")))


def latest_per_key(rows: DataFrame, key: tuple[str, ...], order: list[str],
                   carry: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    ``carry`` columns come from the winning row.  Implemented as ``max`` of a
    struct, a partial-then-final hash aggregate that needs no sort and no
    window, so a hot key is combined map-side before the shuffle.
    """
    fields = list(order) + [c for c in carry if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    out = rows.groupBy(*key).agg(best)
    return out.select(*key, *[F.col(f"_best.{c}").alias(c) for c in fields])


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """The usable ratings: ``user_id, movie_id, rating, rated_at, loaded_at``."""
    valid = ratings.filter(valid_rating())
    latest = latest_per_key(valid, KEY, ["rated_at", "loaded_at", "rating"], [])
    return latest.select("user_id", "movie_id", "rating", "rated_at", "loaded_at")
