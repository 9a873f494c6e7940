"""Movies that the catalogue lists more than once under the same title."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratings_engine.operators.cleaning import latest_per_key
from ratings_engine.operators.joins import bounded_broadcast


@F.pandas_udf(T.StringType())
def title_key(titles: pd.Series) -> pd.Series:
    """Titles in lower case with composed accents and single spaces; null if nothing is left."""
    def key(title):
        return " ".join(unicodedata.normalize("NFC", title.lower()).split()) or None if title else None
    return titles.map(key).astype(object)


def double_listings(movies: DataFrame) -> DataFrame:
    """``movie_id`` and ``stands_for_it`` (the lowest id with an equal title) of every listing but the first."""
    keyed = movies.select("movie_id", title_key("title").alias("key")).where("key IS NOT NULL")
    first = keyed.groupBy("key").agg(F.min("movie_id").alias("stands_for_it"))
    return keyed.join(first, "key").where("movie_id <> stands_for_it").select("movie_id", "stands_for_it")


def unite_listings(ratings: DataFrame, replaced: DataFrame) -> DataFrame:
    """Current ratings per user and movie once listings are united, with the id that was rated.

    The latest ``rated_at`` wins, then the latest ``loaded_at``, the higher rating and the lower old id.
    """
    rows = ratings.join(bounded_broadcast(replaced), "movie_id", "left").select(
        "user_id", F.coalesce("stands_for_it", "movie_id").alias("movie_id"), "rating", "rated_at", "loaded_at",
        (-F.col("movie_id")).alias("_lower_id"))
    latest = latest_per_key(rows, ("user_id", "movie_id"), ["rated_at", "loaded_at", "rating", "_lower_id"], [])
    return latest.select("user_id", "movie_id", "rating", "rated_at", (-F.col("_lower_id")).alias("old_movie_id"))
