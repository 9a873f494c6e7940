"""Best and worst movies by effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratings_engine.operators.joins import attach_titles


def rank_items(effects: DataFrame, movies: DataFrame, k: int = 5, ascending: bool = False,
               effect: str = "movie_effect") -> DataFrame:
    """The ``k`` movies with the highest (or lowest) effect: ``place, movie_id, title, effect, n_ratings``.

    Effects equal when rounded to 9 decimals tie, and ties go to the lower
    movie id.  ``orderBy().limit()`` plans as a distributed top-k (each task
    keeps its best ``k``), and titles are joined onto the ``k`` winners only.
    """
    key = F.round(F.col(effect), 9)
    order = [key.asc() if ascending else key.desc(), F.col("movie_id").asc()]
    top = effects.select("movie_id", effect, "n_ratings").orderBy(*order).limit(k)
    placed = top.withColumn("place", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return attach_titles(placed, movies) \
        .select("place", "movie_id", "title", effect, "n_ratings").orderBy("place")
