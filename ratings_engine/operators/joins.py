"""Lookups and labels: many-to-one joins onto rating rows.

Rating rows are the big side of every join here.  Whether the catalogue is
broadcast is left to Spark, which knows its size.  Per-movie tables derived
from the ratings are broadcast only after counting them against ``max_rows``; above it the join stays a shuffle join
and adaptive execution splits skewed keys.  Per-user tables grow with the
data and are joined by shuffle; adaptive execution may still broadcast one
whose measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratings_engine.storage import write_intermediate

# About 40 MB of per-movie statistics (three 8-byte fields plus row overhead) per executor.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(table: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``table`` marked for broadcast if it holds at most ``max_rows`` rows.

    The table is written to the shared scratch folder before counting, so the
    count and the join share one computation and a later call never sees rows
    of an earlier one.  Above the bound it is returned for a shuffle join.
    """
    table = write_intermediate(table, "lookup")
    return F.broadcast(table) if table.count() <= max_rows else table


def catalogue_side(movies: DataFrame, columns: list[str]) -> DataFrame:
    """The catalogue, narrowed to what a join needs.

    Its feed keeps it small, but nothing here relies on that: Spark broadcasts
    it if its measured size is below the session's limit.
    """
    return movies.select("movie_id", *columns)


def enrich_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Adds ``title`` and ``genres``; uncatalogued movies keep nulls; no row dropped or repeated."""
    return ratings.join(catalogue_side(movies, ["title", "genres"]), "movie_id", "left") \
        .select(*ratings.columns, "title", "genres")


def attach_titles(table: DataFrame, movies: DataFrame) -> DataFrame:
    """Labels a per-movie table with catalogue titles, keeping untitled movies."""
    return table.join(catalogue_side(movies, ["title"]), "movie_id", "left")


def distinct_titles(usable: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per rated movie id with its catalogue title (null when absent)."""
    rated = usable.select("movie_id").distinct()
    return attach_titles(rated, movies).select("movie_id", "title")


def unmatched_rated_movies(usable: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movie ids that the catalogue lacks, with their usable-rating counts."""
    counts = usable.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return counts.join(catalogue_side(movies, []), "movie_id", "left_anti")
