"""Merging update files into the catalogue and the ratings.

Both merges are "latest wins" rules expressed as a max over an ordering
struct, so merging the same lines twice changes nothing and the result does
not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratings_engine.functions.scale import is_half_star
from ratings_engine.operators.cleaning import latest_per_key


def latest_catalogue_lines(parsed_lines: DataFrame) -> DataFrame:
    """Per movie id, the text of its line in the greatest batch, then greatest line_no."""
    keyed = parsed_lines.filter(F.col("movie_id").isNotNull())
    return latest_per_key(keyed, ("movie_id",), ["batch", "line_no"], ["title", "genres"]) \
        .select("movie_id", "title", "genres")


def upsert_catalogue(movies: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Catalogue rows replaced by their latest update line; new ids added; others unchanged."""
    updates = latest_catalogue_lines(parsed_lines).select(
        "movie_id", F.lit(True).alias("_updated"),
        F.col("title").alias("_new_title"), F.col("genres").alias("_new_genres"))
    merged = movies.select("movie_id", "title", "genres").join(updates, "movie_id", "full_outer")
    updated = F.coalesce(F.col("_updated"), F.lit(False))
    return merged.select(
        "movie_id",
        F.when(updated, F.col("_new_title")).otherwise(F.col("title")).alias("title"),
        F.when(updated, F.col("_new_genres")).otherwise(F.col("genres")).alias("genres"),
    )


def latest_line_ratings(ingested: DataFrame) -> DataFrame:
    """One rating per (user, movie) from ingested lines: latest rated_at, then batch, then line_no."""
    return latest_per_key(ingested, ("user_id", "movie_id"),
                          ["rated_at", "batch", "line_no"], ["rating"]) \
        .select("user_id", "movie_id", "rating", "rated_at")


def upsert_ratings(usable: DataFrame, ingested: DataFrame) -> DataFrame:
    """Pools usable ratings and ingested lines; per (user, movie) the latest rated_at wins.

    On equal ``rated_at`` a line beats a table row, and among lines the
    greater batch name, then line number, wins.
    """
    table_rows = usable.select(
        "user_id", "movie_id", "rating", "rated_at",
        F.lit(0).alias("_source"), F.lit("").alias("_batch"), F.lit(0).cast("long").alias("_line_no"))
    line_rows = ingested.select(
        "user_id", "movie_id", "rating", "rated_at",
        F.lit(1).alias("_source"), F.col("batch").alias("_batch"), F.col("line_no").alias("_line_no"))
    pooled = table_rows.unionByName(line_rows)
    return latest_per_key(pooled, ("user_id", "movie_id"),
                          ["rated_at", "_source", "_batch", "_line_no"], ["rating"]) \
        .select("user_id", "movie_id", "rating", "rated_at")


def merge_ratings(kept: DataFrame, ingested: DataFrame) -> DataFrame:
    """One current rating per (user, movie) from rating rows and ingested lines, with its origin.

    ``kept`` rows have ``loaded_at``, ``batch`` and ``line_no``; the last two are
    null in rows that came from no file.  The latest ``rated_at`` wins.  On a
    tie a line beats a table row; table rows then order by ``loaded_at`` and
    lines by batch name and line number; the higher rating last.  Both inputs
    are pooled and shuffled once, and merging lines again changes nothing.
    """
    lines = ingested.withColumn("loaded_at", F.lit(None).cast("timestamp"))
    columns = ["user_id", "movie_id", "rating", "rated_at", "loaded_at", "batch", "line_no"]
    pooled = kept.select(columns).unionByName(lines.select(columns)).withColumn("_is_line", F.col("batch").isNotNull())
    return latest_per_key(pooled, ("user_id", "movie_id"),
                          ["rated_at", "_is_line", "loaded_at", "batch", "line_no", "rating"], []).select(columns)


def merge_catalogue(kept: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """One row per movie from catalogue rows and update lines, with its origin; the greatest batch and line win.

    ``batch`` and ``line_no`` are null in ``kept`` rows that came from no file, which any line replaces.
    """
    columns = ["movie_id", "title", "genres", "batch", "line_no"]
    pooled = kept.select(columns).unionByName(parsed_lines.filter(F.col("movie_id").isNotNull()).select(columns))
    return latest_per_key(pooled, ("movie_id",), ["batch", "line_no"], ["title", "genres"]).select(columns)


def upsert_ratings_from_facts(facts: DataFrame, ingested: DataFrame) -> DataFrame:
    """``upsert_ratings(clean_ratings(facts), ingested)`` in a single aggregation."""
    rows = facts.filter(is_half_star(F.col("rating"))).withColumns(
        {"batch": F.lit(None).cast("string"), "line_no": F.lit(None).cast("long")})
    return merge_ratings(rows, ingested).select("user_id", "movie_id", "rating", "rated_at")
