"""Kept rating tables that every refresh replaces as a whole.

A refresh lands newly arrived rating and catalogue lines, merges them into the
kept ratings and catalogue, and writes the enriched ratings that analyses start
from.  All of it goes to a new folder, and one small record, written last, makes
that folder the current version.  Readers therefore see either all tables of a
refresh or none, and one that stops midway is simply run again.

Kept rows remember the file and line they came from, so files merge to the same
tables in any order and any number of times.  One refresh may run at a time.
Older versions stay until their owner deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_engine.operators import cleaning, ingest, joins, upsert
from ratings_engine.sources.tables import path_exists, read_table, spread_for_cpu

TABLES = ("ingested_ratings", "rating_line_rejects", "movie_updates", "ratings", "movies", "enriched_ratings")


class RatingStore:
    """The tables of ``TABLES`` in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _current(self) -> tuple[int, str | None]:
        if not path_exists(self.spark, f"{self.folder}/published"):
            return 0, None
        last = self.spark.read.schema("version long, name string").parquet(f"{self.folder}/published") \
            .orderBy(F.desc("version")).first()
        return (last.version, last.name) if last else (0, None)

    def version(self) -> int:
        """Number of refreshes published so far."""
        return self._current()[0]

    def read(self, table: str) -> DataFrame:
        """A table of the current version."""
        name = self._current()[1]
        if name is None:
            raise FileNotFoundError(f"nothing has been published in {self.folder}")
        return self.spark.read.parquet(f"{self.folder}/{name}/{table}")

    def refresh(self, rating_lines: DataFrame, movie_lines: DataFrame, ratings: DataFrame | None = None,
                movies: DataFrame | None = None) -> DataFrame:
        """Merges new lines into the kept tables, publishes the result and returns the enriched ratings.

        The first refresh starts from ``ratings`` (facts as delivered) and
        ``movies``; later ones ignore both and go on from the current version.
        Malformed lines are set aside and change nothing.
        """
        version, name = self._current()
        if name is not None:
            ratings, movies = self.read("ratings"), self.read("movies")
        else:
            from_table = {"batch": F.lit(None).cast("string"), "line_no": F.lit(None).cast("long")}
            ratings = ratings.filter(cleaning.valid_rating()).withColumns(from_table)
            movies = movies.withColumns(from_table)
        version += 1
        name = f"version-{version:08d}-{uuid.uuid4().hex}"

        def write(table: str, df: DataFrame) -> DataFrame:
            path = f"{self.folder}/{name}/{table}"
            df.write.parquet(path)
            return self.spark.read.schema(df.schema).parquet(path)

        landed = write("ingested_ratings", ingest.ingest_rating_lines(rating_lines))
        write("rating_line_rejects", ingest.rating_line_rejects(rating_lines))
        updates = write("movie_updates", ingest.parse_movie_lines(movie_lines))
        kept = write("ratings", upsert.merge_ratings(ratings, landed))
        catalogue = write("movies", upsert.merge_catalogue(movies, updates))
        enriched = write("enriched_ratings", joins.enrich_ratings(
            kept.select("user_id", "movie_id", "rating", "rated_at"), catalogue))
        self._publish(version, name)
        return enriched

    def _publish(self, version: int, name: str) -> None:
        self.spark.createDataFrame([(version, name)], "version long, name string").coalesce(1) \
            .write.mode("append").parquet(f"{self.folder}/published")


def run_refresh(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Merges newly arrived rating and catalogue files into the rating store at ``out_dir``.

    ``tables_dir`` holds ``rating_lines`` and ``movie_lines``, and for the first
    refresh also the ``movie_ratings`` and ``movies`` to start from.
    """
    store = RatingStore(spark, out_dir)
    first = [read_table(spark, tables_dir, name) for name in ("movie_ratings", "movies")] if not store.version() else []
    return store.refresh(spread_for_cpu(read_table(spark, tables_dir, "rating_lines")),
                         read_table(spark, tables_dir, "movie_lines"), *first)
