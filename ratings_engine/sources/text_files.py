"""Readers for raw ``::``-delimited rating and catalogue files.

Every line keeps its file name (``batch``) and 1-based ``line_no``.  A file of
any size is read by as many tasks as it has splits: lines are numbered within
their split, and the lines of a file's earlier splits are added.  The parsed
outputs are those of the line operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratings_engine.operators import ingest
from ratings_engine.operators.joins import bounded_broadcast
from ratings_engine.storage import write_intermediate


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """``batch, line_no, line`` for every physical line of the files under ``path``.

    Lines end at ``\\n``; a carriage return before it stays in the line (the
    parsers remove it), and a final newline does not start an extra line.  A
    byte-order mark at the start of a file is not part of its first line.
    """
    # Written once: splits depend on the session, so a second scan could number them differently.
    lines = write_intermediate(
        spark.read.option("lineSep", "\n").text(path).select(
            F.col("_metadata.file_name").alias("batch"), F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line")), "lines")
    splits = lines.groupBy("path", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("path").orderBy("split")) - F.col("n")
    starts = bounded_broadcast(splits.select("path", "split", (earlier - F.col("first") + 1).alias("shift")))
    return lines.join(starts, ["path", "split"]).select("batch", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def read_ratings_text(spark: SparkSession, path: str) -> DataFrame:
    """Well-formed rating lines as typed ratings (``batch, line_no, user_id, movie_id, rating, rated_at``)."""
    return ingest.ingest_rating_lines(read_line_files(spark, path))


def read_ratings_text_strict(spark: SparkSession, path: str) -> DataFrame:
    """Typed ratings of every line, failing the whole read on any malformed line."""
    return ingest.read_rating_lines_strict(read_line_files(spark, path))


def read_movies_text(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue lines as ``batch, line_no, movie_id, title, genres``, text kept as written."""
    return ingest.parse_movie_lines(read_line_files(spark, path))
